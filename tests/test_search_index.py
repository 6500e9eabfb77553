"""The search index on a made-up catalog: words, rarity, ranking, and how little a lookup reads."""

from __future__ import annotations

import math
import re

import pytest

from orgscope.operators import search_index as si
from tests.test_plans import plan_of


@pytest.fixture(scope="module")
def repos(spark):
    rows = [
        ("a/Data-viz_2024", "Data-viz_2024", "ÉTÉ data: maps", ["open-data"]),
        ("a/Data-viz_2024", "Data-viz_2024", "another text", []),  # a repeated row
        ("b/maps", "maps", None, None),
        ("c/none", None, "", []),
        (None, "unknown", "unknown", []),
    ]
    return spark.createDataFrame(rows, "full_name string, name string, description string, topics array<string>")


def test_words_and_rarity(repos):
    got = {(r["word"], r["full_name"]): tuple(r)[2:] for r in si.search_index(repos).collect()}
    one, two = math.log(3), math.log(3 / 2)
    viz = "a/Data-viz_2024"
    assert got == {
        ("data", viz): (True, True, True, pytest.approx(one)),
        **{(w, viz): (True, False, False, pytest.approx(one)) for w in ("viz", "2024")},
        **{(w, viz): (False, True, False, pytest.approx(one)) for w in ("été", "another", "text")},
        ("open", viz): (False, False, True, pytest.approx(one)),
        ("maps", viz): (False, True, False, pytest.approx(two)),
        ("maps", "b/maps"): (True, False, False, pytest.approx(two)),
    }


def test_words_are_not_shuffled_to_find_repeats(repos):
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan_of(si.search_index(repos)))
    assert any("full_name" in key for key in keys)
    assert not [key for key in keys if "full_name" in key and key.count("#") > 1]


def test_tasks_hold_few_entries(repos):
    plan = plan_of(si.search_index(repos))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan  # entries are not sorted to get their rarity
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan  # texts keep their number of partitions


def test_lookup_ranks_and_reads_only_the_words_folders(spark, repos, tmp_path):
    path = str(tmp_path / "index")
    si.write_search_index(si.search_index(repos), path)
    assert sorted(si.read_search_index(spark, path).collect()) == sorted(si.search_index(repos).collect())
    found = si.find_repositories(spark, path, "Maps, data maps")
    assert [(r["full_name"], r["words"]) for r in found.collect()] == [("a/Data-viz_2024", 2), ("b/maps", 1)]
    one = si.find_repositories(spark, path, "maps")
    plan = plan_of(one)
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,maps)" in plan
    assert len({f.split("bucket=")[1].split("/")[0] for f in spark.read.parquet(path).where("word = 'maps'").inputFiles()}) > 1
    assert si.find_repositories(spark, path, "-").count() == 0
