"""File formats: the JSON snapshot store and per-account snapshot files (account names made up)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from orgscope.plans.catalog_build import write_store
from orgscope.sources.files import read_registry_csv, read_snapshot_files
from orgscope.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_store_round_trip_keeps_every_value(spark, folder):
    rows = read_table(spark, data_dir(folder), "snapshot_rows")
    manifest = read_table(spark, data_dir(folder), "snapshot_manifest")
    store = write_store(rows, manifest, os.path.join(tempfile.mkdtemp(prefix="store-"), "store"))
    assert_same_bag(store.rows(spark).collect(), rows.collect(), f"rows {folder}")
    assert_same_bag(store.manifest(spark).collect(), manifest.collect(), f"manifest {folder}")


def test_per_account_files_and_their_manifest(spark):
    folder = tempfile.mkdtemp(prefix="snapshot-files-")
    record = {
        "org": "a", "name": "maps", "full_name": "A/maps", "homepage": "", "description": "say \"hi\"",
        "language": None, "created_at": "2024-02-09 22:10:46+00:00", "updated_at": "2024-02-09 22:10:46+00:00",
        "pushed_at": "None", "fork": False, "stargazers_count": 3, "watchers_count": 3, "forks_count": 0,
        "open_issues_count": 1, "license": None, "topics": [],
    }
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        json.dump([record, dict(record, name="data", topics=["x"])], fh, indent=2)
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as fh:
        json.dump([], fh, indent=2)
    rows, manifest = read_snapshot_files(spark, folder)
    got = sorted((r["handle"], r["name"], r["pushed_at"], r["homepage"], r["topics"]) for r in rows.collect())
    assert got == [("a", "data", None, "", ["x"]), ("a", "maps", None, "", [])]
    assert sorted(r["handle"] for r in manifest.collect()) == ["a", "b"]


def test_catalog_csv_with_swapped_header_fails(spark):
    from orgscope.schemas import CATALOG_COLUMNS
    from orgscope.sources.files import read_catalog_csv

    folder = tempfile.mkdtemp(prefix="catalog-csv-")
    header = list(CATALOG_COLUMNS)
    header[0], header[1] = header[1], header[0]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        fh.write("r,a,a/r,,,,2020-01-01 00:00:00+00:00,2020-01-01 00:00:00+00:00,,false,1,1,0,0,,[]\n")
    with pytest.raises(Exception):
        read_catalog_csv(spark, folder).collect()


def test_catalog_csv_reads_python_style_booleans_and_none(spark):
    import datetime as dt

    from orgscope.schemas import CATALOG_COLUMNS
    from orgscope.sources.files import read_catalog_csv

    folder = tempfile.mkdtemp(prefix="catalog-csv-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(CATALOG_COLUMNS) + "\n")
        fh.write("a,r,A/r,,,Python,2024-02-09 22:10:46+00:00,2024-02-10 01:00:00+00:00,None,True,3,3,0,1,,"
                 "\"['maps', 'open-data']\"\n")
        fh.write("a,s,A/s,,,,2024-02-09 22:10:46+00:00,2024-02-10 01:00:00+00:00,None,False,0,0,0,0,,[]\n")
    rows = {r["name"]: r for r in read_catalog_csv(spark, folder).collect()}
    assert rows["r"]["fork"] is True and rows["s"]["fork"] is False
    assert rows["r"]["pushed_at"] is None
    assert rows["r"]["created_at"] == dt.datetime(2024, 2, 9, 22, 10, 46)
    assert rows["r"]["topics"] == ["maps", "open-data"] and rows["s"]["topics"] == []


def test_registry_keeps_file_order_and_skips_a_blank_last_line(spark, tmp_path):
    for part in range(3):
        lines = ["Organization,Type,Github", *(f"Made up {part}{i} ,Newsroom,https://h.example/{part}{i}" for i in range(200)), "", ""]
        (tmp_path / f"part-{part}.csv").write_bytes("\r\n".join(lines).encode())
    rows = read_registry_csv(spark, str(tmp_path)).collect()
    assert [r["organization"] for r in rows] == [f"Made up {part}{i} " for part in range(3) for i in range(200)]
