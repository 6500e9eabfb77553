"""Stored snapshots of several runs: current rows, history and renames, on made-up layers."""

from __future__ import annotations

import datetime as dt

import pytest

from orgscope.operators import store_layers as sl
from orgscope.schemas import SNAPSHOT_MANIFEST, SNAPSHOT_ROWS, STORE_LAYER_ROWS, STORE_LAYERS


def day(n):
    return dt.datetime(2025, 1, n, 12)


def row(layer, org, name, created="2020-01-01", stars=1, updated="2024-01-01"):
    times = (f"{created} 00:00:00+00:00", f"{updated} 00:00:00+00:00", "None")
    return (layer, org, name, f"{org}/{name}", None, None, None, *times, False, stars, stars, 0, 0, None, ["maps"])


@pytest.fixture
def tables(spark):
    return lambda layers, rows: (spark.createDataFrame(layers, STORE_LAYERS), spark.createDataFrame(rows, STORE_LAYER_ROWS))


def test_current_rows(tables):
    layers, rows = tables(
        [(1, "a", day(1)), (2, "a", day(2)), (1, "b", day(1)), (2, "b", day(2)), (3, "c", day(5)), (4, "c", day(5)), (5, "A", day(1))],
        [
            row(1, "a", "old"), row(2, "a", "new"), row(2, "a", "new"),
            row(1, "b", "gone"),  # replaced by an empty listing
            row(3, "c", "same time"), row(4, "c", "greater number"),
            row(9, "a", "stopped run"), row(9, "z", "stopped run"),
        ],
    )
    assert sorted(r["name"] for r in sl.current_rows(layers, rows).collect()) == ["greater number", "new", "new"]
    again = sl.current_rows(sl.newest_entries(layers), sl.current_rows(layers, rows))
    assert sorted(again.collect()) == sorted(sl.current_rows(layers, rows).collect())


def history(layers, rows):
    got = sl.layer_history(layers, rows).collect()
    return {(r["handle"], r["layer_id"]): (r["previous_layer"], r["rows"], r["added"], r["removed"], r["changed"]) for r in got}


def test_history_of_an_account(tables):
    layers, rows = tables(
        [(1, "a", day(1)), (7, "a", day(2)), (3, "a", day(3)), (3, "a", day(4)), (4, "a", day(5)), (1, "empty", day(1))],
        [
            row(1, "a", "x"), row(1, "a", "y"), row(1, "a", "z"), row(1, "a", "z"),
            row(7, "a", "x", stars=2), row(7, "a", "Y"), row(7, "a", "z"),
            row(4, "a", "x", stars=2, updated="2024-02-01"), row(4, "a", "x"), row(4, "a", "z"),
            row(5, "a", "stopped run"),
        ],
    )
    assert history(layers, rows) == {
        ("a", 1): (None, 4, 3, 0, 0),
        ("a", 7): (1, 3, 1, 1, 1),
        ("a", 3): (7, 0, 0, 3, 0),  # stored twice, with an empty listing
        ("a", 4): (3, 3, 2, 0, 0),
        ("empty", 1): (None, 0, 0, 0, 0),
    }


def renames(layers, rows):
    got = sl.renamed_repos(layers, rows).collect()
    return {(r["created_at"].day, r["layer_id"]): (r["old_name"], r["new_name"], r["current_name"]) for r in got}


def test_renames(tables):
    layers, rows = tables(
        [(n, "a", day(n)) for n in (1, 2, 3, 4)],
        [
            *[row(n, "a", name, "2020-01-01") for n, name in ((1, "one"), (2, "one"), (3, "two"), (4, "three"))],
            *[row(n, "a", name, "2020-01-02") for n, name in ((1, "gap"), (4, "Gap"), (4, "Gap"))],  # absent from two layers
            *[row(n, "a", name, "2020-01-03") for n, name in ((1, "p"), (2, "p"), (2, "q"), (3, "r"))],  # two at one time
            *[row(n, "a", name, "2020-01-04") for n, name in ((1, "b"), (2, "c"), (3, "b"))],
            *[row(n, "a", name, "2020-01-05") for n, name in ((1, "kept"), (9, "stopped run"), (4, "kept"))],
        ],
    )
    assert renames(layers, rows) == {
        (1, 3): ("one", "two", "three"),
        (1, 4): ("two", "three", "three"),
        (2, 4): ("gap", "Gap", "Gap"),
        (4, 2): ("b", "c", "b"),
        (4, 3): ("c", "b", "b"),
    }


def test_dated_history(spark, tables):
    layers, rows = tables(
        [*[(n, "a", day(n)) for n in (1, 2, 3, 4)], (9, "a", day(4)), (5, "a", day(6)), (1, "b", day(1)), (2, "b", day(2))],
        [
            *[row(n, "a", "kept") for n in (1, 2, 3, 9)], row(2, "a", "kept"),
            *[row(n, "a", "back") for n in (1, 3)],
            row(4, "a", "same time as a greater layer"), row(5, "a", "same time as the snapshot"), row(7, "a", "stopped run"),
            row(1, "b", "gone"),  # replaced by an empty listing
        ],
    )
    snapshots = spark.createDataFrame([row(0, "a", "kept")[1:], row(0, "z", "not in the manifest")[1:]], SNAPSHOT_ROWS)
    manifest = spark.createDataFrame([("a", day(6))], SNAPSHOT_MANIFEST)
    found = sl.repository_history(layers, rows, manifest, snapshots)
    assert {(r["name"], r["valid_from"], r["valid_to"]) for r in found.collect()} == {
        ("kept", day(1), None), ("back", day(1), day(2)), ("back", day(3), day(4)), ("gone", day(1), day(2)),
    }
    assert found.count() == 4
    at = {n: sorted(r["name"] for r in sl.rows_at(found, f"2025-01-0{n} 12:00:00").collect()) for n in (1, 2, 3, 5)}
    assert at == {1: ["back", "gone", "kept"], 2: ["kept"], 3: ["back", "kept"], 5: ["kept"]}


def test_no_layers(tables):
    for operator in (sl.current_rows, sl.layer_history, sl.renamed_repos):
        assert operator(*tables([], [])).count() == 0
