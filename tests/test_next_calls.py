"""Calls still to be made, on made-up lookups and judged pages."""

from __future__ import annotations

import datetime as dt

from orgscope.operators.next_calls import next_calls, pages_to_fetch
from orgscope.schemas import ACCOUNT_LOOKUPS

JUDGED = "handle string, kind string, page int, reason string"


def test_missing_and_failed_pages(spark):
    landed = {
        "whole": {1: None, 2: "empty"},
        "gaps": {3: None, 4: "status", 7: None, 8: None, 12: None},
        "ended": {1: None, 3: "empty", 5: "status", 9: None},  # pages after the end aren't wanted
        "failed": {1: "not_json"},
        "below": {-1: None, 0: "status"},
        "other": {1: "status"},
    }
    rows = [(handle, "org", page, reason) for handle, pages in landed.items() for page, reason in pages.items()]
    rows += [("none", "user", 1, None)]  # a listing of the other kind
    listings = spark.createDataFrame([(h, "org") for h in ("whole", "gaps", "ended", "failed", "below", "none")], "handle string, kind string")
    got: dict[str, list[int]] = {}
    for r in pages_to_fetch(listings, spark.createDataFrame(rows, JUDGED)).collect():
        got.setdefault(r["handle"], []).append(r["page"])
    assert {h: sorted(pages) for h, pages in got.items()} == {
        "gaps": [1, 2, 4, 5, 6, 9, 10, 11], "ended": [2], "failed": [1], "below": [1], "none": [1],
    }


def test_lookups_come_before_pages(spark):
    calls = [("org", "org", 200), ("user", "org", 404), ("user", "user", 200), ("retry", "org", 500), ("half", "org", 404),
             ("half", "user", 403), ("unknown", "org", 404), ("unknown", "user", 404), ("tied", "org", 200), ("tied", "org", 404)]
    lookups = spark.createDataFrame([(*c, dt.datetime(2026, 11, 2)) for c in calls], ACCOUNT_LOOKUPS)
    handles = spark.createDataFrame([(h,) for h in ("org", "user", "retry", "half", "unknown", "tied", "new")], "handle string")
    got = next_calls(handles, lookups, spark.createDataFrame([], JUDGED)).collect()
    assert {tuple(r) for r in got} == {
        ("org", "org", 1), ("user", "user", 1), ("retry", "org", None), ("half", "user", None), ("tied", "org", None), ("new", "org", None),
    }
    assert len(got) == 6
