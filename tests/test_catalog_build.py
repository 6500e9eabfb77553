"""The incremental catalog build on small built landing tables (accounts and pages are made up).

Accounts, one per row of the refresh rules:
  stored   listed, snapshot stored               -> stored rows unforced; refetched when forced
  fresh    listed, no snapshot, found as org     -> fresh rows and a new snapshot
  empty    listed, no snapshot, found, no repos  -> no rows, but a snapshot is stored
  gone     listed, no snapshot, unknown          -> nothing, no snapshot, tried again next run
  kept     listed, snapshot stored, unknown      -> stored rows unforced; forced: nothing, snapshot kept
  retired  not listed, snapshot stored           -> nothing, snapshot kept
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orgscope.operators.registry import RegistryError
from orgscope.plans.catalog_build import BuildInputs, IngestError, build_catalog
from orgscope.schemas import ACCOUNT_LOOKUPS, ACCOUNT_REGISTRY, LISTING_PAGES, SNAPSHOT_MANIFEST, SNAPSHOT_ROWS

T = dt.datetime(2026, 11, 3, 9, 0, 0)


def rec(i, name):
    return {
        "id": i, "name": name, "full_name": f"x/{name}", "fork": False, "homepage": None, "description": None,
        "language": "Python", "created_at": "2021-05-01T10:00:00Z", "updated_at": "2022-05-01T10:00:00Z",
        "pushed_at": None, "stargazers_count": 5, "watchers_count": 5, "forks_count": 0, "open_issues_count": 0,
        "license": {"key": "mit", "name": "MIT License", "spdx_id": "MIT"}, "topics": ["maps"],
    }


def stored_row(org, name):
    return (org, name, f"{org}/{name}", None, None, None, "2020-01-01 00:00:00+00:00",
            "2020-02-01 00:00:00+00:00", "None", False, -1, -1, 0, 0, None, [])


def inputs(spark, registry_urls=None, extra_lookups=(), extra_pages=()):
    urls = registry_urls or ["h://x/stored", "h://x/fresh", "h://x/empty", "h://x/gone", "h://x/kept"]
    registry = spark.createDataFrame([(u.rsplit("/", 1)[-1].title(), "Newsroom", u) for u in urls], ACCOUNT_REGISTRY)
    lookups = [
        ("stored", "org", 200, T), ("fresh", "org", 200, T), ("empty", "org", 404, T), ("empty", "user", 200, T),
        ("gone", "org", 404, T), ("gone", "user", 404, T), ("kept", "org", 404, T), ("kept", "user", 404, T),
        *extra_lookups,
    ]
    pages = [
        ("fresh", "org", 1, 200, T, json.dumps([rec(1, "alpha"), rec(2, "beta")])),
        ("fresh", "org", 2, 200, T, "[]"),
        ("fresh", "user", 1, 200, T, json.dumps([rec(3, "wrong-kind")])),
        ("empty", "user", 1, 200, T, "[]"),
        ("stored", "org", 1, 200, T, json.dumps([rec(4, "refetched")])),
        *extra_pages,
    ]
    manifest = [("stored", T), ("kept", T), ("retired", T)]
    rows = [stored_row("stored", "old"), stored_row("kept", "k1"), stored_row("retired", "r1")]
    return BuildInputs(
        registry=registry,
        lookups=spark.createDataFrame(lookups, ACCOUNT_LOOKUPS),
        pages=spark.createDataFrame(pages, LISTING_PAGES),
        manifest=spark.createDataFrame(manifest, SNAPSHOT_MANIFEST),
        snapshot_rows=spark.createDataFrame(rows, SNAPSHOT_ROWS),
    )


def store_path():
    return os.path.join(tempfile.mkdtemp(prefix="build-"), "store")


def names(df):
    return sorted((r["org"], r["name"]) for r in df.collect())


def test_unforced_build_follows_the_refresh_rules(spark):
    result = build_catalog(spark, inputs(spark), store_path())
    catalog = result.catalog(spark)
    assert [(r["org"], r["name"]) for r in catalog.collect()] == [
        ("fresh", "alpha"), ("fresh", "beta"), ("kept", "k1"), ("stored", "old")
    ]
    fresh = {r["name"]: r for r in catalog.collect()}
    assert fresh["alpha"]["license"] == "MIT License" and fresh["alpha"]["pushed_at"] is None
    assert fresh["alpha"]["created_at"] == dt.datetime(2021, 5, 1, 10, 0, 0)
    assert fresh["old"]["stargazers_count"] == -1
    manifest = sorted(r["handle"] for r in result.store.manifest(spark).collect())
    assert manifest == ["empty", "fresh", "kept", "retired", "stored"]
    assert names(result.store.rows(spark)) == [("fresh", "alpha"), ("fresh", "beta"), ("kept", "k1"),
                                               ("retired", "r1"), ("stored", "old")]


def test_forced_build_refetches_and_keeps_unknown_snapshots(spark):
    result = build_catalog(spark, inputs(spark), store_path(), force=True)
    assert names(result.catalog(spark)) == [("fresh", "alpha"), ("fresh", "beta"), ("stored", "refetched")]
    assert names(result.store.rows(spark)) == [("fresh", "alpha"), ("fresh", "beta"), ("kept", "k1"),
                                               ("retired", "r1"), ("stored", "refetched")]


def test_second_unforced_run_changes_nothing(spark):
    base = inputs(spark)
    first = build_catalog(spark, base, store_path())
    again = BuildInputs(base.registry, base.lookups, base.pages, first.store.manifest(spark), first.store.rows(spark))
    second = build_catalog(spark, again, store_path())
    assert second.fetched.count() == 0
    assert [tuple(r) for r in second.catalog(spark).collect()] == [tuple(r) for r in first.catalog(spark).collect()]


def test_error_lookup_stops_the_build(spark):
    bad = inputs(spark, registry_urls=["h://x/stored", "h://x/broken"], extra_lookups=[("broken", "org", 500, T)])
    with pytest.raises(IngestError, match="lookups failed"):
        build_catalog(spark, bad, store_path())


def test_failed_or_missing_listing_stops_the_build(spark):
    failing = inputs(spark, registry_urls=["h://x/stored", "h://x/flaky"],
                     extra_lookups=[("flaky", "org", 200, T)],
                     extra_pages=[("flaky", "org", 1, 200, T, json.dumps([rec(9, "a")])),
                                  ("flaky", "org", 2, 502, T, None)])
    with pytest.raises(IngestError, match="cut short"):
        build_catalog(spark, failing, store_path())
    missing = inputs(spark, registry_urls=["h://x/stored", "h://x/silent"], extra_lookups=[("silent", "org", 200, T)])
    with pytest.raises(IngestError, match="cut short"):
        build_catalog(spark, missing, store_path())


def test_invalid_registry_stops_before_ingestion(spark):
    dupes = inputs(spark, registry_urls=["h://x/stored", "h://y/STORED "])
    path = store_path()
    with pytest.raises(RegistryError):
        build_catalog(spark, dupes, path)
    assert not os.path.exists(path)


def test_catalog_rows_keep_text_unchanged(spark):
    text = [dict(rec(1, "q"), description='say "hi",\nthen', homepage="")]
    base = inputs(spark, registry_urls=["h://x/fresh"])
    pages = spark.createDataFrame([("fresh", "org", 1, 200, T, json.dumps(text))], LISTING_PAGES)
    result = build_catalog(spark, BuildInputs(base.registry, base.lookups, pages,
                                              base.manifest.where(F.lit(False)), base.snapshot_rows.where(F.lit(False))),
                           store_path())
    row = result.catalog(spark).collect()[0]
    assert row["description"] == 'say "hi",\nthen' and row["homepage"] == ""


def test_empty_inputs_give_an_empty_typed_catalog(spark):
    empty = BuildInputs(
        registry=spark.createDataFrame([], ACCOUNT_REGISTRY),
        lookups=spark.createDataFrame([], ACCOUNT_LOOKUPS),
        pages=spark.createDataFrame([], LISTING_PAGES),
        manifest=spark.createDataFrame([], SNAPSHOT_MANIFEST),
        snapshot_rows=spark.createDataFrame([], SNAPSHOT_ROWS),
    )
    catalog = build_catalog(spark, empty, store_path()).catalog(spark)
    assert catalog.count() == 0
    assert [f.name for f in catalog.schema.fields][:3] == ["org", "name", "full_name"]
    assert dict(catalog.dtypes)["created_at"] == "timestamp"
