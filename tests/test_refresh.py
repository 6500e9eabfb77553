"""The scheduled refresh, its store and releases, on made-up landing tables (see test_catalog_build)."""

from __future__ import annotations

import glob
import os
from dataclasses import replace

import pytest

from orgscope.operators.registry import RegistryError
from orgscope.plans import refresh
from orgscope.plans.catalog_build import IngestError
from orgscope.plans.snapshot_store import SnapshotFolder
from orgscope.session import shared_dir
from tests.test_catalog_build import T, inputs, names, stored_row


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "home")


def report(df):
    return [(r["org"], r["repo_count"], r["stargazers_count"]) for r in df.collect()]


EXPECTED = [("fresh", 2, 10), ("kept", 1, -1), ("stored", 1, -1)]


def test_next_run_opens_the_store(spark, home):
    assert report(refresh.refresh_and_report(spark, inputs(spark), home)) == EXPECTED
    store = SnapshotFolder(spark, f"{home}/store")
    assert {r["handle"]: r["layer_id"] for r in store.entries().collect()} == {"stored": 0, "kept": 0, "retired": 0, "fresh": 1, "empty": 1}
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    base = inputs(session)
    nothing_landed = replace(base, pages=base.pages.limit(0), lookups=base.lookups.where("handle = 'gone'"), manifest=base.manifest.limit(0))
    assert report(refresh.refresh_and_report(session, nothing_landed, home)) == EXPECTED
    assert len(store.layers()) == 2


def test_half_written_layers_are_ignored(spark, home):
    refresh.refresh_and_report(spark, inputs(spark), home)
    store = SnapshotFolder(spark, f"{home}/store")
    fresh = next(layer for layer in store.layers() if spark.read.parquet(f"{layer}/rows").where("org = 'fresh'").count())
    os.remove(f"{fresh.removeprefix('file:')}/entries/_SUCCESS")  # as a run that stopped while writing leaves it
    assert names(store.rows()) == [("kept", "k1"), ("retired", "r1"), ("stored", "old")]
    assert report(refresh.refresh_and_report(spark, inputs(spark), home)) == EXPECTED


def test_forced_run_replaces_found_accounts(spark, home):
    refresh.refresh_and_report(spark, inputs(spark), home)
    assert report(refresh.refresh_and_report(spark, inputs(spark), home, force=True)) == [("fresh", 2, 10), ("stored", 1, 5)]
    rows = names(SnapshotFolder(spark, f"{home}/store").rows())
    assert rows == [("fresh", "alpha"), ("fresh", "beta"), ("kept", "k1"), ("retired", "r1"), ("stored", "refetched")]


def test_reports_and_no_working_tables_remain(spark, home):
    before = set(glob.glob(f"{shared_dir(spark)}/orgscope/*"))
    refresh.refresh_and_report(spark, inputs(spark), home)
    assert set(glob.glob(f"{shared_dir(spark)}/orgscope/*")) == before
    lines = {open(f).readline() for f in glob.glob(f"{home}/runs/*/*-csv/*.csv")}
    assert lines == {"org,repo_count,stargazers_count,latest_update\n", "created_at,count\n"}


def test_failures_store_nothing(spark, home):
    with pytest.raises(RegistryError):
        refresh.refresh_and_report(spark, inputs(spark, ["h://x/stored", "h://y/STORED "]), home)
    assert SnapshotFolder(spark, f"{home}/store").layers() == []
    with pytest.raises(IngestError):
        refresh.refresh_and_report(spark, inputs(spark, ["h://x/broken"], [("broken", "org", 500, T)]), home)
    assert refresh.latest_catalog(spark, home) is None


def test_merged_store_holds_the_same_snapshots(spark, home):
    refresh.refresh_and_report(spark, inputs(spark), home)
    refresh.refresh_and_report(spark, inputs(spark), home, force=True)
    store = SnapshotFolder(spark, f"{home}/store")
    old, entries, rows = store.layers(), sorted(store.entries().collect()), names(store.rows())
    store.merge()
    (merged,) = store.layers()
    assert sorted(store.retired()) == sorted(old)
    assert (sorted(store.entries().collect()), names(store.rows())) == (entries, rows)
    store.merge()
    assert store.layers() == [merged]
    os.remove(f"{merged.removeprefix('file:')}/entries/_SUCCESS")  # as if merging had stopped: the old layers count again
    assert store.layers() == old
    assert (sorted(store.entries().collect()), names(store.rows())) == (entries, rows)


def test_a_lost_account_holds_back_the_release(spark, home):
    catalog = lambda *rows: spark.createDataFrame(rows, inputs(spark).snapshot_rows.schema)
    handles = spark.createDataFrame([("a",), ("b",)], "handle string")
    published = catalog(stored_row("a", "x"), stored_row("a", "x"), stored_row("a", "y"), stored_row("b", "z"), stored_row("delisted", "d"))
    built = catalog(stored_row("a", "X"), stored_row("a", "y"), stored_row("b", None))
    compared = refresh.compare_catalogs(published, built, handles)
    assert sorted(tuple(r) for r in compared.collect()) == [
        ("a", True, 2, 2, 1, 1, False), ("b", True, 1, 0, 1, 0, True), ("delisted", False, 1, 0, 1, 0, False)
    ]
    assert refresh.released_catalog(spark, home) is None
    assert refresh.release_catalog(published, refresh.compare_catalogs(published, published, handles), home)
    assert not refresh.release_catalog(built, compared, home)
    assert names(refresh.released_catalog(spark, home)) == names(published)
