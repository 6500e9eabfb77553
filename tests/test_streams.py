"""Streams: pages and lookups arriving over several micro-batches, a restart and a replayed batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow.parquet as pq

from orgscope.operators.pages import listing_stops
from orgscope.plans import reference_sql as sql
from orgscope.schemas import ACCOUNT_LOOKUPS, ACCOUNT_REGISTRY, LISTING_PAGES, SNAPSHOT_MANIFEST, SNAPSHOT_ROWS
from orgscope.streaming.catalog import published_catalog, run_catalog_stream
from orgscope.streaming.listings import (
    LandedListings,
    failed_listing_alerts,
    ingested_repos,
    listing_page_stream,
    org_report,
    page_attempts,
    run_listing_stream,
)
from orgscope.streaming.lookups import current_resolutions, lookup_stream, run_lookup_resolution
from tests.compare import assert_same_bag, duck
from tests.conftest import data_dir
from tests.test_plans import plan_of

SF = "sf0.01"
T0 = dt.datetime(2026, 11, 2, 8)


def land_in_order(table: str, folder: str, parts: int) -> list[str]:
    """Split a landing table by its landing time into ``parts`` files, oldest first."""
    src = pq.read_table(os.path.join(data_dir(SF), f"{table}.parquet"))
    time_col = "fetched_at" if "fetched_at" in src.column_names else "looked_up_at"
    src = src.sort_by(time_col)
    step = -(-src.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(src.slice(i * step, step), path)
    return paths


def test_listing_stream_survives_restart_and_replay(spark):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    landing = tempfile.mkdtemp(prefix="stream-landing-")
    state_root = tempfile.mkdtemp(prefix="stream-state-")
    parts = land_in_order("listing_pages", staging, 4)

    for p in parts[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    run_listing_stream(spark, listing_page_stream(spark, landing, files_per_batch=1), state_root)
    for p in parts[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    landed = run_listing_stream(spark, listing_page_stream(spark, landing, files_per_batch=1), state_root)

    tables = data_dir(SF)
    _, expected = duck(tables, sql.STREAM_LISTING_INGEST_SQL)
    assert_same_bag(ingested_repos(landed).collect(), expected, "ingest after restart")
    _, alerts = duck(tables, sql.STREAM_FAILED_LISTING_ALERTS_SQL)
    assert_same_bag(failed_listing_alerts(landed).collect(), alerts, "alerts after restart")

    # A micro-batch that stopped before it was committed runs again, and its rows count once.
    last = max((int(name) for name in os.listdir(f"{state_root}/checkpoint/commits") if name.isdigit()))
    for mark in (f"{last}", f".{last}.crc"):
        os.remove(f"{state_root}/checkpoint/commits/{mark}")
    replayed = run_listing_stream(spark, listing_page_stream(spark, landing, files_per_batch=1), state_root)
    assert replayed.attempts.count() == spark.read.parquet(*parts).count()
    _, report = duck(tables, sql.STREAM_ORG_REPORT_SQL)
    assert_same_bag(org_report(replayed).collect(), report, "org report after replay")


def test_lookup_stream_over_several_batches(spark):
    landing = tempfile.mkdtemp(prefix="lookup-landing-")
    land_in_order("account_lookups", landing, 3)
    emitted = run_lookup_resolution(
        spark, lookup_stream(spark, landing, files_per_batch=1), tempfile.mkdtemp(prefix="lookup-state-")
    )
    _, expected = duck(data_dir(SF), sql.STREAM_LOOKUP_RESOLUTION_SQL)
    assert_same_bag(current_resolutions(emitted).collect(), expected, "lookup resolution")
    # a batch that runs again appends the same rows again
    assert_same_bag(current_resolutions(emitted.unionByName(emitted.where("batch = 1"))).collect(), expected, "after a replay")


def test_listing_state_follows_retries_withdrawals_and_late_rows(spark):
    def body(*names):
        return json.dumps([{"id": sum(map(ord, n)), "name": n, "full_name": f"acct/{n}", "fork": False,
                          "created_at": "2020-01-01T00:00:00Z", "updated_at": "2020-01-01T00:00:00Z",
                          "stargazers_count": 1, "topics": []} for n in names])

    def kept_names(state):
        return sorted(r["name"] for r in ingested_repos(state).collect())

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    # Made-up pages of one account, landing one batch after another.
    arrived = []

    def after(*rows):
        arrived.extend(rows)
        return LandedListings(page_attempts(spark.createDataFrame(arrived, LISTING_PAGES)))

    state = after(("acct", "org", 1, 200, at(0), body("a", "b")),
                  ("acct", "org", 2, 200, at(1), body("c")),
                  ("acct", "org", 3, 200, at(2), body("d")))
    assert kept_names(state) == ["a", "b", "c", "d"]
    state = after(("acct", "org", 2, 500, at(10), None))
    assert kept_names(state) == ["a", "b"]
    assert [tuple(r) for r in failed_listing_alerts(state).collect()] == [("acct", "org", 2, 1, 500)]
    state = after(("acct", "org", 2, 200, at(20), body("c2")))
    assert kept_names(state) == ["a", "b", "c2", "d"]
    assert failed_listing_alerts(state).count() == 0
    state = after(("acct", "org", 1, 200, at(-5), body("stale")))
    assert kept_names(state) == ["a", "b", "c2", "d"]
    state = after(("acct", "org", 3, 200, at(2), body("d-other")))
    assert kept_names(state) == ["a", "b", "c2"]


def test_records_are_shuffled_once_and_repeats_count_once(spark):
    # Made-up pages: the first landed twice, a page after the listing's end, one without a handle, and another listing.
    first = ("acct", "org", 1, 200, T0, '[{"name": "a"}, {"name": "a"}, {"name": null}]')
    pages = [first, first, ("acct", "org", 2, 200, T0, "[]"), ("acct", "org", 3, 200, T0, '[{"name": "late"}]'),
             (None, "org", 1, 200, T0, '[{"name": "b"}]'), ("other", "org", 1, 200, T0, '[{"name": "c"}]')]
    landed = LandedListings(page_attempts(spark.createDataFrame(pages, LISTING_PAGES)))
    judged = landed.judged()
    assert sorted(str(r["name"]) for r in landed.records(judged).collect()) == ["None", "a", "a", "c"]
    known = landed.records(judged, listing_stops(judged).where("handle = 'acct'").localCheckpoint())
    assert sorted(str(r["name"]) for r in known.collect()) == ["None", "a", "a"]
    keys = [key for key in re.findall(r"hashpartitioning\(([^)]*)\)", plan_of(known)) if "page#" in key]
    assert keys and all("fetched_at#" in key for key in keys)  # none to bring the repeats of a page together


def test_streams_survive_empty_input(spark):
    landing = tempfile.mkdtemp(prefix="empty-landing-")
    spark.createDataFrame([], LISTING_PAGES).write.mode("append").parquet(landing)
    empty = run_listing_stream(spark, listing_page_stream(spark, landing), tempfile.mkdtemp(prefix="s-"))
    assert ingested_repos(empty).count() == 0 and failed_listing_alerts(empty).count() == 0

    nothing = tempfile.mkdtemp(prefix="no-files-")
    assert run_listing_stream(spark, listing_page_stream(spark, nothing), tempfile.mkdtemp(prefix="s-")).attempts.count() == 0

    lookups = tempfile.mkdtemp(prefix="empty-lookups-")
    spark.createDataFrame([], ACCOUNT_LOOKUPS).write.mode("append").parquet(lookups)
    emitted = run_lookup_resolution(spark, lookup_stream(spark, lookups), tempfile.mkdtemp(prefix="s-"))
    assert current_resolutions(emitted).count() == 0


def test_catalog_switches_accounts_once_their_listing_is_complete(spark):
    landing = {table: tempfile.mkdtemp(prefix=f"{table}-") for table in ("lookups", "pages")}
    home = tempfile.mkdtemp(prefix="catalog-stream-")
    registry = spark.createDataFrame([("One", None, "https://host/one"), ("Two", None, "https://host/two")], ACCOUNT_REGISTRY)
    manifest = spark.createDataFrame([("one", T0), ("two", T0)], SNAPSHOT_MANIFEST)
    times = ("2020-01-01 00:00:00+00:00",) * 2 + ("None",)
    rows = [(org, "old", f"{org}/old", None, None, None, *times, False, 1, 1, 0, 0, None, []) for org in ("one", "two", "gone")]
    snapshot = spark.createDataFrame(rows, SNAPSHOT_ROWS)

    def run(pages, lookups=()):
        spark.createDataFrame(list(lookups), ACCOUNT_LOOKUPS).write.mode("append").parquet(landing["lookups"])
        spark.createDataFrame(pages, LISTING_PAGES).write.mode("append").parquet(landing["pages"])
        streams = lookup_stream(spark, landing["lookups"]), listing_page_stream(spark, landing["pages"])
        found = run_catalog_stream(spark, registry, *streams, manifest, snapshot, home)
        assert sorted(found.collect()) == sorted(published_catalog(spark, home).collect())
        return sorted((r["source"], r["org"], r["name"]) for r in found.collect())

    # Made-up pages: the first of "one" fails and is retried, and "two" is never listed.
    assert published_catalog(spark, home) is None
    assert run([("one", "org", 2, 200, T0, '[{"name": "b"}]')]) == [("stored", "one", "old"), ("stored", "two", "old")]
    found = [("one", "org", 200, T0), ("two", "org", 200, T0)]
    assert run([("one", "org", 1, 500, T0, None)], found) == [("stored", "one", "old"), ("stored", "two", "old")]
    retried = ("one", "org", 1, 200, T0 + dt.timedelta(hours=1), '[{"name": "a"}, {"name": "a"}]')
    assert run([retried]) == [("fresh", "one", "a"), ("fresh", "one", "a"), ("fresh", "one", "b"), ("stored", "two", "old")]
