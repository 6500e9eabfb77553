"""The whole catalog kept current while lookups and listing pages arrive.

An account shows its stored snapshot until its fresh listing is complete, and only then switches to the fresh rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators.pages import EMPTY, LISTING, listing_stops, normalize_columns
from orgscope.operators.registry import registry_handles, require_valid_registry
from orgscope.operators.snapshot import parse_snapshot
from orgscope.schemas import CATALOG_COLUMNS
from orgscope.session import finished_tables, materialize, run_name, working_tables
from orgscope.streaming.listings import LandedListings, run_listing_stream
from orgscope.streaming.lookups import current_resolutions, run_lookup_resolution


def account_sources(resolved: DataFrame, judged: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(handle, kind, source, stop)``: 'fresh' with a complete listing, else 'stored' with a snapshot, else left out.

    ``stop`` is the empty page that ends a fresh listing, if it has one. ``resolved`` holds (handle, kind) of every
    wanted account; one found as neither kind is left out too.
    """
    complete = listing_stops(judged).where(F.col("stop").isNull() | (F.col("stop_reason") == EMPTY))
    fresh = complete.select(*LISTING, "stop", F.lit("fresh").alias("fresh"))
    stored = manifest.select("handle", F.lit("stored").alias("stored")).distinct()
    known = resolved.where("kind <> 'unknown'").join(fresh, LISTING, "left").join(stored, "handle", "left")
    return known.select(*LISTING, F.coalesce("fresh", "stored").alias("source"), "stop").where("source IS NOT NULL")


def current_catalog(resolved: DataFrame, landed: LandedListings, manifest: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """The catalog as of the pages and lookups landed so far: ``source`` and the catalog columns, repeats kept."""
    judged = landed.judged()
    sources = materialize(account_sources(resolved, judged, manifest), "account-sources")
    records = landed.records(judged, sources.where("source = 'fresh'"))
    stored = sources.where("source = 'stored'").select(F.col("handle").alias("org"))
    kept = parse_snapshot(snapshot_rows).join(stored, "org", "left_semi")
    return records.select(F.lit("fresh").alias("source"), *normalize_columns(records)).unionByName(
        kept.select(F.lit("stored").alias("source"), *CATALOG_COLUMNS)
    )


def run_catalog_stream(
    spark: SparkSession, registry: DataFrame, lookups: DataFrame, pages: DataFrame, manifest: DataFrame, snapshot_rows: DataFrame, home: str
) -> DataFrame:
    """Take in all lookups and pages that the two streams have available, then publish the catalog and return it.

    Fails at the start if the registry breaks its rules. Each run under ``home`` goes on where the last one stopped
    and publishes a new table, so readers of ``published_catalog`` keep a whole one at any time. Working tables
    are removed.
    """
    require_valid_registry(registry)
    with working_tables(spark):
        resolutions = current_resolutions(run_lookup_resolution(spark, lookups, f"{home}/lookups"))
        landed = run_listing_stream(spark, pages, f"{home}/listings")
        resolved = registry_handles(registry).join(resolutions, "handle", "left").select("handle", F.coalesce("kind", F.lit("error")).alias("kind"))
        current_catalog(resolved, landed, manifest, snapshot_rows).write.parquet(f"{home}/catalogs/{run_name()}")
    return published_catalog(spark, home)


def published_catalog(spark: SparkSession, home: str) -> DataFrame | None:
    """The catalog that the last complete run published; null before the first."""
    catalogs = finished_tables(spark, f"{home}/catalogs/*")
    return spark.read.parquet(catalogs[-1]) if catalogs else None
