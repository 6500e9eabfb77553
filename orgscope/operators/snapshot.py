"""Stored snapshots: typing, refresh planning, merging and comparison.

A snapshot holds an account's listing as it was stored by an earlier run, with
times kept as text. The manifest records which accounts have a snapshot, even an
empty one, because rows alone cannot tell "fetched and empty" from "never fetched".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.functions import format_timestamp, parse_timestamp
from orgscope.schemas import CATALOG_COLUMNS, TIME_COLUMNS


def parse_snapshot(rows: DataFrame, *others: str) -> DataFrame:
    """Snapshot rows with their three time texts parsed into instants ('None' gives null), and any other columns named."""
    return rows.select(*[parse_timestamp(c).alias(c) if c in TIME_COLUMNS else F.col(c) for c in CATALOG_COLUMNS], *others)


def snapshot_text(repos: DataFrame) -> DataFrame:
    """Typed catalog rows in stored form: times as '... +00:00' text, a null time as 'None'."""
    return repos.select(
        *[
            F.coalesce(format_timestamp(c), F.lit("None")).alias(c) if c in TIME_COLUMNS else F.col(c)
            for c in CATALOG_COLUMNS
        ]
    )


def plan_refresh(handles: DataFrame, manifest: DataFrame, force: bool = False) -> DataFrame:
    """Registry handles to fetch: those with no manifest entry, or all of them when forced."""
    if force:
        return handles.select("handle")
    return handles.select("handle").join(manifest.select("handle"), "handle", "left_anti")


def merge_snapshot(stored: DataFrame, fresh: DataFrame, replaced: DataFrame) -> DataFrame:
    """Stored rows of accounts not replaced, plus every fresh row; nothing de-duplicated.

    A replaced account keeps none of its stored rows, even when its fresh listing
    is empty.
    """
    gone = replaced.select(F.col("handle").alias("org"))
    kept = stored.select(*CATALOG_COLUMNS).join(gone, "org", "left_anti")
    return kept.unionByName(fresh.select(*CATALOG_COLUMNS))


def _latest_by_name(repos: DataFrame) -> DataFrame:
    """One row per (org, name) with the greatest stars and update time; null names skipped."""
    return (
        repos.where(F.col("name").isNotNull())
        .groupBy("org", "name")
        .agg(F.max("stargazers_count").alias("stars"), F.max("updated_at").alias("updated_at"))
    )


def catalog_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per (org, name): 'added', 'removed' or 'changed' between a stored and a fresh listing.

    Both sides are collapsed to one row per name before the full outer join.
    """
    before = _latest_by_name(stored).select(
        "org", "name", F.col("stars").alias("stars_before"), F.col("updated_at").alias("updated_before")
    )
    after = _latest_by_name(fresh).select(
        "org", "name", F.col("stars").alias("stars_after"), F.col("updated_at").alias("updated_after")
    )
    both = before.withColumn("in_before", F.lit(True)).join(
        after.withColumn("in_after", F.lit(True)), ["org", "name"], "full_outer"
    )
    change = (
        F.when(F.col("in_before").isNull(), "added")
        .when(F.col("in_after").isNull(), "removed")
        .when(
            ~F.col("stars_before").eqNullSafe(F.col("stars_after"))
            | ~F.col("updated_before").eqNullSafe(F.col("updated_after")),
            "changed",
        )
    )
    return both.select("org", "name", change.alias("change"), "stars_before", "stars_after").where(
        F.col("change").isNotNull()
    )


def star_growth_by_org(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per org present in both tables: stored stars, catalog stars, growth and names in common."""
    def best(df: DataFrame, tag: str) -> DataFrame:
        return (
            df.where(F.col("name").isNotNull())
            .groupBy("org", "name")
            .agg(F.max("stargazers_count").alias(tag), F.max(F.lit(True)).alias(f"{tag}_in"))
        )

    both = best(stored, "s").join(best(catalog, "c"), ["org", "name"], "full_outer")
    per_org = both.groupBy("org").agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("stored_stars"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("catalog_stars"),
        F.count(F.when(F.col("s_in") & F.col("c_in"), True)).alias("common"),
        F.count(F.col("s_in")).alias("in_stored"),
        F.count(F.col("c_in")).alias("in_catalog"),
    )
    return per_org.where((F.col("in_stored") > 0) & (F.col("in_catalog") > 0)).select(
        "org",
        "stored_stars",
        "catalog_stars",
        (F.col("catalog_stars") - F.col("stored_stars")).alias("growth"),
        "common",
    )


def snapshot_age_report(
    manifest: DataFrame, rows: DataFrame, listed: DataFrame, resolved: DataFrame, as_of: str
) -> DataFrame:
    """Per manifest handle: age in whole days at ``as_of``, row count, listed flag and kind.

    ``listed`` holds registry handles; ``resolved`` their ``(handle, kind)``.
    """
    counts = rows.groupBy(F.col("org").alias("handle")).agg(F.count(F.lit(1)).alias("rows"))
    t = F.unix_micros(F.to_timestamp(F.lit(as_of)))
    age = F.floor((t - F.unix_micros("stored_at")) / F.lit(86_400_000_000)).cast("int")
    return (
        manifest.select("handle", "stored_at")
        .join(counts, "handle", "left")
        .join(listed.select("handle").withColumn("listed", F.lit(True)), "handle", "left")
        .join(resolved.select("handle", "kind"), "handle", "left")
        .select(
            "handle",
            "stored_at",
            age.alias("age_days"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
            F.when(F.col("listed"), F.col("kind")).alias("kind"),
        )
    )
