"""Snapshots that successive runs stored: the current ones, their history, and renamed repositories.

Each run stores a layer. ``layers`` names the accounts it stored (layer_id, handle, stored_at), even one
with an empty listing; ``rows`` holds what it stored (layer_id and the 16 snapshot columns). A run that
stopped may have left rows of accounts that its layer does not name; they are ignored throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgscope.functions import parse_timestamp
from orgscope.operators.snapshot import parse_snapshot
from orgscope.schemas import CATALOG_COLUMNS, STORE_LAYER_ROWS


def newest_entries(layers: DataFrame) -> DataFrame:
    """Each account's latest layer; of two stored at once, the one with the greater number."""
    newest = F.max(F.struct("stored_at", "layer_id")).alias("newest")
    return layers.groupBy("handle").agg(newest).select("newest.layer_id", "handle", "newest.stored_at")


def current_rows(layers: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of every account's latest layer, which replaces all older ones even if it is empty."""
    newest = newest_entries(layers).select("layer_id", F.col("handle").alias("org"))
    return rows.join(newest, ["layer_id", "org"], "left_semi").select(*STORE_LAYER_ROWS.fieldNames())


def _entries(layers: DataFrame) -> DataFrame:
    """Each account's layers, numbered in the order in which they were stored."""
    in_order = Window.partitionBy("handle").orderBy("stored_at", "layer_id")
    once = layers.groupBy("handle", "layer_id").agg(F.max("stored_at").alias("stored_at"))
    return once.select(
        "*",
        F.lag("layer_id").over(in_order).alias("previous_layer"),
        F.row_number().over(in_order).alias("place"),
        F.lead("layer_id").over(in_order).isNull().alias("is_last"),
    )


def layer_history(layers: DataFrame, rows: DataFrame) -> DataFrame:
    """Per account and layer: its rows, and the names added, removed and changed since the layer before.

    Repeated names count once, with their greatest stars and update time. Every name is followed by
    itself through the account's layers, so versions are never paired and the largest account spreads
    over many tasks. A name is removed from the layer after one that has it, unless that has it too.
    """
    entries = _entries(layers)
    names = rows.groupBy(F.col("org").alias("handle"), "layer_id", "name").agg(
        F.count("*").alias("rows"), F.max("stargazers_count").alias("stars"), F.max(parse_timestamp("updated_at")).alias("updated_at")
    )
    held = names.join(entries.select("handle", "layer_id", "place", "is_last"), ["handle", "layer_id"])
    through = Window.partitionBy("handle", "name").orderBy("place")
    values = F.struct("stars", "updated_at")
    named = F.col("name").isNotNull()
    was_before = F.coalesce(F.lag("place").over(through) == F.col("place") - 1, F.lit(False))
    stays = F.coalesce(F.lead("place").over(through) == F.col("place") + 1, F.lit(False))
    followed = held.select(
        "handle",
        "place",
        "rows",
        (named & ~was_before).cast("long").alias("added"),
        (named & was_before & ~F.lag(values).over(through).eqNullSafe(values)).cast("long").alias("changed"),
        (named & ~stays & ~F.col("is_last")).cast("long").alias("gone_after"),
    )
    counts = followed.groupBy("handle", "place").agg(*(F.sum(c).alias(c) for c in ("rows", "added", "changed", "gone_after")))
    removed = counts.select("handle", (F.col("place") + 1).alias("place"), F.col("gone_after").alias("removed"))
    joined = entries.join(counts, ["handle", "place"], "left").join(removed, ["handle", "place"], "left")
    return joined.select(
        "handle", "layer_id", "stored_at", "previous_layer", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "added", "removed", "changed"))
    )


def renamed_repos(layers: DataFrame, rows: DataFrame) -> DataFrame:
    """Repositories whose name differs from the one in the last earlier layer that has them.

    A repository is known by its account and creation time, which a rename keeps. Where a layer has two
    names with one creation time, that time says nothing and is left out for the account.
    """
    entries = _entries(layers).select("handle", "layer_id", "place")
    created = rows.select(F.col("org").alias("handle"), "layer_id", "name", parse_timestamp("created_at").alias("created_at"))
    known = created.where("created_at IS NOT NULL AND name IS NOT NULL").groupBy("handle", "created_at", "layer_id")
    names = known.agg(F.min("name").alias("name"), F.max("name").alias("other")).join(entries, ["handle", "layer_id"])
    repo = Window.partitionBy("handle", "created_at")
    in_order = repo.orderBy("place")
    followed = names.select(
        "handle",
        "created_at",
        "layer_id",
        F.lag("name").over(in_order).alias("old_name"),
        F.col("name").alias("new_name"),
        F.max_by("name", "place").over(repo).alias("current_name"),
        F.max(F.col("name") != F.col("other")).over(repo).alias("unclear"),
    )
    return followed.where("NOT unclear AND old_name <> new_name").drop("unclear")


def _observations(layers: DataFrame, manifest: DataFrame) -> DataFrame:
    """When each account's listing was stored, and when the next one was; a snapshot counts before layers of the same time."""
    in_layers = layers.groupBy("handle", "layer_id").agg(F.max("stored_at").alias("stored_at")).withColumn("snapshot", F.lit(False))
    snapshots = manifest.select("handle", F.lit(0).cast("long").alias("layer_id"), "stored_at", F.lit(True).alias("snapshot"))
    chosen = F.max(F.struct("snapshot", "layer_id")).alias("chosen")
    at_once = in_layers.unionByName(snapshots).groupBy("handle", "stored_at").agg(chosen)
    following = F.lead("stored_at").over(Window.partitionBy("handle").orderBy("stored_at"))
    return at_once.select(F.col("handle").alias("org"), "chosen.*", "stored_at", following.alias("next_stored_at"))


def repository_history(layers: DataFrame, rows: DataFrame, manifest: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Every row that was ever stored, typed, with the time from which and up to which it stood.

    A row stands from the run that stored it until the account's next run that did not; ``valid_to`` is null if
    none followed. A row that came back has one entry per stretch. Rows equal in all columns count once.

    Rows are grouped by all their columns, so the largest account spreads over many tasks. What a group holds is one
    pair of times per run. A stretch starts at a time that is no held run's next, and ends at a next time not held.
    """
    in_layers = rows.select("layer_id", F.lit(False).alias("snapshot"), *CATALOG_COLUMNS)
    in_snapshots = snapshot_rows.select(F.lit(0).cast("long").alias("layer_id"), F.lit(True).alias("snapshot"), *CATALOG_COLUMNS)
    stored = in_layers.unionByName(in_snapshots).join(_observations(layers, manifest), ["org", "layer_id", "snapshot"])
    typed = parse_snapshot(stored, "stored_at", "next_stored_at")
    held = typed.groupBy(*CATALOG_COLUMNS).agg(F.collect_set(F.struct("stored_at", "next_stored_at")).alias("held"))
    at, following = F.col("held.stored_at"), F.col("held.next_stored_at")
    starts, ends = F.array_sort(F.array_except(at, following)), F.array_sort(F.array_except(following, at))
    stretches = F.arrays_zip(starts.alias("valid_from"), ends.alias("valid_to"))
    return held.select(*CATALOG_COLUMNS, F.inline(stretches).alias("valid_from", "valid_to"))


def rows_at(history: DataFrame, time: str) -> DataFrame:
    """The catalog as it stood at a time, from ``repository_history``."""
    moment = F.lit(time).cast("timestamp")
    stood = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.where(stood).select(*CATALOG_COLUMNS)
