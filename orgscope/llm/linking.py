"""Finding the links between rows in groups of candidates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.operators.components import connected_components
from orgscope.session import materialize, working_tables


def links_in_groups(
    members: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    possible: Callable[[str, str], Column] | None = None,
    details: DataFrame | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Enough verified links (a, b) to connect all ids that links within groups connect.

    ``members`` has ``key`` and ``id``; two ids that may be linked share a key. ``verify`` keeps
    the true links of a set of pairs. ``possible`` may rule pairs out from other columns of
    members and from ``details``, one row per id, given the prefixes ``x.`` and ``y.``. Each group is first compared with its first
    and last id only, by ``order`` or by the ids themselves, which connects groups of copies without
    forming their pairs. Only ids of a group that are still in different components are then compared
    with each other.
    """
    order = F.col("id") if order is None else order
    with working_tables(members.sparkSession):  # only the links are needed later
        ends = members.groupBy("key").agg(F.min_by("id", order).alias("low"), F.max_by("id", order).alias("high")).where("low <> high")
        ends = materialize(ends, "candidate-groups")
        members = materialize(members.join(ends.select("key"), "key", "left_semi").distinct(), "candidates")
        spokes = members.join(ends, "key").select("id", F.explode(F.array("low", "high")).alias("hub")).where("id <> hub")
        tested = materialize(spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct(), "tested-pairs")
        links = materialize(verify(tested), "links", outlives=True)
        labels = connected_components(links)
        labelled = members.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        rest = materialize(labelled.join(mixed.select("key"), "key", "left_semi"), "open-groups")
        apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label"))
        if details is not None:
            rest = rest.join(details, "id")
        if possible is not None:
            apart &= possible("x.", "y.")
        pairs = rest.alias("x").join(rest.alias("y"), apart)
        pairs = pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        untested = materialize(pairs.join(tested, ["a", "b"], "left_anti"), "open-pairs")
        return links if untested.isEmpty() else links.unionByName(materialize(verify(untested), "links", outlives=True))


def matching(df: DataFrame, ids: DataFrame, column: str, among: bool = True, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``ids``, or is not; ids are broadcast only if counted to be few."""
    ids = ids.select(column)
    few = ids.count() <= broadcast_rows
    return df.join(F.broadcast(ids) if few else ids, column, "left_semi" if among else "left_anti").select(df.columns)
