"""Where forks come from: each repository's parent, the origin of its chain of forks, and accounts worth listing.

``details`` holds landed repository details (full_name, parent_full_name, fetched_at). Full names are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.session import materialize


def latest_parents(details: DataFrame) -> DataFrame:
    """``(full_name, parent)`` by the latest answer for each repository; those without a parent are left out.

    Of several answers at one time, the greatest name counts, and any name before none.
    """
    latest = F.max(F.struct("fetched_at", "parent_full_name"))["parent_full_name"].alias("parent")
    return details.groupBy("full_name").agg(latest).where("full_name IS NOT NULL AND parent IS NOT NULL")


def fork_origins(parents: DataFrame) -> DataFrame:
    """``(full_name, origin, steps)``: the repository without a parent that following parents leads to.

    Every pass looks up how far the repository already reached has come itself, so the steps covered double and a
    chain of a thousand forks takes ten passes. Each pass ends at least one more chain while any has an end;
    once a pass ends none, those left run into a circle and are dropped.
    """
    start = parents.select("full_name", F.col("parent").alias("origin"), F.lit(1).alias("steps"), F.lit(False).alias("ended"))
    reached = materialize(start, "fork-chains")
    still_open = reached.count()
    while still_open:
        onward = reached.select(
            F.col("full_name").alias("origin"), F.col("origin").alias("next"), F.col("steps").alias("more"), F.col("ended").alias("next_ended")
        )
        moved = reached.where("NOT ended").join(onward, "origin", "left").select(
            "full_name",
            F.coalesce("next", "origin").alias("origin"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        reached = materialize(reached.where("ended").unionByName(moved), "fork-chains")
        before, still_open = still_open, reached.where("NOT ended").count()
        if still_open == before:
            break
    return reached.where("ended").drop("ended")


def fork_spread(catalog: DataFrame, origins: DataFrame) -> DataFrame:
    """Per origin that catalog repositories come from: those forks, their accounts, the longest way and whether it is listed."""
    held = catalog.select("org", "full_name").distinct()
    spread = held.join(origins, "full_name").groupBy("origin").agg(
        F.count_distinct("full_name").alias("forks"), F.count_distinct("org").alias("accounts"), F.max("steps").alias("depth")
    )
    listed = held.select(F.col("full_name").alias("origin"), F.lit(True).alias("listed")).distinct()
    return spread.join(listed, "origin", "left").select(
        "origin", "forks", "accounts", "depth", F.coalesce("listed", F.lit(False)).alias("in_catalog")
    )


def unlisted_upstreams(catalog: DataFrame, parents: DataFrame, handles: DataFrame) -> DataFrame:
    """Accounts outside the registry whose repositories the accounts in it fork, with how many do and how often.

    Only the direct parent of a fork counts. An account is known by the lower-cased owner in the parent's name.
    """
    ours = catalog.select("org", "full_name").join(handles.select(F.col("handle").alias("org")), "org", "left_semi").distinct()
    owner = F.lower(F.substring_index("parent", "/", 1)).alias("handle")
    forked = ours.join(parents, "full_name").select(owner, "org", "parent", "full_name")
    return forked.join(handles.select("handle"), "handle", "left_anti").groupBy("handle").agg(
        F.count_distinct("org").alias("accounts"), F.count_distinct("parent").alias("projects"), F.count_distinct("full_name").alias("forks")
    )
