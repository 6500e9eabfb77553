"""Account lookups: latest outcomes and account resolution.

A lookup asks the code host whether a handle is an organization (``kind='org'``)
or a user (``kind='user'``). Failed attempts are retried later, so only the latest
attempt of each (handle, kind) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND_KINDS = ("org", "user")


def _latest_status(hi: Column, lo: Column) -> Column:
    """Status of the latest attempt, or null when tied latest attempts disagree.

    ``hi`` is the max of ``(time, status)``; ``lo`` the min of ``(-time, status)``,
    i.e. the smallest status among the attempts at the latest time.
    """
    return F.when(hi["status"] == lo["status"], hi["status"])


def _hi(cond: Column | None = None) -> Column:
    s = F.struct("looked_up_at", "status")
    return F.max(s if cond is None else F.when(cond, s))


def _lo(cond: Column | None = None) -> Column:
    s = F.struct((-F.unix_micros("looked_up_at")).alias("t"), "status")
    return F.min(s if cond is None else F.when(cond, s))


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """One row per (handle, kind): latest status, its time and the number of attempts.

    ``attempts`` counts distinct (status, looked_up_at) pairs, so rows landed twice
    count once. All three figures come from one aggregation with map-side
    partial aggregation, which absorbs handles with many attempts.
    """
    agg = lookups.groupBy("handle", "kind").agg(
        F.count_distinct(F.struct("status", "looked_up_at")).alias("attempts"),
        _hi().alias("hi"),
        _lo().alias("lo"),
    )
    return agg.select(
        "handle",
        "kind",
        _latest_status(F.col("hi"), F.col("lo")).alias("status"),
        F.col("hi.looked_up_at").alias("looked_up_at"),
        "attempts",
    )


def outcome_aggregates() -> list[Column]:
    """Per-handle aggregates from which the latest org and user outcomes follow.

    All are max/min over structs, so they merge partially, in batch and in a
    streaming aggregation's state alike.
    """
    is_org = F.col("kind") == "org"
    is_user = F.col("kind") == "user"
    return [
        _hi(is_org).alias("org_hi"),
        _lo(is_org).alias("org_lo"),
        _hi(is_user).alias("user_hi"),
        _lo(is_user).alias("user_lo"),
        F.max("looked_up_at").alias("resolved_at"),
    ]


def outcomes_of(aggregated: DataFrame) -> DataFrame:
    """Latest org and user status, resolved kind and last lookup time from ``outcome_aggregates``."""
    out = aggregated.select(
        "handle",
        _latest_status(F.col("org_hi"), F.col("org_lo")).alias("org_status"),
        _latest_status(F.col("user_hi"), F.col("user_lo")).alias("user_status"),
        "resolved_at",
    )
    return out.withColumn("kind", resolve_kind(F.col("org_status"), F.col("user_status")))


def account_outcomes(lookups: DataFrame) -> DataFrame:
    """Per looked-up handle: latest org and user status, resolved kind and last lookup time.

    One aggregation keyed by handle replaces a latest-per-(handle, kind) step
    followed by a pivot, so lookups are shuffled once.
    """
    return outcomes_of(lookups.groupBy("handle").agg(*outcome_aggregates()))


def resolve_kind(org_status: Column, user_status: Column) -> Column:
    """'org' on an org 200; 'user' on org 404 then user 200; 'unknown' on two 404s; else 'error'.

    An organization with no repositories is still 'org': falling back to the user
    listing depends on 'not found', never on an empty listing.
    """
    return (
        F.when(org_status == 200, "org")
        .when((org_status == 404) & (user_status == 200), "user")
        .when((org_status == 404) & (user_status == 404), "unknown")
        .otherwise("error")
    )


def resolve_accounts(handles: DataFrame, lookups: DataFrame) -> DataFrame:
    """``(handle, kind)`` for each given handle; a handle never looked up is 'error'."""
    outcomes = account_outcomes(lookups).select("handle", "kind")
    return handles.select("handle").join(outcomes, "handle", "left").select(
        "handle", F.coalesce(F.col("kind"), F.lit("error")).alias("kind")
    )


def lookup_outcome_summary(resolved: DataFrame) -> DataFrame:
    """Accounts per resolved kind."""
    return resolved.groupBy("kind").agg(F.count(F.lit(1)).alias("accounts"))
