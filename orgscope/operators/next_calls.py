"""The calls to the code host that are still to be made before every wanted account has its listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgscope.operators.lookups import FOUND_KINDS, account_outcomes
from orgscope.operators.pages import EMPTY, LISTING


def pages_to_fetch(listings: DataFrame, judged: DataFrame) -> DataFrame:
    """``(handle, kind, page)`` for every page missing from the given listings, or landed but unusable.

    A listing ends at its first usable empty page, or else at its last landed one; without any, page 1 is wanted.
    Pages numbered below 1 are ignored. Only the pages at the edges of gaps are put in order, so a listing of
    any length spreads over many tasks.
    """
    listings = listings.select(*LISTING)
    usable = F.col("reason").isNull() | (F.col("reason") == EMPTY)
    landed = judged.where("page >= 1").join(listings, LISTING, "left_semi").select(
        *LISTING, "page", usable.alias("usable"), (F.col("reason") == EMPTY).alias("closes")
    )
    # Page 0 stands before every listing, so that missing first pages are a gap like any other.
    pages = landed.unionByName(listings.select("*", F.lit(0).alias("page"), F.lit(True).alias("usable"), F.lit(False).alias("closes")))
    ends = pages.groupBy(*LISTING).agg(
        F.greatest(F.coalesce(F.min(F.when(F.col("closes"), F.col("page"))), F.max("page")), F.lit(1)).alias("end")
    )
    failed = landed.where("NOT usable").join(ends, LISTING).where("page <= end").select(*LISTING, "page")

    near = pages.select(*LISTING, "page", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift"))
    around = near.groupBy(*LISTING, (F.col("page") + F.col("shift")).alias("page")).agg(
        *(F.max(F.col("shift") == shift).alias(name) for name, shift in (("landed", 0), ("follows", 1), ("precedes", -1)))
    )
    edges = around.where("landed AND NOT (follows AND precedes)")
    next_landed = F.lead("page").over(Window.partitionBy(*LISTING).orderBy("page"))
    gaps = edges.withColumn("next", next_landed).where("NOT precedes").join(ends, LISTING).select(
        *LISTING, (F.col("page") + 1).alias("first"), F.least(F.col("next") - 1, "end").alias("last")
    )
    missing = gaps.where("first <= last").select(*LISTING, F.explode(F.sequence("first", "last")).alias("page"))
    return failed.unionByName(missing)


def next_calls(handles: DataFrame, lookups: DataFrame, judged: DataFrame) -> DataFrame:
    """Lookups (without a page) and listing pages still to be fetched for the given accounts.

    An account is looked up as an organization first, and as a user once no organization has its name.
    Its listing is fetched once it is found; accounts found as neither need no call.
    """
    outcomes = handles.select("handle").join(account_outcomes(lookups), "handle", "left")
    settled = {kind: F.coalesce(F.col(f"{kind}_status").isin(200, 404), F.lit(False)) for kind in FOUND_KINDS}
    asked = F.when(~settled["org"], "org").when((F.col("org_status") == 404) & ~settled["user"], "user")
    to_ask = outcomes.select("handle", asked.alias("kind"), F.lit(None).cast("int").alias("page")).where("kind IS NOT NULL")
    found = outcomes.where(F.col("kind").isin(*FOUND_KINDS)).select(*LISTING)
    return to_ask.unionByName(pages_to_fetch(found, judged))
