"""Listing pages as a stream: typed repository rows, failure alerts and running reports.

The stream parses every landed attempt of a page once and appends it to a table of attempts, through Spark's own
file sink: its checkpoint and log see to it that a restart neither loses nor doubles rows. A micro-batch handles
its own pages only, however much has landed before.

What counts is decided when the table is read, also between micro-batches: the latest attempt of each page, then
where each listing stops. So a retry replaces an earlier attempt, and a page that turns bad withdraws the pages
after it, in whatever order they arrive. These decisions read narrow signatures, not the records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.functions import month_label, month_start
from orgscope.operators.pages import (
    PAGE_KEY,
    attempt_signature,
    failed_listings,
    flatten_records,
    kept_page_keys,
    latest_marks,
    normalize_columns,
    verdicts,
)
from orgscope.operators.reports import summarize_orgs
from orgscope.schemas import LISTING_PAGES, RAW_PAGE
from orgscope.session import materialize

RECORD_COLUMNS = [
    "kind", "page", "position", "org", "name", "full_name", "homepage", "description", "language",
    "created_at", "updated_at", "pushed_at", "fork", "stargazers_count", "watchers_count", "forks_count",
    "open_issues_count", "license", "topics",
]


def listing_page_stream(spark: SparkSession, source: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed listing pages from Parquet files under ``source``."""
    reader = spark.readStream.schema(LISTING_PAGES).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def page_attempts(pages: DataFrame) -> DataFrame:
    """Landed attempts with their body-free signature and their parsed records."""
    return pages.select(*PAGE_KEY, "fetched_at", attempt_signature().alias("sig"), F.from_json("body", RAW_PAGE).alias("records"))


@dataclass
class LandedListings:
    """All attempts landed so far (``page_attempts``), and what they amount to."""

    attempts: DataFrame

    def judged(self) -> DataFrame:
        """The latest attempt of every page with its verdict, written once."""
        marks = self.attempts.groupBy(*PAGE_KEY).agg(*latest_marks())
        return materialize(verdicts(marks), "page-verdicts")

    def records(self, judged: DataFrame | None = None, stops: DataFrame | None = None) -> DataFrame:
        """The records of every kept page, with the time at which the page was fetched; ``stops`` as in ``kept_page_keys``."""
        kept = kept_page_keys(self.judged() if judged is None else judged, stops)
        attempt = [*PAGE_KEY, "fetched_at", "status"]
        landed = self.attempts.select(*PAGE_KEY, "fetched_at", F.col("sig.status").alias("status"), "records")
        # a page has one kept attempt, so the join has brought its repeats together, in this order
        pages = landed.join(kept.select(*attempt), attempt).groupBy(*attempt).agg(F.first("records").alias("records"))
        return flatten_records(pages, "fetched_at")


def run_listing_stream(spark: SparkSession, stream: DataFrame, state_root: str) -> LandedListings:
    """Take in all pages that the stream has available, from where the last run under ``state_root`` stopped."""
    table = f"{state_root}/attempts"
    parsed = page_attempts(stream)
    writer = parsed.writeStream.format("parquet").option("path", table).option("checkpointLocation", f"{state_root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return LandedListings(spark.read.schema(parsed.schema).parquet(table))


def ingested_repos(landed: LandedListings) -> DataFrame:
    """Typed repository rows of every kept page, with page and position."""
    records = landed.records()
    return records.select("kind", "page", "position", *normalize_columns(records)).select(*RECORD_COLUMNS)


def new_repos_by_month(landed: LandedListings) -> DataFrame:
    """Distinct (handle, id) repositories per UTC creation month, any kind."""
    records = landed.records()
    dated = records.select("id", "handle", *normalize_columns(records)).where(F.col("created_at").isNotNull())
    return dated.groupBy(month_label(month_start("created_at")).alias("month")).agg(
        F.count_distinct("handle", "id").alias("repos")
    )


def org_report(landed: LandedListings) -> DataFrame:
    """The non-fork account report; each id of a handle counts once, from its latest page."""
    records = landed.records()
    latest = records.select("id", "fetched_at", *normalize_columns(records)).groupBy("org", "id").agg(
        F.max(F.struct("fetched_at", "stargazers_count", "name", "fork", "updated_at")).alias("r")
    )
    rows = latest.select("org", "r.name", "r.fork", "r.stargazers_count", "r.updated_at")
    return summarize_orgs(rows.where(F.col("fork") == F.lit(False)))


def failed_listing_alerts(landed: LandedListings) -> DataFrame:
    """Listings currently cut short by a failure."""
    return failed_listings(landed.judged())
