"""Listing pages: judge landed attempts, cut listings short at the first bad page,
and turn kept page bodies into repository rows.

A listing is the sequence of pages of one (handle, kind). Pages are retried, land
twice, or fail; only the latest attempt of each page counts. A listing is read
from page 1 up to, not including, its first bad page: a failed status, a body that
is not a complete JSON array, tied latest attempts that differ, an empty array
(the normal end of a listing) or a missing page number. A short page does not end
a listing, and a listing that simply stops without an empty page is complete.

Verdicts are computed from a body-free signature of each attempt; listing-level
decisions read the verdicts several times, so callers that run them on large
inputs write the verdicts once (``orgscope.session.materialize``). Bodies are
shuffled once, joined back on (handle, kind, page), which spreads even the largest
listing over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orgscope.functions import is_json_array, license_name, parse_timestamp
from orgscope.schemas import RAW_PAGE

LISTING = ["handle", "kind"]
PAGE_KEY = ["handle", "kind", "page"]
PAGE_COLUMNS = ["handle", "kind", "page", "status", "fetched_at", "body"]

# Reasons a page is unusable, in the order they are checked.
BAD_STATUS = "status"
BAD_JSON = "not_json"
BAD_TIE = "tie"
EMPTY = "empty"


def attempt_signature(body: str = "body", status: str = "status") -> Column:
    """A body-free summary of one attempt: status, body length, two body hashes, array length.

    Identical attempts have identical signatures; differing ones would need equal
    lengths and equal 64-bit and 32-bit hashes (two independent hash functions) to
    collide, about 2^-96. The array length is null unless the body is a complete
    JSON array.
    """
    b = F.col(body)
    return F.struct(
        F.col(status).alias("status"),
        F.length(b).alias("len"),
        F.xxhash64(b).alias("hash"),
        F.hash(b).alias("hash32"),
        F.when(is_json_array(b), F.json_array_length(b)).alias("records"),
    )


def latest_marks() -> list[Column]:
    """Aggregates per page over attempts with ``fetched_at`` and ``sig``: ``hi`` and ``lo``.

    ``hi`` is the max of ``(fetched_at, sig)``: the latest attempt, the highest
    status among ties. ``lo`` is the min of ``(-fetched_at, sig)``: the smallest
    attempt at that same time. Both merge across partial results and batches.
    """
    neg_t = (-F.unix_micros("fetched_at")).alias("t")
    return [
        F.max(F.struct("fetched_at", "sig")).alias("hi"),
        F.min(F.struct(neg_t, "sig")).alias("lo"),
    ]


def page_signatures(pages: DataFrame) -> DataFrame:
    """Per (handle, kind, page): ``hi`` and ``lo`` marks of its attempts, computed without bodies."""
    narrow = pages.select(*PAGE_KEY, "fetched_at", attempt_signature().alias("sig"))
    return narrow.groupBy(*PAGE_KEY).agg(*latest_marks())


def verdicts(signatures: DataFrame) -> DataFrame:
    """Verdict columns from ``hi``/``lo`` marks: status, fetched_at, records and reason."""
    hi = F.col("hi.sig")
    tie = hi != F.col("lo.sig")
    records = hi["records"]
    reason = (
        F.when(hi["status"] != 200, BAD_STATUS)
        .when(records.isNull(), BAD_JSON)
        .when(tie, BAD_TIE)
        .when(records == 0, EMPTY)
    )
    return signatures.select(
        *PAGE_KEY,
        hi["status"].alias("status"),
        F.col("hi.fetched_at").alias("fetched_at"),
        records.alias("records"),
        reason.alias("reason"),
    )


def judge_pages(pages: DataFrame) -> DataFrame:
    """One row per (handle, kind, page): its latest attempt and a verdict, without the body.

    Columns: handle, kind, page, status, fetched_at, records (array length or null),
    reason (null when usable; 'status', 'not_json', 'tie' or 'empty').

    Each attempt is reduced where it is read to its signature, so bodies never
    enter this shuffle. Latest and tied attempts follow from ``latest_marks``:
    rows landed twice change nothing, and when tied latest attempts differ the
    reported attempt is the one with the highest status, so a failure among them
    is the reason given.
    """
    return verdicts(page_signatures(pages))


def listing_stops(judged: DataFrame) -> DataFrame:
    """Per listing, the first page that ends it: ``(handle, kind, stop, stop_reason, stop_status)``.

    ``stop`` is the smallest page that is bad or missing below the last landed
    page (page 1 included); null when every landed page is usable. ``stop_reason``
    is the page's reason, or 'gap' for a missing page or one numbered below 1; ``stop_status`` is the
    page's status, null for a missing page.

    Works on a projection without bodies. A page p with no page p+1 while a later
    page exists marks a gap at p+1; whether p+1 exists comes from a join on the
    page key, which stays evenly spread even for the largest listing, and one
    aggregation per listing then finds the first bad page and the first gap.
    """
    marks = judged.select(*PAGE_KEY, "reason", "status")
    successors = marks.select(*LISTING, (F.col("page") - 1).alias("page"), F.lit(True).alias("has_next"))
    flagged = marks.join(successors, PAGE_KEY, "left")

    bad = F.col("reason").isNotNull() | (F.col("page") < 1)
    lacks_next = F.col("has_next").isNull() & (F.col("page") >= 1)
    joined = flagged.groupBy(*LISTING).agg(
        F.min("page").alias("min_page"),
        F.max("page").alias("max_page"),
        F.min(F.when(bad, F.struct("page", F.when(F.col("page") < 1, "gap").otherwise(F.col("reason")).alias("reason"), "status"))).alias("first_bad"),
        F.min(F.when(lacks_next, F.col("page"))).alias("last_before_gap"),
    )
    gap_page = (
        F.when(F.col("min_page") > 1, F.lit(1))
        .when(F.col("last_before_gap") < F.col("max_page"), F.col("last_before_gap") + 1)
    )
    first_bad = F.col("first_bad")
    use_gap = gap_page.isNotNull() & (first_bad.isNull() | (gap_page < first_bad["page"]))
    return joined.select(
        *LISTING,
        F.when(use_gap, gap_page).otherwise(first_bad["page"]).alias("stop"),
        F.when(use_gap, F.lit("gap")).otherwise(first_bad["reason"]).alias("stop_reason"),
        F.when(use_gap, F.lit(None).cast("int")).otherwise(first_bad["status"]).alias("stop_status"),
    )


def kept_page_keys(judged: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Judged pages numbered below their listing's stop: page key, status and fetched_at.

    ``stops`` names the listings wanted, with their ``stop``, where ``listing_stops`` has been worked out before.
    """
    ends, how = (listing_stops(judged), "left") if stops is None else (stops, "inner")
    return (
        judged.select(*PAGE_KEY, "status", "fetched_at")
        .join(ends.select(*LISTING, "stop"), LISTING, how)
        .where(F.col("stop").isNull() | (F.col("page") < F.col("stop")))
        .drop("stop")
    )


def kept_pages(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """The kept pages with their bodies, one row per page, columns as landed.

    Bodies are joined back on the page and its kept attempt, the one shuffle that
    carries them; pages landed twice are reduced to one row by the same columns, where they lie.
    """
    attempt = [*PAGE_KEY, "fetched_at", "status"]
    chosen = pages.join(kept_page_keys(judged).select(*attempt), attempt)
    return chosen.groupBy(*attempt).agg(F.max("body").alias("body")).select(*PAGE_COLUMNS)


def truncate_pages(pages: DataFrame) -> DataFrame:
    """Landed pages kept for reading, one row per page, columns as landed."""
    return kept_pages(pages, judge_pages(pages)).select(*PAGE_COLUMNS)


def flatten_pages(kept: DataFrame) -> DataFrame:
    """One row per element of each kept page's JSON array, keeping raw field text.

    ``position`` is the 1-based index in the array. Times stay as their text,
    ``license_name`` is the name inside the licence object.
    """
    return flatten_records(kept.select(*PAGE_KEY, F.from_json("body", RAW_PAGE).alias("records")))


def flatten_records(pages: DataFrame, *others: str) -> DataFrame:
    """As ``flatten_pages``, for pages whose bodies are parsed already (``records``), with any other columns named."""
    exploded = pages.select(*PAGE_KEY, *others, F.posexplode("records").alias("pos", "r"))
    r = F.col("r")
    return exploded.select(
        *PAGE_KEY,
        *others,
        (F.col("pos") + 1).cast("int").alias("position"),
        r["id"].alias("id"),
        r["name"].alias("name"),
        r["full_name"].alias("full_name"),
        r["fork"].alias("fork"),
        r["homepage"].alias("homepage"),
        r["description"].alias("description"),
        r["language"].alias("language"),
        r["created_at"].alias("created_at"),
        r["updated_at"].alias("updated_at"),
        r["pushed_at"].alias("pushed_at"),
        r["stargazers_count"].alias("stargazers_count"),
        r["watchers_count"].alias("watchers_count"),
        r["forks_count"].alias("forks_count"),
        r["open_issues_count"].alias("open_issues_count"),
        license_name(r["license"]).alias("license_name"),
        r["topics"].alias("topics"),
    )


def select_name_created(records: DataFrame) -> DataFrame:
    """The name and the unparsed creation text of each record."""
    return records.select("name", "created_at")


def normalize_columns(records: DataFrame) -> list[Column]:
    """The 16 typed catalog columns of flattened records; ``org`` is the page's handle."""
    return [
        F.col("handle").alias("org"),
        "name",
        "full_name",
        "homepage",
        "description",
        "language",
        parse_timestamp("created_at").alias("created_at"),
        parse_timestamp("updated_at").alias("updated_at"),
        parse_timestamp("pushed_at").alias("pushed_at"),
        "fork",
        "stargazers_count",
        "watchers_count",
        "forks_count",
        "open_issues_count",
        F.col("license_name").alias("license"),
        "topics",
    ]


def normalize_repos(records: DataFrame) -> DataFrame:
    """Flattened records as typed catalog rows, with the page's ``kind`` first."""
    return records.select("kind", *normalize_columns(records))


def quarantine_bad_pages(judged: DataFrame) -> DataFrame:
    """Latest attempts that cannot be used, with the reason.

    'status', 'not_json' or 'tie'; empty arrays and page gaps are not quarantined.
    """
    return judged.where(F.col("reason").isin(BAD_STATUS, BAD_JSON, BAD_TIE)).select(
        *PAGE_KEY, "status", "fetched_at", "reason"
    )


def failed_listings(judged: DataFrame) -> DataFrame:
    """Listings cut short by a failure rather than an empty page.

    ``failed_page`` is the first bad or missing page, ``kept_pages`` the pages kept
    before it, ``status`` that page's status (null when missing).
    """
    stops = listing_stops(judged)
    return stops.where(F.col("stop").isNotNull() & (F.col("stop_reason") != EMPTY)).select(
        *LISTING,
        F.col("stop").alias("failed_page"),
        F.greatest(F.col("stop") - 1, F.lit(0)).cast("long").alias("kept_pages"),
        F.col("stop_status").alias("status"),
    )


def dedupe_listing_records(records: DataFrame) -> DataFrame:
    """Record ids seen two or more times in a listing, with the pages they were on.

    Records are counted per page first, so bodies are parsed once and each array
    holds distinct page numbers only.
    """
    with_id = records.where(F.col("id").isNotNull())
    per_page = with_id.groupBy("handle", "kind", "id", "page").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_page.groupBy("handle", "kind", "id").agg(
        F.sum("n").alias("seen"), F.sort_array(F.collect_list("page")).alias("pages")
    )
    return per_id.where(F.col("seen") >= 2)


def pages_landing_summary(pages: DataFrame) -> DataFrame:
    """Per UTC day of landing: attempts, failures, retried attempts and records.

    The records of each body are counted before anything is shuffled, so bodies
    never leave the scan; a retried attempt is one with a later attempt of the
    same page, found with a window keyed by page.
    """
    narrow = pages.select(
        *PAGE_KEY,
        "fetched_at",
        "status",
        F.coalesce(F.when(is_json_array("body"), F.json_array_length("body")), F.lit(0)).alias("records"),
    )
    last = F.max("fetched_at").over(Window.partitionBy(*PAGE_KEY))
    marked = narrow.withColumn("retried", F.col("fetched_at") < last)
    return marked.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") != 200, True)).alias("failed"),
        F.count(F.when(F.col("retried"), True)).alias("retried"),
        F.sum("records").cast("long").alias("records"),
    )


def listing_coverage(resolved: DataFrame, judged: DataFrame, stored: DataFrame) -> DataFrame:
    """Per account: resolved kind, stored snapshot, pages and records kept, and how its listing ended.

    ``resolved`` holds ``(handle, kind)``, ``stored`` the manifest handles. Only the
    listing of the resolved kind counts. ``listing_end`` is 'complete' (an empty
    page or no bad page), 'failed' (cut short by a failure or gap), 'missing' (a
    found account with no landed page) or null for accounts not found.
    """
    kept = kept_page_keys(judged).join(judged.select(*PAGE_KEY, "records"), PAGE_KEY)
    per_listing = kept.groupBy(*LISTING).agg(
        F.count(F.lit(1)).alias("pages_kept"), F.sum("records").cast("long").alias("records")
    )
    failed = failed_listings(judged).select(*LISTING, F.lit(True).alias("failed"))
    landed = judged.select(*LISTING).distinct().withColumn("landed", F.lit(True))
    found = F.col("kind").isin("org", "user")
    end = (
        F.when(~found, F.lit(None).cast("string"))
        .when(F.col("landed").isNull(), "missing")
        .when(F.col("failed"), "failed")
        .otherwise("complete")
    )
    return (
        resolved.select("handle", "kind")
        .join(stored.select("handle").distinct().withColumn("stored", F.lit(True)), "handle", "left")
        .join(per_listing, LISTING, "left")
        .join(failed, LISTING, "left")
        .join(landed, LISTING, "left")
        .select(
            "handle",
            "kind",
            F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
            F.when(found, F.coalesce(F.col("pages_kept"), F.lit(0))).cast("long").alias("pages_kept"),
            F.when(found, F.coalesce(F.col("records"), F.lit(0))).cast("long").alias("records"),
            end.alias("listing_end"),
        )
    )
