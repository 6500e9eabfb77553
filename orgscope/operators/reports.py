"""Reports over the catalog: per-account summaries, monthly series, rankings and mixes.

Every report aggregates before it joins, sorts or windows, so the largest account
is collapsed by map-side partial aggregation instead of landing in one task. The
only unpartitioned windows run over one row per calendar month or year, a size
bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgscope.functions import homepage_host, month_label, month_start, name_family, name_words, whole_word_pattern
from orgscope.operators.catalog import exclude_forks


# --- account summaries -----------------------------------------------------------

def summarize_orgs(repos: DataFrame) -> DataFrame:
    """Per org: named repositories, total stars (0 when none) and latest update."""
    return repos.groupBy("org").agg(
        F.count("name").alias("repo_count"),
        F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("long").alias("stargazers_count"),
        F.max("updated_at").alias("latest_update"),
    )


def org_report(repos: DataFrame) -> DataFrame:
    """The account report: non-fork repositories per org, their stars and latest update, by org."""
    return summarize_orgs(exclude_forks(repos)).orderBy("org")


def org_report_by_type(report: DataFrame, types: DataFrame) -> DataFrame:
    """The account report rolled up to registry organization types.

    ``types`` holds ``(handle, org_type)``; unlisted orgs get a null type.
    """
    typed = report.join(types.withColumnRenamed("handle", "org"), "org", "left")
    return typed.groupBy("org_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("repo_count"), F.lit(0)).cast("long").alias("repos"),
        F.coalesce(F.sum("stargazers_count"), F.lit(0)).cast("long").alias("stars"),
        F.max("latest_update").alias("latest_update"),
    )


def top_accounts_by_stars(report: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` accounts with the most stars, ties by org; ranks 1..k.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one merge of
    at most k rows per partition.
    """
    top = report.orderBy(F.col("stargazers_count").desc(), F.col("org").asc()).limit(k)
    w = Window.orderBy(F.col("stargazers_count").desc(), F.col("org").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "org", "stargazers_count", "repo_count"
    )


def stale_accounts(report: DataFrame, handles: DataFrame, cutoff: str) -> DataFrame:
    """Report rows last updated before ``cutoff`` (or never), flagged when still listed."""
    listed = handles.select(F.col("handle").alias("org")).distinct().withColumn("listed", F.lit(True))
    old = report.where(F.col("latest_update").isNull() | (F.col("latest_update") < F.to_timestamp(F.lit(cutoff))))
    return old.join(listed, "org", "left").select(
        "org", "repo_count", "latest_update", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def dormant_repos_by_org(repos: DataFrame, as_of: str, days: int = 730) -> DataFrame:
    """Per org: non-fork repositories and those with no push in ``days`` days before ``as_of``."""
    limit = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=F.lit(days))
    dormant = F.col("pushed_at").isNull() | (F.col("pushed_at") < limit)
    agg = exclude_forks(repos).groupBy("org").agg(
        F.count(F.lit(1)).alias("repos"), F.count(F.when(dormant, True)).alias("dormant")
    )
    return agg.withColumn("dormant_share", F.col("dormant") / F.col("repos"))


def first_repo_per_org(repos: DataFrame) -> DataFrame:
    """Each org's earliest repository; ties by name (nulls last), then full name.

    A min over a struct is a partial aggregate, so no account is sorted in one task.
    """
    key = F.struct(
        "created_at",
        F.col("name").isNull().alias("name_null"),
        "name",
        "full_name",
        "fork",
    )
    first = repos.where(F.col("created_at").isNotNull()).groupBy("org").agg(F.min(key).alias("f"))
    return first.select("org", "f.name", "f.full_name", "f.created_at", "f.fork")


def fork_free_distinct(repos: DataFrame) -> DataFrame:
    """Distinct non-fork rows (exact repeats counted once)."""
    return exclude_forks(repos).distinct()


def star_rank_within_org(repos: DataFrame) -> DataFrame:
    """Rank each distinct non-fork repository in its org by stars; ties share a rank.

    ``star_rank`` is one plus the rows of the org with strictly more stars. Rows are
    first counted per (org, stars), and the running total runs over that histogram,
    one row per distinct star count, so a large account is never sorted whole.
    """
    rows = fork_free_distinct(repos)
    hist = rows.groupBy("org", "stargazers_count").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("org").orderBy(F.col("stargazers_count").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy("org")
    hist = hist.select(
        "org",
        "stargazers_count",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("long").alias("star_rank"),
        F.sum(F.col("n") * F.col("stargazers_count")).over(whole).alias("org_stars"),
    )
    joined = rows.join(hist, ["org", "stargazers_count"], "left")
    return joined.select(
        "org",
        "name",
        "full_name",
        "stargazers_count",
        "star_rank",
        F.when(F.col("org_stars") != 0, F.col("stargazers_count") / F.col("org_stars")).alias("star_share"),
    )


def top_starred_repos_per_org(repos: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The ``k`` most-starred distinct non-fork named repositories of each org.

    Ordered by stars descending, then name and full name ascending. Two rounds of
    ranking: first within (org, bucket) where the bucket is a hash of the name,
    keeping k per bucket, then within the org over at most ``k * buckets``
    candidates. A large account is thus ranked in ``buckets`` pieces; the result is
    exact because every row of the final top k is in its bucket's top k.
    """
    rows = fork_free_distinct(repos).where(F.col("name").isNotNull()).select(
        "org", "name", "full_name", "stargazers_count"
    )
    order = [F.col("stargazers_count").desc_nulls_last(), F.col("name").asc(), F.col("full_name").asc()]
    bucket = F.pmod(F.xxhash64("name", "full_name"), F.lit(buckets))
    first = (
        rows.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(Window.partitionBy("org", "bucket").orderBy(*order)))
        .where(F.col("r") <= k)
    )
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("org").orderBy(*order)))
    return final.where(F.col("rank") <= k).select("org", "rank", "name", "full_name", "stargazers_count")


# --- monthly series -----------------------------------------------------------------

def count_by_month(repos: DataFrame) -> DataFrame:
    """Rows per UTC calendar month of creation, for months holding rows; ``month`` is a date."""
    return (
        repos.where(F.col("created_at").isNotNull())
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fill_month_gaps(counts: DataFrame, keys: list[str] | None = None, value: str = "count") -> DataFrame:
    """Add a zero row for each empty month between the first and last month, per key.

    Each row is expanded to itself plus the empty months before the next row, found
    with ``lead``; the input has one row per month and key, so the window is
    bounded by the calendar. Extra value columns other than ``value`` are not kept.
    """
    keys = keys or []
    w = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    nxt = F.lead("month").over(w)
    spans = counts.select(
        *keys,
        "month",
        value,
        F.sequence(
            F.col("month"),
            F.coalesce(F.add_months(nxt, -1), F.col("month")),
            F.expr("INTERVAL 1 MONTH"),
        ).alias("months"),
    )
    exploded = spans.select(*keys, "month", value, F.explode("months").alias("m"))
    return exploded.select(
        *keys,
        F.col("m").alias("month"),
        F.when(F.col("m") == F.col("month"), F.col(value)).otherwise(F.lit(0)).cast("long").alias(value),
    )


def monthly_series(repos: DataFrame) -> DataFrame:
    """Rows created per month, empty months as zero; ``month`` is a date."""
    return fill_month_gaps(count_by_month(repos))


def new_repos_by_month(repos: DataFrame) -> DataFrame:
    """Repositories created per 'yyyy-MM' month, forks included, empty months as zero, by month."""
    series = monthly_series(repos)
    return series.select(month_label("month").alias("created_at"), "count").orderBy("created_at")


def new_repos_by_month_per_org(repos: DataFrame) -> DataFrame:
    """Per org, rows created per month from its first to its last month, gaps as zero."""
    counts = (
        repos.where(F.col("created_at").isNotNull())
        .groupBy("org", month_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    filled = fill_month_gaps(counts, keys=["org"])
    return filled.select("org", month_label("month").alias("month"), "count")


def cumulative_repos_by_month(repos: DataFrame) -> DataFrame:
    """The monthly series with a running total of repositories created."""
    series = monthly_series(repos)
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        month_label("month").alias("month"), "count", F.sum("count").over(w).cast("long").alias("total")
    )


def rolling_12_month_new_repos(repos: DataFrame) -> DataFrame:
    """The monthly series with the total over each month and the 11 months before it."""
    series = monthly_series(repos)
    index = F.year("month") * 12 + F.month("month")
    w = Window.orderBy(index).rangeBetween(-11, 0)
    return series.select(
        month_label("month").alias("month"), "count", F.sum("count").over(w).cast("long").alias("trailing_12")
    )


def monthly_active_accounts(repos: DataFrame) -> DataFrame:
    """Per month of the series: accounts creating a repository, and those doing so first.

    Rows are reduced to distinct (org, month) pairs first; both counts come from
    that small table.
    """
    om = (
        repos.where(F.col("created_at").isNotNull())
        .select("org", month_start("created_at").alias("month"))
        .distinct()
    )
    active = om.groupBy("month").agg(F.count(F.lit(1)).alias("accounts"))
    first = (
        om.groupBy("org").agg(F.min("month").alias("month"))
        .groupBy("month").agg(F.count(F.lit(1)).alias("first_time"))
    )
    filled = fill_month_gaps(active, value="accounts")
    return filled.join(first, "month", "left").select(
        month_label("month").alias("month"),
        "accounts",
        F.coalesce(F.col("first_time"), F.lit(0)).cast("long").alias("first_time"),
    )


def account_cohorts(repos: DataFrame) -> DataFrame:
    """Accounts grouped by the year of their first repository, followed year by year.

    One row per (cohort, year) from the cohort to the latest year in the catalog:
    cohort size, cohort accounts active that year and the repositories they created.
    """
    dated = repos.where(F.col("created_at").isNotNull())
    org_year = dated.groupBy("org", F.year("created_at").alias("year")).agg(F.count(F.lit(1)).alias("repos"))
    cohort = org_year.groupBy("org").agg(F.min("year").alias("cohort"))
    with_cohort = org_year.join(cohort, "org")
    cy = with_cohort.groupBy("cohort", "year").agg(
        F.count(F.lit(1)).alias("active"), F.sum("repos").cast("long").alias("repos")
    )
    sizes = cohort.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
    last_year = F.max("year").over(Window.partitionBy())
    grid = (
        cy.select("cohort", last_year.alias("last_year"))
        .groupBy("cohort")
        .agg(F.max("last_year").alias("last_year"))
        .select("cohort", F.explode(F.sequence("cohort", "last_year")).alias("year"))
    )
    return (
        grid.join(sizes, "cohort")
        .join(cy, ["cohort", "year"], "left")
        .select(
            F.col("cohort").cast("int").alias("cohort"),
            F.col("year").cast("int").alias("year"),
            "accounts",
            F.coalesce(F.col("active"), F.lit(0)).cast("long").alias("active"),
            F.coalesce(F.col("repos"), F.lit(0)).cast("long").alias("repos"),
        )
    )


# --- mixes and distributions -----------------------------------------------------------

def language_share_by_year(repos: DataFrame) -> DataFrame:
    """Per creation year and language: repositories and their share of the year."""
    counts = (
        repos.where(F.col("created_at").isNotNull())
        .groupBy(F.year("created_at").alias("year"), "language")
        .agg(F.count(F.lit(1)).alias("repos"))
    )
    year_total = F.sum("repos").over(Window.partitionBy("year"))
    return counts.select(F.col("year").cast("int"), "language", "repos", (F.col("repos") / year_total).alias("share"))


def license_distribution(repos: DataFrame) -> DataFrame:
    """Non-fork repositories and accounts per licence name, no licence as its own group."""
    return exclude_forks(repos).groupBy("license").agg(
        F.count(F.lit(1)).alias("repos"), F.count_distinct("org").alias("accounts")
    )


def topic_counts(repos: DataFrame) -> DataFrame:
    """Repositories and accounts carrying each topic; each row counts a topic once."""
    topics = repos.select("org", F.explode(F.array_distinct("topics")).alias("topic"))
    return topics.groupBy("topic").agg(F.count(F.lit(1)).alias("repos"), F.count_distinct("org").alias("accounts"))


def language_by_org_type(repos: DataFrame, types: DataFrame) -> DataFrame:
    """Non-fork repositories per organization type and language.

    The catalog is first reduced to (org, language) counts, so the join with the
    registry sees one row per account and language.
    """
    per_org = exclude_forks(repos).groupBy("org", "language").agg(F.count(F.lit(1)).alias("n"))
    typed = per_org.join(types.withColumnRenamed("handle", "org"), "org", "left")
    return typed.groupBy("org_type", "language").agg(F.sum("n").cast("long").alias("repos"))


def name_family_counts(repos: DataFrame) -> DataFrame:
    """Per org, families of names sharing a leading word, with at least two rows."""
    fam = repos.where(F.col("name").isNotNull()).groupBy("org", name_family("name").alias("family")).agg(
        F.count(F.lit(1)).alias("repos"), F.min("created_at").alias("first_created")
    )
    return fam.where(F.col("repos") >= 2)


def homepage_domains(repos: DataFrame) -> DataFrame:
    """Repositories and accounts per homepage host (blank homepages skipped)."""
    with_home = repos.where(F.col("homepage").isNotNull() & (F.trim("homepage") != ""))
    return with_home.groupBy(homepage_host("homepage").alias("host")).agg(
        F.count(F.lit(1)).alias("repos"), F.count_distinct("org").alias("accounts")
    )


def description_keyword_search(repos: DataFrame, term: str) -> DataFrame:
    """Rows whose description holds ``term`` as a whole word, ignoring case."""
    return repos.where(F.col("description").rlike(whole_word_pattern(term))).select("org", "name", "full_name")


def name_word_counts(repos: DataFrame) -> DataFrame:
    """Occurrences of each word of lower-cased names split on '-', '_' and '.'."""
    words = repos.select(F.explode(name_words("name")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_name_words(repos: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent name words, ties by word.

    Counting is a partial aggregate per word and the top k a bounded merge, so the
    result is exact at the cost of one shuffle of distinct words.
    """
    return name_word_counts(repos).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)


def approx_active_accounts_by_month(repos: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month with rows: a HyperLogLog++ estimate of the accounts creating repositories."""
    dated = repos.where(F.col("created_at").isNotNull())
    return dated.groupBy(month_label(month_start("created_at")).alias("month")).agg(
        F.approx_count_distinct("org", rsd).alias("accounts_estimate")
    )


def approx_distinct_repos_per_org(repos: DataFrame, lg_registers: int = 16) -> DataFrame:
    """Per org: an estimate of distinct full names from a HyperLogLog sketch, small for small accounts."""
    sketch = F.hll_sketch_agg("full_name", lg_registers)
    return repos.groupBy("org").agg(F.hll_sketch_estimate(sketch).alias("repos_estimate"))


def approx_star_quantiles_by_type(repos: DataFrame, types: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per organization type: exact row count and approximate median and 90th percentile of stars.

    ``percentile_approx`` keeps a mergeable sketch per group, so skewed types are
    combined from partial sketches; rank error is at most 1/accuracy.
    """
    rows = exclude_forks(repos).where(F.col("stargazers_count").isNotNull()).select("org", "stargazers_count")
    typed = rows.join(types.withColumnRenamed("handle", "org"), "org", "left")
    q = F.percentile_approx("stargazers_count", [0.5, 0.9], accuracy)
    agg = typed.groupBy("org_type").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("org_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def new_repo_feed(repos: DataFrame, days: int = 30) -> DataFrame:
    """Non-fork repositories created in the ``days`` days up to the newest creation in the catalog.

    The newest creation time is a scalar subquery, run once and then used as a
    filter, so no row is paired with anything. Newest first, then org and name.
    """
    newest = repos.agg(F.max("created_at")).scalar()
    since = newest - F.make_interval(days=F.lit(days))
    recent = exclude_forks(repos).where(F.col("created_at") > since)
    return recent.select("org", "name", "full_name", "description", "language", "created_at").orderBy(
        F.col("created_at").desc(), "org", "name"
    )
