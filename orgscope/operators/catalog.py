"""Row-level catalog operators: filters, scoping, ordering and data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgscope.functions import topics_from_text, topics_text
from orgscope.schemas import CATALOG_COLUMNS, COUNTER_COLUMNS


def exclude_forks(repos: DataFrame) -> DataFrame:
    """Rows whose ``fork`` is false; true and null are dropped. Pushed to the Parquet scan."""
    return repos.where(F.col("fork") == F.lit(False))


def filter_name_prefix(repos: DataFrame, prefix: str) -> DataFrame:
    """Rows whose name starts with ``prefix``, compared code point by code point.

    A literal test: '_' and '%' are ordinary characters, case matters and null
    names fail. Parquet receives it as a ``StringStartsWith`` filter.
    """
    return repos.where(F.col("name").startswith(prefix))


def sort_repos(repos: DataFrame) -> DataFrame:
    """Rows ordered by org then name in code-point (binary) order, null names last."""
    return repos.orderBy(F.col("org").asc_nulls_last(), F.col("name").asc_nulls_last())


def scope_to_registry(repos: DataFrame, handles: DataFrame) -> DataFrame:
    """Catalog rows whose org is a registry handle; repeats stay repeated."""
    return repos.join(handles.select(F.col("handle").alias("org")).distinct(), "org", "left_semi")


def catalog_duplicate_rows(repos: DataFrame) -> DataFrame:
    """Distinct full rows occurring two or more times, with the number of copies.

    All 16 columns form the key; nulls equal nulls and topics compare element by
    element. Partial aggregation collapses copies before the shuffle.
    """
    return (
        repos.groupBy(*CATALOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("org", "name", "full_name", "copies")
    )


def quality_rules() -> list[tuple[str, Column]]:
    """The catalog's data rules, as (name, condition met by a breaking row)."""
    return [
        ("null_name", F.col("name").isNull()),
        ("null_fork", F.col("fork").isNull()),
        ("updated_before_created", F.col("updated_at") < F.col("created_at")),
        ("pushed_before_created", F.col("pushed_at") < F.col("created_at")),
        ("negative_count", F.greatest(*[F.col(c) < 0 for c in COUNTER_COLUMNS])),
        ("empty_homepage", F.col("homepage") == ""),
    ]


def catalog_quality_checks(repos: DataFrame) -> DataFrame:
    """Rows breaking each data rule; all six rules always present, in one scan."""
    rules = quality_rules()
    counts = repos.agg(*[F.count(F.when(cond, True)).alias(rule) for rule, cond in rules])
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("rows")) for rule, _ in rules])
    return counts.select(F.explode(pairs).alias("r")).select("r.rule", "r.rows")


def full_name_owner_mismatch(repos: DataFrame) -> DataFrame:
    """Rows whose full name names another owner (case aside) or another repository name."""
    full = F.col("full_name")
    owner = F.substring_index(full, "/", 1)
    has_slash = F.instr(full, "/") > 0
    rest = F.when(has_slash, F.substr(full, F.instr(full, "/") + F.lit(1)))
    same_owner = F.coalesce(F.lower(owner) == F.col("org"), F.lit(False))
    same_name = F.coalesce(rest == F.col("name"), F.lit(False))
    return repos.where(~same_owner | ~same_name).select("org", "name", "full_name")


def fork_share_by_org(repos: DataFrame) -> DataFrame:
    """Per org: rows, forks, rows with unknown fork flag and the fork share of known rows."""
    agg = repos.groupBy("org").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("fork"), True)).alias("forks"),
        F.count(F.when(F.col("fork").isNull(), True)).alias("unknown"),
    )
    known = F.col("rows") - F.col("unknown")
    return agg.withColumn("fork_share", F.when(known > 0, F.col("forks") / known))


def topics_text_codec(repos: DataFrame) -> DataFrame:
    """Topic arrays rendered as catalog text and parsed back."""
    text = topics_text("topics")
    return repos.select("full_name", text.alias("topics_text")).withColumn(
        "topics_back", topics_from_text("topics_text")
    )
