"""Registry operators: handles, validation, proposals and curator reports.

The registry is the curated list of accounts. Each row's handle is derived from
its URL; handles must be non-empty and unique before any ingestion starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgscope.functions import HANDLE_STRIP, derive_handle

REGISTRY_COLUMNS = ["organization", "org_type", "url"]


class RegistryError(ValueError):
    """The registry breaks a handle rule; raised before any ingestion."""


def derive_handles(registry: DataFrame) -> DataFrame:
    """Every registry row, unchanged, with its derived ``handle``."""
    return registry.select(*REGISTRY_COLUMNS, derive_handle("url").alias("handle"))


def registry_handles(registry: DataFrame) -> DataFrame:
    """The distinct handles of the registry (one column, ``handle``)."""
    return registry.select(derive_handle("url").alias("handle")).distinct()


def candidate_registry(registry: DataFrame, proposals: DataFrame) -> DataFrame:
    """Registry rows plus the organization, type and URL of every proposal, repeats kept."""
    return registry.select(*REGISTRY_COLUMNS).unionByName(proposals.select(*REGISTRY_COLUMNS))


def find_empty_handles(candidates: DataFrame) -> DataFrame:
    """Distinct URLs whose handle is empty (a null URL counts, giving a null row)."""
    return candidates.where(derive_handle("url") == "").select("url").distinct()


def find_duplicate_handles(candidates: DataFrame) -> DataFrame:
    """Each handle on two or more rows, with the number of rows (``count``)."""
    return (
        candidates.groupBy(derive_handle("url").alias("handle"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= 2)
    )


def registry_violations(registry: DataFrame) -> DataFrame:
    """Two rows ``(rule, violations)``: 'empty_handle' then 'duplicate_handle'.

    'empty_handle' counts distinct URL values with an empty handle, null counted
    as one value; 'duplicate_handle' counts distinct handles on two or more rows.
    One scan: a partial aggregate per handle, then a single-row total.
    """
    per_handle = registry.groupBy(derive_handle("url").alias("handle")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct("url") + F.max(F.col("url").isNull().cast("int"))).alias("urls"),
    )
    totals = per_handle.agg(
        F.coalesce(F.sum(F.when(F.col("handle") == "", F.col("urls"))), F.lit(0)).cast("long").alias("empty_handle"),
        F.count(F.when(F.col("n") > 1, True)).cast("long").alias("duplicate_handle"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("empty_handle").alias("rule"), F.col("empty_handle").alias("violations")),
                F.struct(F.lit("duplicate_handle").alias("rule"), F.col("duplicate_handle").alias("violations")),
            )
        ).alias("v")
    ).select("v.rule", "v.violations")


def require_valid_registry(registry: DataFrame, sample: int = 10) -> None:
    """Stop with ``RegistryError`` when the registry breaks a handle rule.

    Reports empty handles first, then duplicates, each with at most ``sample``
    offenders. Never repairs or drops rows. Only the two counts and the bounded
    samples reach the driver.
    """
    counts = {r["rule"]: r["violations"] for r in registry_violations(registry).collect()}
    if counts.get("empty_handle", 0) > 0:
        urls = [r["url"] for r in find_empty_handles(registry).limit(sample).collect()]
        raise RegistryError(f"{counts['empty_handle']} URL(s) give an empty handle, e.g. {urls}")
    if counts.get("duplicate_handle", 0) > 0:
        dupes = [r["handle"] for r in find_duplicate_handles(registry).limit(sample).collect()]
        raise RegistryError(f"{counts['duplicate_handle']} handle(s) occur on several rows, e.g. {dupes}")


def screen_proposals(proposals: DataFrame, registry: DataFrame) -> DataFrame:
    """Judge each proposal: ``(proposal_id, handle, decision)``.

    Checked in order: 'empty_handle'; 'already_listed' when the handle is in the
    registry; 'repeated' when an earlier proposal (by submitted_at, then
    proposal_id) with the same handle passed those two checks; else 'accepted'.
    The earliest passing proposal per handle comes from a partial aggregate, so a
    handle proposed many times is never gathered into one task.
    """
    listed = registry_handles(registry).withColumn("listed", F.lit(True))
    judged = (
        proposals.select("proposal_id", "submitted_at", derive_handle("url").alias("handle"))
        .join(listed, "handle", "left")
    )
    first = (
        judged.where((F.col("handle") != "") & F.col("listed").isNull())
        .groupBy("handle")
        .agg(F.min(F.struct("submitted_at", "proposal_id")).alias("first"))
    )
    own = F.struct("submitted_at", "proposal_id")
    decision = (
        F.when(F.col("handle") == "", "empty_handle")
        .when(F.col("listed"), "already_listed")
        .when(own != F.col("first"), "repeated")
        .otherwise("accepted")
    )
    return judged.join(first, "handle", "left").select("proposal_id", "handle", decision.alias("decision"))


def merge_proposals(registry: DataFrame, proposals: DataFrame) -> DataFrame:
    """The new registry: every current row plus each accepted proposal, with handles."""
    accepted = screen_proposals(proposals, registry).where(F.col("decision") == "accepted").select("proposal_id")
    added = proposals.join(accepted, "proposal_id", "left_semi").select(*REGISTRY_COLUMNS)
    return derive_handles(registry.select(*REGISTRY_COLUMNS).unionByName(added))


def registry_type_counts(registry: DataFrame) -> DataFrame:
    """Registry rows per exact ``org_type`` value, null as its own group."""
    return registry.groupBy("org_type").agg(F.count(F.lit(1)).alias("accounts"))


def repeated_organization_names(registry: DataFrame) -> DataFrame:
    """Organization names on two or more rows, with their sorted distinct handles.

    Handles are de-duplicated per name first, so the array holds distinct values
    only, never one entry per row.
    """
    named = derive_handles(registry).where(F.col("organization").isNotNull())
    rows = named.groupBy("organization").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    handles = (
        named.select("organization", "handle").distinct()
        .groupBy("organization")
        .agg(F.sort_array(F.collect_list("handle")).alias("handles"))
    )
    return rows.join(handles, "organization").select("organization", "rows", "handles")


def registry_catalog_mismatch(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Handles in exactly one of registry and catalog: ``(handle, side, catalog_rows)``.

    The catalog is reduced to one row per org before the comparison, so the
    full outer join sees one row per account on each side.
    """
    listed = registry_handles(registry).withColumn("in_registry", F.lit(True))
    per_org = catalog.groupBy(F.col("org").alias("handle")).agg(F.count(F.lit(1)).alias("catalog_rows"))
    both = listed.join(per_org, "handle", "full_outer")
    return both.where(F.col("in_registry").isNull() | F.col("catalog_rows").isNull()).select(
        "handle",
        F.when(F.col("in_registry"), "registry_only").otherwise("catalog_only").alias("side"),
        F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("long").alias("catalog_rows"),
    )


def registry_types(registry: DataFrame) -> DataFrame:
    """Distinct ``(handle, org_type)`` pairs; a valid registry has one per handle."""
    return registry.select(derive_handle("url").alias("handle"), "org_type").distinct()


__all__ = [
    "RegistryError",
    "candidate_registry",
    "derive_handles",
    "find_duplicate_handles",
    "find_empty_handles",
    "merge_proposals",
    "registry_catalog_mismatch",
    "registry_handles",
    "registry_type_counts",
    "registry_types",
    "registry_violations",
    "repeated_organization_names",
    "require_valid_registry",
    "screen_proposals",
]


def url_variants(registry: DataFrame) -> DataFrame:
    """Registry rows whose URL is not written canonically, with the canonical URL and the issues.

    The canonical form is ``https://<host>/<account>``: lower-case host without
    ``www.``, and the last part of the path in lower case, without a query string.
    It is null where the URL names no host or no account. Issues, in this order:
    'missing' (null URL), 'outer_space', 'no_scheme', 'http', 'other_scheme', 'www',
    'host_case', 'handle_case', 'trailing_slash', 'query', 'extra_path' (parts before
    the account) and 'no_account'. Rows with no issue are not listed.
    """
    url = F.col("url")
    text = F.regexp_replace(url, HANDLE_STRIP, "")
    has_scheme = F.instr(text, "://") > 0
    scheme = F.when(has_scheme, F.lower(F.substring_index(text, "://", 1)))
    rest = F.when(has_scheme, F.substr(text, F.instr(text, "://") + F.lit(3))).otherwise(text)
    address = F.regexp_replace(rest, r"[?#][\s\S]*$", "")
    host = F.substring_index(address, "/", 1)
    path = F.filter(F.split(F.substr(address, F.length(host) + F.lit(1)), "/"), lambda part: part != "")
    account = F.try_element_at(path, F.lit(-1))
    checks = [
        ("missing", url.isNull()),
        ("outer_space", url != text),
        ("no_scheme", ~has_scheme),
        ("http", scheme == "http"),
        ("other_scheme", ~scheme.isin("http", "https")),
        ("www", F.lower(host).startswith("www.")),
        ("host_case", host != F.lower(host)),
        ("handle_case", account != F.lower(account)),
        ("trailing_slash", address.endswith("/")),
        ("query", address != rest),
        ("extra_path", F.size(path) > 1),
        ("no_account", url.isNotNull() & account.isNull()),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda i: i.isNotNull(),
    )
    canonical = F.when(
        host != "",
        F.concat(F.lit("https://"), F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit("/"), F.lower(account)),
    )
    return (
        registry.select("organization", "url", derive_handle(url).alias("handle"),
                        canonical.alias("canonical_url"), issues.alias("issues"))
        .where(F.size("issues") > 0)
    )
