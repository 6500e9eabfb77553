"""Declared schemas of every landing table and result; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
B = T.BooleanType()
TOPICS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNT_REGISTRY = _struct(("organization", S), ("org_type", S), ("url", S))

REGISTRY_PROPOSALS = _struct(
    ("proposal_id", L), ("submitted_at", TS), ("organization", S), ("org_type", S), ("url", S)
)

ACCOUNT_LOOKUPS = _struct(("handle", S), ("kind", S), ("status", I), ("looked_up_at", TS))

LISTING_PAGES = _struct(
    ("handle", S), ("kind", S), ("page", I), ("status", I), ("fetched_at", TS), ("body", S)
)

SNAPSHOT_MANIFEST = _struct(("handle", S), ("stored_at", TS))

# The 16 catalog columns, in their published order.
CATALOG_COLUMNS = [
    "org", "name", "full_name", "homepage", "description", "language",
    "created_at", "updated_at", "pushed_at", "fork",
    "stargazers_count", "watchers_count", "forks_count", "open_issues_count",
    "license", "topics",
]
TIME_COLUMNS = ["created_at", "updated_at", "pushed_at"]
COUNTER_COLUMNS = ["stargazers_count", "watchers_count", "forks_count", "open_issues_count"]

_CATALOG_TYPES = {
    "org": S, "name": S, "full_name": S, "homepage": S, "description": S, "language": S,
    "created_at": TS, "updated_at": TS, "pushed_at": TS, "fork": B,
    "stargazers_count": L, "watchers_count": L, "forks_count": L, "open_issues_count": L,
    "license": S, "topics": TOPICS,
}

REPO_CATALOG = _struct(*[(c, _CATALOG_TYPES[c]) for c in CATALOG_COLUMNS])

# Stored snapshots keep the times as text, as the listing tool wrote them.
SNAPSHOT_ROWS = _struct(*[(c, S if c in TIME_COLUMNS else _CATALOG_TYPES[c]) for c in CATALOG_COLUMNS])

# The snapshot store: which accounts each run stored, and the rows it stored.
STORE_LAYERS = _struct(("layer_id", L), ("handle", S), ("stored_at", TS))
STORE_LAYER_ROWS = T.StructType([T.StructField("layer_id", L, True), *SNAPSHOT_ROWS.fields])

FORK_PARENTS = _struct(("full_name", S), ("parent_full_name", S), ("fetched_at", TS))

LICENSE = _struct(("key", S), ("name", S), ("spdx_id", S))

# One element of a listing page body, as the code host returns it.
RAW_RECORD = _struct(
    ("id", L), ("name", S), ("full_name", S), ("fork", B), ("homepage", S), ("description", S),
    ("language", S), ("created_at", S), ("updated_at", S), ("pushed_at", S),
    ("stargazers_count", L), ("watchers_count", L), ("forks_count", L), ("open_issues_count", L),
    ("license", LICENSE), ("topics", TOPICS),
)
RAW_PAGE = T.ArrayType(RAW_RECORD)

TABLES = {
    "account_registry": ACCOUNT_REGISTRY,
    "registry_proposals": REGISTRY_PROPOSALS,
    "account_lookups": ACCOUNT_LOOKUPS,
    "listing_pages": LISTING_PAGES,
    "snapshot_manifest": SNAPSHOT_MANIFEST,
    "snapshot_rows": SNAPSHOT_ROWS,
    "repo_catalog": REPO_CATALOG,
    "store_layers": STORE_LAYERS,
    "store_layer_rows": STORE_LAYER_ROWS,
    "fork_parents": FORK_PARENTS,
}
