"""Run reference SQL in DuckDB over the landing tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "account_registry", "registry_proposals", "account_lookups", "listing_pages",
    "snapshot_manifest", "snapshot_rows", "repo_catalog", "store_layers", "store_layer_rows", "fork_parents",
]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(r: tuple):
    return tuple((x is None, repr(x)) for x in r)


def assert_same_bag(spark_rows, duck_rows, label: str = "") -> None:
    a = sorted(rows_of(spark_rows), key=sort_key)
    b = sorted(rows_of(duck_rows), key=sort_key)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{label}: {len(a)} Spark rows vs {len(b)} reference rows\n"
            f"only in Spark: {only_a}\nonly in reference: {only_b}"
        )
