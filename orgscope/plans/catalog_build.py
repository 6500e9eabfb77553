"""Build the repository catalog incrementally from landed responses and a snapshot store.

For each registry handle: an account with a stored snapshot contributes its stored
rows; any other account is resolved from its lookups. A found account ('org' or
'user') contributes the rows of its kept listing pages of that kind and gets a
snapshot, even an empty one; an unknown account contributes nothing and is tried
again next run; an 'error' account, or a found account whose listing is missing
or cut short by a failure, stops the build. A forced build resolves every
account and uses no stored rows, replacing the snapshots of found accounts.

The snapshot store is the stored rows and manifest a run starts from, with one
layer per run on top: a folder with two JSON tables, ``rows`` (snapshot rows, times
as text) and ``manifest`` (handle, stored_at), holding only the accounts that run
fetched. An account's newest layer wins. Every run writes a new folder, so a
stopped run never leaves a half-written store behind; the catalog of a run is read
from the store it leaves, which makes a resumed run produce the same catalog as an
uninterrupted one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators.catalog import sort_repos
from orgscope.operators.lookups import FOUND_KINDS, resolve_accounts
from orgscope.operators.pages import (
    LISTING,
    failed_listings,
    flatten_pages,
    kept_pages,
    normalize_repos,
    page_signatures,
    verdicts,
)
from orgscope.operators.registry import registry_handles, require_valid_registry
from orgscope.operators.snapshot import parse_snapshot, plan_refresh, snapshot_text
from orgscope.schemas import CATALOG_COLUMNS, SNAPSHOT_MANIFEST, SNAPSHOT_ROWS
from orgscope.session import materialize, shared_dir


# Times in the JSON store keep their microseconds.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class IngestError(RuntimeError):
    """An account could not be resolved or its listing failed; the build stops."""


@dataclass
class StoreLayer:
    """One run's part of the snapshot store: ``<path>/rows`` and ``<path>/manifest`` as JSON."""

    path: str

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def manifest_path(self) -> str:
        return f"{self.path}/manifest"

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SNAPSHOT_ROWS).options(**JSON_TIME).json(self.rows_path)

    def manifest(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SNAPSHOT_MANIFEST).options(**JSON_TIME).json(self.manifest_path)


def write_layer(rows: DataFrame, manifest: DataFrame, path: str) -> StoreLayer:
    """Write snapshot rows and manifest entries as JSON into a new folder.

    Rows are written before the manifest, so a manifest only ever names accounts
    whose rows are already on disk. Empty topic arrays and the text 'None' are kept
    as written; null fields are omitted and read back as null.
    """
    layer = StoreLayer(path)
    rows.select(*CATALOG_COLUMNS).write.mode("errorifexists").options(**JSON_TIME).json(layer.rows_path)
    manifest.select("handle", "stored_at").write.mode("errorifexists").options(**JSON_TIME).json(layer.manifest_path)
    return layer


@dataclass
class SnapshotStore:
    """Stored snapshots: the rows and manifest a run started from, plus the layers runs wrote.

    An account's snapshot is the one in the newest layer whose manifest names it;
    stored rows of an account no manifest names stay as they are. A run writes
    only the accounts it fetched, so the cost of a run follows what it fetched,
    not the size of the store.
    """

    base_rows: DataFrame | None = None
    base_manifest: DataFrame | None = None
    layers: tuple[StoreLayer, ...] = ()

    def _tagged(self, spark: SparkSession, part: str) -> DataFrame | None:
        base = self.base_rows if part == "rows" else self.base_manifest
        parts = [] if base is None else [base.withColumn("layer", F.lit(0))]
        for i, layer in enumerate(self.layers, start=1):
            parts.append(getattr(layer, part)(spark).withColumn("layer", F.lit(i)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _latest(self, spark: SparkSession) -> DataFrame:
        manifests = self._tagged(spark, "manifest").select("handle", "stored_at", "layer")
        return manifests.groupBy("handle").agg(F.max(F.struct("layer", "stored_at")).alias("m"))

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Every account with a snapshot and when its current snapshot was stored."""
        return self._latest(spark).select("handle", F.col("m.stored_at").alias("stored_at"))

    def rows_of(self, spark: SparkSession, accounts: DataFrame) -> DataFrame:
        """The rows of the current snapshots of ``accounts`` (handle), which all have one."""
        top = self._latest(spark).join(accounts.select("handle"), "handle", "left_semi")
        rows = self._tagged(spark, "rows").join(top.select(F.col("handle").alias("org"), F.col("m.layer").alias("top")), "org")
        return rows.where(F.col("layer") >= F.col("top")).select(*CATALOG_COLUMNS)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows of every current snapshot, times as stored text."""
        top = self._latest(spark).select(F.col("handle").alias("org"), F.col("m.layer").alias("top"))
        rows = self._tagged(spark, "rows").select(*CATALOG_COLUMNS, "layer")
        current = rows.join(top, "org", "left").where(F.col("top").isNull() | (F.col("layer") >= F.col("top")))
        return current.select(*CATALOG_COLUMNS)


def write_store(rows: DataFrame, manifest: DataFrame, path: str) -> SnapshotStore:
    """A new store holding exactly these rows and manifest, written as JSON at ``path``."""
    return SnapshotStore(layers=(write_layer(rows, manifest, path),))


@dataclass
class BuildInputs:
    registry: DataFrame
    lookups: DataFrame
    pages: DataFrame
    manifest: DataFrame
    snapshot_rows: DataFrame


@dataclass
class BuildResult:
    """The written store and the handles that decide which stored rows form the catalog."""

    store: SnapshotStore
    contributors: DataFrame
    fetched: DataFrame

    def catalog(self, spark: SparkSession) -> DataFrame:
        """The catalog: store rows of contributing accounts, typed, ordered by org then name."""
        return sort_repos(parse_snapshot(self.store.rows_of(spark, self.contributors)))


def _check(df: DataFrame, what: str, sample: int = 10) -> None:
    """Raise ``IngestError`` when ``df`` has rows, with a bounded sample of them."""
    bad = df.limit(sample).collect()
    if bad:
        raise IngestError(f"{what}: {[tuple(r) for r in bad]}")


def fresh_rows(pages: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the kept pages of each found account's resolved kind, and failed listings.

    ``found`` holds ``(handle, kind)``. Pages of other accounts and of the other
    kind are dropped before pages are judged. The verdicts (no bodies) are
    written once to the shared folder, so the failure check and the store write
    use the same verdicts; bodies are shuffled once, when kept pages are read.
    """
    wanted = page_signatures(pages).join(found.select(*LISTING), LISTING, "left_semi")
    judged = materialize(verdicts(wanted), "page-verdicts")
    records = flatten_pages(kept_pages(pages, judged))
    failed = failed_listings(judged)
    missing = found.select(*LISTING).join(judged.select(*LISTING).distinct(), LISTING, "left_anti")
    problems = failed.select(*LISTING, "failed_page", "status").unionByName(
        missing.select(*LISTING, F.lit(1).alias("failed_page"), F.lit(None).cast("int").alias("status"))
    )
    return normalize_repos(records).drop("kind"), problems


@dataclass
class Fetched:
    """What a build took from landed responses: registry handles, found accounts and their typed rows."""

    handles: DataFrame
    found: DataFrame
    rows: DataFrame


def fetch_accounts(inputs: BuildInputs, force: bool = False) -> Fetched:
    """Resolve and read the accounts that have no stored snapshot, or all of them when forced.

    Each step is checked before the next: the registry must be valid, no account to fetch may
    have failed lookups, and no found one a missing or failed listing.
    """
    require_valid_registry(inputs.registry)
    handles = registry_handles(inputs.registry)
    to_fetch = plan_refresh(handles, inputs.manifest, force=force)
    resolved = materialize(resolve_accounts(to_fetch, inputs.lookups), "resolved-accounts")
    _check(resolved.where(F.col("kind") == "error"), "accounts whose lookups failed")
    found = resolved.where(F.col("kind").isin(*FOUND_KINDS))
    fresh, problems = fresh_rows(inputs.pages, found)
    _check(problems, "listings missing or cut short by a failed page")
    return Fetched(handles, found, fresh)


def build_catalog(
    spark: SparkSession,
    inputs: BuildInputs,
    store_path: str,
    force: bool = False,
    stored_at: str | None = None,
) -> BuildResult:
    """Run one catalog build, writing its snapshot store layer at ``store_path``.

    Steps, each checked before the next: validate the registry; resolve the
    accounts to fetch and stop on any 'error'; judge their listings and stop on a
    missing or failed one; write a new store layer holding the fresh rows and a
    manifest entry for every fetched found account, even one with no rows. The
    returned store is the input snapshots with that layer on top.
    """
    shared_dir(spark)
    fetched = fetch_accounts(inputs, force)
    handles, found = fetched.handles, fetched.found

    stamp = F.current_timestamp() if stored_at is None else F.to_timestamp(F.lit(stored_at))
    layer = write_layer(snapshot_text(fetched.rows), found.select("handle", stamp.alias("stored_at")), store_path)
    store = SnapshotStore(inputs.snapshot_rows, inputs.manifest, (layer,))

    if force:
        contributors = found.select("handle")
    else:
        contributors = handles.join(store.manifest(spark).select("handle"), "handle", "left_semi")
    return BuildResult(store=store, contributors=contributors, fetched=found.select("handle", "kind"))
