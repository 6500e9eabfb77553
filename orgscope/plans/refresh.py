"""The scheduled jobs: refresh the catalog and report on it, and release a new catalog if it is sound.

Everything lives under one home folder that successive runs share: ``store``, the snapshots; ``runs``, for
each run its catalog and reports; and ``releases``, the catalogs handed to readers, the latest of which counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators import reports
from orgscope.operators.catalog import sort_repos
from orgscope.operators.registry import require_valid_registry
from orgscope.operators.snapshot import parse_snapshot, snapshot_text
from orgscope.plans.catalog_build import BuildInputs, fetch_accounts
from orgscope.plans.snapshot_store import SnapshotFolder
from orgscope.session import finished_tables, run_name, working_tables
from orgscope.sources.files import write_report_csv


def refresh_catalog(spark: SparkSession, inputs: BuildInputs, home: str, path: str, force: bool = False) -> DataFrame:
    """Fetch the accounts that the store lacks, or all when forced, add them to it and write the catalog at ``path``.

    The first run takes ``inputs``' manifest and snapshot rows for its store; later ones open the store
    that the last complete run left. Nothing is stored unless the registry is valid. A run that stops
    leaves at most an incomplete layer, which the next one ignores. Working tables are removed.
    """
    store = SnapshotFolder(spark, f"{home}/store")
    with working_tables(spark):
        require_valid_registry(inputs.registry)
        if not store.layers():
            first = F.lit(0).cast("long").alias("layer_id")
            named = inputs.manifest.select(F.col("handle").alias("org"))
            store.add(inputs.snapshot_rows.join(named, "org", "left_semi").select(first, "*"), inputs.manifest.select(first, "*"))
        stored = BuildInputs(inputs.registry, inputs.lookups, inputs.pages, store.entries(), store.rows())
        fetched = fetch_accounts(stored, force)
        if not fetched.found.isEmpty():
            layer = F.lit(store.next_layer_id()).alias("layer_id")
            store.add(
                snapshot_text(fetched.rows).select(layer, "*"), fetched.found.select(layer, "handle", F.current_timestamp().alias("stored_at"))
            )
        accounts = fetched.found if force else fetched.handles
        rows = store.rows().join(accounts.select(F.col("handle").alias("org")), "org", "left_semi")
        sort_repos(parse_snapshot(rows)).write.parquet(path)
    return spark.read.parquet(path)


def latest_catalog(spark: SparkSession, home: str) -> DataFrame | None:
    """The catalog that the last complete refresh wrote; null before the first."""
    catalogs = finished_tables(spark, f"{home}/runs/*/catalog")
    return spark.read.parquet(catalogs[-1]) if catalogs else None


def refresh_and_report(spark: SparkSession, inputs: BuildInputs, home: str, force: bool = False) -> DataFrame:
    """Refresh the catalog, then write the account report and the monthly series of that very catalog as CSV.

    Returns the account report, ordered by account.
    """
    folder = f"{home}/runs/{run_name()}"
    catalog = refresh_catalog(spark, inputs, home, f"{folder}/catalog", force)
    reports.org_report(catalog).write.parquet(f"{folder}/org-report")
    report = spark.read.parquet(f"{folder}/org-report").orderBy("org")
    write_report_csv(report, f"{folder}/org-report-csv")
    write_report_csv(reports.new_repos_by_month(catalog).orderBy("created_at"), f"{folder}/new-repos-by-month-csv")
    return report


def compare_catalogs(published: DataFrame, built: DataFrame, handles: DataFrame) -> DataFrame:
    """Per account of either catalog: its repositories on each side, what is missing or added, and whether it is lost.

    Repositories are distinct non-null names. An account is lost if the registry lists it and it had
    repositories but has none now.
    """
    sides = published.select("org", "name", F.lit(True).alias("was"), F.lit(False).alias("now")).unionByName(
        built.select("org", "name", F.lit(False).alias("was"), F.lit(True).alias("now"))
    )
    names = sides.groupBy("org", "name").agg(F.max("was").alias("was"), F.max("now").alias("now"))
    named = F.col("name").isNotNull()
    number = lambda condition: F.count(F.when(named & condition, True))
    accounts = names.groupBy("org").agg(
        number(F.col("was")).alias("published_repos"),
        number(F.col("now")).alias("built_repos"),
        number(F.col("was") & ~F.col("now")).alias("missing"),
        number(F.col("now") & ~F.col("was")).alias("added"),
    )
    listed = handles.select(F.col("handle").alias("org"), F.lit(True).alias("listed")).distinct()
    joined = accounts.join(listed, "org", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    lost = F.col("listed") & (F.col("published_repos") > 0) & (F.col("built_repos") == 0)
    return joined.select("org", "listed", "published_repos", "built_repos", "missing", "added", lost.alias("lost"))


def release_catalog(built: DataFrame, comparison: DataFrame, home: str) -> bool:
    """Write ``built`` as the new release, unless the comparison has a lost account; says whether it did."""
    if not comparison.where("lost").isEmpty():
        return False
    built.write.parquet(f"{home}/releases/{run_name()}")
    return True


def released_catalog(spark: SparkSession, home: str) -> DataFrame | None:
    """The latest complete release; null before the first."""
    releases = finished_tables(spark, f"{home}/releases/*")
    return spark.read.parquet(releases[-1]) if releases else None
