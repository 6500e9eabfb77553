"""Jobs: each reads the landing tables under ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls, one per report or
pipeline step. Each pins the session to UTC, loads only the tables it needs (the
scans prune columns and push filters down) and composes operators. Jobs that
publish files write them into a new folder under the shared ``spark.checkpoint.dir``
and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgscope.operators import catalog as cat
from orgscope.operators import forks as fk
from orgscope.operators import lookups as lk
from orgscope.operators import pages as pg
from orgscope.operators import registry as reg
from orgscope.operators import reports as rp
from orgscope.operators import search_index as si
from orgscope.operators import snapshot as snap
from orgscope.operators import store_layers as sl
from orgscope.operators.next_calls import next_calls
from orgscope.operators.shared_names import account_groups
from orgscope.plans.catalog_build import BuildInputs, fresh_rows, write_store
from orgscope.plans.catalog_build import build_catalog as run_build
from orgscope.plans import refresh as rf
from orgscope.plans.prefix import prefix_report as prefix_report_of
from orgscope.plans.snapshot_store import SnapshotFolder
from orgscope.sources import files
from orgscope.sources.tables import read_table
from orgscope.session import home_dir, materialize, new_run_dir, use_utc
from orgscope.streaming.catalog import run_catalog_stream
from orgscope.streaming.listings import (
    failed_listing_alerts,
    ingested_repos,
    listing_page_stream,
    run_listing_stream,
)
from orgscope.streaming.listings import new_repos_by_month as stream_months
from orgscope.streaming.listings import org_report as stream_orgs
from orgscope.streaming.lookups import current_resolutions, lookup_stream, run_lookup_resolution

# Parameters of the scheduled reports.
PREFIX_ACCOUNT = "quillworks"
PREFIX_TEXT = "quill-"
PREFIX_KIND = "user"
CATALOG_PREFIX = "pressdesk-"
KEYWORD = "county"
STALE_CUTOFF = "2024-10-15 00:00:00"
DORMANT_AS_OF = "2026-10-15 06:00:00"
SNAPSHOT_AS_OF = "2026-11-20 00:00:00"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "repo_catalog")


def _inputs(spark: SparkSession, tables_dir: str) -> BuildInputs:
    return BuildInputs(
        registry=_t(spark, tables_dir, "account_registry"),
        lookups=_t(spark, tables_dir, "account_lookups"),
        pages=_t(spark, tables_dir, "listing_pages"),
        manifest=_t(spark, tables_dir, "snapshot_manifest"),
        snapshot_rows=_t(spark, tables_dir, "snapshot_rows"),
    )


def _handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_handles(_t(spark, tables_dir, "account_registry"))


def _types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.registry_types(_t(spark, tables_dir, "account_registry"))


def _verdicts(pages: DataFrame) -> DataFrame:
    """Page verdicts written once: listing decisions read them several times, bodies never."""
    return materialize(pg.judge_pages(pages), "page-verdicts")


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _verdicts(_t(spark, tables_dir, "listing_pages"))


def _kept(pages: DataFrame) -> DataFrame:
    return pg.kept_pages(pages, _verdicts(pages))


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.candidate_registry(
        _t(spark, tables_dir, "account_registry"), _t(spark, tables_dir, "registry_proposals")
    )


# --- registry ----------------------------------------------------------------------

def derive_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with their derived account handles."""
    return reg.derive_handles(_t(spark, tables_dir, "account_registry"))


def find_empty_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs of the registry and its proposals that give an empty handle."""
    return reg.find_empty_handles(_candidates(spark, tables_dir))


def find_duplicate_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Handles shared by two or more rows of the registry and its proposals."""
    return reg.find_duplicate_handles(_candidates(spark, tables_dir))


def validate_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of registry rows breaking the two handle rules; fails if there are any."""
    registry = _t(spark, tables_dir, "account_registry")
    reg.require_valid_registry(registry)
    return reg.registry_violations(registry)


def screen_registry_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decision for every submitted registry addition."""
    return reg.screen_proposals(_t(spark, tables_dir, "registry_proposals"), _t(spark, tables_dir, "account_registry"))


def merge_registry_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with accepted proposals added, written as a new table and read back."""
    merged = reg.merge_proposals(_t(spark, tables_dir, "account_registry"), _t(spark, tables_dir, "registry_proposals"))
    path = new_run_dir(spark, "merged-registry")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def registry_url_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry URLs not written canonically, with the canonical URL and what differs."""
    return reg.url_variants(_t(spark, tables_dir, "account_registry"))


def registry_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows per organization type, exactly as written."""
    return reg.registry_type_counts(_t(spark, tables_dir, "account_registry"))


def repeated_organization_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organization names used on several registry rows, with their handles."""
    return reg.repeated_organization_names(_t(spark, tables_dir, "account_registry"))


def registry_catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry handles missing from the catalog and catalog orgs missing from the registry."""
    return reg.registry_catalog_mismatch(_t(spark, tables_dir, "account_registry"), _catalog(spark, tables_dir))


# --- lookups --------------------------------------------------------------------------

def latest_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest lookup outcome per handle and kind."""
    return lk.latest_lookups(_t(spark, tables_dir, "account_lookups"))


def resolve_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry account resolved as 'org', 'user', 'unknown' or 'error'."""
    return lk.resolve_accounts(_handles(spark, tables_dir), _t(spark, tables_dir, "account_lookups"))


def lookup_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry accounts per resolution outcome."""
    return lk.lookup_outcome_summary(resolve_accounts(spark, tables_dir))


# --- refresh planning and pages -----------------------------------------------------

def plan_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry accounts with no stored snapshot, to be fetched."""
    return snap.plan_refresh(_handles(spark, tables_dir), _t(spark, tables_dir, "snapshot_manifest"))


def plan_refresh_forced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry account, as a forced refresh fetches them all."""
    return snap.plan_refresh(_handles(spark, tables_dir), None, force=True)


def plan_next_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups and listing pages still to be fetched for the registry with its accepted proposals."""
    registry, proposals = _t(spark, tables_dir, "account_registry"), _t(spark, tables_dir, "registry_proposals")
    handles = reg.registry_handles(reg.merge_proposals(registry, proposals)).where("handle <> ''")
    wanted = materialize(snap.plan_refresh(handles, _t(spark, tables_dir, "snapshot_manifest")), "wanted-accounts")
    return next_calls(wanted, _t(spark, tables_dir, "account_lookups"), _judged(spark, tables_dir))


def truncate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listing pages kept for reading."""
    return _kept(_t(spark, tables_dir, "listing_pages")).select(*pg.PAGE_COLUMNS)


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per repository record of the kept pages, raw field text kept."""
    return pg.flatten_pages(_kept(_t(spark, tables_dir, "listing_pages")))


def normalize_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records as typed catalog rows labelled with the account handle."""
    return pg.normalize_repos(flatten_pages(spark, tables_dir))


def quarantine_bad_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable latest page attempts with their reason, written to their own table."""
    bad = pg.quarantine_bad_pages(_judged(spark, tables_dir))
    path = new_run_dir(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


def dedupe_listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records seen more than once in the same listing."""
    return pg.dedupe_listing_records(flatten_pages(spark, tables_dir))


def failed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings cut short by a failure."""
    return pg.failed_listings(_judged(spark, tables_dir))


def listing_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry account: resolution, stored snapshot, and how much of its listing landed."""
    resolved = lk.resolve_accounts(_handles(spark, tables_dir), _t(spark, tables_dir, "account_lookups"))
    return pg.listing_coverage(resolved, _judged(spark, tables_dir), _t(spark, tables_dir, "snapshot_manifest"))


def pages_landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page landing statistics."""
    return pg.pages_landing_summary(_t(spark, tables_dir, "listing_pages"))


def prefix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix report of the configured account, also written as CSV."""
    report = prefix_report_of(_t(spark, tables_dir, "listing_pages"), PREFIX_ACCOUNT, PREFIX_TEXT, PREFIX_KIND)
    files.write_prefix_report_csv(report, new_run_dir(spark, "prefix-report"))
    return report


def write_prefix_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix report written under its display headers and read back as text."""
    report = prefix_report_of(_t(spark, tables_dir, "listing_pages"), PREFIX_ACCOUNT, PREFIX_TEXT, PREFIX_KIND)
    path = new_run_dir(spark, "prefix-report")
    files.write_prefix_report_csv(report, path)
    return files.read_text_csv(spark, path, files.PREFIX_HEADER, ["name", "created_at"])


# --- snapshots and the catalog build ----------------------------------------------------

def parse_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored snapshot rows with typed times."""
    return snap.parse_snapshot(_t(spark, tables_dir, "snapshot_rows"))


def scope_to_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of listed accounts only."""
    return cat.scope_to_registry(_catalog(spark, tables_dir), _handles(spark, tables_dir))


def _found_fresh(spark: SparkSession, tables_dir: str, handles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolved found accounts among ``handles`` and the typed rows of their kept pages.

    The found accounts are written once, as they select pages, stored rows and fresh rows alike.
    """
    resolved = lk.resolve_accounts(handles, _t(spark, tables_dir, "account_lookups"))
    found = materialize(resolved.where(F.col("kind").isin(*lk.FOUND_KINDS)), "found-accounts")
    fresh, _ = fresh_rows(_t(spark, tables_dir, "listing_pages"), found)
    return found, fresh


def merge_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with every found registry account replaced by its fresh listing."""
    found, fresh = _found_fresh(spark, tables_dir, _handles(spark, tables_dir))
    stored = parse_snapshot(spark, tables_dir)
    return snap.merge_snapshot(stored, fresh, found)


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incremental catalog build; writes a new snapshot store and the sorted catalog."""
    return _build(spark, tables_dir, force=False)


def build_catalog_forced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forced catalog build: every account refetched, no stored rows used."""
    return _build(spark, tables_dir, force=True)


def _build(spark: SparkSession, tables_dir: str, force: bool) -> DataFrame:
    run = new_run_dir(spark, "catalog-build")
    result = run_build(spark, _inputs(spark, tables_dir), f"{run}/store", force=force)
    catalog = result.catalog(spark)
    catalog.write.parquet(f"{run}/catalog")
    return cat.sort_repos(spark.read.parquet(f"{run}/catalog"))


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot store left by an unforced build, rows typed and flagged ``stored``."""
    run = new_run_dir(spark, "catalog-build")
    result = run_build(spark, _inputs(spark, tables_dir), f"{run}/store", force=False)
    fetched = result.fetched.select(F.col("handle").alias("org"), F.lit(False).alias("stored"))
    rows = snap.parse_snapshot(result.store.rows(spark))
    return rows.join(fetched, "org", "left").select(
        *rows.columns, F.coalesce(F.col("stored"), F.lit(True)).alias("stored")
    )


def refresh_and_report(spark: SparkSession, tables_dir: str, home: str | None = None, force: bool = False) -> DataFrame:
    """The scheduled job: refresh the stored catalog, write both reports on it, return the account report.

    ``home`` keeps the snapshot store, catalogs and reports from run to run; without it, they are kept
    in a folder that all runs over the same tables folder share.
    """
    inputs = _inputs(spark, tables_dir)
    return rf.refresh_and_report(spark, inputs, home or home_dir(spark, tables_dir), force)


def check_catalog_release(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """The built catalog against the published one, account by account; released unless a listed account vanished."""
    home = home or home_dir(spark, tables_dir)
    built = _build(spark, tables_dir, force=False)
    comparison = materialize(rf.compare_catalogs(_catalog(spark, tables_dir), built, _handles(spark, tables_dir)), "catalog-comparison")
    rf.release_catalog(built, comparison, home)
    return comparison


def compact_snapshot_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's newest complete snapshot, merged into one layer with its manifest and read back."""
    layers, rows = _t(spark, tables_dir, "store_layers"), _t(spark, tables_dir, "store_layer_rows")
    store = SnapshotFolder(spark, new_run_dir(spark, "compacted-store"))
    store.add(sl.current_rows(layers, rows), sl.newest_entries(layers))
    return store.rows()


def store_layer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run that stored an account, with the rows it stored and what changed since the run before."""
    return sl.layer_history(_t(spark, tables_dir, "store_layers"), _t(spark, tables_dir, "store_layer_rows"))


def trace_renamed_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories renamed between stored runs."""
    return sl.renamed_repos(_t(spark, tables_dir, "store_layers"), _t(spark, tables_dir, "store_layer_rows"))


def build_repository_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored runs as one dated history of repository rows, written as a table and read back."""
    names = ("store_layers", "store_layer_rows", "snapshot_manifest", "snapshot_rows")
    return materialize(sl.repository_history(*(_t(spark, tables_dir, name) for name in names)), "repository-history")


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows and manifest written as a JSON store; the manifest read back with row counts."""
    store = write_store(
        _t(spark, tables_dir, "snapshot_rows"), _t(spark, tables_dir, "snapshot_manifest"),
        f"{new_run_dir(spark, 'snapshot')}/store",
    )
    counts = store.rows(spark).groupBy(F.col("org").alias("handle")).agg(F.count(F.lit(1)).alias("rows"))
    return store.manifest(spark).join(counts, "handle", "left").select(
        "handle", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def catalog_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between each stored snapshot and the fresh listing of the same account."""
    manifest = _t(spark, tables_dir, "snapshot_manifest").select("handle")
    compared_handles = _handles(spark, tables_dir).join(manifest, "handle", "left_semi")
    found, fresh = _found_fresh(spark, tables_dir, compared_handles)
    compared = found.select(F.col("handle").alias("org"))
    stored = parse_snapshot(spark, tables_dir).join(compared, "org", "left_semi")
    return snap.catalog_changes(stored, fresh.join(compared, "org", "left_semi"))


def star_growth_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stars per account in its stored snapshot against the published catalog."""
    return snap.star_growth_by_org(_t(spark, tables_dir, "snapshot_rows"), _catalog(spark, tables_dir))


def snapshot_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age, size and status of every stored snapshot."""
    handles = _handles(spark, tables_dir)
    resolved = lk.resolve_accounts(handles, _t(spark, tables_dir, "account_lookups"))
    return snap.snapshot_age_report(
        _t(spark, tables_dir, "snapshot_manifest"), _t(spark, tables_dir, "snapshot_rows"),
        handles, resolved, SNAPSHOT_AS_OF,
    )


# --- catalog row operators ----------------------------------------------------------------

def exclude_forks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows that are not forks."""
    return cat.exclude_forks(_catalog(spark, tables_dir))


def filter_name_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose name starts with the configured literal prefix."""
    return cat.filter_name_prefix(_catalog(spark, tables_dir), CATALOG_PREFIX)


def sort_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog ordered by account then name."""
    return cat.sort_repos(_catalog(spark, tables_dir))


def catalog_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows occurring more than once."""
    return cat.catalog_duplicate_rows(_catalog(spark, tables_dir))


def catalog_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows breaking each basic data rule."""
    return cat.catalog_quality_checks(_catalog(spark, tables_dir))


def full_name_owner_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows whose full name points elsewhere."""
    return cat.full_name_owner_mismatch(_catalog(spark, tables_dir))


def fork_share_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forks and fork share per account."""
    return cat.fork_share_by_org(_catalog(spark, tables_dir))


def topics_text_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic arrays rendered as catalog text and parsed back."""
    return cat.topics_text_codec(_catalog(spark, tables_dir))


def publish_catalog_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog written as CSV and read back with its declared types."""
    path = new_run_dir(spark, "catalog-csv")
    files.write_catalog_csv(_catalog(spark, tables_dir), path)
    return files.read_catalog_csv(spark, path)


# --- forks ---------------------------------------------------------------------------------

def trace_fork_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The projects that catalog repositories come from through chains of forks, and how far each has spread."""
    origins = fk.fork_origins(fk.latest_parents(_t(spark, tables_dir, "fork_parents")))
    return fk.fork_spread(_catalog(spark, tables_dir), origins)


def shared_repo_name_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts linked by forks of two or more names that they share."""
    return account_groups(_catalog(spark, tables_dir))


def suggest_registry_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts missing from the registry whose repositories the listed accounts fork."""
    parents = fk.latest_parents(_t(spark, tables_dir, "fork_parents"))
    return fk.unlisted_upstreams(_catalog(spark, tables_dir), parents, _handles(spark, tables_dir))


# --- reports -----------------------------------------------------------------------------

def org_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account report, also written as CSV with the key column first."""
    report = materialize(rp.org_report(_catalog(spark, tables_dir)), "org-report-table")
    files.write_report_csv(report.orderBy("org"), new_run_dir(spark, "org-report"))
    return report.orderBy("org")


def publish_org_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account report written as CSV and read back as text."""
    path = new_run_dir(spark, "org-report")
    files.write_report_csv(rp.org_report(_catalog(spark, tables_dir)), path)
    return files.read_text_csv(spark, path, ["org", "repo_count", "stargazers_count", "latest_update"])


def new_repos_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New repositories per month with empty months as zero, also written as CSV."""
    series = materialize(rp.new_repos_by_month(_catalog(spark, tables_dir)), "new-repos-table")
    files.write_report_csv(series.orderBy("created_at"), new_run_dir(spark, "new-repos-by-month"))
    return series.orderBy("created_at")


def summarize_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account over all rows, forks included: repositories, stars and latest update."""
    return rp.summarize_orgs(_catalog(spark, tables_dir))


def count_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories per creation month, months with rows only."""
    return rp.count_by_month(_catalog(spark, tables_dir))


def new_repos_by_month_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, repositories per month with gaps as zero."""
    return rp.new_repos_by_month_per_org(_catalog(spark, tables_dir))


def cumulative_repos_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of repositories month by month."""
    return rp.cumulative_repos_by_month(_catalog(spark, tables_dir))


def rolling_12_month_new_repos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing twelve-month totals of new repositories."""
    return rp.rolling_12_month_new_repos(_catalog(spark, tables_dir))


def monthly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts creating repositories per month, and first-timers."""
    return rp.monthly_active_accounts(_catalog(spark, tables_dir))


def account_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts by the year of their first repository, followed by year."""
    return rp.account_cohorts(_catalog(spark, tables_dir))


def org_report_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account report rolled up to organization types."""
    return rp.org_report_by_type(rp.summarize_orgs(cat.exclude_forks(_catalog(spark, tables_dir))), _types(spark, tables_dir))


def top_starred_repos_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's five most-starred non-fork repositories."""
    return rp.top_starred_repos_per_org(_catalog(spark, tables_dir))


def top_accounts_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 accounts with the most stars on non-fork repositories."""
    return rp.top_accounts_by_stars(rp.summarize_orgs(cat.exclude_forks(_catalog(spark, tables_dir))))


def language_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language mix of new repositories per year."""
    return rp.language_share_by_year(_catalog(spark, tables_dir))


def license_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-fork repositories per licence."""
    return rp.license_distribution(_catalog(spark, tables_dir))


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories and accounts per topic."""
    return rp.topic_counts(_catalog(spark, tables_dir))


def stale_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with no non-fork update since the cutoff."""
    report = rp.summarize_orgs(cat.exclude_forks(_catalog(spark, tables_dir)))
    return rp.stale_accounts(report, _handles(spark, tables_dir), STALE_CUTOFF)


def dormant_repos_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-fork repositories with no push for two years, per account."""
    return rp.dormant_repos_by_org(_catalog(spark, tables_dir), DORMANT_AS_OF)


def star_rank_within_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star rank and share of every distinct non-fork repository within its account."""
    return rp.star_rank_within_org(_catalog(spark, tables_dir))


def name_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of repository names per account."""
    return rp.name_family_counts(_catalog(spark, tables_dir))


def homepage_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories per homepage host."""
    return rp.homepage_domains(_catalog(spark, tables_dir))


def build_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the catalog's words, written for lookup by word and read back."""
    path = new_run_dir(spark, "search-index")
    si.write_search_index(si.search_index(_catalog(spark, tables_dir)), path)
    return si.read_search_index(spark, path)


def description_keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories whose description mentions the configured keyword."""
    return rp.description_keyword_search(_catalog(spark, tables_dir), KEYWORD)


def first_repo_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's earliest repository."""
    return rp.first_repo_per_org(_catalog(spark, tables_dir))


def language_by_org_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-fork repositories per organization type and language."""
    return rp.language_by_org_type(_catalog(spark, tables_dir), _types(spark, tables_dir))


def new_repo_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-fork repositories created in the last 30 days of the catalog, newest first."""
    return rp.new_repo_feed(_catalog(spark, tables_dir), 30)


def approx_active_accounts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated accounts creating repositories per month."""
    return rp.approx_active_accounts_by_month(_catalog(spark, tables_dir))


def approx_star_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate star median and 90th percentile per organization type."""
    return rp.approx_star_quantiles_by_type(_catalog(spark, tables_dir), _types(spark, tables_dir))


def approx_top_name_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent words in repository names."""
    return rp.top_name_words(_catalog(spark, tables_dir), 20)


def approx_distinct_repos_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct repositories per account."""
    return rp.approx_distinct_repos_per_org(_catalog(spark, tables_dir))


# --- streams -------------------------------------------------------------------------------

def _listing_state(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    stream = listing_page_stream(spark, tables_dir, glob="listing_pages.parquet")
    return run_listing_stream(spark, stream, new_run_dir(spark, "listing-stream"))


def stream_listing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed listing pages ingested as a stream into typed repository rows."""
    return ingested_repos(_listing_state(spark, tables_dir))


def stream_new_repos_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of repositories per creation month from the listing stream."""
    return stream_months(_listing_state(spark, tables_dir))


def stream_org_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The non-fork account report maintained from the listing stream."""
    return stream_orgs(_listing_state(spark, tables_dir))


def stream_failed_listing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for listings cut short by a failed page, as pages land."""
    return failed_listing_alerts(_listing_state(spark, tables_dir))


def stream_lookup_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up account's resolution, kept current as lookups arrive."""
    use_utc(spark)
    stream = lookup_stream(spark, tables_dir, glob="account_lookups.parquet")
    return current_resolutions(run_lookup_resolution(spark, stream, new_run_dir(spark, "lookup-stream")))


def stream_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole catalog kept current from both streams, with stored snapshots where a fresh listing is incomplete."""
    given = _inputs(spark, tables_dir)
    lookups = lookup_stream(spark, tables_dir, glob="account_lookups.parquet")
    pages = listing_page_stream(spark, tables_dir, glob="listing_pages.parquet")
    home = new_run_dir(spark, "catalog-stream")
    return run_catalog_stream(spark, given.registry, lookups, pages, given.manifest, given.snapshot_rows, home)
