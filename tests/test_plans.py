"""Physical plans: filters and projections reach the scan, no Python runs per row, one scan where one suffices."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from orgscope.operators import catalog as cat
from orgscope.operators import pages as pg
from orgscope.operators import reports as rp
from orgscope.plans import jobs
from orgscope.sources.tables import read_table
from tests.compare import rows_of, sort_key
from tests.conftest import data_dir

SF = "sf0.01"
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(plan: str) -> int:
    """Number of Parquet scans in a formatted plan (its details section lists each node once)."""
    return len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M))


def catalog(spark):
    return read_table(spark, data_dir(SF), "repo_catalog")


def test_fork_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(rp.org_report(catalog(spark)))
    assert "PushedFilters: [IsNotNull(fork), Not(EqualTo(fork,true))]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == [
        "fork", "name", "org", "stargazers_count", "updated_at"
    ]


def test_prefix_filter_is_pushed_as_starts_with(spark):
    plan = plan_of(cat.filter_name_prefix(catalog(spark), "pressdesk-"))
    assert "StringStartsWith(name,pressdesk-)" in plan


def test_monthly_series_scans_the_catalog_once(spark):
    plan = plan_of(rp.new_repos_by_month(catalog(spark)))
    assert scans(plan) == 1
    assert "ReadSchema: struct<created_at:timestamp>" in plan


def test_account_filter_reaches_the_page_scan(spark):
    pages = read_table(spark, data_dir(SF), "listing_pages")
    listing = pages.where("handle = 'quillworks' AND kind = 'user'")
    plan = plan_of(pg.truncate_pages(listing))
    assert plan.count("EqualTo(handle,quillworks)") == scans(plan) > 0


@pytest.mark.parametrize("name", [
    "org_report", "new_repos_by_month", "normalize_repos", "failed_listings", "resolve_accounts",
    "star_rank_within_org", "top_starred_repos_per_org", "catalog_changes", "approx_star_quantiles_by_type",
    "description_keyword_search", "topics_text_codec", "monthly_active_accounts",
])
def test_no_python_in_job_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir(SF)))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("op", [rp.org_report, rp.monthly_active_accounts, rp.top_starred_repos_per_org,
                                rp.star_rank_within_org, cat.catalog_duplicate_rows])
def test_results_do_not_depend_on_partitioning(spark, op):
    base = catalog(spark)
    a = sorted(rows_of(op(base).collect()), key=sort_key)
    b = sorted(rows_of(op(base.repartition(17, "name")).collect()), key=sort_key)
    assert a == b


@pytest.mark.parametrize("job", [jobs.truncate_pages, jobs.normalize_repos, jobs.merge_snapshot])
def test_page_bodies_are_shuffled_once(spark, job):
    """Without broadcasts, as with tables that are too large for them."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        plan = plan_of(job(spark, data_dir(SF)))
    finally:
        spark.conf.set(setting, before)
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[([^\n]*)\]", plan, re.M)
    assert sum("body#" in columns for columns in exchanges) == 1
