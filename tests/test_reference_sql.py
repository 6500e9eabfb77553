"""Every job with reference SQL returns the same rows as DuckDB does from that SQL."""

from __future__ import annotations

import os

import pytest

from orgscope.plans import jobs
from orgscope.plans import reference_sql
from orgscope.operators.registry import RegistryError
from tests.compare import assert_same_bag, duck
from tests.conftest import data_dir

JOBS_WITH_SQL = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and reference_sql.sql_for(name)
)

# Jobs that validate the registry first; they must stop on a registry with duplicate handles.
VALIDATING = {"validate_registry", "build_catalog", "build_catalog_forced", "refresh_snapshot", "refresh_and_report",
              "check_catalog_release", "stream_catalog"}


@pytest.mark.parametrize("folder", os.environ.get("ORGSCOPE_TEST_FOLDERS", "sf0.01,odd").split(","))
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    if folder == "odd" and name in VALIDATING:
        with pytest.raises(RegistryError):
            getattr(jobs, name)(spark, tables)
        return
    df = getattr(jobs, name)(spark, tables)
    cols, expected = duck(tables, reference_sql.sql_for(name))
    assert df.columns == cols
    assert_same_bag(df.collect(), expected, f"{name} on {folder}")
