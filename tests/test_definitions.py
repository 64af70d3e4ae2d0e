"""Verify that every job with a reference SQL definition returns the same result as that SQL."""

import inspect

import pytest

from martwright.cli import discover_jobs
from martwright.definitions import list_definitions
from martwright.marts.warehouse import TABLES, Warehouse
from tests.support import assert_matches_definition

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_definitions()
}
WAREHOUSE_READERS = [
    name
    for name, job in JOBS.items()
    if "warehouse_dir" in inspect.signature(job).parameters
]
FIXED_ROW_COUNT_JOBS = [
    "build_all_marts",
    "load_sources",
    "source_tests",
    "mart_row_fidelity",
    "ytd_labor_cost_reconciliation",
    "project_run_log",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_definition_on_fuzzed_exports(spark, odd_dir, name):
    assert_matches_definition(JOBS[name](spark, odd_dir), odd_dir, name)


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_JOBS)
def test_job_matches_definition_on_empty_exports(spark, empty_dir, name):
    assert_matches_definition(JOBS[name](spark, empty_dir), empty_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in TABLES if name in list_definitions()]
)
def test_stored_table_matches_definition(spark, sample_dir, warehouse_dir, name):
    assert_matches_definition(
        Warehouse(spark, warehouse_dir).read(name), sample_dir, name
    )


@pytest.mark.parametrize("name", WAREHOUSE_READERS)
def test_job_matches_definition_on_stored_marts(spark, sample_dir, warehouse_dir, name):
    assert_matches_definition(
        JOBS[name](spark, sample_dir, warehouse_dir=warehouse_dir), sample_dir, name
    )
