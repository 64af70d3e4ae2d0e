"""Data quality and reconciliation jobs.

Jobs read the stored marts when ``warehouse_dir`` is given, and otherwise compute them from the source exports.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.conventions import DEFAULT_AS_OF, LAST_FULL_YEAR
from martwright.marts.catalog import Marts
from martwright.plans.build import Build
from martwright.quality import reconciliation, suites
from martwright.quality.checks import Check, run_checks, get_checked_tables
from martwright.sources.reader import Sources


def _run_mart_checks(marts: Marts, checks: Sequence[Check]) -> DataFrame:
    return run_checks(marts.tables(*get_checked_tables(checks)), checks)


def source_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the raw exports for duplicate ids, orphaned foreign keys and invalid values before a build."""
    sources = Sources(spark, source_dir)
    return run_checks(
        {name: sources[name] for name in get_checked_tables(suites.SOURCE_CHECKS)},
        suites.SOURCE_CHECKS,
    )


def financial_mart_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that the financial mart's keys and fact grains are unique, so that no amount is double-counted."""
    return _run_mart_checks(
        Marts.open(spark, source_dir, warehouse_dir), suites.FINANCIAL_CHECKS
    )


def delivery_mart_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that the delivery mart's keys and ids are non-null and unique."""
    return _run_mart_checks(
        Marts.open(spark, source_dir, warehouse_dir), suites.DELIVERY_CHECKS
    )


def hr_mart_tests(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the HR mart for nulls, duplicate keys, orphaned foreign keys and invalid flag values."""
    return _run_mart_checks(
        Marts.open(spark, source_dir, warehouse_dir), suites.HR_CHECKS
    )


def expense_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Reconcile a year's billable expense by category between the source and the stored star schema, to the cent.

    Without ``warehouse_dir``, the tables are built and stored first so the write/read round trip is also checked.
    """
    if warehouse_dir is None:
        build = Build.open(spark, source_dir)
        build.store(["fact_project_expense", "dim_expense_category", "fin_dim_date"])
        warehouse_dir = build.warehouse.folder
    return reconciliation.reconcile_billable_expense(
        Marts.open(spark, source_dir, warehouse_dir), year
    )


def mart_row_fidelity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare row counts and ids for the mart tables that should map one-to-one to a source table."""
    return reconciliation.reconcile_source_rows(
        Marts.open(spark, source_dir, warehouse_dir)
    )


def financial_star_integrity(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Count null keys, orphan rows and unused dimension members for each fact foreign key in the financial mart."""
    return reconciliation.check_referential_integrity(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def ytd_labor_cost_reconciliation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare year-to-date labor cost between the source, the labor fact and the financial snapshot."""
    return reconciliation.reconcile_ytd_labor_cost(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def payroll_salary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each consultant's monthly pay with the salary used to derive cost rates."""
    return reconciliation.reconcile_payroll_with_salary(Marts.open(spark, source_dir))


def reported_hours_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the billable hours reported to HR with the hours logged, per consultant and month."""
    return reconciliation.reconcile_reported_hours(Marts.open(spark, source_dir))


def unpriced_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify the logged hours that the financial mart drops, cannot cost or cannot bill."""
    return reconciliation.classify_unpriced_labor(Marts.open(spark, source_dir))


def amounts_outside_snapshot(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List the revenue and cost excluded from the financial snapshot, with the exclusion reason."""
    return reconciliation.find_amounts_outside_snapshot(
        Marts.open(spark, source_dir, as_of=as_of)
    )


def repeated_expense_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate expenses (re-exported or claimed again) and the amount by which they overstate project cost."""
    return reconciliation.find_duplicate_claims(Marts.open(spark, source_dir))
