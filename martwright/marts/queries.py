"""Entry points for building individual mart tables from the exports in ``source_dir``.

Dimensions and facts are written to the warehouse in ``output_dir``, overwriting the previous version, and read
back; intermediate models are returned lazily. Upstream tables that supply dimension keys, including the project
history, are refreshed first. If ``output_dir`` is omitted, only the requested table is written, to a
new directory.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.conventions import DEFAULT_AS_OF
from martwright.marts import delivery
from martwright.marts.catalog import Marts
from martwright.marts.financial import dimensions, facts, ledger
from martwright.marts.warehouse import Warehouse
from martwright.plans.build import Build


def _build_and_read_table(
    name: str,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    if output_dir is None:
        return Warehouse(spark).replace(
            name, getattr(Marts.open(spark, source_dir, as_of=as_of), name)
        )
    build = Build.open(spark, source_dir, output_dir, as_of)
    build.store([name])
    return build.warehouse.read(name)


def project_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new project extract into the persisted SCD2 history and return the history."""
    history = Warehouse(spark, output_dir).history()
    history.catch_up(
        Marts.open(spark, source_dir).staged.project_extracts, one_by_one=True
    )
    return history.read()


def snapshot_projects(
    spark: SparkSession, source_dir: str, output_dir: str, run_at: datetime
) -> DataFrame:
    """Merge the current project table into the persisted history as of ``run_at`` and return the full run log."""
    history = Warehouse(spark, output_dir).history()
    history.apply(Marts.open(spark, source_dir).staged.projects, run_at)
    return history.run_log()


def project_run_log(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending extracts to the history and return the change counts for each run."""
    history = Warehouse(spark, output_dir).history()
    history.catch_up(Marts.open(spark, source_dir).staged.project_extracts)
    return history.run_log()


def fin_dim_project(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the financial project dimension, with one row per project version."""
    return _build_and_read_table("fin_dim_project", spark, source_dir, output_dir)


def fin_dim_client(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the financial client dimension, with each client's state and city."""
    return _build_and_read_table("fin_dim_client", spark, source_dir, output_dir)


def fin_dim_consultant(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the financial consultant dimension, with one version per hire, promotion or raise."""
    return _build_and_read_table("fin_dim_consultant", spark, source_dir, output_dir)


def fin_dim_deliverable(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the financial deliverable dimension, linked to each project's current version."""
    return _build_and_read_table("fin_dim_deliverable", spark, source_dir, output_dir)


def dim_expense_category(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the expense category dimension from expense lines that have a date."""
    return _build_and_read_table("dim_expense_category", spark, source_dir, output_dir)


def consultant_versions_with_layoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return consultant versions where a layoff closes the preceding version and marks it terminated."""
    staged = Marts.open(spark, source_dir).staged
    return dimensions.consultant_versions_with_layoffs(
        staged.career_events, staged.consultants
    )


def consultant_cost_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each consultant's internal hourly cost rate for every salary period."""
    return ledger.compute_cost_rates(Marts.open(spark, source_dir).staged.title_history)


def project_monthly_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hours and labor cost per project and month, using the salary in effect on each work date."""
    return Marts.open(spark, source_dir).monthly_labor


def project_monthly_expense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total and billable expenses per project and month."""
    return ledger.aggregate_monthly_expenses(
        Marts.open(spark, source_dir).staged.expenses
    )


def project_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per project and month, from fixed-price invoices or billed hours and expenses."""
    return Marts.open(spark, source_dir).monthly_revenue


def project_month_spine(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a date spine with one row per project and reporting month end."""
    months = Marts.open(spark, source_dir, as_of=as_of).reporting_months
    return months.select("project_id", "month_key", "month_end", "year_month")


def fact_project_financial_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Materialize each project's revenue, cost, running totals and forecast at every month end."""
    return _build_and_read_table(
        "fact_project_financial_snapshot", spark, source_dir, output_dir, as_of
    )


def financial_snapshot_inclusive_end(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the financial snapshot measures, including each project's final partial month."""
    marts = Marts.open(spark, source_dir, as_of=as_of)
    months = facts.reporting_months(marts.staged.projects, as_of, include_partial=True)
    return facts.build_financial_snapshot(
        months, marts.monthly_ledger, marts.fin_dim_project, "is_partial"
    ).select(
        "project_id",
        "month_key",
        "is_partial",
        "revenue_recognized",
        "cumulative_revenue",
        "total_cost",
        "cumulative_cost",
        "forecast_remaining_cost",
        "expected_profit",
        "profit_margin_pct",
    )


def fact_labor_cost(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize hours, cost and billing per consultant, deliverable and month."""
    return _build_and_read_table("fact_labor_cost", spark, source_dir, output_dir)


def fact_project_expense(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize every expense line that has a date, with its dimension keys."""
    return _build_and_read_table("fact_project_expense", spark, source_dir, output_dir)


def dim_business_unit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the business unit dimension, with both sequential and hash surrogate keys."""
    return _build_and_read_table("dim_business_unit", spark, source_dir, output_dir)


def dim_client(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the delivery client dimension, with surrogate keys in ID order."""
    return _build_and_read_table("dim_client", spark, source_dir, output_dir)


def dim_project(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the delivery project dimension (current state only), with surrogate keys in ID order."""
    return _build_and_read_table("dim_project", spark, source_dir, output_dir)


def dim_deliverable(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the delivery mart's deliverable dimension, with surrogate keys in ID order."""
    return _build_and_read_table("dim_deliverable", spark, source_dir, output_dir)


def dim_date(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the date dimension, with one row per month that has booked hours or expenses."""
    return _build_and_read_table("dim_date", spark, source_dir, output_dir)


def deliverable_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hours and expenses for every deliverable and month that has either."""
    marts = Marts.open(spark, source_dir)
    return delivery.monthly_activity(
        marts.deliverable_bookings, marts.staged.deliverables
    )


def fact_project_delivery_snapshot(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each deliverable's effort, remaining hours and delay for every active month."""
    return _build_and_read_table(
        "fact_project_delivery_snapshot", spark, source_dir, output_dir
    )


def dim_title(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the title dimension, with keys and seniority ranks for both HR and finance."""
    return _build_and_read_table("dim_title", spark, source_dir, output_dir)


def dim_consultant(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the HR consultant dimension, with hire and termination dates and the latest title and salary."""
    return _build_and_read_table("dim_consultant", spark, source_dir, output_dir)


def consultant_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hours, pay and promotions with exactly one row per consultant and month, so measures are additive."""
    return Marts.open(spark, source_dir).workforce_months


def fact_hr_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize hours, utilization, pay, promotions and headcount per consultant and month."""
    return _build_and_read_table("fact_hr_monthly", spark, source_dir, output_dir)
