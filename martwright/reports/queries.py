"""Business reports.

If ``warehouse_dir`` is given, a report reads the marts stored there. Otherwise it derives them from the raw exports.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.conventions import DEFAULT_AS_OF, LAST_FULL_YEAR
from martwright.marts.catalog import Marts
from martwright.reports import (
    baselines,
    costing,
    distributions,
    financial,
    projects,
    workforce,
)


def billable_expense_by_category_source(
    spark: SparkSession, source_dir: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return a year's billable expenses by category, computed from the raw export."""
    return financial.compute_billable_expense_from_source(
        Marts.open(spark, source_dir).sources, year
    )


def billable_expense_by_category_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = LAST_FULL_YEAR,
) -> DataFrame:
    """Return a year's billable expenses by category, from the expense fact and its category and date dimensions."""
    return financial.compute_billable_expense_from_mart(
        Marts.open(spark, source_dir, warehouse_dir), year
    )


def ytd_margin_by_project_type(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return year-to-date revenue, cost and margin per project type."""
    return financial.compute_margin_by_project_type(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def business_unit_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return monthly revenue, monthly cost and year-to-date revenue per business unit."""
    return financial.compute_revenue_by_business_unit(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def business_unit_overhead_margin(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each business unit's monthly profit and margin after indirect costs."""
    return financial.compute_margin_after_overhead(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def client_profitability(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each client's yearly revenue, cost and margin, ranked by revenue within its state."""
    return financial.compute_client_profitability(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def budget_overruns(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return projects that exceeded their budget, with the first overrun month and the latest cumulative cost."""
    return financial.find_budget_overruns(
        Marts.open(spark, source_dir, warehouse_dir, as_of)
    )


def billing_margin_by_title(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return quarterly billing, labor cost and margin per title for time-and-material work."""
    return financial.compute_billing_margin_by_title(
        Marts.open(spark, source_dir, warehouse_dir)
    )


def uninvoiced_work_aging(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return submitted but uninvoiced fixed-price work by client and aging bucket."""
    return financial.summarize_uninvoiced_work(
        Marts.open(spark, source_dir, as_of=as_of)
    )


def forecast_cost_by_remaining_hours(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each project's cost to complete as its remaining planned hours times the average cost rate to date."""
    return costing.forecast_cost_to_complete(Marts.open(spark, source_dir, as_of=as_of))


def progress_based_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return fixed-price revenue recognized by progress between extracts rather than by invoices."""
    return costing.compute_revenue_by_progress(Marts.open(spark, source_dir))


def unbilled_revenue_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return progress-based revenue versus invoiced amounts for fixed-price projects, with a running balance."""
    return costing.compute_unbilled_revenue(Marts.open(spark, source_dir))


def cost_rates_with_non_billable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each consultant's monthly cost rate over all hours, with pay split into project and non-billable cost."""
    return costing.compute_cost_rates_over_all_hours(Marts.open(spark, source_dir))


def payroll_based_labor_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly project labor cost based on actual payroll rather than salaries."""
    return costing.allocate_payroll_to_projects(Marts.open(spark, source_dir))


def cross_unit_labor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly hours and labor cost by the consultant's business unit and the project's business unit."""
    return costing.compute_cross_unit_labor(Marts.open(spark, source_dir))


def project_change_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return changes in status, budget and planned end date between consecutive project versions."""
    return projects.build_change_log(Marts.open(spark, source_dir, warehouse_dir))


def hours_by_project_version(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return logged hours by the project version that was valid on the work date."""
    return projects.aggregate_hours_by_version(
        Marts.open(spark, source_dir, warehouse_dir)
    )


def project_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return each project's latest financial snapshot joined with its delivery status."""
    return projects.build_scorecard(Marts.open(spark, source_dir, warehouse_dir, as_of))


def delivery_delay_trend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the rate and duration of delivery delays by business unit and month."""
    return projects.compute_delay_trend(Marts.open(spark, source_dir, warehouse_dir))


def project_earned_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's progress-based earned hours versus logged hours, by month."""
    return baselines.earned_hours(Marts.open(spark, source_dir).staged)


def deliverable_due_date_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deliverables with a revised due date, and those that are on time only because of the revision."""
    return baselines.find_due_date_revisions(Marts.open(spark, source_dir).staged)


def utilization_rollup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly utilization and payroll for the firm, each business unit and each title within a unit."""
    return workforce.compute_utilization_rollup(
        Marts.open(spark, source_dir, warehouse_dir)
    )


def headcount_movement(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return monthly headcount, hires, terminations and promotions per unit for the as-of year and two prior years."""
    marts = Marts.open(spark, source_dir, warehouse_dir, as_of)
    return workforce.compute_headcount_movement(marts, since=date(as_of.year - 2, 1, 1))


def bench_spells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return periods of consecutive months in which an employed consultant had low billable hours, with payroll."""
    return workforce.find_bench_periods(Marts.open(spark, source_dir, warehouse_dir))


def approx_active_consultants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the approximate distinct count of consultants who worked for each business unit, per month and year."""
    return distributions.active_consultants(Marts.open(spark, source_dir).staged)


def approx_expense_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate expense percentiles per category and year, as a basis for approval limits."""
    return distributions.compute_expense_percentiles(
        Marts.open(spark, source_dir).staged
    )


def approx_time_entry_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return time entry lag percentiles per month, to help decide when a month can be closed."""
    return distributions.compute_time_entry_lag(Marts.open(spark, source_dir).staged)
