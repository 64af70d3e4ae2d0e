"""Fact tables of the financial mart.

Hash keys are several times longer than the source IDs and don't compress, so they are added as late as possible.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import (
    CALENDAR_END,
    CALENDAR_START,
    FIXED_PRICE,
    TIME_AND_MATERIAL,
)
from martwright.functions.dates import date_key, year_month
from martwright.functions.keys import hash_key
from martwright.functions.measures import (
    REVENUE_TYPE,
    clip_at_zero,
    margin_pct,
    coalesce_zero,
    annual_to_hourly,
    total,
)
from martwright.marts.financial.dimensions import current_project_keys
from martwright.marts.financial.ledger import PROJECT_MONTH_KEYS
from martwright.operators.rows import join_dimension
from martwright.operators.temporal import explode_months, interval_join

LEDGER_AMOUNTS = ["revenue_recognized", "labor_cost", "expense_cost"]


def with_reporting_period(projects: DataFrame, as_of: date) -> DataFrame:
    """Add each project's ``first_day`` and ``last_day``, clamped to the calendar range and ``as_of``.

    Actual dates take precedence over planned dates. A project with no end date is treated as ongoing; one with
    no start date gets a null ``first_day``.
    """
    start = F.coalesce("actual_start_date", "planned_start_date")
    end = F.coalesce("actual_end_date", "planned_end_date")
    return projects.withColumns(
        {
            "first_day": F.when(start < CALENDAR_START, CALENDAR_START).otherwise(
                start
            ),
            "last_day": F.least(end, F.lit(min(as_of, CALENDAR_END))),
        }
    )


def reporting_months(
    projects: DataFrame, as_of: date, include_partial: bool = False
) -> DataFrame:
    """Return one row per project and month end in its reporting period, including months with no activity.

    A final month that the period only partly covers is excluded by default. With ``include_partial`` it is
    kept and flagged ``is_partial``.
    """
    months = explode_months(
        with_reporting_period(projects, as_of),
        F.col("first_day"),
        F.col("last_day"),
        "month",
    )
    months = months.withColumn("month_end", F.last_day("month")).withColumns(
        {
            "month_key": date_key("month_end"),
            "year_month": year_month("month_end"),
            "is_partial": F.expr("month_end > last_day"),
        }
    )
    return months if include_partial else months.filter("NOT is_partial")


def build_financial_snapshot(
    months: DataFrame, ledger: DataFrame, project_dim: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute revenue, cost, running totals and forecasts per reporting month, excluding deleted projects.

    The forecast assumes that the remaining budget will be spent in full. Profit is based on contract value for
    fixed-price projects and on cumulative revenue for all others. ``extra_columns`` lists additional
    columns of ``months`` to pass through.
    """
    cumulative_window = (
        Window.partitionBy("project_id")
        .orderBy("month_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fixed_price_value = F.when(
        F.col("project_type") == FIXED_PRICE, F.col("contract_value")
    )
    running_totals = (
        months.join(ledger, PROJECT_MONTH_KEYS, "left")
        # Do this join second so the running-total window can reuse its shuffle.
        .join(
            current_project_keys(project_dim, "client_key", "business_unit_key"),
            "project_id",
        )
        .fillna(0, LEDGER_AMOUNTS)
        .withColumn("total_cost", F.expr("labor_cost + expense_cost"))
        .withColumns(
            {
                "cumulative_revenue": F.sum("revenue_recognized")
                .over(cumulative_window)
                .cast(REVENUE_TYPE),
                "cumulative_cost": F.sum("total_cost").over(cumulative_window),
            }
        )
        .withColumn(
            "forecast_remaining_cost",
            clip_at_zero(coalesce_zero("estimated_budget") - F.col("cumulative_cost")),
        )
    )
    expected_cost = F.expr("cumulative_cost + forecast_remaining_cost")
    return running_totals.select(
        "project_id",
        "month_key",
        *extra_columns,
        "project_key",
        "client_key",
        "business_unit_key",
        "contract_value",
        "revenue_recognized",
        "cumulative_revenue",
        "labor_cost",
        "expense_cost",
        "total_cost",
        "cumulative_cost",
        "forecast_remaining_cost",
        expected_cost.alias("expected_total_cost"),
        (F.coalesce(fixed_price_value, "cumulative_revenue") - expected_cost).alias(
            "expected_profit"
        ),
        margin_pct(
            F.coalesce(F.nullifzero(fixed_price_value), "cumulative_revenue"),
            expected_cost,
        ).alias("profit_margin_pct"),
        "progress_pct",
    )


def labor_cost(
    time_log: DataFrame,
    salaries: DataFrame,
    deliverables: DataFrame,
    projects: DataFrame,
    billing_rates: DataFrame,
    project_dim: DataFrame,
    consultant_dim: DataFrame,
    title_dim: DataFrame,
    gather_months: bool = False,
) -> DataFrame:
    """Compute hours, cost and billing per consultant, deliverable and month, excluding deleted projects.

    Each row uses the rates in effect on its first work date, so after a mid-month raise this fact differs from the
    monthly ledger, which uses daily rates. Lookups are pre-joined to the salary periods and the
    deliverables, so the labor rows need only two joins. ``gather_months`` repartitions by month
    for the write, before the key and amount columns widen the rows.
    """
    monthly_hours = time_log.groupBy(
        "consultant_id", "deliverable_id", "year_month"
    ).agg(
        total("hours_worked").alias("hours_worked"),
        F.min("work_date").alias("first_day"),
    )
    # Each consultant version falls within its event's salary period, so one interval join resolves both.
    consultant_versions = consultant_dim.selectExpr(
        "record_id",
        "consultant_id AS version_of",
        "valid_from AS version_start",
        "valid_to AS version_end",
    )
    titles = title_dim.selectExpr("title_id", "title_id AS known_title")
    periods = salaries.join(consultant_versions, "record_id", "left").join(
        titles, "title_id", "left"
    )
    labor = (
        interval_join(monthly_hours, periods, "consultant_id", "first_day")
        .withColumn(
            "version_start", F.expr("if(first_day > version_end, NULL, version_start)")
        )
        .withColumn("month_key", date_key(F.last_day("first_day")))
        .join(
            _get_billing_terms(deliverables, projects, billing_rates, project_dim),
            "deliverable_id",
        )
        .withColumn("billing_rate", F.try_element_at("rates", F.col("title_id")))
    )
    if gather_months:
        # Sort while the rows are narrow so the writer doesn't have to sort the wide rows.
        labor = labor.hint("rebalance", "month_key").sortWithinPartitions("month_key")
    return labor.select(
        "consultant_id",
        "deliverable_id",
        "month_key",
        hash_key("version_of", "version_start").alias("consultant_key"),
        hash_key("deliverable_id").alias("deliverable_key"),
        "project_key",
        hash_key("known_title").alias("title_key"),
        "hours_worked",
        annual_to_hourly("salary").alias("internal_cost_rate"),
        annual_to_hourly(F.expr("hours_worked * salary")).alias("labor_cost_amount"),
        "billing_rate",
        F.expr("hours_worked * billing_rate")
        .cast(REVENUE_TYPE)
        .alias("billing_amount"),
    )


def _get_billing_terms(
    deliverables: DataFrame,
    projects: DataFrame,
    billing_rates: DataFrame,
    project_dim: DataFrame,
) -> DataFrame:
    """Return deliverables of existing projects with ``project_key`` and, for time-and-material, ``rates`` by title."""
    rates_by_title = F.map_from_entries(
        F.collect_set(F.struct("title_id", "billing_rate"))
    )
    billing_terms = (
        projects.join(current_project_keys(project_dim), "project_id", "left")
        .join(
            billing_rates.groupBy("project_id").agg(rates_by_title.alias("rates")),
            "project_id",
            "left",
        )
        .withColumn(
            "rates", F.when(F.col("project_type") == TIME_AND_MATERIAL, F.col("rates"))
        )
        .select("project_id", "project_key", "rates")
    )
    return join_dimension(
        deliverables.select("deliverable_id", "project_id"),
        billing_terms,
        "project_id",
        "inner",
    )


def project_expense(
    expenses: DataFrame,
    deliverables: DataFrame,
    project_dim: DataFrame,
    gather_months: bool = False,
) -> DataFrame:
    """Return every staged expense line with its dimension keys. Unmatched lines are kept with null keys.

    ``gather_months`` repartitions by month for the write, before the key columns widen the rows.
    """
    deliverable_lookup = deliverables.selectExpr(
        "deliverable_id", "deliverable_id AS known_deliverable"
    )
    expense_lines = join_dimension(
        expenses.join(deliverable_lookup, "deliverable_id", "left"),
        current_project_keys(project_dim),
        "project_id",
    )
    if gather_months:
        expense_lines = expense_lines.hint("rebalance", "year_month")
    return expense_lines.select(
        hash_key("expense_id").alias("expense_key"),
        "expense_id",
        F.col("expense_date_key").alias("date_key"),
        "project_key",
        hash_key("known_deliverable").alias("deliverable_key"),
        hash_key("category_name").alias("category_key"),
        "expense_amount",
        "is_billable",
        "description",
    )
