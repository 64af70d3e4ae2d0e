"""Alternative costing and revenue recognition methods, for comparison with the financial mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import FIXED_PRICE
from martwright.functions.dates import year_month
from martwright.functions.measures import (
    AMOUNT_TYPE,
    EXACT_SHARE_TYPE,
    coalesce_zero,
    annual_to_hourly,
    safe_divide,
    total,
    sum_or_zero,
)
from martwright.marts.catalog import Marts
from martwright.marts.financial.ledger import (
    PROJECT_MONTH_KEYS,
    invoices,
    labor_agg_exprs,
    project_hours,
)
from martwright.operators.lineage import materialize
from martwright.operators.rows import join_dimension, union_by_name
from martwright.operators.sizing import compute_with_small_partitions


def forecast_cost_to_complete(marts: Marts) -> DataFrame:
    """Forecast remaining cost per reporting month as remaining planned hours times the average cost rate to date.

    Includes all hours booked through that month, even those from before the project's start date.
    """
    hours_df = project_hours(
        marts.staged.time_log, marts.salary_periods, marts.staged.deliverables
    )
    reporting_months_df = marts.reporting_months.select(
        *PROJECT_MONTH_KEYS, "month_key", "planned_hours"
    )
    monthly_df = (
        union_by_name([hours_df, reporting_months_df])
        .groupBy(*PROJECT_MONTH_KEYS)
        .agg(
            *labor_agg_exprs(),
            F.max("month_key").alias("month_key"),
            F.max("planned_hours").alias("planned_hours")
        )
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("year_month")
    cumulative_hours = coalesce_zero(F.sum("hours").over(cumulative_window)).cast(
        AMOUNT_TYPE
    )
    cumulative_cost = annual_to_hourly(
        coalesce_zero(F.sum("salary_hours").over(cumulative_window))
    )
    cumulative_df = monthly_df.select(
        "project_id",
        "month_key",
        cumulative_hours.alias("cumulative_hours"),
        cumulative_cost.alias("cumulative_labor_cost"),
        F.when(
            cumulative_hours > 0, safe_divide(cumulative_cost, cumulative_hours)
        ).alias("avg_cost_rate"),
        (F.col("planned_hours") - cumulative_hours)
        .cast(AMOUNT_TYPE)
        .alias("remaining_hours"),
    )
    remaining_cost = F.expr("remaining_hours * avg_cost_rate")
    return cumulative_df.filter("month_key IS NOT NULL").withColumn(
        "forecast_remaining_cost", remaining_cost
    )


def compute_revenue_by_progress(marts: Marts) -> DataFrame:
    """Recognize fixed-price revenue as the progress since the previous extract times this extract's contract value.

    A decrease in progress yields negative revenue. A contract value change does not restate earlier extracts.
    """
    fixed_price_df = marts.staged.project_extracts.filter(
        F.col("project_type") == FIXED_PRICE
    )
    extracts_df = (
        fixed_price_df.select(
            "project_id", "extracted_at", "contract_value", "progress_pct"
        )
        .dropna()
        .distinct()
    )
    extract_window = Window.partitionBy("project_id").orderBy("extracted_at")
    progress_change = (
        F.col("progress_pct") - F.lag("progress_pct", 1, 0).over(extract_window)
    ).cast("decimal(8,2)")
    return (
        extracts_df.withColumn("progress_change", progress_change)
        .withColumn(
            "revenue_recognized",
            F.expr("progress_change * 0.01 * contract_value").cast(EXACT_SHARE_TYPE),
        )
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue_recognized").over(extract_window).cast(EXACT_SHARE_TYPE),
        )
        .drop("contract_value", "progress_pct")
    )


def compute_unbilled_revenue(marts: Marts) -> DataFrame:
    """Compute monthly earned revenue, invoiced revenue and the unbilled balance for each fixed-price project.

    Each extract row earns the deliverable's progress since its previous extract on a fixed-price project, using the
    price and project on that row. The balance is negative while cumulative invoices exceed earned revenue.
    """
    staging = marts.staged
    fixed_price_df = staging.projects.filter(F.col("project_type") == FIXED_PRICE)
    extracts_df = (
        staging.deliverable_extracts.select(
            "deliverable_id", "extracted_at", "project_id", "price", "progress_pct"
        )
        .dropna()
        .join(fixed_price_df, "project_id", "left_semi")
        .distinct()
    )
    extract_window = Window.partitionBy("deliverable_id").orderBy("extracted_at")
    progress_change = (
        F.col("progress_pct") - F.lag("progress_pct", 1, 0).over(extract_window)
    ).cast("decimal(8,2)")
    earned_df = extracts_df.withColumn("change", progress_change).select(
        "project_id",
        year_month("extracted_at").alias("year_month"),
        F.expr("change * 0.01 * price AS earned"),
    )
    combined_df = union_by_name(
        [
            earned_df,
            invoices(staging.deliverables).join(
                fixed_price_df, "project_id", "left_semi"
            ),
        ]
    )
    monthly_df = combined_df.groupBy(*PROJECT_MONTH_KEYS).agg(
        sum_or_zero("earned", EXACT_SHARE_TYPE).alias("earned_revenue"),
        sum_or_zero("invoiced").alias("invoiced_revenue"),
    )
    balance = F.expr(
        "sum(earned_revenue - invoiced_revenue) OVER (PARTITION BY project_id ORDER BY year_month)"
    )
    return monthly_df.withColumn("unbilled_balance", balance.cast(EXACT_SHARE_TYPE))


def compute_cost_rates_over_all_hours(marts: Marts) -> DataFrame:
    """Compute each consultant's monthly pay per hour of project and non-billable time, and the cost of each.

    The rate is null for months with no pay or with non-positive total hours.
    """
    staging = marts.staged
    reports_df = staging.hours_reports.withColumn(
        "year_month", year_month("report_date")
    )
    monthly_df = (
        union_by_name([staging.payroll, staging.time_log, reports_df])
        .dropna(subset=["consultant_id", "year_month"])
        .groupBy("consultant_id", "year_month")
        .agg(
            total("amount").alias("paid_amount"),
            sum_or_zero("hours_worked").alias("project_hours"),
            sum_or_zero("non_billable_hours").alias("non_billable_hours"),
        )
    )
    total_hours = F.expr("project_hours + non_billable_hours")
    return monthly_df.withColumn(
        "hourly_cost_rate",
        F.when(total_hours > 0, safe_divide("paid_amount", total_hours)),
    ).selectExpr(
        "*",
        "hourly_cost_rate * project_hours AS project_cost",
        "hourly_cost_rate * non_billable_hours AS non_billable_cost",
    )


def allocate_payroll_to_projects(marts: Marts) -> DataFrame:
    """Allocate each consultant's actual monthly pay to projects in proportion to the hours booked.

    Hours on unknown deliverables absorb their share of the pay but are not attributed to any project. Hours in
    months with no pay or with non-positive total hours are reported as ``unrated_hours``.
    """
    consultant_month_keys = ["consultant_id", "year_month"]
    booked_df = materialize(
        marts.staged.time_log.groupBy(*consultant_month_keys, "deliverable_id").agg(
            F.sum("hours_worked").alias("hours")
        )
    )
    rates_df = (
        union_by_name(
            [booked_df, marts.staged.payroll.select(*consultant_month_keys, "amount")]
        )
        .groupBy(*consultant_month_keys)
        .agg(
            F.when(
                F.sum("hours") > 0, safe_divide(F.sum("amount"), F.sum("hours"))
            ).alias("rate")
        )
    )
    return (
        join_dimension(booked_df, rates_df, consultant_month_keys)
        .join(
            marts.staged.deliverables.select("deliverable_id", "project_id"),
            "deliverable_id",
        )
        .groupBy(*PROJECT_MONTH_KEYS)
        .agg(
            sum_or_zero("hours").alias("total_hours"),
            sum_or_zero(F.expr("hours * rate"), "double").alias("labor_cost"),
            sum_or_zero(F.expr("if(rate IS NULL, hours, NULL)")).alias("unrated_hours"),
        )
    )


def compute_cross_unit_labor(marts: Marts) -> DataFrame:
    """Aggregate monthly hours and labor cost by the consultant's business unit and the project's business unit."""
    staging = marts.staged
    return compute_with_small_partitions(
        project_hours(
            staging.time_log,
            marts.salary_periods,
            staging.deliverables,
            "consultant_id",
        )
        .join(
            staging.projects.selectExpr(
                "project_id", "business_unit_id AS project_unit_id"
            ),
            "project_id",
        )
        .groupBy("consultant_id", "project_unit_id", "year_month")
        .agg(*labor_agg_exprs())
        .join(
            staging.consultants.selectExpr(
                "consultant_id", "business_unit_id AS staff_unit_id"
            ),
            "consultant_id",
        )
        .groupBy("staff_unit_id", "project_unit_id", "year_month")
        .agg(
            F.count("*").alias("consultants"),
            sum_or_zero("hours").alias("hours_worked"),
            annual_to_hourly(coalesce_zero(F.sum("salary_hours"))).alias("labor_cost"),
        )
    )
