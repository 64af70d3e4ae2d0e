"""Reports on project change history and delivery performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import AMOUNT_TYPE, total, sum_or_zero
from martwright.marts.catalog import Marts
from martwright.marts.history import TRACKED_COLUMNS
from martwright.operators.rows import get_latest_per_key
from martwright.operators.temporal import interval_join


def build_change_log(marts: Marts) -> DataFrame:
    """Compare each project version with the previous one. Versions that follow a validity gap are excluded."""
    window = Window.partitionBy("project_id").orderBy("valid_from")
    with_previous = marts.project_snapshot.withColumn(
        "old", F.lag(F.struct("valid_to", *TRACKED_COLUMNS)).over(window)
    )
    changed_columns = [
        F.expr(f"if({name} <=> old.{name}, NULL, '{name}')") for name in TRACKED_COLUMNS
    ]
    return with_previous.filter("old.valid_to = valid_from").select(
        "project_id",
        F.col("valid_from").alias("changed_at"),
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        F.col("old.project_status").alias("old_status"),
        F.col("project_status").alias("new_status"),
        F.expr("estimated_budget - old.estimated_budget")
        .cast(AMOUNT_TYPE)
        .alias("budget_change"),
        F.datediff("planned_end_date", "old.planned_end_date").alias("end_shift_days"),
    )


def aggregate_hours_by_version(marts: Marts) -> DataFrame:
    """Sum logged hours by the project version that was valid at the start of the work date, if any."""
    daily_hours = marts.staged.time_log.groupBy("deliverable_id", "work_date").agg(
        F.count("*").alias("entries"), F.sum("hours_worked").alias("hours")
    )
    project_lookup = marts.staged.deliverables.select(
        "deliverable_id", "project_id"
    ).filter("project_id IS NOT NULL")
    # A version covers the dates whose midnight falls within [valid_from, valid_to).
    version_ranges = marts.project_snapshot.selectExpr(
        "project_id",
        "valid_from AS opened_at",
        "scd_id AS project_key",
        "project_status",
        "date(valid_from - INTERVAL 1 MICROSECOND) + 1 AS valid_from",
        "date(valid_to - INTERVAL 1 MICROSECOND) AS valid_to",
    )
    return (
        interval_join(
            daily_hours.join(project_lookup, "deliverable_id"),
            version_ranges,
            "project_id",
            "work_date",
        )
        .groupBy(
            "project_id",
            F.col("opened_at").alias("valid_from"),
            "project_key",
            "project_status",
        )
        .agg(F.sum("entries").alias("entries"), total("hours").alias("hours_worked"))
    )


def build_scorecard(marts: Marts) -> DataFrame:
    """Join each project's latest financial snapshot with its delivery status.

    The two marts have different keys and grains, so each is reduced to one row per project ID before the join.
    """
    financials = marts.fact_project_financial_snapshot.select(
        "project_id",
        "month_key",
        "cumulative_revenue",
        "cumulative_cost",
        "expected_profit",
    )
    deliverable_metrics = marts.delivery_status.groupBy(
        "project_id", "deliverable_id"
    ).agg(
        F.sum("actual_hours").alias("hours"),
        F.max_by("is_delayed", "month_start_date").alias("is_delayed"),
        F.max_by("forecast_hours_remaining", "month_start_date").alias("remaining"),
    )
    project_metrics = deliverable_metrics.groupBy("project_id").agg(
        F.count("*").alias("active_deliverables"),
        total("hours").alias("actual_hours"),
        F.sum("is_delayed").alias("delayed_deliverables"),
        total("remaining").alias("hours_remaining"),
    )
    return (
        marts.staged.projects.select("project_id", "project_status")
        .join(
            get_latest_per_key(financials, ["project_id"], ["month_key"]),
            "project_id",
            "left",
        )
        .join(project_metrics, "project_id", "left")
        .fillna(0, project_metrics.columns[1:])
    )


def compute_delay_trend(marts: Marts) -> DataFrame:
    """Compute the monthly delay rate and delay duration of each business unit's active deliverables."""
    is_delayed = F.col("is_delayed") == 1
    delay_days = F.when(is_delayed, F.col("schedule_variance_days"))
    return marts.delivery_status.groupBy("business_unit_id", "month_start_date").agg(
        F.count("*").alias("active_deliverables"),
        F.count_if(is_delayed).alias("delayed_deliverables"),
        F.avg("is_delayed").alias("delayed_share"),
        F.avg(delay_days).alias("avg_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
        sum_or_zero(F.when(is_delayed, F.col("actual_hours"))).alias(
            "hours_on_delayed"
        ),
    )
