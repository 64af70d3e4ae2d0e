"""Delivery performance against point-in-time plan baselines, which exist only in the deliverable extracts.

The delivery mart applies current progress to all past months and measures delay against the current due date.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.dates import year_month
from martwright.functions.measures import (
    AMOUNT_TYPE,
    EXACT_SHARE_TYPE,
    safe_divide,
    sum_or_zero,
)
from martwright.marts.financial.ledger import PROJECT_MONTH_KEYS
from martwright.operators.rows import union_by_name
from martwright.sources.staging import Staging


def earned_hours(staging: Staging) -> DataFrame:
    """Compare each project's earned hours with its booked hours, monthly and cumulatively.

    A deliverable's earned hours are its progress times its planned hours, from the latest extract that has both.
    Earned and booked hours are attributed to the deliverable's current project. An ``efficiency`` below 1 means
    that the work takes more hours than planned; it is null until hours have been booked.
    """
    extracts_df = _deduplicate_deliverable_extracts(
        staging, "planned_hours", "progress_pct"
    ).dropna()
    earned_to_date = F.expr("progress_pct * 0.01 * planned_hours")
    earned_df = extracts_df.select(
        "deliverable_id",
        year_month("extracted_at").alias("year_month"),
        (
            earned_to_date - F.lag(earned_to_date, 1, 0).over(_extract_order_window())
        ).alias("earned"),
    )
    booked_df = staging.time_log.groupBy("deliverable_id", "year_month").agg(
        F.sum("hours_worked").alias("booked")
    )
    monthly_df = (
        union_by_name([earned_df, booked_df])
        .join(
            staging.deliverables.select("deliverable_id", "project_id").dropna(),
            "deliverable_id",
        )
        .groupBy(*PROJECT_MONTH_KEYS)
        .agg(
            sum_or_zero("earned", EXACT_SHARE_TYPE).alias("earned_hours"),
            sum_or_zero("booked").alias("booked_hours"),
        )
    )
    cumulative_window = Window.partitionBy("project_id").orderBy("year_month")
    cumulative_earned, cumulative_booked = (
        F.sum(name).over(cumulative_window) for name in ("earned_hours", "booked_hours")
    )
    return monthly_df.withColumns(
        {
            "cumulative_earned_hours": cumulative_earned.cast(EXACT_SHARE_TYPE),
            "cumulative_booked_hours": cumulative_booked.cast(AMOUNT_TYPE),
            "efficiency": F.when(
                cumulative_booked > 0, safe_divide(cumulative_earned, cumulative_booked)
            ),
        }
    )


def find_due_date_revisions(staging: Staging) -> DataFrame:
    """Find deliverables whose due date changed between extracts, and flag changes that hide a late submission.

    Extracts with a null or unparseable due date are skipped. ``hides_delay`` is true if the submission date is
    after the first due date but on or before the latest.
    """
    due_dates_df = _deduplicate_deliverable_extracts(staging, "due_date").dropna()
    due_date_changed = F.col("due_date") != F.lag("due_date").over(
        _extract_order_window()
    )
    revisions_df = (
        due_dates_df.withColumn("moved", due_date_changed)
        .groupBy("deliverable_id")
        .agg(
            F.count_if("moved").alias("revisions"),
            F.min_by("due_date", "extracted_at").alias("first_due_date"),
            F.max_by("due_date", "extracted_at").alias("latest_due_date"),
        )
        .filter("revisions > 0")
    )
    return revisions_df.join(staging.deliverables, "deliverable_id", "left").selectExpr(
        *revisions_df.columns,
        "datediff(latest_due_date, first_due_date) AS days_moved",
        "project_id",
        "submission_date",
        "(submission_date > first_due_date AND submission_date <= latest_due_date) IS TRUE AS hides_delay",
    )


def _deduplicate_deliverable_extracts(staging: Staging, *columns: str) -> DataFrame:
    """Select ``columns`` for each deliverable and extract, dropping duplicate rows."""
    return staging.deliverable_extracts.select(
        "deliverable_id", "extracted_at", *columns
    ).distinct()


def _extract_order_window() -> WindowSpec:
    return Window.partitionBy("deliverable_id").orderBy("extracted_at")
