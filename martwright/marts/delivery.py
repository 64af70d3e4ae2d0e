"""The delivery mart: deliverable effort, spending and schedule. Surrogate keys are sequential, starting at 1.

The project and deliverable dimensions mirror the source, so their dates remain strings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import COMPLETED
from martwright.functions.dates import date_key, month_start
from martwright.functions.keys import hash_key
from martwright.functions.measures import AMOUNT_TYPE, clip_at_zero, sum_or_zero
from martwright.operators.numbering import add_row_number_small, add_row_number
from martwright.operators.rows import filter_valid_dates, union_by_name
from martwright.sources.staging import renamed

_BOOKED_MEASURES = (
    "actual_hours",
    "actual_expenses",
    "billable_expenses",
    "non_billable_expenses",
)
_DIMENSION_KEYS = ("project_key", "deliverable_key", "client_key", "business_unit_key")


def _with_surrogate_key(df: DataFrame, entity: str, *attributes: str) -> DataFrame:
    selected_df = df.selectExpr(f"{entity}_id", *attributes)
    keyed_df = add_row_number(selected_df, [f"{entity}_id"], f"{entity}_key")
    return keyed_df.selectExpr(
        f"{entity}_id", f"{entity}_key", *selected_df.columns[1:]
    )


def business_unit_dimension(business_units: DataFrame) -> DataFrame:
    """Build the business unit dimension with a sequential surrogate key and the financial mart's ``hash_key``."""
    return add_row_number_small(
        business_units, "business_unit_id", "business_unit_key"
    ).select(
        "business_unit_id",
        "business_unit_key",
        hash_key("business_unit_id").alias("hash_key"),
        "business_unit_name",
    )


def client_dimension(raw_clients: DataFrame) -> DataFrame:
    """Build the client dimension from the raw export, assigning surrogate keys in id order."""
    return _with_surrogate_key(
        renamed(raw_clients, "client"),
        "client",
        "client_name",
        "location_id",
        "phone_number",
        "email",
    )


def project_dimension(raw_projects: DataFrame) -> DataFrame:
    """Build the project dimension from the raw export, assigning surrogate keys in id order."""
    return _with_surrogate_key(
        renamed(raw_projects, "project"),
        "project",
        "project_name",
        "project_type",
        "project_status",
        "client_id",
        "business_unit_id",
        "planned_start_date",
        "planned_end_date",
        "actual_start_date",
        "actual_end_date",
        "planned_hours",
        "estimated_budget",
        "progress_pct AS project_progress",
    )


def deliverable_dimension(raw_deliverables: DataFrame) -> DataFrame:
    """Build the deliverable dimension from the raw export, assigning surrogate keys in id order."""
    return _with_surrogate_key(
        renamed(raw_deliverables, "deliverable"),
        "deliverable",
        "project_id",
        "deliverable_name",
        "deliverable_status",
        "planned_start_date",
        "actual_start_date",
        "due_date",
        "submission_date",
        "invoiced_date",
        "planned_hours",
        "price",
        "progress_pct AS deliverable_progress",
    )


def month_dimension(raw_time_log: DataFrame, raw_expenses: DataFrame) -> DataFrame:
    """Build one row per month with booked hours or expenses. Date strings are deduplicated before parsing."""
    raw_dates = (
        raw_time_log.selectExpr("work_date AS day")
        .union(raw_expenses.select("expense_date"))
        .distinct()
    )
    months = (
        filter_valid_dates(raw_dates, "day")
        .select(month_start("day").alias("month_start_date"))
        .distinct()
    )
    return months.select(
        date_key("month_start_date").alias("date_key"),
        "month_start_date",
        F.month("month_start_date").alias("month"),
        F.quarter("month_start_date").alias("quarter"),
        F.year("month_start_date").alias("year"),
    )


def monthly_bookings(
    time_log: DataFrame, expenses: DataFrame, deliverables: DataFrame
) -> DataFrame:
    """Aggregate hours and expenses by deliverable id and month, for months that have either.

    An expense is included only if its project matches the deliverable's. ``expenses`` must still have the
    source's integer ``is_billable`` flag: values other than 1 and 0 are neither billable nor non-billable.
    """
    matched_expenses = expenses.join(
        deliverables, ["deliverable_id", "project_id"], "left_semi"
    )
    bookings = union_by_name(
        [
            time_log.selectExpr("deliverable_id", "work_date AS day", "hours_worked"),
            matched_expenses.selectExpr(
                "deliverable_id", "expense_date AS day", "expense_amount", "is_billable"
            ),
        ]
    )
    grouped = bookings.filter("day IS NOT NULL").groupBy(
        "deliverable_id", month_start("day").alias("month_start_date")
    )
    return grouped.agg(
        sum_or_zero("hours_worked").alias("actual_hours"),
        sum_or_zero("expense_amount").alias("actual_expenses"),
        sum_or_zero(F.expr("if(is_billable = 1, expense_amount, NULL)")).alias(
            "billable_expenses"
        ),
        sum_or_zero(F.expr("if(is_billable = 0, expense_amount, NULL)")).alias(
            "non_billable_expenses"
        ),
    )


def monthly_activity(bookings: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Return the monthly bookings that match a deliverable, with its project id."""
    matched_df = bookings.join(deliverables, "deliverable_id")
    return matched_df.select(
        "deliverable_id", "month_start_date", "project_id", *_BOOKED_MEASURES
    )


def reportable_deliverables(
    deliverables: DataFrame,
    projects: DataFrame,
    clients: DataFrame,
    business_units: DataFrame,
) -> DataFrame:
    """Return the deliverables whose project has a matching client and business unit, adding ``business_unit_id``."""
    valid_projects = projects.join(clients, "client_id", "left_semi").join(
        business_units, "business_unit_id", "left_semi"
    )
    return deliverables.join(
        valid_projects.select("project_id", "business_unit_id"), "project_id"
    )


def monthly_status(bookings: DataFrame, deliverables: DataFrame) -> DataFrame:
    """Return monthly bookings by natural key, with remaining planned hours and schedule variance from the due date.

    Variance is measured at the submission date for all of a deliverable's months, or at each month end if there
    is none. An unsubmitted deliverable is flagged as delayed only if its status shows it is incomplete.
    """
    running_window = (
        Window.partitionBy("deliverable_id")
        .orderBy("month_start_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    variance_days = F.datediff(
        F.coalesce("submission_date", F.last_day("month_start_date")), "due_date"
    )
    can_be_late = F.isnotnull("submission_date") | (
        F.col("deliverable_status") != COMPLETED
    )
    remaining_hours = F.col("planned_hours") - F.sum("actual_hours").over(
        running_window
    )
    return bookings.join(deliverables, "deliverable_id").select(
        "deliverable_id",
        "month_start_date",
        "project_id",
        "business_unit_id",
        "planned_hours",
        *_BOOKED_MEASURES,
        F.col("progress_pct").alias("progress"),
        clip_at_zero(remaining_hours)
        .cast(AMOUNT_TYPE)
        .alias("forecast_hours_remaining"),
        variance_days.alias("schedule_variance_days"),
        F.when((variance_days > 0) & can_be_late, 1).otherwise(0).alias("is_delayed"),
    )


def delivery_snapshot(
    status: DataFrame,
    project_dim: DataFrame,
    deliverable_dim: DataFrame,
    client_dim: DataFrame,
    unit_dim: DataFrame,
) -> DataFrame:
    """Add dimension keys to the monthly status, and a surrogate key ordered by project, deliverable and month."""
    # Resolve the dimension keys per deliverable first, so the monthly rows are joined once and not on project.
    project_keys = (
        project_dim.select("project_id", "project_key", "client_id", "business_unit_id")
        .join(client_dim.select("client_id", "client_key"), "client_id")
        .join(
            unit_dim.select("business_unit_id", "business_unit_key"), "business_unit_id"
        )
    )
    key_lookup = deliverable_dim.join(project_keys, "project_id").select(
        "deliverable_id", *_DIMENSION_KEYS
    )
    keyed_df = status.join(key_lookup, "deliverable_id").withColumn(
        "date_key", date_key("month_start_date")
    )
    return add_row_number(
        keyed_df, ["project_key", "deliverable_key", "date_key"], "row_key"
    ).selectExpr(
        "deliverable_id",
        "month_start_date",
        "row_key AS project_delivery_snapshot_key",
        *_DIMENSION_KEYS,
        "date_key",
        "project_id",
        "planned_hours",
        *_BOOKED_MEASURES,
        "progress",
        "forecast_hours_remaining",
        "schedule_variance_days",
        "is_delayed",
    )
