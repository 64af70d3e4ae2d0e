"""Dimensions of the financial mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.conventions import (
    ACTIVE,
    CALENDAR_END,
    CALENDAR_START,
    LAYOFF,
    SALARY_EVENTS,
    TERMINATED,
)
from martwright.functions.dates import date_key, date_keys, year_month
from martwright.functions.keys import hash_key
from martwright.operators.numbering import add_row_number
from martwright.operators.rows import join_dimension


def date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build one row per day, with the calendar attributes and flags that reports group and filter by."""
    days = spark.range(1, numPartitions=1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("full_date")
    )
    return days.withColumns(
        {"date_key": date_key("full_date"), "year_month": year_month("full_date")}
    ).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS calendar_year",
        "quarter(full_date) AS calendar_quarter",
        "month(full_date) AS calendar_month",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day_of_month",
        "date_format(full_date, 'EEEE') AS day_of_week",
        *(
            f"trunc(full_date + 1, '{unit}') > full_date AS is_{unit}_end"
            for unit in ("month", "quarter", "year")
        ),
        "weekday(full_date) >= 5 AS is_weekend",
        "year_month",
    )


def business_unit_dimension(business_units: DataFrame) -> DataFrame:
    """Build the business unit dimension, keyed by a hash of the id."""
    surrogate_key = hash_key("business_unit_id").alias("business_unit_key")
    return business_units.select(
        "business_unit_id", surrogate_key, "business_unit_name"
    )


def client_dimension(clients: DataFrame) -> DataFrame:
    """Build the client dimension with state and city, keyed by a hash of the id."""
    keyed_df = clients.withColumn("client_key", hash_key("client_id"))
    return keyed_df.selectExpr(
        "client_id",
        "client_key",
        "client_name",
        "state",
        "city",
        "phone_number AS phone",
        "email",
    )


def title_dimension(titles: DataFrame) -> DataFrame:
    """Build the title dimension with seniority level, keyed by a hash of the id."""
    return titles.select(
        "title_id", hash_key("title_id").alias("title_key"), "title_name", "title_level"
    )


def expense_category_dimension(expenses: DataFrame) -> DataFrame:
    """Build one row per distinct non-null expense category. Spelling variants are separate categories."""
    categories = (
        expenses.select("category_name").filter("category_name IS NOT NULL").distinct()
    )
    return categories.withColumn("category_key", hash_key("category_name"))


def project_dimension(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 project dimension, one row per version. A deleted project has no current row."""
    return versions.select(
        F.col("scd_id").alias("project_key"),
        "project_id",
        "project_name",
        "project_type",
        "project_status",
        hash_key("client_id").alias("client_key"),
        hash_key("business_unit_id").alias("business_unit_key"),
        "client_id",
        "business_unit_id",
        *date_keys(
            "planned_start_date",
            "planned_end_date",
            "actual_start_date",
            "actual_end_date",
        ),
        "contract_value",
        "estimated_budget",
        "planned_hours",
        "progress_pct",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def current_project_keys(project_dim: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``project_key`` and ``extra_cols`` for each project's current version."""
    # The rows are already unique, but dropDuplicates lets Spark eliminate a left join whose columns are unused.
    return (
        project_dim.filter("is_current")
        .select("project_id", "project_key", *extra_cols)
        .dropDuplicates(["project_id"])
    )


def deliverable_dimension(deliverables: DataFrame, project_dim: DataFrame) -> DataFrame:
    """Build the deliverable dimension, linking each row to its project's current version if there is one."""
    return join_dimension(
        deliverables, current_project_keys(project_dim), "project_id"
    ).select(
        "deliverable_id",
        hash_key("deliverable_id").alias("deliverable_key"),
        "project_key",
        "project_id",
        "deliverable_name",
        *date_keys(
            "planned_start_date",
            "due_date",
            "actual_start_date",
            "submission_date",
            "invoiced_date",
        ),
        "planned_hours",
        "price",
        "deliverable_status",
        "progress_pct",
    )


def consultant_dimension(
    title_history: DataFrame, consultants: DataFrame, titles: DataFrame
) -> DataFrame:
    """Build one SCD Type 2 version per hire, promotion or raise that has a matching consultant and title.

    Only a version with no later event can be 'Terminated'. It then ends on the consultant's first layoff
    date, even if that precedes a rehire. A version closed by a layoff stays 'Active'. For versions that
    track layoffs and rehires, see ``consultant_versions_with_layoffs``.
    """
    layoffs = title_history.filter(F.col("event_type") == LAYOFF)
    first_layoffs = layoffs.groupBy("consultant_id").agg(
        F.min("start_date").alias("termination_date")
    )
    consultant_details = consultants.drop("last_update_ts").join(
        first_layoffs, "consultant_id", "left"
    )
    versions = title_history.filter(F.col("event_type").isin(*SALARY_EVENTS)).join(
        titles, "title_id"
    )
    is_terminated = F.expr("is_current AND termination_date IS NOT NULL")
    return join_dimension(
        versions, consultant_details, "consultant_id", "inner"
    ).select(
        "record_id",
        hash_key("consultant_id", "start_date").alias("consultant_key"),
        "consultant_id",
        "first_name",
        "last_name",
        "email",
        hash_key("business_unit_id").alias("business_unit_key"),
        "hire_year",
        hash_key("title_id").alias("current_title_key"),
        "title_id",
        F.col("title_name").alias("current_title_name"),
        F.col("title_level").alias("current_title_level"),
        F.col("salary").alias("current_salary"),
        F.col("start_date").alias("valid_from"),
        F.when(is_terminated, F.col("termination_date"))
        .otherwise(F.col("end_date"))
        .alias("valid_to"),
        F.when(is_terminated, TERMINATED).otherwise(ACTIVE).alias("employment_status"),
        "termination_date",
        (F.col("is_current") & ~is_terminated).alias("is_current"),
    )


def consultant_versions_with_layoffs(
    career_events: DataFrame, consultants: DataFrame
) -> DataFrame:
    """Build consultant versions where a layoff closes the preceding version and a rehire opens a new current one."""
    events = (
        career_events.filter(
            F.isnotnull("start_date") & F.col("event_type").isin(*SALARY_EVENTS, LAYOFF)
        )
        .join(consultants, "consultant_id", "left_semi")
        .drop("last_update_ts")
    )
    # Self-join on row number to find the next event. A window would put all of a consultant's rows in one task.
    numbered_events = add_row_number(
        events, ["consultant_id", "start_date", "record_id"], "position"
    )
    next_events = numbered_events.select(
        "consultant_id",
        (F.col("position") - 1).alias("position"),
        F.col("start_date").alias("next_start"),
        F.when(F.col("event_type") == LAYOFF, F.col("start_date")).alias(
            "termination_date"
        ),
    )
    versions = numbered_events.filter(F.col("event_type") != LAYOFF).join(
        next_events, ["consultant_id", "position"], "left"
    )
    return versions.select(
        "record_id",
        "consultant_id",
        "title_id",
        "salary",
        F.col("start_date").alias("valid_from"),
        F.coalesce("termination_date", F.date_sub("next_start", 1)).alias("valid_to"),
        F.when(F.isnull("termination_date"), ACTIVE)
        .otherwise(TERMINATED)
        .alias("employment_status"),
        "termination_date",
        F.isnull("next_start").alias("is_current"),
    )
