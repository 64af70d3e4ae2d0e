"""The HR mart: utilization, payroll and headcount. Shares the delivery mart's business unit and month dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.conventions import (
    ACTIVE,
    HIRE,
    HOURS_PER_MONTH,
    LAYOFF,
    PROMOTION,
    TERMINATED,
)
from martwright.functions.dates import month_start
from martwright.functions.keys import hash_key
from martwright.functions.measures import AMOUNT_TYPE, safe_divide, sum_or_zero
from martwright.operators.numbering import add_row_number_small, add_row_number
from martwright.operators.rows import repeat_rows, union_by_name
from martwright.operators.temporal import interval_join

_MEASURE_COLUMNS = ("billable_hours", "non_billable_hours", "payroll_amount")


def build_title_dimension(titles: DataFrame) -> DataFrame:
    """Build the title dimension with both marts' keys and ranks. HR ranks by the number in the ID, finance by name."""
    return add_row_number_small(titles, "title_id", "title_key").select(
        "title_id",
        "title_key",
        hash_key("title_id").alias("hash_key"),
        "title_name",
        F.regexp_extract("title_id", r"(?s)^.([+-]?\d+)\z", 1)
        .try_cast("int")
        .alias("level_rank"),
        "title_level",
    )


def summarize_career_events(career_events: DataFrame) -> DataFrame:
    """Return each consultant's first hire date, last layoff date, status, and latest title and salary.

    Any layoff sets the status to 'Terminated', even if a rehire follows. The latest event may be of any type, and
    a null start date counts as latest. This is a single aggregation, so it also works on a streaming DataFrame.
    """

    def start_date_for(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("start_date"))

    sort_key = F.expr("struct(start_date IS NULL, start_date, record_id)")
    latest_event = F.max_by(F.struct("title_id", "salary"), sort_key)
    last_layoff = F.max(start_date_for(LAYOFF))
    return (
        career_events.filter("consultant_id IS NOT NULL")
        .groupBy("consultant_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min(start_date_for(HIRE)).alias("hire_date"),
            last_layoff.alias("termination_date"),
            F.when(last_layoff.isNull(), ACTIVE)
            .otherwise(TERMINATED)
            .alias("employment_status"),
            latest_event["title_id"].alias("current_title_id"),
            latest_event["salary"].alias("current_annual_salary"),
        )
    )


def consultant_profiles(consultants: DataFrame, career_events: DataFrame) -> DataFrame:
    """Enrich every consultant with their career summary."""
    return consultants.join(
        summarize_career_events(career_events), "consultant_id", "left"
    ).selectExpr(
        "consultant_id",
        "first_name",
        "last_name",
        "first_name || ' ' || last_name AS full_name",
        "email",
        "business_unit_id",
        "hire_year",
        "hire_date",
        "termination_date",
        f"coalesce(employment_status, '{ACTIVE}') AS employment_status",
        "current_title_id",
        "current_annual_salary",
    )


def build_consultant_dimension(profiles: DataFrame) -> DataFrame:
    """Add a sequential surrogate key to the consultant profiles, ordered by ID."""
    keyed_profiles = add_row_number(profiles, ["consultant_id"], "consultant_key")
    return keyed_profiles.selectExpr(
        "consultant_id", "consultant_key", *profiles.columns[1:]
    )


def is_employed(day: Column) -> Column:
    """Return whether ``hire_date`` is on or before ``day`` and ``termination_date`` is null or after it."""
    return F.coalesce(
        (F.col("hire_date") <= day)
        & ~(F.col("termination_date") <= day).eqNullSafe(True),
        F.lit(False),
    )


def promotions(career_events: DataFrame) -> DataFrame:
    """Return the consultant ID and ``day`` of each promotion, dropping rows where either is null."""
    promotion_events = career_events.filter(F.col("event_type") == PROMOTION)
    return promotion_events.selectExpr("consultant_id", "start_date AS day").dropna()


def aggregate_monthly_totals(
    hours_reports: DataFrame, payments: DataFrame, career_events: DataFrame
) -> DataFrame:
    """Aggregate hours, pay and promotions for each consultant and month with an hours report or a payment.

    Reports and payments with a null consultant or date produce a row with zero amounts, so that the mart's
    data quality tests can flag them.
    """
    records = union_by_name(
        [
            hours_reports.selectExpr(
                "consultant_id",
                "report_date AS day",
                "billable_hours",
                "non_billable_hours",
            ),
            payments.selectExpr(
                "consultant_id", "payment_date AS day", "amount AS payroll_amount"
            ),
            promotions(career_events).withColumn("promotion", F.lit(True)),
        ]
    )
    has_required_keys = F.expr("consultant_id IS NOT NULL AND day IS NOT NULL")
    return (
        records.groupBy("consultant_id", month_start("day").alias("month_start_date"))
        .agg(
            *(
                sum_or_zero(F.when(has_required_keys, F.col(name))).alias(name)
                for name in _MEASURE_COLUMNS
            ),
            F.count("promotion").alias("promotions"),
            F.count("*").alias("items"),
        )
        .filter("items > promotions")
    )


def workforce_months(
    totals: DataFrame,
    periods: DataFrame,
    profiles: DataFrame,
    business_units: DataFrame,
    titles: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Enrich monthly totals with the title and salary at month start and the headcount flag at month end.

    Business units and titles missing from their code lists become null. ``extra_columns`` lists additional profile,
    unit or title columns to keep. Lookups are pre-joined to the smaller tables, so the totals need only two joins.
    """
    unit_lookup = business_units.withColumn("known_unit", F.col("business_unit_id"))
    title_lookup = titles.withColumn("known_title", F.col("title_id"))
    return (
        interval_join(
            totals,
            periods.join(title_lookup, "title_id", "left"),
            "consultant_id",
            "month_start_date",
        )
        .join(
            profiles.join(unit_lookup, "business_unit_id", "left"),
            "consultant_id",
            "left",
        )
        .select(
            "consultant_id",
            "month_start_date",
            F.col("known_unit").alias("business_unit_id"),
            F.col("known_title").alias("title_id"),
            *_MEASURE_COLUMNS,
            F.col("salary").alias("annual_salary"),
            "promotions",
            is_employed(F.last_day("month_start_date"))
            .cast("int")
            .alias("headcount_flag"),
            *extra_columns,
        )
    )


def build_hr_monthly_fact(
    totals: DataFrame,
    periods: DataFrame,
    consultant_dim: DataFrame,
    unit_dim: DataFrame,
    title_dim: DataFrame,
    month_dim: DataFrame,
) -> DataFrame:
    """Build the monthly HR fact with dimension keys and a surrogate key ordered by consultant and month.

    A month with multiple promotions gets one row per promotion, each repeating the month's full amounts, so that
    summing ``is_promoted`` counts promotions. Use ``workforce_months`` to sum hours or pay without double counting.
    """
    key_columns = ("consultant_key", "business_unit_key", "title_key")
    months = workforce_months(
        totals, periods, consultant_dim, unit_dim, title_dim, *key_columns
    )
    keyed_months = months.join(
        month_dim.select("month_start_date", "date_key"), "month_start_date", "left"
    )
    exploded = union_by_name(
        [
            keyed_months.filter("promotions <= 1"),
            repeat_rows(keyed_months.filter("promotions > 1"), "promotions", "copy"),
        ]
    )
    order_by = [
        F.asc_nulls_last("consultant_id"),
        F.asc_nulls_last("month_start_date"),
        "copy",
    ]
    return add_row_number(exploded, order_by, "hr_monthly_key").select(
        "hr_monthly_key",
        "consultant_key",
        "title_key",
        "business_unit_key",
        "date_key",
        "consultant_id",
        "month_start_date",
        "billable_hours",
        "non_billable_hours",
        F.expr("billable_hours + non_billable_hours")
        .cast(AMOUNT_TYPE)
        .alias("total_hours_worked"),
        F.lit(HOURS_PER_MONTH).alias("available_hours"),
        safe_divide("billable_hours", F.lit(HOURS_PER_MONTH)).alias("utilization_rate"),
        "annual_salary",
        "payroll_amount",
        F.expr("int(promotions > 0) AS is_promoted"),
        "headcount_flag",
    )
