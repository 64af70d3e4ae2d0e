"""Distinct counts and quantiles over the large tables, computed with mergeable sketches and histograms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.sources.staging import Staging

# A theta sketch keeps the 2^14 smallest hashes: exact up to that many distinct values, about 0.8% error beyond.
_SKETCH_BITS = 14

# The rank error of a quantile is at most 1/2000 of its group's row count.
_QUANTILE_ACCURACY = 2000


def active_consultants(staging: Staging) -> DataFrame:
    """Estimate the distinct consultants on each business unit's projects per month and per year.

    Yearly rows have ``calendar_month`` 0. A yearly sketch is the union of the monthly sketches, so the time log
    is scanned once. Theta sketches depend only on the set of values, not on their order or duplicates.
    """
    grouped_entries = staging.time_log.filter("consultant_id IS NOT NULL").groupBy(
        "deliverable_id",
        "consultant_id",
        F.year("work_date").alias("calendar_year"),
        F.month("work_date").alias("calendar_month"),
    )
    deliverable_units = staging.deliverables.select(
        "deliverable_id", "project_id"
    ).join(staging.projects.select("project_id", "business_unit_id"), "project_id")
    group_keys = ["business_unit_id", "calendar_year", "calendar_month"]
    monthly_sketches = (
        grouped_entries.count()
        .join(deliverable_units, "deliverable_id")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("entries"),
            F.theta_sketch_agg("consultant_id", _SKETCH_BITS).alias("people"),
        )
    )
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("people", _SKETCH_BITS)
    )
    return (
        monthly_sketches.withColumn(
            "calendar_month", F.explode(F.array("calendar_month", F.lit(0)))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("entries").alias("entries"),
            distinct_estimate.alias("active_consultants"),
        )
    )


def compute_expense_percentiles(staging: Staging) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of expense amounts per category and year."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "expense_amount", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        staging.expenses.filter("expense_amount IS NOT NULL")
        .groupBy("category_name", F.year("expense_date").alias("calendar_year"))
        .agg(
            F.count("*").alias("expense_count"),
            *(
                quantiles[index].alias(f"p{pct}_amount")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def compute_time_entry_lag(staging: Staging) -> DataFrame:
    """Compute percentiles of the lag in days between the work date and the time entry, per month worked.

    Lags are whole days, so a histogram is smaller than a quantile sketch and gives exact percentiles.
    """
    histogram = (
        staging.time_log.groupBy(
            "year_month", F.expr("datediff(date(last_update_ts), work_date) AS lag")
        )
        .agg(
            F.count("last_update_ts").alias("n"),
            F.expr("count_if(date(last_update_ts) > last_day(work_date)) AS late"),
        )
        .filter("n > 0")
    )
    window = Window.partitionBy("year_month")
    cumulative = histogram.withColumn(
        "percent",
        100 * F.sum("n").over(window.orderBy("lag")) / F.sum("n").over(window),
    )
    return cumulative.groupBy("year_month").agg(
        F.sum("n").alias("entries"),
        F.sum("late").alias("after_month_end"),
        *(
            F.expr(f"min(lag) FILTER (WHERE percent >= {pct}) AS p{pct}_days")
            for pct in (50, 95, 99)
        ),
    )
