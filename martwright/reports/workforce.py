"""Reports on utilization and headcount."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import HOURS_PER_MONTH
from martwright.functions.dates import month_index, month_start
from martwright.functions.measures import safe_divide, total, sum_or_zero
from martwright.marts import hr
from martwright.marts.catalog import Marts
from martwright.operators.rows import union_by_name
from martwright.operators.temporal import explode_months

# A consultant who bills less than a quarter of the available hours is on the bench.
BENCH_THRESHOLD_HOURS = HOURS_PER_MONTH // 4


def _hours_and_pay_agg_exprs() -> list[Column]:
    return [
        total("billable_hours").alias("billable_hours"),
        total("payroll_amount").alias("payroll_amount"),
    ]


def compute_utilization_rollup(marts: Marts) -> DataFrame:
    """Roll up monthly utilization and payroll of employed consultants by firm, business unit and title within unit."""
    month = "month_start_date"
    unit = "business_unit_id"
    title = "title_id"
    grain = (
        F.when(F.grouping(unit) == 1, "firm")
        .when(F.grouping(title) == 1, "unit")
        .otherwise("title")
    )
    totals = (
        marts.workforce_months.filter("headcount_flag = 1")
        .groupingSets(
            [[month], [month, unit], [month, unit, title]], month, unit, title
        )
        .agg(
            grain.alias("grain"),
            F.count("*").alias("consultants"),
            *_hours_and_pay_agg_exprs(),
        )
    )
    rate = safe_divide("billable_hours", F.col("consultants") * HOURS_PER_MONTH).alias(
        "utilization_rate"
    )
    return totals.select(
        month,
        "grain",
        unit,
        title,
        "consultants",
        "billable_hours",
        "payroll_amount",
        rate,
    )


def compute_headcount_movement(marts: Marts, since: date) -> DataFrame:
    """Compute month-end headcount, hires, terminations and promoted consultants for every known business unit.

    Only a consultant's first hire and last layoff are counted. Consultants are pre-aggregated into cohorts by
    event month, so only those few cohort rows, not every consultant, are exploded across the report months.
    """
    unit = "business_unit_id"
    employment_cohorts = marts.consultant_profiles.groupBy(
        unit,
        *(month_start(name).alias(name) for name in ("hire_date", "termination_date")),
    ).count()
    promotion_cohorts = (
        hr.promotions(marts.staged.career_events)
        .select("consultant_id", month_start("day").alias("promotion_date"))
        .distinct()
        .join(marts.staged.consultants, "consultant_id")
        .groupBy(unit, "promotion_date")
        .count()
    )
    cohorts = marts.staged.business_units.join(
        union_by_name([employment_cohorts, promotion_cohorts]), unit, "left"
    )
    month = F.col("month_start_date")

    def count_consultants(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")), "bigint")

    return (
        explode_months(cohorts, F.lit(since), F.lit(marts.as_of), "month_start_date")
        .groupBy(unit, month)
        .agg(
            count_consultants(hr.is_employed(month)).alias("headcount"),
            count_consultants(F.col("hire_date") == month).alias("hires"),
            count_consultants(F.col("termination_date") == month).alias("terminations"),
            count_consultants(F.col("promotion_date") == month).alias("promoted"),
        )
    )


def find_bench_periods(
    marts: Marts, threshold_hours: int = BENCH_THRESHOLD_HOURS
) -> DataFrame:
    """Find periods of consecutive months in which an employed consultant billed less than ``threshold_hours``."""
    bench = marts.workforce_months.filter(
        (F.col("headcount_flag") == 1) & (F.col("billable_hours") < threshold_hours)
    )
    row_number = F.row_number().over(
        Window.partitionBy("consultant_id").orderBy("month_start_date")
    )
    # Gaps and islands: month index minus row number is constant across consecutive months, so it identifies the period.
    return (
        bench.withColumn("spell", month_index("month_start_date") - row_number)
        .groupBy("consultant_id", "spell")
        .agg(
            F.min("month_start_date").alias("first_month"),
            F.max("month_start_date").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            *_hours_and_pay_agg_exprs(),
        )
        .drop("spell")
    )
