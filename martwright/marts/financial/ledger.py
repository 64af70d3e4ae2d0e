"""Intermediate models between staging and the financial facts: cost and revenue by project and month.

Labor is aggregated as ``salary_hours``, the exact sum of hours times annual salary, and is divided by the
annual working hours only in the final step. This keeps costs independent of partitioning and row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.conventions import FIXED_PRICE, SALARY_EVENTS, TIME_AND_MATERIAL
from martwright.functions.dates import year_month
from martwright.functions.measures import REVENUE_TYPE, annual_to_hourly, total
from martwright.operators.rows import union_by_name
from martwright.operators.temporal import interval_join, build_effective_periods

PROJECT_MONTH_KEYS = ["project_id", "year_month"]
_SALARY_HOURS_TYPE = "decimal(38,4)"


def compute_cost_rates(title_history: DataFrame) -> DataFrame:
    """Return the hourly cost rate and validity period for each hire, promotion and raise."""
    salary_events = title_history.filter(F.col("event_type").isin(*SALARY_EVENTS))
    return salary_events.selectExpr(
        "record_id",
        "consultant_id",
        "title_id",
        "salary",
        "start_date AS valid_from",
        "end_date AS valid_to",
    ).withColumn("hourly_cost_rate", annual_to_hourly("salary"))


def career_periods(career_events: DataFrame) -> DataFrame:
    """Build effective date ranges per consultant from career events of all types."""
    return build_effective_periods(
        career_events.drop("last_update_ts"), "consultant_id", "start_date", "record_id"
    )


def salary_periods(career_events: DataFrame) -> DataFrame:
    """Return effective periods for title and salary. Layoffs and other non-salary events leave gaps."""
    return (
        career_periods(career_events)
        .filter(F.col("event_type").isin(*SALARY_EVENTS))
        .drop("event_type")
    )


def costed_hours(time_log: DataFrame, salaries: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate ``hours`` and ``salary_hours`` per group, using the salary in effect on each work date."""
    time_entries = interval_join(
        time_log.drop("record_id"), salaries, "consultant_id", "work_date"
    )
    return time_entries.groupBy(*group_by).agg(
        F.sum("hours_worked").alias("hours"),
        F.expr("sum(hours_worked * salary) AS salary_hours"),
    )


def project_hours(
    time_log: DataFrame, salaries: DataFrame, deliverables: DataFrame, *group_by: str
) -> DataFrame:
    """Return costed hours with their project ID, dropping unmatched deliverables.

    Hours are pre-aggregated by deliverable and month so that high-volume deliverables don't skew the join.
    """
    hours = costed_hours(time_log, salaries, "deliverable_id", "year_month", *group_by)
    return hours.join(
        deliverables.select("deliverable_id", "project_id"), "deliverable_id"
    )


def labor_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for rolling up costed hours."""
    return [
        total("hours").alias("hours"),
        total("salary_hours", _SALARY_HOURS_TYPE).alias("salary_hours"),
    ]


def labor_totals(hours: DataFrame) -> DataFrame:
    """Sum costed hours per project and month without rounding. The results can be unioned and re-aggregated."""
    return hours.groupBy(*PROJECT_MONTH_KEYS).agg(*labor_agg_exprs())


def finalize_labor_cost(totals: DataFrame) -> DataFrame:
    """Convert exact labor totals to the reported ``labor_cost`` and ``total_hours``."""
    cost = annual_to_hourly("salary_hours").alias("labor_cost")
    return totals.select(*PROJECT_MONTH_KEYS, cost, F.col("hours").alias("total_hours"))


def monthly_labor(
    time_log: DataFrame, salaries: DataFrame, deliverables: DataFrame
) -> DataFrame:
    """Compute hours and labor cost per project and month. Hours with no salary are counted but add no cost."""
    return finalize_labor_cost(
        labor_totals(project_hours(time_log, salaries, deliverables))
    )


def aggregate_monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Sum total and billable expenses per project and month, using the project ID on each expense line."""
    return expenses.groupBy(*PROJECT_MONTH_KEYS).agg(
        total("expense_amount").alias("expense_cost"),
        total(F.expr("if(is_billable, expense_amount, 0)")).alias(
            "billable_expense_amount"
        ),
    )


def invoices(deliverables: DataFrame) -> DataFrame:
    """Return the project, month and ``invoiced`` amount of each deliverable with a price and an invoice date."""
    return deliverables.filter(
        "price IS NOT NULL AND invoiced_date IS NOT NULL"
    ).select(
        "project_id",
        year_month("invoiced_date").alias("year_month"),
        F.col("price").alias("invoiced"),
    )


def build_ledger_entries(
    time_log: DataFrame,
    expenses: DataFrame,
    deliverables: DataFrame,
    salaries: DataFrame,
    billing_rates: DataFrame,
) -> DataFrame:
    """Union labor, expenses and invoices into ledger entries with their cost and potential revenue.

    Keeping both on each entry means the time log is scanned only once.
    """
    labor_entries = (
        project_hours(time_log, salaries, deliverables, "title_id")
        .join(
            billing_rates.withColumn("is_billed", F.lit(True)),
            ["project_id", "title_id"],
            "left",
        )
        .selectExpr(
            *PROJECT_MONTH_KEYS,
            "hours",
            "salary_hours",
            "hours * billing_rate AS billed",
            "is_billed",
        )
    )
    expense_entries = expenses.selectExpr(
        *PROJECT_MONTH_KEYS,
        "expense_amount",
        "if(is_billable, expense_amount, NULL) AS billed",
        "is_billable AS is_billed",
    )
    return union_by_name([labor_entries, expense_entries, invoices(deliverables)])


def monthly_ledger(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Aggregate revenue, labor cost and expenses for every project and month that has any of them.

    Fixed-price projects recognize a deliverable's price when it is invoiced. Time-and-material projects recognize
    billable expenses plus hours at the project's rate for the title in effect. Other project types have no
    revenue. ``has_revenue`` distinguishes a month with an unpriced revenue item from one with no revenue items.
    """
    monthly_totals = (
        entries.groupBy(*PROJECT_MONTH_KEYS)
        .agg(
            *labor_agg_exprs(),
            total("expense_amount").alias("expense_cost"),
            total("billed", REVENUE_TYPE).alias("billed"),
            total("invoiced", REVENUE_TYPE).alias("invoiced"),
            F.expr("count_if(is_billed) > 0 AS is_billed"),
            F.expr("bool_or(invoiced IS NULL) AS has_cost"),
        )
        .join(projects.select("project_id", "project_type"), "project_id", "left")
    )
    has_invoiced_revenue = F.col("project_type").eqNullSafe(FIXED_PRICE) & F.isnotnull(
        "invoiced"
    )
    has_billed_revenue = F.col("project_type").eqNullSafe(TIME_AND_MATERIAL) & F.col(
        "is_billed"
    )
    return monthly_totals.filter(F.col("has_cost") | has_invoiced_revenue).select(
        *PROJECT_MONTH_KEYS,
        F.when(has_invoiced_revenue, F.col("invoiced"))
        .when(has_billed_revenue, F.col("billed"))
        .alias("revenue_recognized"),
        (has_invoiced_revenue | has_billed_revenue).alias("has_revenue"),
        annual_to_hourly("salary_hours").alias("labor_cost"),
        "expense_cost",
    )


def monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Return recognized revenue for the project months that have a revenue item."""
    return ledger.filter("has_revenue").select(
        *PROJECT_MONTH_KEYS, "revenue_recognized"
    )
