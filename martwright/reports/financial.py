"""Reports on revenue, cost and margin."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import FIXED_PRICE
from martwright.functions.dates import date_from_key, parse_date
from martwright.functions.measures import (
    REVENUE_TYPE,
    margin_pct,
    safe_divide,
    total,
    sum_or_zero,
)
from martwright.marts.catalog import Marts
from martwright.operators.numbering import rank_descending
from martwright.operators.rows import union_by_name
from martwright.sources.reader import Sources

# Inclusive upper bound, in days, of each aging bucket for uninvoiced work. Older work falls into an open-ended bucket.
AGING_BUCKET_UPPER_BOUNDS = (30, 60, 90)


def _aggregate_by_category(expenses: DataFrame, category_col: str) -> DataFrame:
    count = F.count("*").alias("expense_count")
    amount = total("expense_amount").alias("total_amount")
    return expenses.groupBy(category_col).agg(count, amount)


def _sort_by_amount_desc(totals: DataFrame) -> DataFrame:
    sorted_totals = totals.orderBy(F.desc("total_amount"), "category_name")
    return sorted_totals.select("category_name", "expense_count", "total_amount")


def compute_billable_expense_from_source(sources: Sources, year: int) -> DataFrame:
    """Sum a year's billable expenses by category from the raw export, sorted by amount descending."""
    raw_expenses = sources.of_year("project_expense", year)
    billable = raw_expenses.filter(
        (F.col("is_billable") == 1) & parse_date("expense_date").isNotNull()
    )
    renamed = billable.selectExpr(
        "category AS category_name", "amount AS expense_amount"
    )
    return _sort_by_amount_desc(_aggregate_by_category(renamed, "category_name"))


def compute_billable_expense_from_mart(marts: Marts, year: int) -> DataFrame:
    """Sum a year's billable expenses by category from the star schema, which excludes uncategorized lines."""
    year_dates = marts.fin_dim_date.filter(F.col("calendar_year") == year)
    fact, categories = marts.expense_star(year)
    billable = fact.filter("is_billable").join(year_dates, "date_key", "left_semi")
    return _sort_by_amount_desc(
        _aggregate_by_category(billable, "category_key").join(
            categories, "category_key"
        )
    )


def _revenue_and_cost_agg_exprs() -> list[Column]:
    return [
        total("revenue_recognized", REVENUE_TYPE).alias("revenue"),
        F.sum("total_cost").alias("total_cost"),
    ]


def compute_margin_by_project_type(marts: Marts) -> DataFrame:
    """Compute revenue, cost and margin per project type, from January through the as-of date."""
    start_key, end_key = (
        int(f"{day:%Y%m%d}")
        for day in (marts.as_of.replace(month=1, day=1), marts.as_of)
    )
    return (
        marts.of_year(marts.as_of.year)
        .fact_project_financial_snapshot.filter(
            F.col("month_key").between(start_key, end_key)
        )
        .join(
            marts.fin_dim_project.select("project_key", "project_type"), "project_key"
        )
        .groupBy("project_type")
        .agg(
            F.count_distinct("project_id").alias("projects"),
            *_revenue_and_cost_agg_exprs(),
        )
        .withColumns(
            {
                "profit": F.expr("revenue - total_cost"),
                "margin_pct": margin_pct("revenue", "total_cost"),
            }
        )
    )


def compute_revenue_by_business_unit(marts: Marts) -> DataFrame:
    """Compute monthly and year-to-date revenue per business unit.

    A project's entire history is attributed to its current business unit.
    """
    ytd_window = Window.partitionBy(
        "business_unit_id", F.year(date_from_key("month_key"))
    ).orderBy("month_key")
    return (
        marts.fact_project_financial_snapshot.join(
            marts.fin_dim_businessunit, "business_unit_key"
        )
        .groupBy("business_unit_id", "month_key", "business_unit_name")
        .agg(F.count("*").alias("projects"), *_revenue_and_cost_agg_exprs())
        .withColumn("ytd_revenue", F.sum("revenue").over(ytd_window).cast(REVENUE_TYPE))
    )


def compute_margin_after_overhead(marts: Marts) -> DataFrame:
    """Compute each business unit's monthly profit and margin after indirect costs.

    Overhead that matches no known unit is reported under a null unit rather than allocated to the others.
    """
    units = marts.fin_dim_businessunit.select("business_unit_id", "business_unit_name")
    direct = compute_revenue_by_business_unit(marts).withColumn(
        "year_month", F.expr("int(month_key DIV 100)")
    )
    grouped = marts.staged.indirect_costs.groupBy(
        F.col("business_unit_id").alias("booked_to"), "year_month"
    )
    indirect = grouped.agg(F.sum("amount").alias("amount")).join(
        units, F.expr("booked_to = business_unit_id"), "left"
    )
    by_unit_month = union_by_name([direct, indirect]).groupBy(
        "business_unit_id", "year_month", "business_unit_name"
    )
    totals = by_unit_month.agg(
        sum_or_zero("revenue", REVENUE_TYPE).alias("revenue"),
        sum_or_zero("total_cost", "double").alias("direct_cost"),
        sum_or_zero("amount").alias("indirect_cost"),
    )
    cost = F.expr("direct_cost + indirect_cost")
    return totals.withColumns(
        {"profit": F.col("revenue") - cost, "margin_pct": margin_pct("revenue", cost)}
    )


def compute_client_profitability(marts: Marts) -> DataFrame:
    """Compute each client's yearly revenue, cost and margin, ranked by revenue within its state."""
    yearly_totals = marts.fact_project_financial_snapshot.groupBy(
        "client_key", F.year(date_from_key("month_key")).alias("calendar_year")
    ).agg(
        F.count_distinct("project_id").alias("projects"), *_revenue_and_cost_agg_exprs()
    )
    client_totals = yearly_totals.join(marts.fin_dim_client, "client_key").select(
        "client_id",
        "calendar_year",
        "client_name",
        "state",
        "projects",
        "revenue",
        "total_cost",
        margin_pct("revenue", "total_cost").alias("margin_pct"),
    )
    return rank_descending(
        client_totals, ["state", "calendar_year"], "revenue", "state_rank"
    )


def find_budget_overruns(marts: Marts) -> DataFrame:
    """Find projects whose cumulative cost, rounded to cents, exceeded a positive budget at any month end."""
    budgets = marts.staged.projects.filter("estimated_budget > 0").select(
        "project_id", "estimated_budget"
    )
    is_over_budget = F.expr("round(cumulative_cost, 2) > estimated_budget")
    return (
        marts.fact_project_financial_snapshot.join(budgets, "project_id")
        .groupBy("project_id", "estimated_budget")
        .agg(
            F.min(F.when(is_over_budget, F.col("month_key"))).alias("first_month_key"),
            F.count_if(is_over_budget).cast("int").alias("months_over"),
            F.max_by("cumulative_cost", "month_key").alias("latest_cost"),
        )
        .filter("months_over > 0")
        .withColumn(
            "budget_used_pct", 100 * safe_divide("latest_cost", "estimated_budget")
        )
    )


def compute_billing_margin_by_title(marts: Marts) -> DataFrame:
    """Compute quarterly billing, labor cost and margin per title, over rows with both a billing and a cost amount."""
    month = date_from_key("month_key")
    return (
        marts.fact_labor_cost.dropna(subset=["billing_amount", "labor_cost_amount"])
        .join(marts.dim_consultant_title, "title_key")
        .groupBy(
            "title_id",
            F.year(month).alias("calendar_year"),
            F.quarter(month).alias("calendar_quarter"),
        )
        .agg(
            F.count_distinct("consultant_id").alias("consultants"),
            total("hours_worked").alias("hours_worked"),
            total("billing_amount", REVENUE_TYPE).alias("billing_amount"),
            F.sum("labor_cost_amount").alias("labor_cost"),
        )
        .withColumn("avg_billing_rate", safe_divide("billing_amount", "hours_worked"))
        .withColumn("margin_pct", margin_pct("billing_amount", "labor_cost"))
    )


def _aging_bucket(age_days: Column) -> Column:
    lower_bounds = [0, *(end + 1 for end in AGING_BUCKET_UPPER_BOUNDS)]
    buckets = [
        F.when(age_days <= end, f"{start}-{end}")
        for start, end in zip(lower_bounds, AGING_BUCKET_UPPER_BOUNDS)
    ]
    return F.coalesce(*buckets, F.lit(f"{lower_bounds[-1]}+"))


def summarize_uninvoiced_work(marts: Marts) -> DataFrame:
    """Summarize fixed-price deliverables submitted but not invoiced by the as-of date, by client and aging bucket."""
    as_of = F.lit(marts.as_of)
    uninvoiced = marts.staged.deliverables.filter(
        F.isnotnull("price")
        & (F.col("submission_date") <= as_of)
        & (F.isnull("invoiced_date") | (F.col("invoiced_date") > as_of))
    )
    fixed_price = marts.staged.projects.filter(
        F.col("project_type") == FIXED_PRICE
    ).select("project_id", "client_id")
    age_days = F.datediff(as_of, "submission_date")
    return (
        uninvoiced.join(fixed_price, "project_id")
        .groupBy("client_id", _aging_bucket(age_days).alias("age_band"))
        .agg(
            F.count("*").alias("deliverables"),
            total("price").alias("uninvoiced_amount"),
            F.max(age_days).alias("oldest_days"),
        )
    )
