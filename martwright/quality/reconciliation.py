"""Reconcile the marts against their sources and each other, and classify any discrepancies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.conventions import SALARY_EVENTS, TIME_AND_MATERIAL
from martwright.functions.dates import month_start, year_month
from martwright.functions.measures import AMOUNT_TYPE, sum_or_zero
from martwright.marts.catalog import Marts
from martwright.marts.financial.facts import LEDGER_AMOUNTS, with_reporting_period
from martwright.marts.financial.ledger import PROJECT_MONTH_KEYS
from martwright.operators.rows import create_literal_df, union_by_name
from martwright.operators.sizing import compute_with_small_partitions
from martwright.operators.temporal import interval_join
from martwright.quality.profiles import ProfileSpec, profile_columns
from martwright.quality.suites import FINANCIAL_FACT_KEYS, FINANCIAL_KEY_TARGETS
from martwright.reports.financial import (
    compute_billable_expense_from_mart,
    compute_billable_expense_from_source,
)

# Source and mart tables that should map one-to-one, with the id column of each.
_SOURCE_TO_MART_SPECS = (
    ProfileSpec(
        "project_expense", "recordid", parent=("fact_project_expense", "expense_id")
    ),
    ProfileSpec(
        "deliverable", "deliverableid", parent=("fin_dim_deliverable", "deliverable_id")
    ),
    ProfileSpec("client", "clientid", parent=("fin_dim_client", "client_id")),
    ProfileSpec(
        "consultant", "consultantid", parent=("dim_consultant", "consultant_id")
    ),
    ProfileSpec("project", "projectid", parent=("fin_dim_project", "project_id")),
)


def reconcile_billable_expense(marts: Marts, year: int) -> DataFrame:
    """Compare a year's billable expense per category between the source and the mart.

    Only the null category is expected to differ, since it has no member in the category dimension.
    """
    source_df = compute_billable_expense_from_source(marts.sources, year)
    mart_df = compute_billable_expense_from_mart(marts, year)
    combined_df = union_by_name(
        [
            source_df.toDF("category_name", "source_count", "source_amount"),
            mart_df.toDF("category_name", "mart_count", "mart_amount"),
        ]
    )
    comparison_df = combined_df.groupBy("category_name").agg(
        *(
            sum_or_zero(name, "bigint").alias(name)
            for name in ("source_count", "mart_count")
        ),
        *(F.max(name).alias(name) for name in ("source_amount", "mart_amount")),
    )
    return comparison_df.withColumn(
        "is_match",
        F.expr("source_count = mart_count AND source_amount <=> mart_amount"),
    )


def reconcile_source_rows(marts: Marts) -> DataFrame:
    """Compare row counts and count missing or extra ids for mart tables that map one-to-one to a source."""
    tables = {spec.table: marts.sources[spec.table] for spec in _SOURCE_TO_MART_SPECS}
    tables |= marts.tables(
        "fact_project_expense", "fin_dim_deliverable", "fin_dim_client"
    )
    tables |= {"dim_consultant": marts.consultant_profiles}
    tables |= {"fin_dim_project": marts.fin_dim_project.filter("is_current")}
    return profile_columns(tables, _SOURCE_TO_MART_SPECS).selectExpr(
        "table_name AS source_table",
        "parent_table AS mart_table",
        "row_count AS source_rows",
        "parent_rows AS mart_rows",
        "orphan_values AS missing_ids",
        "unused_values AS extra_ids",
        "row_count = parent_rows AND orphan_values = 0 AND unused_values = 0 AS is_match",
    )


def check_referential_integrity(marts: Marts) -> DataFrame:
    """Count null keys, orphan rows and unused dimension members for each fact foreign key in the financial mart."""
    fk_specs = [
        ProfileSpec(fact, key, FINANCIAL_KEY_TARGETS[key])
        for fact, keys in FINANCIAL_FACT_KEYS.items()
        for key in keys
    ]
    tables = marts.tables(
        *FINANCIAL_FACT_KEYS,
        *{dimension for dimension, _ in FINANCIAL_KEY_TARGETS.values()},
    )
    return profile_columns(tables, fk_specs).selectExpr(
        "table_name AS fact_table",
        "column_name AS key_column",
        "row_count AS fact_rows",
        "null_rows",
        "orphan_rows",
        "unused_values AS unused_keys",
    )


def reconcile_ytd_labor_cost(marts: Marts) -> DataFrame:
    """Compare year-to-date labor cost for each month between the source, the labor fact and the snapshot.

    Differences are expected: the labor fact costs a month at the rate on its first work date and excludes unknown
    projects, and the snapshot also excludes anything outside a project's reporting months.
    """
    marts = marts.of_year(marts.as_of.year)
    first_month = marts.as_of.year * 100 + 1
    last_month = marts.as_of.year * 100 + marts.as_of.month
    cost_cols = ("source_cost", "labor_fact_cost", "snapshot_cost")
    month_expr = "int(month_key DIV 100) AS year_month"
    costs_df = union_by_name(
        [
            marts.monthly_labor.selectExpr("year_month", "labor_cost AS source_cost"),
            marts.fact_labor_cost.selectExpr(
                month_expr, "labor_cost_amount AS labor_fact_cost"
            ),
            marts.fact_project_financial_snapshot.selectExpr(
                month_expr, "labor_cost AS snapshot_cost"
            ),
            create_literal_df(marts.spark, "year_month int", [(first_month,)]),
        ]
    )
    agg_exprs = [sum_or_zero(name, "double").alias(name) for name in cost_cols]
    monthly_df = (
        costs_df.filter(F.col("year_month").between(first_month, last_month))
        .groupBy("year_month")
        .agg(*agg_exprs)
    )
    exploded_df = monthly_df.withColumn(
        "year_month", F.explode(F.sequence("year_month", F.lit(last_month)))
    )
    return compute_with_small_partitions(
        exploded_df.groupBy("year_month").agg(*agg_exprs)
    )


def reconcile_payroll_with_salary(marts: Marts) -> DataFrame:
    """Compare each consultant's monthly pay with 1/12 of the annual salary effective on the first of the month."""
    monthly_pay_df = (
        marts.staged.payroll.filter("consultant_id IS NOT NULL")
        .groupBy(
            "consultant_id",
            "year_month",
            month_start("payment_date").alias("first_day"),
        )
        .agg(sum_or_zero("amount").alias("paid_amount"))
    )
    expected_amount = F.round(F.col("salary") / 12, 2).cast(AMOUNT_TYPE)
    outcome = """CASE WHEN difference IS NULL THEN 'no_salary'
                      WHEN difference > 0.01 THEN 'over'
                      WHEN difference < -0.01 THEN 'under'
                      ELSE 'match' END"""
    comparison_df = interval_join(
        monthly_pay_df, marts.salary_periods, "consultant_id", "first_day"
    ).select(
        "consultant_id",
        "year_month",
        "paid_amount",
        expected_amount.alias("expected_amount"),
        (F.col("paid_amount") - expected_amount).cast(AMOUNT_TYPE).alias("difference"),
    )
    return comparison_df.withColumn("outcome", F.expr(outcome))


def reconcile_reported_hours(marts: Marts) -> DataFrame:
    """Compare the billable hours reported to HR with the time log, per consultant and month."""
    reports_df = marts.staged.hours_reports.filter("report_date IS NOT NULL")
    combined_df = union_by_name(
        [
            reports_df.select(
                "consultant_id",
                year_month("report_date").alias("year_month"),
                "billable_hours",
            ),
            marts.staged.time_log.selectExpr(
                "consultant_id", "year_month", "hours_worked", "true AS is_logged"
            ),
        ]
    )
    reported_hours = sum_or_zero("billable_hours")
    logged_hours = sum_or_zero("hours_worked")
    found_in = "CASE count(is_logged) WHEN 0 THEN 'report_only' WHEN count(*) THEN 'log_only' ELSE 'both' END"
    return (
        combined_df.filter("consultant_id IS NOT NULL")
        .groupBy("consultant_id", "year_month")
        .agg(
            reported_hours.alias("reported_hours"),
            logged_hours.alias("logged_hours"),
            (reported_hours - logged_hours).cast(AMOUNT_TYPE).alias("difference"),
            F.expr(found_in).alias("found_in"),
        )
    )


def classify_unpriced_labor(marts: Marts) -> DataFrame:
    """Aggregate time entries by month and the first reason they are dropped, uncosted or unbilled, else ``priced``."""
    staging = marts.staged
    event_gap = F.when(
        ~F.col("event_type").isin(*SALARY_EVENTS).eqNullSafe(True), "other_event"
    )
    periods_df = marts.career_periods.withColumn(
        "gap", event_gap.when(F.isnull("salary"), "no_salary")
    )
    entries_df = interval_join(
        staging.all_rows("time_log").drop("record_id"),
        periods_df,
        "consultant_id",
        "work_date",
    )
    entry_totals_df = entries_df.groupBy(
        "deliverable_id",
        year_month("work_date").alias("year_month"),
        "title_id",
        F.expr("if(record_id IS NULL, 'no_event', gap) AS career_gap"),
    ).agg(F.count("*").alias("entries"), F.sum("hours_worked").alias("hours"))

    deliverables_df = staging.deliverables.selectExpr(
        "deliverable_id", "project_id", "true AS known_deliverable"
    )
    projects_df = staging.projects.selectExpr(
        "project_id", "project_type", "true AS known_project"
    )
    reason = (
        F.when(F.isnull("year_month"), "bad_date")
        .when(F.isnull("known_deliverable"), "unknown_deliverable")
        .when(F.isnull("known_project"), "unknown_project")
        .when(F.isnotnull("career_gap"), F.col("career_gap"))
        .when(
            (F.col("project_type") == TIME_AND_MATERIAL) & F.isnull("billing_rate"),
            "no_billing_rate",
        )
        .otherwise("priced")
    )
    return (
        entry_totals_df.join(deliverables_df, "deliverable_id", "left")
        .join(projects_df, "project_id", "left")
        .join(staging.billing_rates, ["project_id", "title_id"], "left")
        .groupBy(reason.alias("reason"), "year_month")
        .agg(
            F.sum("entries").alias("entries"),
            sum_or_zero("hours").alias("hours_worked"),
        )
    )


def find_amounts_outside_snapshot(marts: Marts) -> DataFrame:
    """Return the revenue and cost that fall outside a project's reporting period, with the exclusion reason."""
    periods_df = with_reporting_period(marts.staged.projects, marts.as_of).select(
        "project_id", "first_day", "last_day"
    )
    month_end = F.expr("last_day(make_date(year_month DIV 100, year_month % 100, 1))")
    reason = (
        F.when(F.isnull("last_day"), "unknown_project")
        .when(F.isnull("first_day"), "no_start")
        .when(month_end < F.col("first_day"), "too_early")
        .when(month_end > F.col("last_day"), "too_late")
    )
    return (
        marts.monthly_ledger.join(periods_df, "project_id", "left")
        .select(*PROJECT_MONTH_KEYS, reason.alias("reason"), *LEDGER_AMOUNTS)
        .filter("reason IS NOT NULL")
        .fillna(0, LEDGER_AMOUNTS)
    )


def find_duplicate_claims(marts: Marts) -> DataFrame:
    """Find expenses that the marts double-count: lines with the same project, date, amount and description.

    ``claims`` is the number of distinct expense ids; 1 means the export only resent the line. Lines with a null
    amount or description cannot be reliably matched across ids, so they are duplicates only if the id also matches.
    """
    fallback_key = F.when(
        F.isnull("expense_amount") | F.isnull("description"), F.col("expense_id")
    ).alias("own_id")
    return (
        marts.staged.expenses.groupBy(
            "project_id", "expense_date", "expense_amount", "description", fallback_key
        )
        .agg(
            F.min("expense_id").alias("first_expense_id"),
            F.count_distinct("expense_id").alias("claims"),
            F.count("*").alias("lines"),
        )
        .filter("lines > 1")
        .drop("own_id")
        .withColumn(
            "excess_amount", F.expr("(lines - 1) * expense_amount").cast(AMOUNT_TYPE)
        )
    )
