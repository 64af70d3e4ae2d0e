"""Monthly revenue and cost forecasts for active projects through completion, with prediction intervals.

The financial snapshot assumes that a project spends exactly its budget. This forecast instead uses the
historical outcomes of projects at a comparable stage:

1. Compute each project's run rate (``pace``) at every month end, as its trailing three-month average. Fixed-price
   revenue is invoiced irregularly, so its run rate is the uninvoiced contract value spread over the remaining months.
2. For each past month end, express every subsequent month as a multiple of that run rate. Group these observations
   into cohorts by forecast horizon and distance from the planned end, which captures wind-down, overruns and late
   invoices, and by the number of months in the run rate window, which captures ramp-up.
3. Multiply the current run rate by the cohort's mean multiple for the forecast, and by its 10th and 90th percentiles
   for the interval. The share of the cohort's projects that were still active determines the completion month.

A forecast extends as far past the planned end as any comparable project has been active or posted revenue or cost.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import COMPLETED, FIXED_PRICE, IN_PROGRESS
from martwright.functions.dates import date_key, month_index, year_month
from martwright.functions.measures import coalesce_zero, safe_divide
from martwright.marts.financial.ledger import PROJECT_MONTH_KEYS
from martwright.operators.lineage import materialize
from martwright.operators.temporal import explode_months
from martwright.sources.reader import Sources

RUN_RATE_MONTHS = 3
# Rates and behavior drift over time, so observation weights in a cohort's mean decay with this half-life.
HALF_LIFE_MONTHS = 6
# Shrinkage weights, as pseudo-counts: the all-horizon estimate's weight in a single-horizon cohort, and the plan
# prior's weight in the all-horizon estimate.
_COARSE_COHORT_WEIGHT = 30
_PLAN_PRIOR_WEIGHT = 1

_MEASURES = ("revenue", "cost")
_COARSE_COHORT_KEYS = ["series", "schedule", "has_pace", "stage"]
_COHORT_KEYS = [*_COARSE_COHORT_KEYS, "horizon", "months_seen"]
# With no history, assume that a project holds its run rate until its planned end and then stops.
_RUN_RATE_CONTINUES_SQL = "int(has_pace AND stage >= 0)"
_PLAN_PRIORS = {
    "low": "0",
    "expected": _RUN_RATE_CONTINUES_SQL,
    "high": f"2 * {_RUN_RATE_CONTINUES_SQL}",
    "running": "int(stage > 0)",
}


def get_projects_as_of(sources: Sources, as_of: date) -> DataFrame:
    """Return raw projects from the latest extract on or before ``as_of``, falling back to the current table."""
    extracts = sources["project_extract"].filter(F.to_date("extracted_at") <= as_of)
    latest_extract_ts = extracts.agg(F.max("extracted_at").cast("string")).first()[0]
    if latest_extract_ts is None:
        return sources["project"]
    return (
        extracts.filter(f"extracted_at = TIMESTAMP_NTZ '{latest_extract_ts}'")
        .drop("extracted_at")
        .distinct()
    )


def forecast_project_outlook(
    projects: DataFrame, ledger: DataFrame, as_of: date
) -> DataFrame:
    """Return one forecast row per active project and future month, based on the months closed by ``as_of``.

    ``running_chance`` is the probability that the project is still active at month end. ``completion_key`` is the
    first month in which that probability is below 0.5, or the last forecast month if there is none.
    """
    close_date = (as_of + timedelta(days=1)).replace(day=1) - timedelta(days=1)
    snapshots = materialize(
        _build_month_end_snapshots(
            _build_monthly_history(projects, materialize(ledger), close_date)
        )
    )
    cohort_stats = materialize(_compute_cohort_stats(snapshots, close_date))

    max_overrun = cohort_stats.groupBy("schedule").agg(
        F.max("overtime").alias("overtime")
    )
    months_ahead = F.sequence(
        F.lit(1), F.col("months_left") + F.greatest("overtime", F.lit(0))
    )
    latest_snapshots = snapshots.filter(F.col("month_end") == close_date).join(
        max_overrun, "schedule", "left"
    )
    forecasts = (
        _with_cohort_keys(
            latest_snapshots.withColumn("months_ahead", F.explode(months_ahead))
        )
        .join(
            cohort_stats.selectExpr(*_COHORT_KEYS, "experience AS own"),
            _COHORT_KEYS,
            "left",
        )
        .join(
            cohort_stats.filter("horizon IS NULL").selectExpr(
                *_COARSE_COHORT_KEYS, "experience AS wide"
            ),
            _COARSE_COHORT_KEYS,
            "left",
        )
        .withColumns({name: _shrinkage_estimate(name) for name in _PLAN_PRIORS})
        .withColumns(
            {"low": F.least("low", "expected"), "high": F.greatest("high", "expected")}
        )
    )
    return _pivot_forecasts_by_month(forecasts)


def _build_monthly_history(
    projects: DataFrame, ledger: DataFrame, close_date: date
) -> DataFrame:
    """Return one ``amount`` row per started project, measure and closed month since the project's first posting."""
    # If an actual date is missing or unparseable but the status implies it has passed, use the planned date.
    assumed_start = F.when(
        F.col("project_status").isin(IN_PROGRESS, COMPLETED),
        F.col("planned_start_date"),
    )
    assumed_end = F.when(
        F.col("project_status") == COMPLETED,
        F.least("planned_end_date", F.lit(close_date)),
    )
    start_date = F.coalesce("actual_start_date", assumed_start)
    first_posting = F.expr(
        "make_date(min(year_month) DIV 100, min(year_month) % 100, 1) AS first_posting"
    )
    first_postings = ledger.groupBy("project_id").agg(first_posting)
    started_projects = projects.filter(start_date <= close_date).join(
        first_postings, "project_id", "left"
    )
    project_months = explode_months(
        started_projects,
        F.greatest(start_date, F.least("first_posting", F.lit(close_date))),
        F.lit(close_date),
        "month",
    )

    month_end = F.last_day("month")
    amounts = {
        "revenue": coalesce_zero("revenue_recognized"),
        "cost": coalesce_zero("labor_cost") + coalesce_zero("expense_cost"),
    }
    wide_df = (
        project_months.withColumn("year_month", year_month("month"))
        .join(ledger, PROJECT_MONTH_KEYS, "left")
        .select(
            "project_id",
            month_end.alias("month_end"),
            F.coalesce(
                F.coalesce("actual_end_date", assumed_end) > month_end, F.lit(True)
            ).alias("is_running"),
            (month_index("planned_end_date") - month_index("month")).alias("to_end"),
            (F.col("project_type") == FIXED_PRICE).alias("is_fixed_price"),
            F.col("contract_value").alias("contract"),
            *(amount.cast("double").alias(name) for name, amount in amounts.items()),
        )
    )
    return wide_df.unpivot(
        wide_df.columns[: -len(_MEASURES)], list(_MEASURES), "measure", "amount"
    )


def _build_month_end_snapshots(history: DataFrame) -> DataFrame:
    """Return each project's state at every month end when it was active, with all later months in ``followed``.

    Projects that are overdue or have no planned end are treated as due next month and get separate cohorts.
    Projects without a positive run rate also get separate cohorts, and a run rate of 1, so their cohort multiples
    are absolute amounts.
    """
    history_window = Window.partitionBy("project_id", "measure").orderBy("month_end")
    cumulative_amount = F.sum("amount").over(history_window)
    months_left = F.greatest("to_end", F.lit(1))
    is_fixed_price_revenue = F.expr("measure = 'revenue' AND is_fixed_price")
    trailing_window = history_window.rowsBetween(1 - RUN_RATE_MONTHS, 0)
    run_rate = F.when(
        is_fixed_price_revenue,
        (F.col("contract") - cumulative_amount) / (months_left + 1),
    ).otherwise(F.avg("amount").over(trailing_window))
    has_run_rate = F.coalesce(F.round(run_rate, 2) > 0, F.lit(False))
    overdue_label = F.concat(F.lit("overdue "), _bucketize_months("-to_end"))
    following_window = history_window.rowsBetween(1, Window.unboundedFollowing)
    return history.select(
        "project_id",
        "measure",
        "month_end",
        "is_running",
        F.when(is_fixed_price_revenue, "invoices")
        .otherwise(F.col("measure"))
        .alias("series"),
        F.when(F.col("to_end") > 0, "on plan")
        .otherwise(F.coalesce(overdue_label, F.lit("open")))
        .alias("schedule"),
        has_run_rate.alias("has_pace"),
        F.count("*").over(trailing_window).alias("months_seen"),
        cumulative_amount.alias("so_far"),
        months_left.alias("months_left"),
        F.when(has_run_rate, F.round(run_rate, 2)).otherwise(1).alias("pace"),
        F.collect_list(
            F.struct(
                F.col("amount").alias("outcome"),
                F.col("is_running").alias("still_running"),
            )
        )
        .over(following_window)
        .alias("followed"),
    ).filter("is_running")


def _bucketize_months(months_expr: str) -> Column:
    """Bucket a month count on an asinh scale: single months near zero, and progressively wider buckets further out."""
    return F.round(2 * F.asinh(F.expr(months_expr))).cast("int")


def _with_cohort_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "stage": _bucketize_months("months_left - months_ahead"),
            "horizon": _bucketize_months("months_ahead"),
        }
    )


def _compute_cohort_stats(snapshots: DataFrame, close_date: date) -> DataFrame:
    """Compute each cohort's statistics (``experience``) and, if it had activity, its maximum overrun (``overtime``).

    Rows with a null ``horizon`` aggregate over all horizons.
    """
    exploded_df = snapshots.select("*", F.posexplode("followed").alias("step", "month"))
    observations = exploded_df.selectExpr("*", "month.*", "step + 1 AS months_ahead")
    p10, p90 = (
        F.percentile_approx(F.expr("outcome / pace"), quantile)
        for quantile in (0.1, 0.9)
    )
    age_months = (
        month_index(F.lit(close_date))
        - month_index("month_end")
        - F.col("months_ahead")
    )
    weight = F.pow(0.5, age_months / HALF_LIFE_MONTHS)
    stats = F.struct(
        F.count("*").alias("cases"),
        p10.alias("low"),
        safe_divide(
            F.sum(weight * F.col("outcome")), F.sum(weight * F.col("pace"))
        ).alias("expected"),
        p90.alias("high"),
        F.expr("avg(int(still_running)) AS running"),
    )
    has_activity = F.expr("bool_or(still_running OR outcome <> 0)")
    max_overrun = F.when(
        has_activity, F.expr("max(months_ahead + int(still_running) - months_left)")
    )
    grouped = _with_cohort_keys(observations).groupingSets(
        [_COHORT_KEYS, _COARSE_COHORT_KEYS], *_COHORT_KEYS
    )
    return grouped.agg(stats.alias("experience"), max_overrun.alias("overtime"))


def _shrinkage_estimate(stat_name: str) -> Column:
    """Shrink a cohort statistic toward the all-horizon estimate, which is itself shrunk toward the plan prior.

    Cohorts with fewer observations are shrunk more strongly.
    """
    estimate = F.expr(_PLAN_PRIORS[stat_name])
    for cohort, prior_weight in (
        ("wide", _PLAN_PRIOR_WEIGHT),
        ("own", _COARSE_COHORT_WEIGHT),
    ):
        sample_size = coalesce_zero(f"{cohort}.cases")
        estimate = (
            sample_size * coalesce_zero(f"{cohort}.{stat_name}")
            + prior_weight * estimate
        ) / (sample_size + prior_weight)
    return estimate


def _pivot_forecasts_by_month(forecasts: DataFrame) -> DataFrame:
    """Pivot revenue and cost into one row per project and month, and add cumulative totals and the completion month."""

    def pivot_measure(measure: str, value_expr: str, decimals: int = 2) -> Column:
        return F.max(
            F.when(F.col("measure") == measure, F.round(F.expr(value_expr), decimals))
        )

    month_key = date_key(
        F.last_day(F.add_months("month_end", F.col("months_ahead")))
    ).alias("month_key")
    bounds = ("low", "expected", "high")
    monthly_df = forecasts.groupBy("project_id", month_key, "months_ahead").agg(
        *(
            pivot_measure(name, f"pace * {bound}").alias(f"{name}_{bound}")
            for name in _MEASURES
            for bound in bounds
        ),
        *(
            pivot_measure(name, "so_far").alias(f"cumulative_{name}")
            for name in _MEASURES
        ),
        pivot_measure("cost", "running", decimals=4).alias("running_chance"),
    )
    project_window = Window.partitionBy("project_id")
    cumulative_window = project_window.orderBy("months_ahead")
    cumulative_cols = {
        f"cumulative_{name}": F.round(
            F.col(f"cumulative_{name}")
            + F.sum(f"{name}_expected").over(cumulative_window),
            2,
        )
        for name in _MEASURES
    }
    cumulative_df = monthly_df.withColumns(
        cumulative_cols
        | {"running_chance": F.min("running_chance").over(cumulative_window)}
    )
    likely_completion_key = F.min(
        F.expr("if(running_chance < 0.5, month_key, NULL)")
    ).over(project_window)
    return cumulative_df.withColumn(
        "completion_key",
        F.coalesce(likely_completion_key, F.max("month_key").over(project_window)),
    )
