"""Test model accuracy on held-out data and the behaviour of persisted models."""

from datetime import date
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright.learning import expenses, queries
from martwright.learning.outlook import get_projects_as_of
from martwright.marts.catalog import Marts
from martwright.sources.reader import Sources
from martwright.sources.schemas import SCHEMAS
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_sorted,
    records,
    write_exports,
)

# Maps each job to its ID column and prediction column.
MODELS = {
    queries.deliverable_delay_model: "deliverable_id late_probability",
    queries.deliverable_effort_model: "deliverable_id predicted_hours",
    queries.expense_category_model: "expense_id predicted_category",
}
YEAR_END = date(2024, 12, 31)


@pytest.fixture(scope="module")
def larger_dir():
    return get_data_dir("sf0.01")


def test_delay_model_meets_auc_threshold(spark, larger_dir):
    rows = queries.deliverable_delay_model(spark, larger_dir).collect()
    late_scores, on_time_scores = (
        [row.late_probability for row in rows if row.is_late is label]
        for label in (True, False)
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)
    assert len(late_scores) + len(on_time_scores) >= 100
    assert (
        fmean(
            (pos > neg) + (pos == neg) / 2
            for pos in late_scores
            for neg in on_time_scores
        )
        >= 0.75
    )


def test_effort_model_has_lower_mae_than_planned_hours(spark, larger_dir):
    submitted_df = queries.deliverable_effort_model(spark, larger_dir).filter(
        "is_submitted"
    )
    count, model_mae, plan_mae = submitted_df.selectExpr(
        "count(*)",
        "avg(abs(predicted_hours - actual_hours))",
        "double(avg(abs(planned_hours - actual_hours)))",
    ).first()
    assert count >= 100
    assert model_mae <= 0.8 * plan_mae


def test_expense_category_model_meets_accuracy_threshold(spark, larger_dir):
    labeled_rows = (
        queries.expense_category_model(spark, larger_dir)
        .filter("known_category IS NOT NULL")
        .collect()
    )
    assert len(labeled_rows) >= 500
    assert (
        fmean(row.known_category == row.predicted_category for row in labeled_rows)
        >= 0.8
    )


@pytest.mark.parametrize("job", MODELS)
def test_persisted_model_matches_trained_model_on_edge_case_rows(
    spark, odd_dir, tmp_path, job
):
    rows = collect_sorted(job(spark, odd_dir, str(tmp_path)), MODELS[job])
    assert len(dict(rows)) == len(rows) > 0
    assert None not in dict(rows).values()
    assert (
        collect_sorted(job(spark, odd_dir, str(tmp_path), retrain=False), MODELS[job])
        == rows
    )


@pytest.fixture(scope="module")
def other_future_dir(sample_dir, tmp_path_factory):
    """Write the sample with rows reversed, descriptions uppercased and synthetic outcomes from 2025 onward."""
    table_names = ("project", "deliverable", "time_log", "project_expense")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()[::-1]
        for name in table_names
    }
    open_at_cutoff = [
        row
        for row in tables["deliverable"]
        if (row["submission_date"] or "2025").startswith("2025")
    ]
    for row in open_at_cutoff:
        row.update(submission_date="2026-01-01", status="Completed", progress=100)
        tables["time_log"] += records(
            "deliverableid work_date hours_worked",
            (row["deliverableid"], "2025-06-01", 500),
        )
    for row in tables["project_expense"]:
        row["description"] = row["description"] and row["description"].upper()
        if (row["expense_date"] or "").startswith("2025"):
            row["category"] = "Made Up"
    return write_exports(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize("job", MODELS)
def test_predictions_ignore_future_outcomes_row_order_and_text_case(
    spark, sample_dir, other_future_dir, job
):
    columns = MODELS[job]
    assert collect_sorted(job(spark, other_future_dir), columns) == collect_sorted(
        job(spark, sample_dir), columns
    )


@pytest.mark.parametrize(
    ("first_year", "expected"),
    [(2025, (0.5, 10, None)), (2024, (1, 20, "lodging"))],
    ids=["nothing", "one case"],
)
def test_models_handle_empty_or_single_row_training_set(
    spark, tmp_path, first_year, expected
):
    source_dir = write_exports(
        tmp_path,
        deliverable=records(
            "deliverableid planned_hours actual_start_date due_date submission_date",
            (
                "first",
                5,
                f"{first_year}-01-01",
                f"{first_year}-01-02",
                f"{first_year}-01-03",
            ),
            ("new", 10, "2025-02-01", "2025-01-01", None),
        ),
        time_log=records(
            "deliverableid work_date hours_worked", ("first", f"{first_year}-01-01", 10)
        ),
        project_expense=records(
            "recordid expense_date category",
            ("first", f"{first_year}-01-01", " Lodging"),
            ("new", None, ""),
        ),
    )
    delay, effort, category = (
        {row[0]: row for row in job(spark, source_dir).collect()}["new"]
        for job in MODELS
    )
    assert (
        delay.late_probability,
        effort.predicted_hours,
        category.predicted_category,
    ) == expected


def test_effort_model_is_robust_to_outliers(spark, tmp_path):
    logged_hours = [19, 20, 21] * 10 + [900_000, 0, -50]
    submitted_rows = [
        (f"D{n}", 10, "2024-01-01", "2024-02-01") for n in range(len(logged_hours))
    ]
    source_dir = write_exports(
        tmp_path,
        deliverable=records(
            "deliverableid planned_hours actual_start_date submission_date",
            ("new", 10, "2025-02-01", None),
            *submitted_rows,
        ),
        time_log=records(
            "deliverableid work_date hours_worked",
            *((f"D{n}", "2024-01-01", hours) for n, hours in enumerate(logged_hours)),
        ),
    )
    assert queries.deliverable_effort_model(
        spark, source_dir
    ).first().predicted_hours == pytest.approx(20, rel=0.02)


def test_exceeding_max_categories_raises(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(expenses, "MAX_CATEGORIES", 3)
    with pytest.raises(ValueError, match="categories, but a model holds 3"):
        queries.expense_category_model(spark, sample_dir)


def test_scoring_without_persisted_model_raises(spark, sample_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model"):
        queries.deliverable_delay_model(spark, sample_dir, str(tmp_path), retrain=False)


def test_forecast_has_ordered_prediction_intervals_for_consecutive_future_months(
    spark, odd_dir
):
    rows = (
        queries.project_outlook_forecast(spark, odd_dir)
        .orderBy("project_id", "month_key")
        .collect()
    )
    assert rows
    for row, prev_row in zip(rows, [None, *rows]):
        is_same_project = prev_row is not None and prev_row.project_id == row.project_id
        assert row.months_ahead == (prev_row.months_ahead + 1 if is_same_project else 1)
        assert is_same_project or row.month_key == 20250731
        assert 0 <= row.revenue_low <= row.revenue_expected <= row.revenue_high
        assert 0 <= row.cost_low <= row.cost_expected <= row.cost_high
        assert not is_same_project or row.cumulative_cost == pytest.approx(
            prev_row.cumulative_cost + row.cost_expected
        )


def test_forecast_without_training_data_extends_run_rate_to_planned_end(
    spark, tmp_path
):
    source_dir = write_exports(
        tmp_path,
        project=records(
            "projectid status planned_start_date actual_start_date planned_end_date actual_end_date",
            ("running", "In Progress", "2025-06-02", "TBD", "2025-08-15", None),
            ("finished", "Completed", "2025-06-02", "2025-06-02", "2025-08-15", "n/a"),
            ("waiting", "Not Started", "2025-06-02", None, "2025-08-15", None),
        ),
        project_expense=records(
            "projectid expense_date amount", ("running", "2025-06-10", 100)
        ),
    )
    forecast_df = queries.project_outlook_forecast(
        spark, source_dir, as_of=date(2025, 7, 10)
    )
    assert collect_sorted(
        forecast_df, "project_id month_key cost_expected cumulative_cost"
    ) == [
        ("running", 20250731, 100, 200),
        ("running", 20250831, 100, 300),
    ]
    assert collect_sorted(forecast_df, "revenue_high") == [(0,), (0,)]
    assert collect_sorted(
        forecast_df, "months_ahead running_chance completion_key"
    ) == [(1, 1, 20250831), (2, 0, 20250831)]


def test_overdue_project_forecast_horizon_follows_historical_overruns(spark, tmp_path):
    past_projects = [
        (f"P{n}", "Completed", "2023-01-01", "2023-02-15", "2023-10-15")
        for n in range(40)
    ]
    past_expenses = [
        (project[0], f"2023-{month:02d}-10", 100)
        for project in past_projects
        for month in range(1, 11)
    ]
    source_dir = write_exports(
        tmp_path,
        project=records(
            "projectid status actual_start_date planned_end_date actual_end_date",
            ("overdue", "In Progress", "2025-06-01", "2025-06-15", None),
            *past_projects,
        ),
        project_expense=records(
            "projectid expense_date amount",
            ("overdue", "2025-06-10", 100),
            *past_expenses,
        ),
    )
    rows = (
        queries.project_outlook_forecast(spark, source_dir)
        .orderBy("month_key")
        .collect()
    )
    assert (len(rows), rows[0].completion_key) == (8, 20260228)
    assert rows[-1].cumulative_cost == pytest.approx(100 + 8 * 100, rel=0.02)


def test_point_in_time_forecast_does_not_leak_later_project_changes(
    spark, sample_dir, tmp_path
):
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    later_extracts = [
        row
        for row in tables["project_extract"]
        if row["extracted_at"].date() > YEAR_END
    ]
    for row in tables["project"] + later_extracts:
        row.update(
            price=1,
            project_type="Fixed",
            planned_end_date="2029-01-01",
            actual_end_date=None,
        )
    modified_rows, baseline_rows = (
        queries.project_outlook_forecast(spark, source_dir, YEAR_END).collect()
        for source_dir in (write_exports(tmp_path, **tables), sample_dir)
    )
    assert baseline_rows
    assert_same_rows(modified_rows, baseline_rows)


def test_year_end_forecast_passes_six_month_backtest(spark):
    current_sources = Sources(spark, get_data_dir("sf0.1"))
    year_end_marts = Marts(current_sources, as_of=YEAR_END).with_sources(
        {"project": get_projects_as_of(current_sources, YEAR_END)}
    )
    actuals_df = (
        Marts(current_sources)
        .monthly_ledger.fillna(0)
        .selectExpr(
            "project_id",
            "year_month",
            "double(revenue_recognized) AS revenue",
            "labor_cost + expense_cost AS cost",
        )
    )
    budget_baseline_df = (
        year_end_marts.fact_project_financial_snapshot.filter("month_key = 20241231")
        .join(year_end_marts.staged.projects, "project_id")
        .withColumn(
            "months_left",
            F.expr(
                f"greatest(ceil(months_between(planned_end_date, '{YEAR_END}')), 1)"
            ),
        )
        .selectExpr(
            "project_id",
            "months_left",
            "forecast_remaining_cost / months_left AS budgeted",
        )
    )
    metrics = (
        queries.project_outlook_forecast(spark, current_sources.folder, YEAR_END)
        .filter("month_key <= 20250630")
        .withColumn("year_month", F.expr("month_key DIV 100"))
        .join(actuals_df, ["project_id", "year_month"], "left")
        .join(budget_baseline_df, "project_id", "left")
        .fillna(0)
        .selectExpr(
            *(
                f"avg(int({name} BETWEEN {name}_low AND {name}_high)) AS {name}_covered"
                for name in ("revenue", "cost")
            ),
            *(
                f"sum({name}_expected) / sum({name}) AS {name}_bias"
                for name in ("revenue", "cost")
            ),
            "avg(abs(cost - cost_expected)) AS error",
            "avg(abs(cost - if(months_ahead <= months_left, budgeted, 0))) AS budget_rule_error",
        )
        .first()
    )
    assert 0.7 <= metrics.cost_covered <= 0.95
    assert 0.7 <= metrics.revenue_covered <= 0.95
    assert (metrics.cost_bias, metrics.revenue_bias) == pytest.approx((1, 1), abs=0.05)
    assert metrics.error < metrics.budget_rule_error
