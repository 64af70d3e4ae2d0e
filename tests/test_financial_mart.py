"""Financial mart tests with hand-computed results. Salaries are multiples of 2,080, so hourly costs are integers."""

from datetime import date
from hashlib import md5

import pytest

from martwright.marts.financial import dimensions, facts, ledger
from martwright.marts.queries import fact_labor_cost, fact_project_expense
from martwright.quality import reconciliation
from tests.support import CODE_LIST, collect_sorted, records

CAREER_EVENTS = records(
    "recordid consultantid start_date event_type titleid salary",
    (1, "promoted", "2024-01-01", "Hire", "T1", 2080 * 10),
    (2, "promoted", "2024-01-16", "Promotion", "T2", 2080 * 20),
    (3, "left", "2024-01-01", "Hire", "T1", 2080 * 10),
    (4, "left", "2024-02-01", "Layoff", "T1", 2080 * 10),
    (5, "rehired", "2023-01-01", "Hire", "T1", 2080 * 10),
    (6, "rehired", "2023-06-01", "Layoff", "T1", None),
    (7, "rehired", "2024-01-01", "Hire", "T2", 2080 * 30),
)


@pytest.fixture
def marts(marts_of):
    projects = records(
        "projectid project_type price estimated_budget planned_start_date planned_end_date",
        ("fixed", "Fixed", 1000, 400, "2024-01-10", "2024-03-15"),
        ("hourly", "Time and Material", None, None, "2024-01-10", "2024-02-29"),
        ("free", "Fixed", 0, 50, "2024-01-01", "2024-01-31"),
        ("idle", "Time and Material", None, 70, "2024-01-01", "2024-01-31"),
    )
    return marts_of(
        code_list=CODE_LIST,
        consultant=records("consultantid", ["promoted"], ["left"], ["rehired"]),
        title_history=CAREER_EVENTS,
        project=projects,
        project_extract=[
            {**project, "extracted_at": "2024-06-30"} for project in projects
        ],
        deliverable=records(
            "deliverableid projectid price invoiced_date",
            ("F1", "fixed", 600, "2024-02-05"),
            ("F2", "fixed", 400, "2024-03-20"),
            ("H1", "hourly", 999, "2024-01-20"),
            ("Z1", "free", 200, "2024-01-20"),
        ),
        billing_rate=records(
            "projectid titleid rate", ("hourly", "T1", 100), ("fixed", "T1", 999)
        ),
        time_log=records(
            "consultantid deliverableid work_date hours_worked",
            ("promoted", "H1", "2024-01-15", 1),
            ("promoted", "H1", "2024-01-16", 2),
            ("left", "F1", "2024-01-31", 4),
            ("left", "F1", "2024-02-01", 8),
            ("rehired", "F1", "2024-02-10", 16),
        ),
        project_expense=records(
            "recordid projectid expense_date amount is_billable",
            ("E1", "hourly", "2024-02-02", 30, 1),
            ("E2", "hourly", "2024-02-03", 5, 2),
            ("E3", "fixed", "2024-01-20", 7, 1),
        ),
    )


def test_labor_cost_uses_salary_effective_on_work_date(marts):
    assert collect_sorted(
        marts.monthly_labor, "project_id year_month total_hours labor_cost"
    ) == [
        ("fixed", 202401, 4, 40),
        ("fixed", 202402, 8 + 16, 16 * 30),
        ("hourly", 202401, 3, 1 * 10 + 2 * 20),
    ]


def test_revenue_recognition_depends_on_project_type(marts):
    assert collect_sorted(
        ledger.monthly_revenue(marts.monthly_ledger),
        "project_id year_month revenue_recognized",
    ) == [
        ("fixed", 202402, 600),
        ("fixed", 202403, 400),
        ("free", 202401, 200),
        ("hourly", 202401, 100),
        ("hourly", 202402, 30),
    ]


def test_forecast_remaining_cost_equals_unspent_budget(marts):
    columns = "project_id month_key cumulative_revenue cumulative_cost forecast_remaining_cost expected_profit"
    assert collect_sorted(
        marts.fact_project_financial_snapshot, f"{columns} profit_margin_pct"
    ) == [
        ("fixed", 20240131, 0, 47, 353, 600, 60),
        ("fixed", 20240229, 600, 527, 0, 473, pytest.approx(47.3)),
        ("free", 20240131, 200, 0, 50, -50, 75),
        ("hourly", 20240131, 100, 50, 0, 50, 50),
        ("hourly", 20240229, 130, 85, 0, 45, pytest.approx(4500 / 130)),
        ("idle", 20240131, 0, 0, 70, -70, None),
    ]


def test_invoice_in_partial_final_month_is_reported_outside_snapshot(marts):
    excluded = reconciliation.find_amounts_outside_snapshot(marts)
    assert collect_sorted(
        excluded, "project_id year_month reason revenue_recognized"
    ) == [("fixed", 202403, "too_late", 400)]


def test_labor_fact_uses_rates_as_of_first_work_date_in_month(marts):
    fact_df = marts.fact_labor_cost.selectExpr(
        "*", "consultant_key IS NOT NULL AS has_version"
    )
    assert collect_sorted(
        fact_df,
        "consultant_id month_key hours_worked labor_cost_amount billing_amount has_version",
    ) == [
        ("left", 20240131, 4, 40, None, True),
        ("left", 20240229, 8, None, None, False),
        ("promoted", 20240131, 3, 30, 300, True),
        ("rehired", 20240229, 16, 480, None, False),
    ]


def md5_key(text):
    return md5(text.encode()).hexdigest()


def test_persisted_labor_fact_resolves_dimension_keys_with_null_unknown_and_duplicate_ids(
    spark, small_firm, tmp_path
):
    source_dir = small_firm(
        title_history=records(
            "recordid consultantid titleid event_type start_date",
            (1, "C1", "T1", "Hire", "2024-01-01"),
            (1, "C2", "T1", "Hire", "2024-01-02"),
            (2, "C2", "unknown", "Promotion", "2025-01-01"),
            (3, "unknown", "T2", "Hire", "2024-01-01"),
        ),
        time_log=records(
            "hours_worked consultantid deliverableid work_date",
            (1, "C1", "D1", "2024-06-10"),
            (2, "C2", "D1", "2025-01-10"),
            (3, "unknown", "D1", "2025-01-10"),
            (4, None, "D1", "2025-01-10"),
            (5, "C1", None, "2025-01-10"),
        ),
    )
    assert collect_sorted(
        fact_labor_cost(spark, source_dir, str(tmp_path)),
        "hours_worked consultant_key title_key",
    ) == [
        *sorted(
            [
                (1, md5_key("C1|2024-01-01"), md5_key("T1")),
                (1, md5_key("C2|2024-01-02"), md5_key("T1")),
            ]
            * 2
        ),
        (2, None, None),
        (3, None, md5_key("T2")),
        (4, None, None),
    ]


def test_persisted_expense_fact_keeps_rows_with_null_unknown_and_duplicate_ids(
    spark, small_firm, tmp_path
):
    ids = [
        ("E1", "P1", "D3"),
        ("E1", "P1", "D3"),
        ("E2", "P1", "unknown"),
        ("E3", "unknown", "D1"),
        (None, None, None),
    ]
    expenses = [
        {**row, "expense_date": "2025-01-15"}
        for row in records("recordid projectid deliverableid", *ids)
    ]
    fact_df = fact_project_expense(
        spark, small_firm(project_expense=expenses), str(tmp_path)
    )
    assert collect_sorted(
        fact_df.selectExpr("*", "project_key IS NOT NULL AS known"),
        "expense_id known deliverable_key",
    ) == [
        (None, False, None),
        ("E1", True, md5_key("D3")),
        ("E1", True, md5_key("D3")),
        ("E2", True, None),
        ("E3", False, md5_key("D1")),
    ]


def test_consultant_dimension_variants_differ_after_layoff(marts):
    columns = "record_id valid_to employment_status is_current"
    never_laid_off = [(1, "2024-01-15", "Active", False), (2, None, "Active", True)]
    assert collect_sorted(marts.fin_dim_consultant, columns) == [
        *never_laid_off,
        (3, "2024-01-31", "Active", False),
        (5, "2023-05-31", "Active", False),
        (7, "2023-06-01", "Terminated", False),
    ]
    versions_df = dimensions.consultant_versions_with_layoffs(
        marts.staged.career_events, marts.staged.consultants
    )
    assert collect_sorted(versions_df, columns) == [
        *never_laid_off,
        (3, "2024-02-01", "Terminated", False),
        (5, "2023-06-01", "Terminated", False),
        (7, None, "Active", True),
    ]


def test_reporting_months_exclude_partial_final_month_by_default(marts_of):
    projects_df = marts_of(
        project=records(
            "projectid planned_start_date actual_start_date planned_end_date actual_end_date",
            (
                "actual dates win",
                "2023-01-01",
                "2024-01-31",
                "2025-01-01",
                "2024-02-28",
            ),
            ("before the calendar", "2019-11-01", None, "2020-01-31", None),
            ("open", "2024-03-05", None, None, None),
            ("no start", None, "TBD", "2024-03-31", None),
            ("reversed", "2024-03-05", None, "2024-01-31", None),
            ("future", "2024-05-01", None, None, None),
        )
    ).staged.projects
    as_of = date(2024, 4, 15)
    full_months = [
        ("actual dates win", 20240131),
        ("before the calendar", 20200131),
        ("open", 20240331),
    ]
    partial_months = [("actual dates win", 20240229), ("open", 20240430)]
    assert (
        collect_sorted(
            facts.reporting_months(projects_df, as_of), "project_id month_key"
        )
        == full_months
    )
    all_months_df = facts.reporting_months(projects_df, as_of, include_partial=True)
    assert [
        row[1:]
        for row in collect_sorted(all_months_df, "is_partial project_id month_key")
    ] == full_months + partial_months
