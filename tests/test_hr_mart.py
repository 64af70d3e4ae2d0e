from datetime import date

import pytest

from martwright.reports import workforce
from tests.support import CODE_LIST, collect_sorted, records


@pytest.fixture
def marts(marts_of):
    return marts_of(
        code_list=CODE_LIST,
        consultant=records(
            "consultantid businessunitid first_name last_name",
            ("C1", 1, "Ari", "Vale"),
            ("C2", 1, None, "Moss"),
        ),
        title_history=records(
            "recordid consultantid start_date event_type titleid salary",
            (1, "C1", "2024-01-15", "Hire", "T1", 100),
            (2, "C1", "2024-02-01", "Promotion", "T2", 200),
            (3, "C1", "2024-02-01", "Promotion", "T2", 210),
            (4, "C1", "2024-05-31", "Layoff", "T2", None),
            (5, "C2", "unknown", "Raise", "T9", 300),
            (6, "C2", "2023-01-01", "Hire", "T1", 100),
        ),
        non_billable_hours=records(
            "consultantid report_date billable_hours table_nonbillablehours",
            ("C1", "2024-01-31", 16, 4),
            ("C1", "2024-02-29", 32, None),
            ("C1", "2024-03-31", 40, 0),
            ("C1", "2024-04-30", 8, 0),
            ("C1", None, 99, 99),
        ),
        payroll=records(
            "consultantid payment_date amount",
            ("C1", "2024-02-28", 10),
            ("C1", "2024-05-31", 20),
            (None, "2024-02-28", 5),
        ),
        time_log=records("work_date", ["2024-02-10"]),
    )


def test_current_title_comes_from_latest_event_of_any_type(marts):
    columns = "consultant_key full_name hire_date termination_date employment_status current_title_id"
    assert collect_sorted(marts.dim_consultant, f"{columns} current_annual_salary") == [
        (1, "Ari Vale", "2024-01-15", "2024-05-31", "Terminated", "T2", None),
        (2, None, "2023-01-01", None, "Active", "T9", 300),
    ]


def test_monthly_fact_fans_out_per_promotion_and_keeps_rows_with_null_keys(marts):
    measures = "total_hours_worked utilization_rate annual_salary payroll_amount is_promoted headcount_flag"
    assert collect_sorted(
        marts.fact_hr_monthly,
        f"hr_monthly_key consultant_key month_start_date date_key {measures}",
    ) == [
        (1, 1, "2024-01-01", None, 20, 0.1, None, 0, 0, 1),
        (2, 1, "2024-02-01", 20240201, 32, 0.2, 210, 10, 1, 1),
        (3, 1, "2024-02-01", 20240201, 32, 0.2, 210, 10, 1, 1),
        (4, 1, "2024-03-01", None, 40, 0.25, 210, 0, 0, 1),
        (5, 1, "2024-04-01", None, 8, 0.05, 210, 0, 0, 1),
        (6, 1, "2024-05-01", None, 0, 0, 210, 20, 0, 0),
        (7, 1, None, None, 0, 0, None, 0, 0, 0),
        (8, None, "2024-02-01", 20240201, 0, 0, None, 0, 0, 0),
    ]


def test_month_at_utilization_threshold_ends_bench_period(marts):
    assert collect_sorted(
        workforce.find_bench_periods(marts),
        "first_month last_month month_count billable_hours payroll_amount",
    ) == [
        ("2024-01-01", "2024-02-01", 2, 48, 10),
        ("2024-04-01", "2024-04-01", 1, 8, 0),
    ]


def test_headcount_is_measured_at_month_end(marts):
    movement_df = workforce.compute_headcount_movement(
        marts, since=date(2024, 1, 1)
    ).filter("month_start_date < '2024-06-01'")
    rows = collect_sorted(
        movement_df,
        "business_unit_id month_start_date headcount hires terminations promoted",
    )
    staffed_unit_rows = [
        (2, 1, 0, 0),
        (2, 0, 0, 1),
        (2, 0, 0, 0),
        (2, 0, 0, 0),
        (1, 0, 1, 0),
    ]
    assert [row[2:] for row in rows] == staffed_unit_rows + [(0, 0, 0, 0)] * 5


def test_dim_title_derives_rank_from_id_and_level_from_name(marts_of):
    titles = [
        ("T2", "Vice President"),
        ("T10", "Intern"),
        ("T1.5", "consultant"),
        ("T", None),
    ]
    marts = marts_of(
        code_list=records(
            "list_name entry_code entry_name", *(("title", *title) for title in titles)
        )
    )
    assert collect_sorted(
        marts.dim_title, "title_key title_id level_rank title_level"
    ) == [
        (1, "T", None, None),
        (2, "T1.5", None, None),
        (3, "T10", 10, None),
        (4, "T2", 2, 6),
    ]
