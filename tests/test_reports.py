"""Test the reports against hand-calculated values, using the small firm dataset or a few edge-case rows."""

from datetime import date, datetime, timedelta

from martwright.reports import queries
from tests.small_firm import TABLES, all_rows
from tests.support import CODE_LIST, collect_sorted, records

EXPENSES = records(
    "recordid expense_date amount category is_billable",
    *[("resent", "2024-01-01", 10, "Travel", 1)] * 2,
    ("last day", "2024-12-31", 5.25, "Travel", 1),
    ("other case", "2024-06-01", 30, "travel", 1),
    ("no amount", "2024-06-01", None, "", 1),
    ("no category", "2024-06-01", 7, None, 1),
    ("too early", "2023-12-31", 100, "Travel", 1),
    ("too late", "2025-01-01", 100, "Travel", 1),
    ("no such day", "2024-02-30", 100, "Travel", 1),
    ("odd flag", "2024-06-01", 100, "Travel", 2),
)


def test_billable_expense_sorts_descending_and_mart_excludes_null_category(
    spark, small_firm
):
    source_dir = small_firm(project_expense=EXPENSES)
    expected = [("travel", 1, 30), ("Travel", 3, 25.25), (None, 1, 7), ("", 1, None)]
    assert (
        queries.billable_expense_by_category_source(spark, source_dir).collect()
        == expected
    )
    assert (
        queries.billable_expense_by_category_mart(spark, source_dir).collect()
        == expected[:2] + expected[3:]
    )


def test_margin_pct_by_project_type_is_null_without_revenue(spark, small_firm):
    assert all_rows(queries.ytd_margin_by_project_type(spark, small_firm())) == [
        (None, 1, 0, 0, 0, None),
        ("Fixed", 1, 400, 130, 270, 67.5),
        ("Time and Material", 1, 220, 140, 80, 36.3636),
    ]


def test_unit_revenue_excludes_unknown_units_and_resets_ytd_each_year(
    spark, small_firm
):
    assert all_rows(queries.business_unit_monthly_revenue(spark, small_firm())) == [
        (1, 20250131, "North", 1, 0, 150, 0),
        (1, 20250228, "North", 1, 400, 80, 400),
        (1, 20250331, "North", 1, 0, -100, 400),
        (2, 20250228, "South", 1, 220, 140, 220),
    ]
    cross_year_dir = small_firm(
        project=[
            TABLES["project"][0]
            | {"actual_start_date": "2024-12-01", "actual_end_date": "2025-01-31"}
        ],
        deliverable=records(
            "projectid price invoiced_date",
            ("P1", 5, "2024-12-31"),
            ("P1", 7, "2025-01-01"),
        ),
    )
    assert collect_sorted(
        queries.business_unit_monthly_revenue(spark, cross_year_dir), "ytd_revenue"
    ) == [(5,), (7,)]


def test_overhead_groups_unknown_units_under_null_and_drops_malformed_months(
    spark, small_firm
):
    postings = records(
        "businessunitid yearmonth amount",
        *[(1, "2025-02", 20)] * 2,
        (101, "2025-02", 5),
        (None, "2025-02", 1),
        (2, "2025-08", -9),
        (2, "2025-07", None),
        (1, "2025-2", 100),
        (1, "2025-13", 100),
    )
    assert all_rows(
        queries.business_unit_overhead_margin(
            spark, small_firm(indirect_costs=postings)
        )
    ) == [
        (None, 202502, None, 0, 0, 6, -6, None),
        (1, 202501, "North", 0, 150, 0, -150, None),
        (1, 202502, "North", 400, 80, 40, 280, 70),
        (1, 202503, "North", 0, -100, 0, 100, None),
        (2, 202502, "South", 220, 140, 0, 80, 36.3636),
        (2, 202507, "South", 0, 0, 0, 0, None),
        (2, 202508, "South", 0, 0, -9, 9, None),
    ]


def test_clients_with_equal_revenue_share_rank_within_state(spark, small_firm):
    revenues = {1: 50, 2: 50, 3: 20, 4: 0, 5: 10}
    source_dir = small_firm(
        code_list=CODE_LIST
        + records("entryid list_name state_name", (102, "location", "Coast")),
        client=records(
            "clientid locationid", (1, 102), (2, 102), (3, 102), (4, None), (5, 999)
        ),
        project=[
            TABLES["project"][0] | {"projectid": f"Q{client}", "clientid": client}
            for client in revenues
        ],
        deliverable=records(
            "projectid price invoiced_date",
            *((f"Q{n}", revenues[n], "2025-01-05") for n in revenues),
        ),
    )
    assert collect_sorted(
        queries.client_profitability(spark, source_dir),
        "client_id state revenue margin_pct state_rank",
    ) == [
        (1, "Coast", 50, 100, 1),
        (2, "Coast", 50, 100, 1),
        (3, "Coast", 20, 100, 3),
        (4, None, 0, None, 2),
        (5, None, 10, 100, 1),
    ]


def test_budget_overrun_requires_exceeding_budget_and_persists_after_refund(
    spark, small_firm
):
    assert all_rows(queries.budget_overruns(spark, small_firm())) == [
        ("P1", 150, 20250228, 1, 130, 86.6667)
    ]


def test_billing_margin_excludes_fixed_price_and_has_null_ratios_for_zero_net_hours(
    spark, small_firm
):
    offsetting_entries = [
        TABLES["time_log"][-1] | {"work_date": "2025-04-01", "hours_worked": hours}
        for hours in (3, -3)
    ]
    assert all_rows(
        queries.billing_margin_by_title(
            spark, small_firm(time_log=TABLES["time_log"] + offsetting_entries)
        )
    ) == [
        ("T1", 2025, 1, 1, 4, 200, 120, 50, 40),
        ("T2", 2025, 1, 1, 2, 160, 40, 80, 75),
        ("T2", 2025, 2, 1, 0, 0, 0, None, None),
    ]


def test_uninvoiced_work_changes_aging_bucket_after_30_60_and_90_days(
    spark, small_firm
):
    uninvoiced = [
        ("P1", 10, str(date(2025, 6, 30) - timedelta(age)), None)
        for age in (-1, 0, 30, 31, 60, 61, 90, 91)
    ]
    deliverables = records(
        "projectid price submission_date invoiced_date",
        *uninvoiced,
        ("P1", 5, "2025-06-20", "2025-07-01"),
        ("P1", 99, "2025-06-20", "2025-06-30"),
        ("P1", None, "2025-06-20", None),
        ("P2", 99, "2025-06-20", None),
    )
    assert all_rows(
        queries.uninvoiced_work_aging(spark, small_firm(deliverable=deliverables))
    ) == [
        (1, "0-30", 3, 25, 30),
        (1, "31-60", 2, 20, 60),
        (1, "61-90", 2, 20, 90),
        (1, "91+", 1, 10, 91),
    ]


def test_remaining_hours_account_for_work_before_project_start_and_can_be_negative(
    spark, small_firm
):
    assert all_rows(queries.forecast_cost_by_remaining_hours(spark, small_firm())) == [
        ("P1", 20250131, 11, 130, 11.8182, 9, 106.3636),
        ("P1", 20250228, 15, 210, 14, 5, 70),
        ("P1", 20250331, 15, 210, 14, 5, 70),
        ("P2", 20250228, 4, 120, 30, -1, -30),
        ("P3", 20250630, 0, 0, None, None, None),
    ]


def test_payroll_is_allocated_by_hours_and_unpaid_months_are_unrated(spark, small_firm):
    orphan_entries = records(
        "consultantid deliverableid work_date hours_worked",
        ("C2", "unknown", "2025-02-06", 5),
    )
    assert all_rows(
        queries.payroll_based_labor_cost(
            spark, small_firm(time_log=TABLES["time_log"] + orphan_entries)
        )
    ) == [
        ("P1", 202412, 1, 0, 1),
        ("P1", 202501, 10, 0, 10),
        ("P1", 202502, 4, 300 + 100, 0),
        ("P2", 202502, 4, 400, 0),
        ("P2", 202503, 2, 0, 2),
    ]


def test_cost_rates_allocate_pay_to_non_billable_hours(spark, small_firm):
    payments_without_hours = records(
        "consultantid payment_date amount",
        ("C2", "2025-04-30", 50),
        (None, "2025-04-30", 1),
    )
    source_dir = small_firm(payroll=TABLES["payroll"] + payments_without_hours)
    assert all_rows(queries.cost_rates_with_non_billable(spark, source_dir)) == [
        ("C1", 202501, None, 10, 0, None, None, None),
        ("C1", 202502, 300, 3, 7, 30, 90, 210),
        ("C1", 202503, None, 2, 0, None, None, None),
        ("C2", 202412, None, 1, 0, None, None, None),
        ("C2", 202502, 1000, 5, 0, 200, 1000, 0),
        ("C2", 202504, 50, 0, 0, None, None, None),
    ]


def test_unbilled_revenue_uses_point_in_time_price_and_can_be_negative(
    spark, small_firm
):
    extracts = records(
        "deliverableid projectid extracted_at price progress",
        *[("D1", "P1", datetime(2024, 12, 31), 300, 50)] * 2,
        ("D1", "P1", datetime(2025, 1, 31), None, 90),
        ("D1", "P1", datetime(2025, 3, 31), 400, 40),
        ("D1", "P1", datetime(2025, 4, 30), 400, 100),
        ("D2", "P1", datetime(2025, 4, 30), 1, 0.01),
        ("D3", "P2", datetime(2025, 4, 30), 999, 100),
    )
    assert all_rows(
        queries.unbilled_revenue_ledger(spark, small_firm(deliverable_extract=extracts))
    ) == [
        ("P1", 202412, 150, 0, 150),
        ("P1", 202502, 0, 400, -250),
        ("P1", 202503, -40, 0, -290),
        ("P1", 202504, 240.0001, 0, -49.9999),
    ]


def test_cross_unit_labor_is_costed_at_daily_grain(spark, small_firm):
    assert all_rows(queries.cross_unit_labor(spark, small_firm())) == [
        (1, 1, 202501, 1, 10, 100),
        (1, 1, 202502, 1, 3, 10 + 40),
        (1, 2, 202503, 1, 2, 40),
        (2, 1, 202412, 1, 1, 30),
        (2, 1, 202502, 1, 1, 30),
        (2, 2, 202502, 1, 4, 120),
    ]


def test_scorecard_uses_latest_month_per_deliverable(spark, small_firm):
    source_dir = small_firm(
        project=TABLES["project"] + records("projectid status", ("P4", "Not Started"))
    )
    assert all_rows(queries.project_scorecard(spark, source_dir)) == [
        ("P1", None, 20250331, 400, 130, 1000 - 150, 2, 15, 2, 0 + 7),
        ("P2", None, 20250228, 220, 140, 220 - 1000, 1, 6, 0, 0),
        ("P3", None, 20250630, 0, 0, 0, 0, 0, 0, 0),
        ("P4", "Not Started", None, None, None, None, 0, 0, 0, 0),
    ]


def test_average_delay_includes_only_delayed_deliverables(spark, small_firm):
    assert all_rows(queries.delivery_delay_trend(spark, small_firm())) == [
        (1, "2024-12-01", 1, 1, 1, 10, 10, 1),
        (1, "2025-01-01", 1, 1, 1, 10, 10, 10),
        (1, "2025-02-01", 2, 2, 1, 9, 10, 4),
        (2, "2025-02-01", 1, 0, 0, None, None, 0),
        (2, "2025-03-01", 1, 0, 0, None, None, 0),
    ]


def test_earned_hours_reflect_progress_and_revised_planned_hours(spark, small_firm):
    extracts = records(
        "deliverableid extracted_at planned_hours progress",
        ("D1", datetime(2024, 11, 30), 10, 10),
        *[("D1", datetime(2025, 1, 31), 10, 55)] * 2,
        ("D1", datetime(2025, 2, 28), 10, None),
        ("D1", datetime(2025, 3, 31), 12, 100),
        ("deleted", datetime(2025, 3, 31), 99, 100),
    )
    assert all_rows(
        queries.project_earned_hours(spark, small_firm(deliverable_extract=extracts))
    ) == [
        ("P1", 202411, 1, 0, 1, 0, None),
        ("P1", 202412, 0, 1, 1, 1, 1),
        ("P1", 202501, 4.5, 10, 5.5, 11, 0.5),
        ("P1", 202502, 0, 4, 5.5, 15, 0.3667),
        ("P1", 202503, 6.5, 0, 12, 15, 0.8),
        ("P2", 202502, 0, 4, 0, 4, 0),
        ("P2", 202503, 0, 2, 0, 6, 0),
    ]


def test_due_date_revision_hides_delay_only_if_submitted_between_due_dates(
    spark, small_firm
):
    due_dates = {
        "D1": ["2025-02-09", "TBD", "2025-02-09", "2025-02-10"],
        "D2": ["2025-02-20", None, "2025-02-20"],
        "D3": ["2025-03-15", "2025-03-31", "2025-03-15"],
    }
    extracts = [
        (name, datetime(2024, month, 28), due)
        for name in due_dates
        for month, due in enumerate(due_dates[name], 1)
    ]
    source_dir = small_firm(
        deliverable_extract=records("deliverableid extracted_at due_date", *extracts)
    )
    assert all_rows(queries.deliverable_due_date_revisions(spark, source_dir)) == [
        ("D1", 1, "2025-02-09", "2025-02-10", 1, "P1", "2025-02-10", True),
        ("D3", 2, "2025-03-15", "2025-03-15", 0, "P2", "2025-03-15", False),
    ]


def test_utilization_rollup_deduplicates_promotions_and_separates_nulls_from_subtotals(
    spark, small_firm
):
    source_dir = small_firm(
        consultant=records("consultantid businessunitid", ("C1", 1), ("C2", 999)),
        title_history=[
            *TABLES["title_history"],
            TABLES["title_history"][1] | {"recordid": 4},
        ],
    )
    assert all_rows(
        queries.utilization_rollup(spark, source_dir).filter(
            "month_start_date = '2025-02-01'"
        )
    ) == [
        ("2025-02-01", "firm", None, None, 2, 80, 1300, 0.25),
        ("2025-02-01", "title", None, "T1", 1, 0, 1000, 0),
        ("2025-02-01", "title", 1, "T1", 1, 80, 300, 0.5),
        ("2025-02-01", "unit", None, None, 1, 0, 1000, 0),
        ("2025-02-01", "unit", 1, None, 1, 80, 300, 0.5),
    ]


def test_entry_lag_uses_whole_days_and_is_late_only_after_month_end(spark, small_firm):
    valid_entries = [
        ("2025-01-30", f"{date(2025, 1, 30) + timedelta(lag)} 23:59:59")
        for lag in range(-1, 99)
    ]
    invalid_entries = [("2025-01-30", None), ("TBD", "2025-01-30 12:00:00")]
    source_dir = small_firm(
        time_log=records("work_date last_update", *valid_entries, *invalid_entries)
    )
    assert all_rows(queries.approx_time_entry_lag(spark, source_dir)) == [
        (202501, 100, 97, 48, 93, 97)
    ]
