import pytest

from tests.support import CODE_LIST, collect_sorted, records

BASE_TABLES = {
    "code_list": CODE_LIST,
    "client": records("clientid", [7]),
    "project": records(
        "projectid clientid unitid",
        ("P1", 7, 1),
        ("no client", 8, 1),
        ("no unit", 7, 101),
    ),
}


def test_snapshot_combines_monthly_hours_with_matching_project_expenses(marts_of):
    marts = marts_of(
        **BASE_TABLES,
        deliverable=records(
            "deliverableid projectid planned_hours",
            ("D1", "P1", 10),
            ("D2", "P1", None),
            ("D3", "no client", 5),
            ("D4", "no unit", 5),
        ),
        time_log=records(
            "deliverableid work_date hours_worked",
            ("D1", "2024-01-05", 6),
            ("D1", "2024-03-05", 6),
            ("D1", "soon", 99),
            *(
                (deliverable_id, "2024-01-05", 1)
                for deliverable_id in ("D2", "D3", "D4", "unknown")
            ),
        ),
        project_expense=records(
            "projectid deliverableid expense_date amount is_billable",
            ("P1", "D1", "2024-02-01", 1, 1),
            ("P1", "D1", "2024-02-02", 2, 0),
            ("P1", "D1", "2024-03-03", 4, 2),
            ("other project", "D1", "2024-04-01", 8, 1),
            ("P1", None, "2024-01-01", 16, 1),
        ),
    )
    measures = "actual_hours actual_expenses billable_expenses non_billable_expenses forecast_hours_remaining"
    fact_df = marts.fact_project_delivery_snapshot
    assert collect_sorted(
        fact_df, f"project_delivery_snapshot_key deliverable_id date_key {measures}"
    ) == [
        (1, "D1", 20240101, 6, 0, 0, 0, 4),
        (2, "D1", 20240201, 0, 3, 1, 2, 4),
        (3, "D1", 20240301, 6, 4, 0, 0, 0),
        (4, "D2", 20240101, 1, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("due", "submitted", "status", "expected"),
    [
        ("2024-01-20", "2024-02-03", "Completed", (14, 1)),
        ("2024-01-20", "2024-01-20", "Completed", (0, 0)),
        ("2024-01-20", None, "In Progress", (11, 1)),
        ("2024-01-20", None, "Completed", (11, 0)),
        ("2024-01-20", None, None, (11, 0)),
        ("2024-02-02", None, "In Progress", (-2, 0)),
        ("TBD", "2024-02-03", "In Progress", (None, 0)),
    ],
)
def test_schedule_variance_and_delay_flag_for_january(
    marts_of, due, submitted, status, expected
):
    marts = marts_of(
        **BASE_TABLES,
        deliverable=records(
            "deliverableid projectid due_date submission_date status",
            ("D1", "P1", due, submitted, status),
        ),
        time_log=records("deliverableid work_date", ("D1", "2024-01-05")),
    )
    assert collect_sorted(
        marts.delivery_status, "schedule_variance_days is_delayed"
    ) == [expected]
