"""Synthetic data for a firm small enough that every report can be calculated by hand.

C1 costs 10 per hour, rising to 20 after a promotion in mid-February; C2 costs 30 per hour. P1 is fixed-price and is
reported from January through March. P2 is time-and-materials and ends in mid-March, so it is reported for February
only. P3 has no known client, business unit or type, and no activity.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tests.support import CODE_LIST, collect_sorted, records, write_exports

TABLES = {
    "code_list": CODE_LIST,
    "client": records("clientid client_name", (1, "Acorn"), (2, "Birch")),
    "consultant": records("consultantid businessunitid", ("C1", 1), ("C2", 2)),
    "title_history": records(
        "recordid consultantid titleid event_type start_date salary",
        (1, "C1", "T1", "Hire", "2024-01-01", 20_800),
        (2, "C1", "T2", "Promotion", "2025-02-15", 41_600),
        (3, "C2", "T1", "Hire", "2024-01-01", 62_400),
    ),
    "project": records(
        "projectid project_type clientid unitid price estimated_budget planned_hours actual_start_date actual_end_date",
        ("P1", "Fixed", 1, 1, 1000, 150, 20, "2025-01-01", "2025-03-31"),
        ("P2", "Time and Material", 2, 2, None, 1000, 3, "2025-02-01", "2025-03-15"),
        ("P3", None, 9, 9, None, 0, None, "2025-06-01", None),
    ),
    "deliverable": records(
        "deliverableid projectid price planned_hours status due_date submission_date invoiced_date",
        ("D1", "P1", 400, 12, "Completed", "2025-01-31", "2025-02-10", "2025-02-20"),
        ("D2", "P1", 600, 8, "In Progress", "2025-02-20", None, None),
        ("D3", "P2", None, 5, "Completed", "2025-03-31", "2025-03-15", None),
    ),
    "billing_rate": records(
        "projectid titleid rate", ("P2", "T1", 50), ("P2", "T2", 80), ("P1", "T1", 999)
    ),
    "time_log": records(
        "consultantid deliverableid work_date hours_worked",
        ("C2", "D1", "2024-12-30", 1),
        ("C1", "D1", "2025-01-10", 10),
        ("C1", "D1", "2025-02-10", 1),
        ("C1", "D1", "2025-02-20", 2),
        ("C2", "D2", "2025-02-05", 1),
        ("C2", "D3", "2025-02-05", 4),
        ("C1", "D3", "2025-03-03", 2),
    ),
    "project_expense": records(
        "recordid projectid deliverableid expense_date amount category is_billable",
        ("E1", "P1", "D1", "2025-01-15", 50, "Travel", 0),
        ("E2", "P2", None, "2025-02-15", 20, "Travel", 1),
        ("E3", "P1", None, "2025-03-05", -100, None, 0),
    ),
    "payroll": records(
        "consultantid payment_date amount",
        ("C1", "2025-02-28", 300),
        ("C2", "2025-02-28", 1000),
    ),
    "non_billable_hours": records(
        "consultantid report_date billable_hours table_nonbillablehours",
        ("C1", "2025-02-28", 80, 7),
        ("C2", "2025-04-30", 40, None),
    ),
}


def write_small_firm(output_dir: Path, **overrides: Sequence[Mapping]) -> str:
    """Write the firm's exports with optional table overrides. The single project extract mirrors the project table."""
    tables = TABLES | overrides
    extract = [
        {**project, "extracted_at": datetime(2025, 6, 30)}
        for project in tables["project"]
    ]
    return write_exports(output_dir, project_extract=extract, **tables)


def all_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows, sorted and rounded to four decimal places, for comparison with hand-calculated values."""
    rows = collect_sorted(df, " ".join(df.columns))
    return [
        tuple(round(value, 4) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
