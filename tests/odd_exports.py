"""Generate a fuzzed copy of the sample exports with far more edge-case rows than real exports have.

All corrupted values are synthetic. Key columns are never corrupted, and rows that share a key
remain exact duplicates, as in real exports.
"""

import random
from pathlib import Path

import pyarrow.parquet as pq

from martwright.sources.schemas import ALL_SCHEMAS
from tests.support import write_exports

_PRESERVED_COLUMNS = {
    "code_list": {"entryid", "list_name", "entry_code"},
    "client": {"clientid"},
    "consultant": {"consultantid"},
    "title_history": {"recordid"},
    "project": {"projectid"},
    "project_extract": {"projectid", "extracted_at"},
    "deliverable": {"deliverableid"},
    "billing_rate": {"projectid", "titleid"},
    "time_log": {"recordid"},
    "project_expense": {"recordid"},
    "payroll": {"recordid"},
    "non_billable_hours": set(),
    "deliverable_extract": {"deliverableid", "extracted_at"},
    "indirect_costs": {"recordid"},
}
_TABLES_WITH_DUPLICATES = (
    "project_extract",
    "time_log",
    "project_expense",
    "payroll",
    "non_billable_hours",
)
_TABLES_WITH_DUPLICATES += ("deliverable_extract", "indirect_costs")

_EDGE_CASE_DATES = [
    "",
    "n/a",
    "2024-02-30",
    "2024-2-9",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-1T",
    "03/15/2024",
    "15.03.2024",
]
_EDGE_CASE_DATES += [
    "2014-05-05",
    "2019-12-31",
    "2024-02-29",
    "2024-03-31",
    "2024-04-01",
]
_EDGE_CASE_DATES += ["2025-06-30", "2025-07-01", "2042-01-01"]
_EDGE_CASE_MONTHS = [
    "",
    "2024-13",
    "2024-00",
    "2024-3",
    " 2024-03",
    "2024-03\n",
    "202403",
    "2024-03-01",
    "2031-01",
]
_EDGE_CASE_TIMESTAMPS = [
    "",
    "2024-03-01",
    "2024-03-01T10:00:00",
    "2024-03-01 25:00:00",
    "2025-01-01 00:00:00",
    "2025-06-01 00:00:00",
]
_EDGE_CASE_VALUES = {
    "consultantid": ["C00000001", "C00000001", "c00000001", "Ç"],
    "deliverableid": ["D00000001", "D00000002", "D-unknown"],
    "projectid": ["P00000001", "P00000002", "P-unknown"],
    "titleid": ["T1", "T6", "T9"],
    "clientid": [1, 999],
    "unitid": [2, 101, 999],
    "businessunitid": [2, 101, 999],
    "locationid": [1, 101],
    "event_type": [
        "Hire",
        "Promotion",
        "Promotion",
        "Layoff",
        "Layoff",
        "Transfer",
        "hire",
    ],
    "project_type": ["Fixed", "Time and Material", "Fixed "],
    "status": ["Completed", "completed", "On Hold"],
    "category": ["", " Lodging", "lodging", "Hôtel"],
    "is_billable": [0, 1, 2],
    "created_at": _EDGE_CASE_TIMESTAMPS,
    "last_update": _EDGE_CASE_TIMESTAMPS,
}


def _get_edge_case_values(column_name: str, data_type: str) -> list:
    if column_name.endswith("_date"):
        return [None, *_EDGE_CASE_DATES]
    if (column_name, data_type) == ("yearmonth", "string"):
        return [None, *_EDGE_CASE_MONTHS]
    return [
        None,
        *_EDGE_CASE_VALUES.get(
            column_name, [0, -8, 0.06, 100] if data_type.startswith("decimal") else []
        ),
    ]


def write_fuzzed_exports(
    sample_dir: str, output_dir: Path, seed: int = 7, corruption_rate: float = 0.08
) -> str:
    rng = random.Random(seed)
    tables = {
        table: pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
        for table in ALL_SCHEMAS
    }

    events = tables["title_history"]
    for index, event in enumerate(rng.choices(events, k=30)):
        out_of_range_id = -index if index % 3 else 10**6 + index
        events.append(
            {
                **event,
                "recordid": out_of_range_id,
                "event_type": rng.choice(_EDGE_CASE_VALUES["event_type"]),
            }
        )
    tables["time_log"] += [
        {**entry, "hours_worked": 3} for entry in rng.choices(tables["time_log"], k=200)
    ]
    for table in _TABLES_WITH_DUPLICATES:
        tables[table] = list(
            {tuple(row.values()): row for row in tables[table]}.values()
        )
    for table in ("project", "project_extract"):
        tables[table] = [row for row in tables[table] if rng.random() > corruption_rate]

    for table, rows in tables.items():
        for column_name, data_type in (
            column.split(" ") for column in ALL_SCHEMAS[table].split(", ")
        ):
            for row in rows:
                if (
                    column_name not in _PRESERVED_COLUMNS[table]
                    and rng.random() < corruption_rate
                ):
                    row[column_name] = rng.choice(
                        _get_edge_case_values(column_name, data_type)
                    )
        if table in _TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    return write_exports(output_dir, **tables)
