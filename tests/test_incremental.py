import pytest
from pyspark.sql import functions as F

from martwright.incremental import queries
from martwright.incremental.monthly_labor import MonthlyLaborTable
from martwright.incremental.time_entries import CurrentTimeEntriesTable
from martwright.sources.reader import Sources
from tests.support import (
    assert_matches_definition,
    collect_sorted,
    records,
    stopped_before_commit,
    write_exports,
)

NOON = "2024-01-05 12:00:00"
EVENING = "2024-01-05 18:00:00"
COLUMNS = "recordid last_update hours_worked work_date consultantid"
LOADS = {
    "a": records(
        COLUMNS,
        (1, NOON, 8, "2024-01-05", "only here"),
        (2, NOON, 8, "2024-01-05", "older"),
        (3, NOON, 9, "2024-01-05", "more hours"),
        (4, NOON, 8, "2024-01-05", "lesser date text"),
        (25, NOON, 1, "2024-01-05", "has a time"),
    ),
    "b": records(
        COLUMNS,
        (2, EVENING, 1, "2024-01-04", "newer"),
        (2, EVENING, 1, "2024-01-04", "newer"),
        (3, NOON, 8, "2024-01-06", "fewer hours"),
        (4, NOON, 8, "n/a", "greater date text"),
        (25, None, 9, "2024-01-05", "has no time"),
    ),
    "c": records(COLUMNS, (-6, None, None, None, "new")),
}


@pytest.fixture
def load(spark, tmp_path):
    source_dirs = {
        name: write_exports(tmp_path / name, time_log=rows)
        for name, rows in LOADS.items()
    }
    return lambda name: Sources(spark, source_dirs[name])


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_upsert_result_is_independent_of_load_order(spark, tmp_path, load, order):
    for name in order:
        current_df = queries.time_log_upsert(
            spark, load(name).folder, str(tmp_path / "out")
        )
    assert collect_sorted(current_df, "record_id work_date consultant_id") == [
        (-6, None, "new"),
        (1, "2024-01-05", "only here"),
        (2, "2024-01-04", "newer"),
        (3, "2024-01-05", "more hours"),
        (4, None, "greater date text"),
        (25, "2024-01-05", "has a time"),
    ]


@pytest.mark.parametrize("stored_ranges", [3, 60])
def test_rows_written_by_merge_do_not_grow_with_table_size(
    spark, tmp_path, stored_ranges
):
    def merge_rows(entries, name, *rows):
        entries.merge(
            Sources(
                spark, write_exports(tmp_path / name, time_log=records(COLUMNS, *rows))
            )["time_log"]
        )
        return collect_sorted(entries.table.last_added(), "record_id hours_worked")

    range_size = 6_400_000
    existing_rows = [
        (start + n, NOON, 8, None, None)
        for start in range(0, stored_ranges * range_size, range_size)
        for n in (0, 1)
    ]
    merge_rows(
        CurrentTimeEntriesTable(spark, str(tmp_path / "out"), ids_per_range=range_size),
        "first",
        *existing_rows,
    )

    entries = CurrentTimeEntriesTable(spark, str(tmp_path / "out"))
    updated_row = (1, EVENING, 5, None, None)
    new_row = (range_size + 2, NOON, 3, None, None)
    duplicate_row = existing_rows[2]
    stale_row = (2 * range_size, None, 9, None, None)
    assert merge_rows(
        entries, "second", updated_row, new_row, duplicate_row, stale_row
    ) == [(0, 8), (1, 5), (range_size + 2, 3)]
    assert (
        merge_rows(entries, "again", updated_row, new_row, duplicate_row, stale_row)
        == []
    )
    assert entries.read().count() == len(existing_rows) + 1


def test_incremental_load_is_scanned_once_for_id_ranges_and_once_for_rows(
    spark, tmp_path, load
):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    entries = CurrentTimeEntriesTable(spark, str(tmp_path / "out"), ids_per_range=2)
    entries.merge(load("a")["time_log"])
    entries.merge(
        load("b")["time_log"].filter(count_row.asNondeterministic()("recordid"))
    )
    assert rows_read.value == 2 * len(LOADS["b"])


def test_merge_handles_empty_loads_null_ids_and_duplicates_in_new_and_existing_ranges(
    spark, tmp_path
):
    entries = CurrentTimeEntriesTable(spark, str(tmp_path / "out"), ids_per_range=10)
    loads = [
        [(1, NOON, 1), (None, NOON, 2), (None, EVENING, 3)],
        [],
        [(50, None, None), (50, None, None), (51, EVENING, 4), (51, NOON, 9)],
        [
            (1, EVENING, 5),
            (2, NOON, 6),
            (2, NOON, 6),
            (51, None, 9),
            (70, NOON, None),
            (70, NOON, 7),
        ],
        [(None, None, 8)],
    ]
    for index, rows in enumerate(loads):
        source_dir = write_exports(
            tmp_path / str(index),
            time_log=records("recordid last_update hours_worked", *rows),
        )
        entries.merge(Sources(spark, source_dir)["time_log"])
    expected = [(None, 3), (None, 8), (1, 5), (2, 6), (50, None), (51, 4), (70, 7)]
    assert collect_sorted(entries.read(), "record_id hours_worked") == expected


def test_sparse_ids_do_not_create_one_partition_per_id(spark, tmp_path):
    sparse_rows = records("recordid", *((n * 10**15,) for n in range(-500, 500)))
    entries = CurrentTimeEntriesTable(spark, str(tmp_path / "out"))
    entries.merge(
        Sources(spark, write_exports(tmp_path / "in", time_log=sparse_rows))["time_log"]
    )
    assert len(entries.table.partitions()) <= 3


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, load):
    entries = CurrentTimeEntriesTable(spark, str(tmp_path / "out"))
    entries.merge(load("c")["time_log"])
    with stopped_before_commit(entries.table):
        entries.merge(load("a")["time_log"])
    assert collect_sorted(entries.read(), "consultant_id") == [("new",)]


def test_late_arriving_rows_restate_only_affected_months(spark, tmp_path):
    event_columns = "recordid consultantid event_type start_date salary"
    entry_columns = "work_date hours_worked"

    def make_time_entries(*rows):
        return [
            {**row, "consultantid": "C1", "deliverableid": "D1"}
            for row in records(entry_columns, *rows)
        ]

    initial_tables = {
        "deliverable": records("deliverableid projectid", ("D1", None)),
        "title_history": records(
            event_columns,
            (1, "C1", "Hire", "2023-01-01", 2080),
            (2, "C1", "Raise", "2024-03-01", 6240),
        ),
        "time_log": make_time_entries(
            ("2024-01-10", 1), ("2024-02-10", 1), ("2024-02-20", 1), ("2024-03-10", 1)
        ),
    }
    late_tables = {
        "title_history": records(event_columns, (3, "C1", "Raise", "2024-02-15", 4160)),
        "time_log": make_time_entries(("2024-04-30", 2), ("TBD", 9)),
    }
    full_dir = write_exports(
        tmp_path / "whole",
        **{
            name: rows + late_tables.get(name, [])
            for name, rows in initial_tables.items()
        },
    )
    changes_dir = write_exports(tmp_path / "late", **late_tables)
    output_dir = str(tmp_path / "out")

    queries.monthly_labor_late_refresh(
        spark, write_exports(tmp_path / "early", **initial_tables), output_dir
    )
    restated_df = queries.monthly_labor_late_refresh(
        spark, full_dir, output_dir, changes_dir
    )
    columns = "year_month total_hours labor_cost previous_hours previous_cost is_new"
    expected = [
        (202401, 1, 1, 1, 1, False),
        (202402, 2, 3, 2, 2, False),
        (202403, 1, 3, 1, 3, False),
        (202404, 2, 6, None, None, True),
    ]
    assert collect_sorted(restated_df, columns) == expected

    labor_table = MonthlyLaborTable(spark, f"{output_dir}/incremental/monthly_labor")
    changes = Sources(spark, changes_dir)
    assert labor_table.refresh(
        Sources(spark, full_dir), changes["time_log"], changes["title_history"]
    ) == [202402, 202404]
    assert collect_sorted(labor_table.restatement(), columns) == expected
    assert_matches_definition(labor_table.read(), full_dir, "project_monthly_labor")
