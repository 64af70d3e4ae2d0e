from datetime import datetime
from hashlib import md5

import pytest

from martwright.marts.history import ProjectHistory
from martwright.reports import projects
from tests.support import (
    assert_same_rows,
    collect_sorted,
    records,
    stopped_before_commit,
)

# The second run's timestamp falls in the daylight saving (DST) gap of the session time zone.
FIRST = "2024-01-31 00:00:00"
SECOND = "2024-03-10 02:30:00"
THIRD = "2024-06-30 23:00:00"

EXTRACTS = records(
    "extracted_at projectid project_name price actual_end_date",
    (FIRST, "same", "A", 10, "TBD"),
    (FIRST, "same", "A", 10, "TBD"),
    (FIRST, "repriced", "B", None, None),
    (FIRST, "returns", "C", 10, None),
    (FIRST, "renamed", "D", 10, None),
    (SECOND, "same", "A", 10, None),
    (SECOND, "repriced", "B", 20, None),
    (SECOND, "renamed", "D2", 10, None),
    (SECOND, "brief", "E", 10, None),
    (THIRD, "same", "A", 10, None),
    (THIRD, "repriced", "B", 20, None),
    (THIRD, "returns", "C", 10, None),
    (THIRD, "renamed", "D3", 30, None),
)
EXPECTED_VERSIONS = [
    ("brief", SECOND, THIRD, "E"),
    ("renamed", FIRST, THIRD, "D"),
    ("renamed", THIRD, None, "D3"),
    ("repriced", FIRST, SECOND, "B"),
    ("repriced", SECOND, None, "B"),
    ("returns", FIRST, SECOND, "C"),
    ("returns", THIRD, None, "C"),
    ("same", FIRST, None, "A"),
]
VERSION_COLUMNS = "project_id valid_from valid_to project_name"


@pytest.fixture
def marts(marts_of):
    return marts_of(
        project_extract=EXTRACTS,
        deliverable=records("deliverableid projectid", ("D1", "returns")),
        time_log=[
            {"deliverableid": "D1", "work_date": work_date, "hours_worked": 2**exponent}
            for exponent, work_date in enumerate(
                ["2024-01-30", "2024-01-31", "2024-03-10", "2024-06-30", "2024-07-01"]
            )
        ],
    )


@pytest.fixture
def extracts(marts):
    return marts.staged.project_extracts


@pytest.fixture
def history(spark, tmp_path):
    return ProjectHistory(spark, str(tmp_path / "history"))


def apply(history, extracts, run_at):
    history.apply(
        extracts.filter(f"string(extracted_at) = '{run_at}'"),
        datetime.fromisoformat(run_at),
    )


def test_scd2_versions_reflect_only_tracked_column_changes_and_deletes(marts):
    assert collect_sorted(marts.project_snapshot, VERSION_COLUMNS) == EXPECTED_VERSIONS
    brief_row = marts.project_snapshot.filter("project_id = 'brief'").first()
    assert brief_row.scd_id == md5(f"brief|{SECOND}".encode()).hexdigest()


def test_incremental_merge_matches_full_rebuild(marts, extracts, history):
    for run_at in (FIRST, SECOND, THIRD):
        apply(history, extracts, run_at)
    assert_same_rows(history.read().collect(), marts.project_snapshot.collect())
    assert collect_sorted(
        history.run_log(),
        "run_at inserted changed unchanged deleted open_versions total_versions",
    ) == [
        (FIRST, 4, 0, 0, 0, 4, 4),
        (SECOND, 1, 1, 2, 1, 4, 6),
        (THIRD, 1, 1, 2, 1, 4, 8),
    ]


def test_interrupted_run_leaves_table_unchanged_and_catch_up_recovers(
    spark, extracts, history
):
    apply(history, extracts, FIRST)
    with stopped_before_commit(history.table):
        apply(history, extracts, SECOND)
    assert collect_sorted(history.read(), "valid_from valid_to") == [(FIRST, None)] * 4

    restarted = ProjectHistory(spark, history.table.folder)
    restarted.catch_up(extracts)
    assert collect_sorted(restarted.read(), VERSION_COLUMNS) == EXPECTED_VERSIONS


def test_ignores_redelivered_extract_and_rejects_out_of_order_extract(
    extracts, history
):
    for run_at in (FIRST, THIRD, THIRD, FIRST):
        apply(history, extracts, run_at)
    assert history.table.version == 2
    with pytest.raises(ValueError, match="older"):
        apply(history, extracts, SECOND)
    with pytest.raises(ValueError, match="time zone"):
        apply(history, extracts, "2025-01-01 00:00:00+01:00")


def test_empty_extract_closes_all_open_versions_without_rewriting_closed_versions(
    extracts, history
):
    history.catch_up(extracts)
    closed_files = history.table.read([False]).inputFiles()
    apply(history, extracts, "2024-12-31 00:00:00")
    assert history.read().filter("valid_to IS NULL").count() == 0
    assert set(closed_files) < set(history.read().inputFiles())
    assert collect_sorted(history.run_log(), "run_at deleted open_versions")[-1] == (
        "2024-12-31 00:00:00",
        4,
        0,
    )


def test_change_log_excludes_reinsert_after_delete(marts):
    assert collect_sorted(
        projects.build_change_log(marts), "project_id changed_at changed_columns"
    ) == [
        ("renamed", THIRD, "contract_value"),
        ("repriced", SECOND, "contract_value"),
    ]


def test_hours_join_to_version_valid_at_start_of_work_date(marts):
    hours = collect_sorted(
        projects.aggregate_hours_by_version(marts), "valid_from hours_worked"
    )
    assert hours == [(None, 1 + 8), (FIRST, 2 + 4), (THIRD, 16)]
