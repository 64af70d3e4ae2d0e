"""Test streaming jobs with incremental input, mid-batch failures, and restarts from a checkpoint."""

import os
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martwright.sources.reader import Sources
from martwright.sources.staging import Staging
from martwright.sources.store import VersionedTable
from martwright.streaming import queries
from martwright.streaming.dimensions import ConsultantStatusStream, ProjectHistoryStream
from martwright.streaming.expenses import BillableExpenseStream
from martwright.streaming.job import make_batch_metadata, is_batch_uncommitted
from martwright.streaming.time_log import (
    MonthlyLaborStream,
    OverrunAlerts,
    TimeLogIngest,
)
from tests.support import (
    Stopped,
    assert_matches_definition,
    collect_sorted,
    make_raw_table,
    records,
    write_exports,
)

SOURCE_TABLE_BY_JOB = {
    "stream_time_log_ingest": "time_log",
    "stream_project_monthly_labor": "time_log",
    "stream_hours_overrun_alerts": "time_log",
    "stream_billable_expenses": "project_expense",
    "stream_project_history": "project_extract",
    "stream_consultant_status": "title_history",
}


class BatchedSource:
    """A source directory that receives one table's rows in three batches."""

    def __init__(self, dataset_dir, source_dir, table_name):
        self.source_dir = str(source_dir)
        self._landing = source_dir / f"{table_name}.parquet"
        self._landing.mkdir(parents=True)
        for static_table in {"deliverable", "title_history"} - {table_name}:
            pq.write_table(
                pq.read_table(f"{dataset_dir}/{static_table}.parquet"),
                source_dir / f"{static_table}.parquet",
            )
        rows = pq.read_table(f"{dataset_dir}/{table_name}.parquet")
        if table_name == "project_extract":
            extract_times = pc.unique(rows["extracted_at"]).sort()
            time_groups = (extract_times[:1], extract_times[1:3], extract_times[3:])
            self._waiting = [
                rows.filter(pc.is_in(rows["extracted_at"], group))
                for group in time_groups
            ]
        else:
            self._waiting = [rows[start::3] for start in range(3)]

    def deliver(self):
        temp_path = self._landing / "_writing"
        pq.write_table(self._waiting.pop(0), temp_path)
        if not self._waiting:
            # Backdate the last file to simulate one written long before it was moved into place.
            os.utime(temp_path, (10**9, 10**9))
        temp_path.rename(self._landing / f"delivery-{len(self._waiting)}.parquet")


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_batch_interrupted_after_commit_is_applied_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job = getattr(queries, name)
    source = BatchedSource(odd_dir, tmp_path / "in", SOURCE_TABLE_BY_JOB[name])
    output_dir = str(tmp_path / "out")
    assert job(spark, source.source_dir, output_dir).count() == 0
    source.deliver()
    job(spark, source.source_dir, output_dir)

    original_commit = VersionedTable._commit

    def commit_and_stop(*args):
        original_commit(*args)
        raise Stopped

    source.deliver()
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patched.setattr(VersionedTable, "_commit", commit_and_stop)
        job(spark, source.source_dir, output_dir)

    source.deliver()
    assert_matches_definition(job(spark, source.source_dir, output_dir), odd_dir, name)


def test_time_entries_are_ingested_exactly_once_across_restarts(
    spark, odd_dir, tmp_path
):
    source = BatchedSource(odd_dir, tmp_path / "in", "time_log")
    output_dir = tmp_path / "out"
    stream = Sources(spark, source.source_dir).stream("time_log", files_per_batch=1)
    assert TimeLogIngest(spark, str(output_dir)).run(stream).count() == 0
    source.deliver()
    TimeLogIngest(spark, str(output_dir)).run(stream)
    # Delete the checkpoint's commit files so Spark treats the first batch as incomplete and replays it.
    for commit_file in output_dir.glob("checkpoints/*/commits/*"):
        commit_file.unlink()
    source.deliver()
    source.deliver()

    job = TimeLogIngest(spark, str(output_dir))
    assert_matches_definition(job.run(stream), odd_dir, "stream_time_log_ingest")
    assert_matches_definition(job.staged.read(), odd_dir, "stage_time_log")
    raw_df = Sources(spark, odd_dir)["time_log"]
    assert job.rejected.read().select(raw_df.columns).exceptAll(raw_df).isEmpty()
    assert len(job.staged.read([202403]).inputFiles()) == 3


def test_running_query_processes_new_files(spark, odd_dir, tmp_path):
    source = BatchedSource(odd_dir, tmp_path / "in", "project_expense")
    job = BillableExpenseStream(spark, str(tmp_path / "out"))
    query = job.start(
        Sources(spark, source.source_dir).stream("project_expense"),
        every="200 milliseconds",
    )
    try:
        for _ in range(3):
            source.deliver()
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_definition(job.read(), odd_dir, "stream_billable_expenses")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new source file and returns the table's streaming DataFrame."""

    def write_source_file(table_name, rows):
        landing_dir = tmp_path / "in" / f"{table_name}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_raw_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        return Sources(spark, str(landing_dir.parent)).stream(table_name)

    return write_source_file


def test_late_entries_update_and_retract_alert(spark, tmp_path, deliver, monkeypatch):
    deliverable_rows = records("deliverableid planned_hours", ("D1", 10), ("D2", 1))
    deliverables = Staging(
        Sources(spark, write_exports(tmp_path / "static", deliverable=deliverable_rows))
    ).deliverables
    daily_hours_read_flags = []

    def ingest_and_collect_alerts(*entries):
        job = OverrunAlerts(spark, str(tmp_path / "out"), deliverables)
        original_read = job.daily_hours.read

        def read_spy(partitions):
            daily_hours_read_flags.append(bool(partitions))
            return original_read(partitions)

        monkeypatch.setattr(job.daily_hours, "read", read_spy)
        alerts_df = job.run(
            deliver(
                "time_log", records("deliverableid work_date hours_worked", *entries)
            )
        )
        return collect_sorted(alerts_df, "deliverable_id hours_over overrun_date")

    unchanged_alert = ("D2", 1, "2024-01-01")
    assert ingest_and_collect_alerts(
        ("D1", "2024-01-10", 10), ("D2", "2024-01-01", 2)
    ) == [unchanged_alert]
    assert ingest_and_collect_alerts(("D1", "2024-01-20", 1)) == [
        ("D1", 1, "2024-01-20"),
        unchanged_alert,
    ]
    assert ingest_and_collect_alerts(("D1", "2024-01-05", 1)) == [
        ("D1", 2, "2024-01-10"),
        unchanged_alert,
    ]
    assert ingest_and_collect_alerts(("D1", "2024-01-11", 3)) == [
        ("D1", 5, "2024-01-10"),
        unchanged_alert,
    ]
    assert ingest_and_collect_alerts(("D1", "2024-01-25", -5)) == [unchanged_alert]
    assert ingest_and_collect_alerts(("D1", "2024-01-30", 1)) == [
        ("D1", 1, "2024-01-10"),
        unchanged_alert,
    ]
    assert daily_hours_read_flags == [True, True, True, False, False, True]


def test_multi_file_batch_is_read_once_and_writes_one_file_per_month(
    spark, tmp_path, deliver
):
    for _ in range(4):
        stream = deliver(
            "time_log", records("work_date", ("2024-01-05",), ("2024-02-05",), ("n/a",))
        )
    job = TimeLogIngest(spark, str(tmp_path / "out"))
    query = job.start(stream)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 12
    assert (
        len(job.staged.read().inputFiles()),
        len(job.rejected.read().inputFiles()),
    ) == (2, 1)


def test_labor_batches_do_not_reread_career_events(spark, tmp_path, deliver):
    deliverable_rows = records("deliverableid projectid", ("D1", "P1"))
    hire_rows = records(
        "recordid consultantid event_type start_date salary",
        (1, "C1", "Hire", "2023-01-01", 4160),
    )
    staging = Staging(
        Sources(
            spark,
            write_exports(
                tmp_path / "static",
                deliverable=deliverable_rows,
                title_history=hire_rows,
            ),
        )
    )
    job = MonthlyLaborStream(
        spark, str(tmp_path / "out"), staging.deliverables, staging.career_events
    )
    (tmp_path / "static" / "title_history.parquet").write_text(
        "deliberately unreadable from now on"
    )
    time_log_rows = records(
        "consultantid deliverableid work_date hours_worked",
        ("C1", "D1", "2024-01-05", 3),
    )
    assert collect_sorted(
        job.run(deliver("time_log", time_log_rows)), "project_id labor_cost"
    ) == [("P1", 6)]


@pytest.mark.parametrize("staff", [10, 2000])
def test_status_batch_writes_only_affected_consultants(spark, tmp_path, deliver, staff):
    columns = "recordid consultantid event_type start_date"
    job = ConsultantStatusStream(spark, str(tmp_path / "out"))
    job.run(
        deliver(
            "title_history",
            records(
                columns, *((n, f"C{n}", "Hire", "2023-01-01") for n in range(staff))
            ),
        )
    )
    layoff_rows = records(
        columns, *((staff + n, f"C{n}", "Layoff", "2024-01-01") for n in range(3))
    )
    status_counts_df = (
        job.run(deliver("title_history", layoff_rows))
        .groupBy("employment_status")
        .count()
    )
    assert dict(status_counts_df.collect()) == {"Active": staff - 3, "Terminated": 3}
    assert job.statuses.last_added().count() == 3


def test_extract_can_be_replayed_but_not_split_across_batches(spark, tmp_path, deliver):
    def ingest_extract(*project_ids):
        extract_rows = records(
            "projectid extracted_at",
            *((project_id, datetime(2024, 3, 31)) for project_id in project_ids),
        )
        return ProjectHistoryStream(spark, str(tmp_path / "out")).run(
            deliver("project_extract", extract_rows)
        )

    assert ingest_extract("P1", "P2").count() == ingest_extract("P2").count() == 2
    with pytest.raises(StreamingQueryException, match="applied without project P3"):
        ingest_extract("P3")


def test_table_ahead_of_checkpoint_raises_instead_of_skipping_batch(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1), make_batch_metadata(4))
    assert is_batch_uncommitted(table, 5)
    assert not is_batch_uncommitted(table, 4)
    with pytest.raises(RuntimeError, match="ahead"):
        is_batch_uncommitted(table, 0)
