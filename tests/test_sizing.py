"""Test that jobs scale their task count with data size, even in a session configured for a single partition."""

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from martwright.incremental import queries as incremental
from martwright.operators import sizing
from martwright.plans import queries as plans
from martwright.quality import queries as quality
from martwright.reports import queries as reports
from martwright.sources import queries as sources
from martwright.streaming import queries as streaming
from tests.support import records, write_exports


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    days = [str(date(2025, 1, 1) + timedelta(n)) for n in range(31)]
    entries = ((n, f"C{n % 97}", f"D{n % 211}", days[n % 31], 8) for n in range(20_000))
    return write_exports(
        tmp_path_factory.mktemp("busy"),
        time_log=records(
            "recordid consultantid deliverableid work_date hours_worked", *entries
        ),
        deliverable=records(
            "deliverableid projectid planned_hours",
            *((f"D{n}", "P1", 10) for n in range(211)),
        ),
        consultant=records("consultantid", *((f"C{n}",) for n in range(97))),
        project=records("projectid", ("P1",)),
    )


@pytest.fixture
def tasks_of(spark, configure, monkeypatch, busy_dir):
    """Provide a function that counts the tasks a job runs for a given target task size in bytes."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage():
        return (
            spark.sparkContext.range(1, numSlices=1)
            .map(lambda _: TaskContext.get().stageId())
            .first()
        )

    def count_tasks(job, task_bytes):
        monkeypatch.setattr(sizing, "_TASK_BYTES", task_bytes)
        start_stage_id = run_marker_stage()
        job(spark, busy_dir).collect()
        stages = map(
            tracker.getStageInfo, range(start_stage_id + 1, run_marker_stage())
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    return count_tasks


@pytest.fixture
def planned_broadcasts(spark, small_firm, monkeypatch, capsys):
    """Provide a function that counts broadcast joins in a job's write plans when all tables exceed the threshold."""
    monkeypatch.setattr(sizing, "_BROADCAST_BYTES", 1)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def count_broadcasts(job):
        monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
        job(spark, small_firm())
        explain_output = capsys.readouterr().out
        assert "Join" in explain_output
        return explain_output.count("BroadcastHashJoin")

    return count_broadcasts


def test_overlapping_contexts_keep_stricter_settings_and_restore_session_conf(
    spark, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2MB",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    original_conf = spark.conf.getAll
    first_context = sizing.use_small_partitions(spark)
    first_context.__enter__()
    with sizing.use_small_partitions(spark), sizing.use_low_broadcast_threshold(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
            16 << 20
        )
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(2 << 20)
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.getAll == original_conf


def test_labor_reconciliation_does_not_broadcast_large_tables(planned_broadcasts):
    assert planned_broadcasts(quality.ytd_labor_cost_reconciliation) == 0


def test_alerts_partition_backlog_by_size(tasks_of):
    job = streaming.stream_hours_overrun_alerts
    assert tasks_of(job, 32 << 10) > tasks_of(job, 16 << 20) + 5


def test_upsert_partitions_batch_by_size(tasks_of, tmp_path_factory):
    def job(spark, source_dir):
        return incremental.time_log_upsert(
            spark, source_dir, str(tmp_path_factory.mktemp("entries"))
        )

    assert tasks_of(job, 32 << 10) > tasks_of(job, 16 << 20) + 5


def test_financial_build_does_not_broadcast_large_tables(planned_broadcasts):
    assert planned_broadcasts(plans.build_financial_mart) == 0


def test_column_checks_partition_values_by_size(tasks_of):
    assert (
        tasks_of(quality.source_tests, 32 << 10)
        > tasks_of(quality.source_tests, 16 << 20) + 5
    )


def test_profile_partitions_values_by_size(spark, tasks_of):
    original_conf = spark.conf.getAll
    assert (
        tasks_of(sources.profile_sources, 128 << 10)
        > tasks_of(sources.profile_sources, 16 << 20) + 5
    )
    assert spark.conf.getAll == original_conf


def test_full_build_does_not_broadcast_large_tables(planned_broadcasts):
    assert planned_broadcasts(plans.build_all_marts) == 0


def test_ingest_partitions_backlog_by_size(tasks_of):
    job = streaming.stream_time_log_ingest
    assert tasks_of(job, 32 << 10) > tasks_of(job, 16 << 20) + 5


def test_ingest_summary_partitions_stored_rows_by_size(
    spark, tasks_of, busy_dir, tmp_path
):
    job = partial(streaming.stream_time_log_ingest, output_dir=str(tmp_path))
    assert job(spark, busy_dir).collect() == [
        ("staged", 202501, 20_000, 20_000, 160_000)
    ]
    # No new files have arrived, so these runs only count the stored rows.
    assert tasks_of(job, 8 << 10) > tasks_of(job, 16 << 20) + 5


def test_cross_unit_labor_partitions_hours_by_size(tasks_of):
    assert (
        tasks_of(reports.cross_unit_labor, 32 << 10)
        > tasks_of(reports.cross_unit_labor, 16 << 20) + 5
    )
