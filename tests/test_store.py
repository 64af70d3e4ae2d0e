from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.operators.rows import create_literal_df
from martwright.sources.store import VersionedTable
from tests.support import collect_sorted, stopped_before_commit


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, "month int, note string", values)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path / "with space"), partition_by="month")
    table.replace(rows((1, "a"), (11, "b"), (-1, "c")), notes={"load": 1})
    return table


def test_reopened_table_preserves_schema_data_and_metadata(spark, table):
    reopened = VersionedTable(spark, table.folder)
    assert reopened.read().dtypes == [("month", "int"), ("note", "string")]
    assert collect_sorted(reopened.read(), "month note") == [
        (-1, "c"),
        (1, "a"),
        (11, "b"),
    ]
    assert (reopened.version, reopened.notes, reopened.partitions()) == (
        1,
        {"load": 1},
        [-1, 1, 11],
    )


def test_read_missing_table_raises_with_table_name(spark, tmp_path):
    missing_table = VersionedTable(spark, str(tmp_path / "nothing"))
    assert not missing_table.exists()
    with pytest.raises(FileNotFoundError, match="nothing"):
        missing_table.read()


def test_replace_from_same_table_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("month = 1").withColumn("note", F.upper("note")))
    assert collect_sorted(table.read(), "note") == [("A",)]
    assert snapshot_df.count() == table.read(version=1).count() == 3


def test_empty_table_preserves_schema(table, rows):
    assert table.replace(rows()).dtypes == [("month", "int"), ("note", "string")]
    assert table.read().count() == 0


def test_update_overwrites_only_specified_partitions(table, rows):
    untouched_files = table.read([11]).inputFiles()
    table.update(rows((1, "replaced"), (11, "appended")), replacing=[1, -1])
    assert collect_sorted(table.read(), "month note") == [
        (1, "replaced"),
        (11, "appended"),
        (11, "b"),
    ]
    assert collect_sorted(table.last_added(), "note") == [("appended",), ("replaced",)]
    assert set(untouched_files) < set(table.read().inputFiles())


def test_compaction_rewrites_only_partitions_over_threshold_and_preserves_rows(
    table, rows
):
    table.update(rows((1, "x")), notes={"load": 2})
    table.compact(most_writes=2)
    assert table.version == 2
    table.compact(most_writes=1)
    assert collect_sorted(table.last_added(), "note") == [("a",), ("x",)]
    assert (table.read().count(), len(table.read([1]).inputFiles()), table.notes) == (
        4,
        1,
        {"load": 2},
    )


def test_compaction_skips_compacted_files_until_their_tier_exceeds_threshold(
    spark, tmp_path, rows
):
    log_table = VersionedTable(spark, str(tmp_path))
    rewritten_counts = []
    for month in range(9):
        log_table.update(rows((month, "a"), (month, "a")))
        version = log_table.version
        log_table.compact(most_writes=2, condense=lambda df: df.distinct())
        rewritten_counts += [log_table.last_added().count()] * (
            log_table.version - version
        )
    log_table.compact(most_writes=2)
    assert (
        rewritten_counts,
        log_table.last_added().count(),
        log_table.read().count(),
    ) == ([3, 3, 3], 9, 9)
    assert VersionedTable(spark, log_table.folder).version == 13


def test_uncommitted_write_is_not_visible_and_is_listed_as_unused(table, rows):
    with stopped_before_commit(table):
        table.replace(rows((1, "lost")))
    assert collect_sorted(table.read(), "note") == [("a",), ("b",), ("c",)]
    (unused_dir,) = table.unused_folders()
    assert (Path(unused_dir) / "month=1").is_dir()


def test_concurrent_writes_fail_on_second_commit(spark, table, rows, monkeypatch):
    original_commit = table._commit

    def commit_after_concurrent_write(*args):
        VersionedTable(spark, table.folder, "month").replace(rows((2, "first")))
        original_commit(*args)

    monkeypatch.setattr(table, "_commit", commit_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.replace(rows((3, "second")))
    assert collect_sorted(table.read(), "note") == [("first",)]
