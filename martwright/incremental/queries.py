"""Jobs that incrementally load a batch of new rows into a table under ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from martwright.incremental.monthly_labor import MonthlyLaborTable
from martwright.incremental.time_entries import CurrentTimeEntriesTable
from martwright.sources.reader import Sources


def time_log_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    ids_per_range: int | None = None,
) -> DataFrame:
    """Upsert the time entries in ``source_dir`` into the current entries table, and return that table."""
    entries_table = CurrentTimeEntriesTable(
        spark, f"{output_dir}/incremental/current_time_entries", ids_per_range
    )
    entries_table.merge(Sources(spark, source_dir)["time_log"])
    return entries_table.read()


def monthly_labor_late_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    changes_dir: str | None = None,
) -> DataFrame:
    """Refresh the monthly labor cost table, and return each row alongside its values before this run.

    ``changes_dir`` holds the ``time_log`` and ``title_history`` rows that were added to ``source_dir`` since
    the last run. If it is omitted, or on the first run, the table is fully rebuilt.
    """
    sources = Sources(spark, source_dir)
    labor = MonthlyLaborTable(spark, f"{output_dir}/incremental/monthly_labor")
    previous_version = labor.table.version
    if changes_dir and previous_version:
        changes = Sources(spark, changes_dir)
        labor.refresh(sources, changes["time_log"], changes["title_history"])
    else:
        labor.rebuild(sources)
    return labor.restatement(since_version=max(previous_version, 1))
