"""Streaming jobs that maintain project history and consultant status."""

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.history import ProjectHistory
from martwright.marts.hr import summarize_career_events
from martwright.operators.rows import get_latest_per_key
from martwright.sources.staging import standardize_columns
from martwright.streaming.job import StreamJob


class ProjectHistoryStream(StreamJob):
    """Updates the SCD Type 2 project history as extracts arrive.

    A project missing from an extract is treated as deleted, so each extract must arrive complete in one
    micro-batch: move it into the directory atomically, and don't limit the files per batch. If part of an extract
    arrives later, the job fails with an error. The history's log of completed runs makes batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = ProjectHistory(spark, f"{folder}/history")

    def read(self) -> DataFrame:
        """Return every project version with its tracked columns. Use ``history`` to read all columns."""
        return self.history.read().select(
            "project_id",
            "valid_from",
            "valid_to",
            "scd_id",
            "project_status",
            "contract_value",
            "progress_pct",
            "estimated_budget",
            "planned_end_date",
            "actual_start_date",
            "actual_end_date",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        extracts_df = standardize_columns(batch_df, "project_extract")
        self.history.refuse_late_parts(extracts_df)
        self.history.catch_up(extracts_df)


class ConsultantStatusStream(StreamJob):
    """Maintains each consultant's employment status, title and salary from possibly out-of-order career events.

    Spark's state store holds one fixed-size aggregate per consultant, and each batch appends only those that changed.
    Reads deduplicate by keeping each consultant's row with the highest event count, so batch replays are idempotent.
    Compaction removes the superseded rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.statuses = self._table("statuses")

    def read(self) -> DataFrame:
        return _get_latest_statuses(self.statuses.read())

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.update(batch_df)
        self.statuses.compact(condense=_get_latest_statuses)

    def _prepare(self, raw_stream: DataFrame) -> DataFrame:
        return summarize_career_events(standardize_columns(raw_stream, "title_history"))


def _get_latest_statuses(statuses: DataFrame) -> DataFrame:
    return get_latest_per_key(statuses, ["consultant_id"], ["event_count"])
