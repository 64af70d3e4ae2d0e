"""Base class and helpers for starting, stopping and resuming streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.rows import create_empty_df
from martwright.operators.sizing import (
    compute_with_small_partitions,
    use_small_partitions,
)
from martwright.sources.store import VersionedTable


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches of raw rows into tables in ``folder``.

    The checkpoint is stored in the same directory, which must be kept or moved as a whole. A new job on
    that directory resumes from the checkpoint, and Spark replays any unfinished batch. To stay idempotent, a job
    that appends to a table records the batch ID in the commit metadata and skips any table that has
    already committed the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, raw_stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(raw_stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.merge)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/merge")
            .trigger(**trigger)
            .start()
        )

    def run(self, raw_stream: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return the result.

        Small partitions split a large backlog into many tasks. The result uses them too, as it spans all stored data.
        """
        with use_small_partitions(self.spark):
            query = self.start(raw_stream, every)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        try:
            result_df = self.read()
        except FileNotFoundError:
            # No files have arrived yet, so create the tables from an empty batch.
            self.merge(
                self._prepare(create_empty_df(self.spark, raw_stream.schema)), -1
            )
            result_df = self.read()
        return compute_with_small_partitions(result_df)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result from the stored tables."""

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables."""

    def _prepare(self, raw_stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return raw_stream

    def _table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", partition_by)


def make_batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the commit metadata that records a batch ID."""
    return {"batch": batch_id}


def is_batch_uncommitted(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to the table."""
    last_batch_id = table.notes.get("batch")
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.folder} is at batch {last_batch_id}, ahead of its stream's checkpoint at {batch_id}"
        )
    return last_batch_id != batch_id
