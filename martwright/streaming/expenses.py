"""Streaming job that deduplicates and aggregates billable expense lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.measures import total
from martwright.operators.rows import union_by_name
from martwright.sources.staging import clean_expenses
from martwright.streaming.job import (
    StreamJob,
    make_batch_metadata,
    is_batch_uncommitted,
)


def _merge_partial_totals(*partial_dfs: DataFrame) -> DataFrame:
    grouped = union_by_name(partial_dfs).groupBy("category_name", "year_month")
    return grouped.agg(
        F.sum("expense_count").alias("expense_count"),
        total("total_amount").alias("total_amount"),
    )


class BillableExpenseStream(StreamJob):
    """Maintains billable expense totals by category and month, deduplicating resent lines.

    Duplicates can arrive arbitrarily late, so IDs can never expire. Processed lines are therefore stored in a
    table rather than in the state store. A duplicate has the same date as its original, so each batch is
    anti-joined only against the month partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = self._table("lines", partition_by="year_month")
        self.totals = self._table("totals")

    def read(self) -> DataFrame:
        return self.totals.read()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(self.lines, batch_id):
            new_lines_df = batch_df.distinct()
            if self.lines.exists():
                new_lines_df = new_lines_df.join(
                    self.lines.read(self.lines.partitions_of(batch_df)),
                    "expense_id",
                    "left_anti",
                )
            self.lines.update(new_lines_df, notes=make_batch_metadata(batch_id))
        if is_batch_uncommitted(self.totals, batch_id):
            delta_df = self.lines.last_added().selectExpr(
                "category_name",
                "year_month",
                "1 AS expense_count",
                "expense_amount AS total_amount",
            )
            totals_df = (
                _merge_partial_totals(delta_df, self.totals.read())
                if self.totals.exists()
                else _merge_partial_totals(delta_df)
            )
            self.totals.replace(totals_df, make_batch_metadata(batch_id))
        self.lines.compact()

    def _prepare(self, raw_stream: DataFrame) -> DataFrame:
        billable_df = clean_expenses(raw_stream).filter("is_billable")
        return billable_df.select(
            "expense_id", "category_name", "expense_amount", "year_month"
        )
