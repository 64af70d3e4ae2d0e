"""The time log, deduplicated to the latest version of each entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.lineage import persisted
from martwright.operators.rows import get_latest_per_key, union_by_name
from martwright.operators.sizing import use_small_partitions
from martwright.sources.staging import standardize_columns
from martwright.sources.store import VersionedTable

# Keep the most recently updated row. The other columns are tiebreakers, so load order never affects the result.
_DEDUP_ORDER_COLUMNS = (
    "last_update_ts",
    "hours_worked",
    "work_date_text",
    "deliverable_id",
    "consultant_id",
)
# Default partitioning of the initial load: target rows per id range, and the range count above which ranges widen.
_ROWS_PER_RANGE = 20_000
_MAX_INITIAL_RANGES = 10_000


class CurrentTimeEntriesTable:
    """A table with one current row per time record, partitioned into ranges of ``ids_per_range`` ids.

    New records are appended, and a partition is rewritten only if a batch changes one of its records, so merge
    cost doesn't grow with table size. The range width is fixed at the initial load and by default is estimated
    from that load's id density.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int | None = None
    ):
        self.table = VersionedTable(spark, path, partition_by="id_range")
        self._ids_per_range = ids_per_range

    def merge(self, raw_batch: DataFrame) -> None:
        """Upsert the batch: insert new records and update corrected ones. Stale and duplicate rows are ignored."""
        # Rows are sorted before and after each shuffle, and a large task would spill on every sort.
        with use_small_partitions(self.table.spark):
            self._merge(raw_batch)

    def read(self) -> DataFrame:
        return self.table.read().drop("work_date_text", "id_range")

    def _merge(self, raw_batch: DataFrame) -> None:
        layout = self.table.notes or {
            "ids_per_range": self._ids_per_range or _estimate_range_width(raw_batch)
        }
        # Keep the raw date string because it serves as a tiebreaker even when it can't be parsed.
        batch = standardize_columns(
            raw_batch.withColumn("work_date_text", F.col("work_date")), "time_log"
        )
        batch = batch.withColumn(
            "id_range", F.expr(f"record_id DIV {layout['ids_per_range']}")
        )
        if not self.table.exists():
            self.table.update(
                get_latest_per_key(batch, ["record_id"], _DEDUP_ORDER_COLUMNS),
                notes=layout,
            )
            return
        with persisted(self._changes(batch)) as changes:
            corrections = changes.filter("is_correction")
            partitions_to_rewrite = self.table.partitions_of(corrections)
            unchanged_df = self.table.read(partitions_to_rewrite).join(
                corrections, "record_id", "left_anti"
            )
            self.table.update(
                changes.drop("is_correction").unionByName(unchanged_df),
                partitions_to_rewrite,
                layout,
            )
        self.table.compact()

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the batch's deduplicated inserts and updates, with updates flagged as ``is_correction``."""
        # A stored row absent from the batch is already the latest version, so it is filtered out without a join.
        existing_df = self.table.read(self.table.partitions_of(batch))
        candidates_df = union_by_name(
            [batch, existing_df.withColumn("is_stored", F.lit(True))]
        )
        row_struct = F.struct(*_DEDUP_ORDER_COLUMNS, "work_date")
        compared_df = candidates_df.groupBy("record_id", "id_range").agg(
            F.max(row_struct).alias("winner"),
            F.max(F.when(F.col("is_stored"), row_struct)).alias("stored"),
        )
        changed_df = compared_df.filter("NOT winner <=> stored").selectExpr(
            "*", "winner.*"
        )
        return changed_df.select(
            *batch.columns, F.isnotnull("stored").alias("is_correction")
        )


def _estimate_range_width(raw_batch: DataFrame) -> int:
    row_count, min_id, max_id = raw_batch.agg(
        F.count("*"), F.min("recordid"), F.max("recordid")
    ).first()
    num_ranges = min(row_count // _ROWS_PER_RANGE + 2, _MAX_INITIAL_RANGES)
    return max((max_id - min_id) // num_ranges if row_count else 0, _ROWS_PER_RANGE)
