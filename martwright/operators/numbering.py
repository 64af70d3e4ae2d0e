"""Consecutive row numbers and ranks that avoid sorting a table or a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.lineage import materialize
from martwright.operators.rows import join_dimension


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order as the bigint column ``output_col``.

    Rows are range-partitioned and sorted, then numbered within each partition and offset by the row count
    of the preceding partitions. Range boundaries are sampled, so the sorted rows are materialized first:
    otherwise a retried task could see different boundaries from those used for the counts.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    # Collects one row per shuffle partition, regardless of input size.
    partition_stats = sorted(
        sorted_df.groupBy("_range")
        .agg(F.min(output_col), F.count(output_col))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def add_row_number_small(
    lookup_df: DataFrame, order_by: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each code list. Code lists stay small, so a plain window is sufficient."""
    row_number = F.row_number().over(Window.partitionBy("list_name").orderBy(order_by))
    return lookup_df.withColumn(output_col, row_number.cast("bigint"))


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Rank rows within each group by descending ``value_col``. Ties share a rank; null keys form groups too.

    The rank is derived from a global row number, as the offset from the group's first row to the first tied
    row, so even a very large group is distributed across tasks.
    """
    numbered_df = add_row_number(
        df, [*group_by, F.desc(value_col), F.xxhash64(*df.columns)], "_position"
    )
    keyed_df = numbered_df.withColumns(
        {"_group": F.struct(*group_by), "_tie": F.struct(value_col)}
    )
    tie_starts = keyed_df.groupBy("_group", "_tie").agg(
        F.min("_position").alias("_tie_start")
    )
    group_starts = keyed_df.groupBy("_group").agg(
        F.min("_position").alias("_group_start")
    )
    joined_df = join_dimension(
        join_dimension(keyed_df, tie_starts, ["_group", "_tie"]), group_starts, "_group"
    )
    return joined_df.select(
        *df.columns, (F.col("_tie_start") - F.col("_group_start") + 1).alias(output_col)
    )
