"""Helpers for creating, filtering, deduplicating, combining and replicating rows."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.dates import parse_date


def filter_valid_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Parse a string column as a date and drop rows where it is null or unparseable."""
    # Predicate pushdown would inline a plain expression and parse every row twice; a generator prevents that.
    return df.withColumn(date_col, F.explode(F.array(parse_date(date_col)))).filter(
        F.isnotnull(date_col)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    col_names = [field.split()[0] for field in schema.split(", ")]
    rows_json = json.dumps(
        [dict(zip(col_names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).filter("false")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Nulls sort lowest; the remaining columns break ties.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a dimension that was just aggregated by the join key.

    AQE optimizes a skewed join only if both sides come directly from a shuffle, which is not the case for a
    side already partitioned by the join key. The rebalance hint adds that shuffle, and also lets Spark
    measure the dimension at runtime and broadcast it if it is small.
    """
    return fact_df.join(dim_df.hint("rebalance"), on, how)


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, block: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Copies are generated in blocks that are rebalanced across tasks, so a very large count doesn't cause skew.
    """
    block_starts = F.explode(
        F.when(F.col(count_col) > 0, F.sequence(F.lit(1), count_col, F.lit(block)))
    )
    blocks = df.withColumn(index_col, block_starts).hint("rebalance")
    return blocks.withColumn(
        index_col,
        F.explode(
            F.sequence(index_col, F.least(F.col(index_col) + (block - 1), count_col))
        ),
    )
