"""Materialization and caching helpers for reusing DataFrames, tolerant of executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from martwright.session import new_work_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared work directory and read it back, truncating its lineage.

    Parquet is used rather than ``checkpoint()`` so that downstream steps get column pruning and plan
    their joins from the actual size, not from an estimate that grows with every join.
    """
    spark = rows.sparkSession
    path = new_work_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the context. Lineage is retained, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
