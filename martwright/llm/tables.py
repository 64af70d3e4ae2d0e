"""Readers for the corpus tables, and the train/holdout split of their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are reserved for evaluation and never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_column``, aliased to ``label``, for the documents outside the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )
