"""DataFrame helpers shared by the operators: checkpointing intermediate results and joining annotations to texts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.lineage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared work directory to limit recomputation after an executor is lost.

    Eager shuffle cleanup is enabled during the write. The step's shuffle files are not needed again, and would
    otherwise stay on the executors' disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_small_step(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint a result that is much smaller than its input, to avoid one tiny file per task."""
    return checkpoint_step(df.hint("rebalance"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the documents with a non-null ID."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )


def join_texts(
    docs: DataFrame, annotations: DataFrame, on: Column | str, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow DataFrame of annotations.

    A shuffle hash join avoids sorting the texts. Annotations are never broadcast, because they grow with the corpus
    and their Parquet size is a poor estimate of their size in memory.
    """
    return docs.join(annotations.hint("shuffle_hash"), on, how)


def apply_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join annotations to documents on ``doc_id``, and add or replace the columns returned by ``derive_columns``.

    ``derive_columns`` receives a document's annotations as one struct (null if none) to avoid column name collisions.
    """
    struct_name = "_findings"
    while struct_name in map(str.lower, docs.columns):
        struct_name += "_"
    packed = annotations.select(F.struct("*").alias(struct_name))
    joined = join_texts(
        docs, packed, F.col("doc_id") == F.col(struct_name)["doc_id"], how
    )
    return joined.withColumns(dict(derive_columns(F.col(struct_name)))).drop(
        struct_name
    )
