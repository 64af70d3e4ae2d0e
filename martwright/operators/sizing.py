"""Spark config overrides that limit partition and broadcast sizes regardless of table size.

Spark sizes both by compressed bytes. IDs, dates and hours compress so well that they take 10-20x more memory
in a hash table or a sort, so with the default settings a task or a broadcast needs gigabytes.

These overrides affect performance only, never results. They apply to the whole session while a context is active.
Size limits that are already stricter in the session are preserved.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.lineage import materialize

_TASK_BYTES = 16 << 20
_BROADCAST_BYTES = 1 << 20
# AQE coalesces these into as few partitions as the data requires.
_SHUFFLE_PARTITIONS = 1024
# A row unpivoted into cells takes several hash table entries instead of one.
_ENTRIES_PER_ROW = 4

_conf_lock = Lock()
# Maps (session, config key) to (original value, number of active contexts).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}


def use_small_partitions(spark: SparkSession) -> AbstractContextManager:
    """Return a context that caps partition size, so larger inputs produce more tasks rather than larger ones."""
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_num_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        name: min(_get_conf_bytes(spark, name), _TASK_BYTES) for name in size_keys
    }
    settings[initial_num_key] = max(num_partitions, _SHUFFLE_PARTITIONS)
    return _override_conf(
        spark,
        settings | {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    )


@contextmanager
def small_tasks_for_cells(
    spark: SparkSession, tables: Iterable[DataFrame]
) -> Iterator[None]:
    """Use smaller input splits and at least one shuffle partition per split for cell-level work on ``tables``."""
    initial_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = int(
        spark.conf.get(initial_num_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with _override_conf(
        spark,
        {
            name: min(_get_conf_bytes(spark, name), _TASK_BYTES // _ENTRIES_PER_ROW)
            for name in size_keys
        },
    ):
        num_splits = sum(df.rdd.getNumPartitions() for df in tables)
        with _override_conf(spark, {initial_num_key: max(num_partitions, num_splits)}):
            yield


def use_low_broadcast_threshold(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which only very small tables are broadcast via the driver; others use shuffle joins."""
    broadcast_key = "spark.sql.autoBroadcastJoinThreshold"
    # A shuffled hash join against each dimension partition avoids sorting the fact table.
    hash_join_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    return _override_conf(
        spark,
        {
            broadcast_key: min(_get_conf_bytes(spark, broadcast_key), _BROADCAST_BYTES),
            hash_join_key: _TASK_BYTES,
        },
    )


def compute_with_small_partitions(df: DataFrame) -> DataFrame:
    """Eagerly materialize a small summary of large tables, using small partitions and a low broadcast threshold."""
    with use_small_partitions(df.sparkSession), use_low_broadcast_threshold(
        df.sparkSession
    ):
        return materialize(df)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    size_str = spark.conf.get(name).strip().lower().removesuffix("b")
    return (
        int(size_str)
        if size_str[-1].isdigit()
        else int(size_str[:-1]) << 10 * ("kmgtp".index(size_str[-1]) + 1)
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Override session config. Contexts may overlap across threads; the last to exit restores the original values."""
    with _conf_lock:
        for name, value in settings.items():
            original_value, ref_count = _conf_overrides.get((spark, name)) or (
                spark.conf.get(name, None),
                0,
            )
            _conf_overrides[spark, name] = original_value, ref_count + 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            for name in settings:
                original_value, ref_count = _conf_overrides.pop((spark, name))
                if ref_count > 1:
                    _conf_overrides[spark, name] = original_value, ref_count - 1
                elif original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
