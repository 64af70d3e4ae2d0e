"""Slowly changing dimension (SCD) Type 2 history from successive full snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_versions(
    snapshots: DataFrame, key_col: str, tracked_cols: Sequence[str], run_times: Column
) -> DataFrame:
    """Collapse snapshots from any number of runs into SCD Type 2 versions, adding ``valid_to``.

    ``snapshots`` has one row per key and run, with the run timestamp as ``valid_from``. ``run_times`` is the
    sorted array of those timestamps, including empty runs. To extend an existing history, union its open
    versions into ``snapshots`` unchanged: a row predating all runs is treated as directly preceding the first.

    A version opens when a key appears or a tracked column changes (null-safe comparison), and keeps the
    values from that run. It closes at the first run in which the key is missing or the next version opens.
    All runs are processed in a single shuffle, and each window partition holds at most one row per run.
    """
    window = Window.partitionBy(key_col).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    next_run = F.get(
        run_times, F.array_position(run_times, F.col("valid_from")).cast("int")
    )
    is_unchanged = (F.lead("valid_from").over(window) == F.col("_next_run")) & (
        F.lead(tracked_values).over(window) == tracked_values
    )
    boundaries = (
        snapshots.withColumn("_next_run", next_run)
        .withColumn("_is_last", ~F.coalesce(is_unchanged, F.lit(False)))
        .withColumn("_is_first", F.lag("_is_last", 1, True).over(window))
        .filter("_is_first OR _is_last")
    )
    valid_to = F.when(F.col("_is_last"), F.col("_next_run")).otherwise(
        F.lead("_next_run").over(window)
    )
    return (
        boundaries.withColumn("valid_to", valid_to)
        .filter("_is_first")
        .drop("_next_run", "_is_first", "_is_last")
    )
