"""Validity periods derived from event logs, and point-in-time joins against them.

Periods run from ``valid_from`` through ``valid_to`` inclusive; a null ``valid_to`` is open-ended.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.conventions import CALENDAR_END, CALENDAR_START
from martwright.functions.dates import month_index, month_start
from martwright.operators.rows import get_latest_per_key


def build_effective_periods(
    events: DataFrame, key_col: str, start_col: str, event_id_col: str
) -> DataFrame:
    """Convert events to non-overlapping validity periods per key.

    Events with a null date are dropped, and same-day events are deduplicated to the highest ``event_id_col``.
    Deduplication runs first, so the window processes at most one row per key and calendar day.
    """
    daily_events = get_latest_per_key(
        events.filter(F.isnotnull(start_col)), [key_col, start_col], [event_id_col]
    )
    next_start = F.lead(start_col).over(Window.partitionBy(key_col).orderBy(start_col))
    return daily_events.withColumn(
        "valid_to", F.date_sub(next_start, 1)
    ).withColumnRenamed(start_col, "valid_from")


def with_end_date(
    events: DataFrame, key_col: str, start_col: str, event_id_col: str, output_col: str
) -> DataFrame:
    """Add each event's end date: the day before the key's next event, or null if no dated event follows.

    Events are ordered by ``start_col``, nulls last, then by the unique ``event_id_col``. An event superseded
    on the same day ends the day before it starts.
    """
    periods = build_effective_periods(
        events.select(key_col, start_col, event_id_col),
        key_col,
        start_col,
        event_id_col,
    ).drop(key_col)
    end_date = F.when(F.isnull("valid_from"), F.date_sub(start_col, 1)).otherwise(
        F.col("valid_to")
    )
    return events.join(periods, event_id_col, "left").select(
        *events.columns, end_date.alias(output_col)
    )


def interval_join(
    fact_df: DataFrame,
    periods: DataFrame,
    key_col: str,
    date_col: str,
    how: str = "left",
    slice_days: int = 183,
) -> DataFrame:
    """Join each fact to the period that has the same key and contains ``date_col``.

    Periods are binned into time slices that become part of the join key, so a fact is compared only with the
    periods in its slice, however long the key's history is. Dates outside the calendar range are sparse and
    are clamped to the first or last slice. Slicing affects performance only, never results.

    Broadcasting is avoided because Spark estimates the exploded slices at the much smaller size of the periods.
    """
    min_date = f"DATE '{CALENDAR_START}'"
    max_date = f"DATE '{CALENDAR_END}'"

    def slice_index(col_name: str) -> Column:
        return F.expr(
            f"datediff(greatest(least({col_name}, {max_date}), {min_date}), {min_date}) DIV {slice_days}"
        )

    sliced_periods = (
        periods.filter("valid_from <= coalesce(valid_to, valid_from)")
        .withColumnsRenamed({key_col: "_key", "valid_from": "_from", "valid_to": "_to"})
        .withColumn(
            "_slice", F.explode(F.sequence(slice_index("_from"), slice_index("_to")))
        )
    )
    join_condition = (slice_index(date_col) == F.col("_slice")) & F.expr(
        f"{key_col} = _key AND {date_col} BETWEEN _from AND nvl(_to, {date_col})"
    )
    return fact_df.join(sliced_periods.hint("shuffle_hash"), join_condition, how).drop(
        "_key", "_slice", "_from", "_to"
    )


def explode_months(
    df: DataFrame, start_date: Column, end_date: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per month from ``start_date`` through ``end_date``, inclusive.

    ``output_col`` holds the first day of the month. Rows with a null or reversed month range are dropped.
    Months are generated per row, which avoids a range join against a calendar table.
    """
    month_span = month_index(end_date) - month_index(start_date)
    exploded_df = df.withColumn(
        output_col, F.explode(F.when(month_span >= 0, F.sequence(F.lit(0), month_span)))
    )
    return exploded_df.withColumn(
        output_col, F.add_months(month_start(start_date), F.col(output_col))
    )
