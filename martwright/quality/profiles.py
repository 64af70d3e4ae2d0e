"""Profile many columns at once for nulls, duplicates, invalid values and orphaned foreign keys.

Every metric is derived from the value frequencies of a column and of the parent column it references. Each
table is therefore scanned once, however many checks it has, and a single aggregation counts all values. The
data is never joined, and skewed values are partially aggregated before the shuffle.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.rows import create_literal_df, union_by_name
from martwright.operators.sizing import compute_with_small_partitions

# Column names joined with this separator are profiled as one composite value.
COLUMN_SEPARATOR = ", "

# Each metric is summed over a column's distinct values. ``own`` and ``in_parent`` are the value's row counts in
# the profiled column and in its parent column.
_METRIC_EXPRS = {
    "row_count": "own",
    "null_rows": "if(value IS NULL, own, 0)",
    "repeated_values": "if(value IS NOT NULL AND own > 1, 1, 0)",
    "unlisted_rows": "if(is_unlisted, own, 0)",
    "orphan_rows": "if(value IS NOT NULL AND in_parent = 0, own, 0)",
    "orphan_values": "if(value IS NOT NULL AND in_parent = 0, 1, 0)",
    "parent_rows": "in_parent",
    "unused_values": "if(value IS NOT NULL AND own = 0, 1, 0)",
}


@dataclass(frozen=True)
class ProfileSpec:
    """A column to profile, with the optional parent ``(table, column)`` it references and its accepted values.

    With ``nulls_only``, all non-null values are collapsed into one to avoid shuffling them.
    """

    table: str
    column: str
    parent: tuple[str, str] | None = None
    accepted: tuple | None = None
    nulls_only: bool = False


def profile_columns(
    tables: Mapping[str, DataFrame], specs: Sequence[ProfileSpec]
) -> DataFrame:
    """Return one row per spec with ``table_name``, ``column_name``, ``parent_table`` and the profile metrics."""
    value_counts_df = _count_values(tables, specs)
    is_invalid = F.lit(False)
    for i, spec in enumerate(specs):
        if spec.accepted is not None:
            accepted_literals = [F.lit(value).cast("string") for value in spec.accepted]
            is_invalid |= (F.col("probe") == str(i)) & ~F.col("value").isin(
                accepted_literals
            )
    agg_exprs = [
        F.expr(f"sum({expr}) AS {name}") for name, expr in _METRIC_EXPRS.items()
    ]
    metrics_df = compute_with_small_partitions(
        value_counts_df.withColumn("is_unlisted", is_invalid)
        .groupBy("probe")
        .agg(*agg_exprs)
    )
    specs_df = create_literal_df(
        value_counts_df.sparkSession,
        "probe string, table_name string, column_name string, parent_table string",
        [
            (str(i), spec.table, spec.column, spec.parent and spec.parent[0])
            for i, spec in enumerate(specs)
        ],
    )
    return (
        specs_df.join(metrics_df, "probe", "left")
        .fillna(0, list(_METRIC_EXPRS))
        .drop("probe")
    )


def _count_values(
    tables: Mapping[str, DataFrame], specs: Sequence[ProfileSpec]
) -> DataFrame:
    """Count each spec's values, cast to string, in its column (``own``) and its parent column (``in_parent``)."""
    # Alias each column as "o" (own) or "p" (parent), followed by the index of its spec.
    exprs_by_table = defaultdict(list)
    for i, spec in enumerate(specs):
        exprs_by_table[spec.table].append(f"{_value_as_string_sql(spec)} AS o{i}")
        if spec.parent:
            parent_table, parent_column = spec.parent
            exprs_by_table[parent_table].append(f"string(`{parent_column}`) AS p{i}")
    unpivoted_df = union_by_name(
        tables[table].selectExpr(*exprs).unpivot([], None, "name", "value")
        for table, exprs in exprs_by_table.items()
    )
    is_own = F.col("name").startswith("o")
    return unpivoted_df.groupBy(F.expr("substr(name, 2) AS probe"), "value").agg(
        F.count_if(is_own).alias("own"), F.count_if(~is_own).alias("in_parent")
    )


def _value_as_string_sql(spec: ProfileSpec) -> str:
    if COLUMN_SEPARATOR in spec.column:
        return f"to_json(struct({spec.column}))"
    return (
        f"nvl2(`{spec.column}`, '', NULL)"
        if spec.nulls_only
        else f"string(`{spec.column}`)"
    )
