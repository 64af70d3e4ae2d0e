"""Data profiling for the raw exports: row, null and distinct counts, value ranges and code frequencies."""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import coalesce_zero
from martwright.operators.rows import create_literal_df, union_by_name

# Categorical columns that should hold a small set of codes, in whichever table they occur.
CODE_COLUMNS = ("project_type", "status", "event_type", "category", "is_billable")

_COLUMN_KEYS = ["table_name", "column_name"]
# Each value is stored in the field that matches its type, so all columns sort correctly in a single aggregation.
# A decimal wide enough to also hold any bigint would take 24 bytes per value, even when null.
_VALUE_TYPES = {
    "whole": "bigint",
    "amount": "decimal(18,2)",
    "time": "timestamp_ntz",
    "text": "string",
}


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its data type, exact counts, and min, max and most frequent value as strings.

    Each table is scanned once. All statistics are derived from value counts, so skewed values are partially
    aggregated before the shuffle. Ties for the most frequent value resolve to the smallest value.
    """
    is_not_null = F.expr(" OR ".join(f"{field} IS NOT NULL" for field in _VALUE_TYPES))
    most_frequent = F.min(
        F.when(is_not_null, F.struct(-F.col("row_count"), *_VALUE_TYPES, "row_count"))
    )
    stats = (
        _count_values(tables)
        .groupBy("position")
        .agg(
            F.sum("row_count").alias("rows"),
            F.sum(F.when(~is_not_null, F.col("row_count"))).alias("nulls"),
            F.count_if(is_not_null).alias("values"),
            F.struct(*(F.min(field).alias(field) for field in _VALUE_TYPES)).alias(
                "least"
            ),
            F.struct(*(F.max(field).alias(field) for field in _VALUE_TYPES)).alias(
                "greatest"
            ),
            most_frequent.alias("top"),
        )
    )
    return (
        _build_column_metadata(tables)
        .join(stats, "position", "left")
        .select(
            *_COLUMN_KEYS,
            "data_type",
            coalesce_zero("rows").alias("row_count"),
            coalesce_zero("nulls").alias("null_count"),
            coalesce_zero("values").alias("distinct_count"),
            _value_as_string(F.col("least")).alias("min_value"),
            _value_as_string(F.col("greatest")).alias("max_value"),
            _value_as_string(F.col("top")).alias("top_value"),
            coalesce_zero("top.row_count").alias("top_count"),
        )
    )


def count_code_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of every ``value`` in each table's code columns, including null."""
    code_columns = {
        name: [column for column in CODE_COLUMNS if column in df.columns]
        for name, df in tables.items()
    }
    code_tables = {
        name: tables[name].select(columns)
        for name, columns in code_columns.items()
        if columns
    }
    counts = _count_values(code_tables).join(
        _build_column_metadata(code_tables), "position"
    )
    return counts.select(
        *_COLUMN_KEYS,
        _value_as_string(F.struct(*_VALUE_TYPES)).alias("value"),
        "row_count",
    )


def _build_column_metadata(tables: Mapping[str, DataFrame]) -> DataFrame:
    columns = [(name, *column) for name, df in tables.items() for column in df.dtypes]
    spark = next(iter(tables.values())).sparkSession
    rows = [(position, *column) for position, column in enumerate(columns)]
    return create_literal_df(
        spark,
        "position int, table_name string, column_name string, data_type string",
        rows,
    )


def _count_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each column's values, keyed by its ``position`` across all tables, which is more compact than a name."""
    positions = itertools.count()

    def build_struct_sql(column: str, dtype: str) -> str:
        target = {
            "int": "whole",
            "bigint": "whole",
            "timestamp_ntz": "time",
            "string": "text",
        }.get(dtype, "amount")
        field_exprs = dict.fromkeys(_VALUE_TYPES, "NULL") | {target: column}
        casts = [
            f"cast({field_exprs[field]} AS {sql_type}) AS {field}"
            for field, sql_type in _VALUE_TYPES.items()
        ]
        return f"struct({next(positions)} AS position, {', '.join(casts)})"

    unpivoted = union_by_name(
        df.selectExpr(
            f"inline(array({', '.join(build_struct_sql(*column) for column in df.dtypes)}))"
        )
        for df in tables.values()
    )
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("row_count"))


def _value_as_string(value: Column) -> Column:
    timestamp_str = F.left(value["time"].cast("string"), F.lit(19))
    return F.coalesce(
        value["text"],
        timestamp_str,
        value["amount"].cast("string"),
        value["whole"].cast("string"),
    )
