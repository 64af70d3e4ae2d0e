"""Helpers for building small exports and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from martwright.definitions import get_definition_sql
from martwright.sources.schemas import ALL_SCHEMAS
from martwright.sources.store import VersionedTable

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        precision, scale = map(int, data_type[len("decimal(") : -1].split(","))
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(decimals, pa.decimal128(precision, scale))
    if data_type == "timestamp_ntz":
        values = [datetime.fromisoformat(str(value)) for value in values]
    return pa.array(values, _ARROW_TYPES[data_type])


def make_raw_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the export's schema, filling omitted columns with nulls."""
    schema = dict(column.split(" ") for column in ALL_SCHEMAS[table].split(", "))
    unknown_columns = {name for row in rows for name in row} - schema.keys()
    assert not unknown_columns, f"{table} has no column {unknown_columns}"
    return pa.table(
        {
            name: _to_arrow_array([row.get(name) for row in rows], dtype)
            for name, dtype in schema.items()
        }
    )


def write_exports(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every export as Parquet, using an empty table for any that is not provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_SCHEMAS:
        pq.write_table(
            make_raw_table(table, tables.pop(table, [])),
            output_dir / f"{table}.parquet",
        )
    assert not tables, f"No such export: {list(tables)}"
    return str(output_dir)


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


CODE_LIST = records(
    "entryid list_name entry_code entry_name",
    (1, "business_unit", "U1", "North"),
    (2, "business_unit", "U2", "South"),
    (101, "location", "L1", "Harbour Town"),
    (201, "title", "T1", "Junior Consultant"),
    (202, "title", "T2", "Consultant"),
)


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_commit(table: VersionedTable) -> Iterator[None]:
    """Expect a write to ``table`` and simulate a crash after its files are written but before the commit."""
    with mock.patch.object(table, "_commit", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        yield


def run_sql(source_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the exports and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> list:
        return [
            (value is None, str(value))
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    normalized = [
        tuple(
            value.normalize() + 0 if isinstance(value, Decimal) else value
            for value in row
        )
        for row in rows
    ]
    return sorted(normalized, key=floats_last_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits and other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(source_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def assert_matches_definition(df: DataFrame, source_dir: str, name: str) -> None:
    assert_matches_sql(df, source_dir, get_definition_sql(name))


def collect_sorted(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with dates as strings and decimals as floats to match literals."""

    def to_primitive(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if hasattr(value, "isoformat") else value

    column_names = columns.split()
    return [
        tuple(map(to_primitive, row))
        for row in df.select(*column_names).orderBy(*column_names).collect()
    ]
