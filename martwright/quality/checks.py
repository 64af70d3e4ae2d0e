"""Declarative column-level data quality checks. A null fails ``not_null`` and passes every other check type."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.rows import create_literal_df
from martwright.quality.profiles import COLUMN_SEPARATOR, ProfileSpec, profile_columns

# Maps each check type to the column profile metric that counts its failures.
_FAILURE_METRICS = {
    "not_null": "null_rows",
    "unique": "repeated_values",
    "relationships": "orphan_rows",
    "accepted_values": "unlisted_rows",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. A column can have at most one check of each type."""

    table: str
    column: str
    kind: str
    parent: tuple[str, str] | None = None
    accepted: tuple | None = None


def not_null(table: str, *columns: str) -> list[Check]:
    """Check that each column has no nulls. Counts one failure per null row."""
    return [Check(table, column, "not_null") for column in columns]


def unique(table: str, *columns: str) -> list[Check]:
    """Check that each column is unique. Counts one failure per duplicated value."""
    return [Check(table, column, "unique") for column in columns]


def unique_combination(table: str, *columns: str) -> list[Check]:
    """Check that a composite key is unique, treating nulls as equal. Counts one failure per duplicated key."""
    return unique(table, COLUMN_SEPARATOR.join(columns))


def unique_not_null(table: str, *columns: str) -> list[Check]:
    """Check that each column is a candidate key, by applying both ``not_null`` and ``unique``."""
    return not_null(table, *columns) + unique(table, *columns)


def refers_to(
    table: str, column: str, parent_table: str, parent_column: str | None = None
) -> list[Check]:
    """Check a foreign key. Counts one failure per orphan row. ``parent_column`` defaults to ``column``."""
    return [
        Check(
            table,
            column,
            "relationships",
            parent=(parent_table, parent_column or column),
        )
    ]


def accepted_values(table: str, column: str, *values: object) -> list[Check]:
    """Check that a column contains only ``values``. Counts one failure per row with any other value."""
    return [Check(table, column, "accepted_values", accepted=values)]


def get_checked_tables(checks: Sequence[Check]) -> list[str]:
    """Return the names of the tables that the checks read, including parent tables."""
    return sorted(
        {check.table for check in checks}
        | {check.parent[0] for check in checks if check.parent}
    )


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its failure count. A failing check does not stop the others from running."""
    profiles_df = profile_columns(tables, _build_profile_specs(checks))
    checks_df = create_literal_df(
        profiles_df.sparkSession,
        "table_name string, column_name string, test_name string",
        [(check.table, check.column, check.kind) for check in checks],
    )
    failures = F.coalesce(
        *(
            F.when(F.col("test_name") == kind, F.col(metric))
            for kind, metric in _FAILURE_METRICS.items()
        )
    )
    return profiles_df.join(checks_df, ["table_name", "column_name"]).select(
        *checks_df.columns,
        F.col("row_count").alias("rows_checked"),
        failures.alias("failures"),
        (failures == 0).alias("passed"),
    )


def _build_profile_specs(checks: Sequence[Check]) -> list[ProfileSpec]:
    checks_by_column = defaultdict(dict)
    for check in checks:
        if check.kind not in _FAILURE_METRICS:
            raise ValueError(
                f"{check.table}.{check.column} has a test of unknown kind {check.kind!r}"
            )
        if check.kind in checks_by_column[check.table, check.column]:
            raise ValueError(
                f"{check.table}.{check.column} has more than one {check.kind} test"
            )
        checks_by_column[check.table, check.column][check.kind] = check
    return [
        ProfileSpec(
            table,
            column,
            parent=(
                checks_by_kind["relationships"].parent
                if "relationships" in checks_by_kind
                else None
            ),
            accepted=(
                checks_by_kind["accepted_values"].accepted
                if "accepted_values" in checks_by_kind
                else None
            ),
            nulls_only=checks_by_kind.keys() == {"not_null"},
        )
        for (table, column), checks_by_kind in checks_by_column.items()
    ]
