"""Refresh an existing financial mart from updated source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.marts.warehouse import HISTORY_TABLE, get_mart_table_names
from martwright.plans.build import Build

SNAPSHOT_TABLE = "fact_project_financial_snapshot"


def refresh_outlook(build: Build) -> DataFrame:
    """Update the project history and existing financial tables, then compare each project's old and new forecast."""
    warehouse = build.warehouse
    old_snapshot = warehouse.read(SNAPSHOT_TABLE)
    build.store(
        [
            HISTORY_TABLE,
            *(
                name
                for name in get_mart_table_names("financial")
                if warehouse.table(name).exists()
            ),
        ]
    )
    return compare_outlooks(old_snapshot, warehouse.read(SNAPSHOT_TABLE))


def compare_outlooks(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each project's month count, latest key and latest expected profit between two financial snapshots."""

    def summarize(snapshot: DataFrame, prefix: str) -> DataFrame:
        return snapshot.groupBy("project_id").agg(
            F.count("*").cast("int").alias(f"{prefix}_months"),
            F.max_by("project_key", "month_key").alias(f"{prefix}_project_key"),
            F.max_by("expected_profit", "month_key").alias(f"{prefix}_expected_profit"),
        )

    joined_df = (
        summarize(old_df, "old")
        .join(summarize(new_df, "new"), "project_id", "full")
        .fillna(0, ["old_months", "new_months"])
    )
    measures = ("months", "project_key", "expected_profit")
    return joined_df.select(
        "project_id",
        *(f"{prefix}_{measure}" for measure in measures for prefix in ("old", "new")),
    )
