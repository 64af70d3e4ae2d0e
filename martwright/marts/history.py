"""SCD Type 2 history of projects, built from successive full extracts.

The source system updates projects in place, so comparing consecutive extracts is the
only way to recover a project's past status, budget or dates.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.keys import hash_key
from martwright.operators.rows import union_by_name
from martwright.operators.versioning import build_scd2_versions
from martwright.sources.store import VersionedTable

# A change in any of these columns creates a new version.
TRACKED_COLUMNS = (
    "project_status",
    "contract_value",
    "progress_pct",
    "actual_start_date",
    "actual_end_date",
    "planned_end_date",
    "estimated_budget",
)

# Columns stored on each version. Untracked columns keep the value they had when the version was created.
RECORDED_COLUMNS = (
    "project_name",
    "project_type",
    "client_id",
    "business_unit_id",
    "contract_value",
    "estimated_budget",
    "planned_hours",
    "planned_start_date",
    "planned_end_date",
    "project_status",
    "actual_start_date",
    "actual_end_date",
    "progress_pct",
)


def build_project_versions(extracts: DataFrame) -> DataFrame:
    """Build the full version history from the staged extracts in a single pass."""
    run_timestamps = extracts.agg(F.sort_array(F.collect_set("extracted_at"))).scalar()
    return _versions(_select_project_snapshots(extracts), run_timestamps)


def get_extract_timestamps(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps, oldest first. Only one row per extract is collected to the driver."""
    return sorted(
        row[0] for row in extracts.select("extracted_at").distinct().collect()
    )


def _select_project_snapshots(extracts: DataFrame) -> DataFrame:
    return extracts.selectExpr(
        "project_id", "extracted_at AS valid_from", *RECORDED_COLUMNS
    ).distinct()


def _versions(snapshots: DataFrame, run_timestamps: Column) -> DataFrame:
    versions = build_scd2_versions(
        snapshots, "project_id", TRACKED_COLUMNS, run_timestamps
    )
    return (
        versions.withColumn(
            "opened_to_the_second", F.expr("left(string(valid_from), 19)")
        )
        .withColumn("scd_id", hash_key("project_id", "opened_to_the_second"))
        .selectExpr(
            "project_id",
            "valid_from",
            "valid_to",
            "valid_from AS updated_at",
            "scd_id",
            *RECORDED_COLUMNS,
        )
    )


def _timestamp_literal(value: datetime) -> Column:
    # Use a SQL literal, since a Python datetime literal would be converted to the session time zone.
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def _timestamp_array(values: Sequence[datetime]) -> Column:
    return F.array(*map(_timestamp_literal, values)).cast("array<timestamp_ntz>")


class ProjectHistory:
    """The persisted SCD2 project history and its log of completed runs.

    A run overwrites the open versions, appends the newly closed ones and updates the log in one atomic commit.
    An interrupted run therefore leaves the table unchanged, and replaying a completed run is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, partition_by="is_open")

    def read(self) -> DataFrame:
        """Return all versions, both open and closed."""
        return self.table.read().drop("is_open")

    def finished_runs(self) -> list[datetime]:
        return [
            datetime.fromisoformat(iso_timestamp)
            for iso_timestamp in self.table.notes.get("runs", [])
        ]

    def apply(self, projects: DataFrame, run_at: datetime) -> None:
        """Merge a full snapshot of the staged projects taken at ``run_at``."""
        if run_at.tzinfo:
            raise ValueError(f"Extract times have no time zone, but {run_at} has one")
        self._merge(
            projects.withColumn("extracted_at", _timestamp_literal(run_at)), [run_at]
        )

    def catch_up(self, extracts: DataFrame, one_by_one: bool = False) -> None:
        """Merge the staged extracts that haven't been applied yet.

        They are merged in a single pass by default. With ``one_by_one``, each extract is committed separately.
        """
        run_timestamps = get_extract_timestamps(extracts)
        if one_by_one and run_timestamps:
            for run in run_timestamps:
                self._merge(extracts, [run])
        else:
            self._merge(extracts, run_timestamps)

    def refuse_late_parts(self, extracts: DataFrame) -> None:
        """Raise ``ValueError`` if an already applied extract is redelivered with a late-arriving project."""
        replayed_runs = (
            sorted(set(self.finished_runs()) & set(get_extract_timestamps(extracts)))
            if self.table.exists()
            else []
        )
        if not replayed_runs:
            return
        replayed_extracts = extracts.filter(
            F.array_contains(_timestamp_array(replayed_runs), F.col("extracted_at"))
        )
        join_condition = F.expr(
            "id = project_id AND valid_from <= extracted_at AND (valid_to <= extracted_at) IS NOT TRUE"
        )
        late_row = (
            replayed_extracts.selectExpr("project_id AS id", "extracted_at")
            .join(self.read(), join_condition, "left_anti")
            .first()
        )
        if late_row:
            raise ValueError(
                f"The extract of {late_row.extracted_at} was applied without project {late_row.id}"
            )

    def run_log(self) -> DataFrame:
        """Return inserted, changed, unchanged and deleted project counts and version totals for each completed run."""
        run_timestamps = _timestamp_array(self.finished_runs())
        version_events = self.read().unpivot(
            "project_id", ["valid_from", "valid_to"], "edge", "moved_at"
        )
        project_changes = version_events.groupBy("project_id", "moved_at").agg(
            F.expr("bool_or(edge = 'valid_from') AS opened"),
            F.expr("bool_or(edge = 'valid_to') AS closed"),
        )
        change_counts = (
            project_changes.filter("moved_at IS NOT NULL")
            .groupBy("moved_at", "opened", "closed")
            .count()
        )
        all_runs = self.table.spark.range(1).select(
            F.explode(run_timestamps).alias("run_at")
        )
        changes_up_to_run = change_counts.withColumn(
            "run_at", F.explode(run_timestamps)
        ).filter("moved_at <= run_at")

        def count_where(condition: str) -> Column:
            return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

        open_versions = count_where("opened") - count_where("closed")
        return (
            union_by_name([changes_up_to_run, all_runs])
            .groupBy("run_at")
            .agg(
                count_where("moved_at = run_at AND opened AND NOT closed").alias(
                    "inserted"
                ),
                count_where("moved_at = run_at AND opened AND closed").alias("changed"),
                (open_versions - count_where("moved_at = run_at AND opened")).alias(
                    "unchanged"
                ),
                count_where("moved_at = run_at AND closed AND NOT opened").alias(
                    "deleted"
                ),
                open_versions.alias("open_versions"),
                count_where("opened").alias("total_versions"),
            )
        )

    def _merge(self, extracts: DataFrame, run_timestamps: Sequence[datetime]) -> None:
        finished = self.finished_runs()
        pending = sorted(set(run_timestamps) - set(finished))
        if self.table.exists() and not pending:
            return
        if finished and pending[0] < finished[-1]:
            raise ValueError(
                f"The extract of {pending[0]} is older than the last one applied, {finished[-1]}"
            )
        snapshots = _select_project_snapshots(
            extracts.filter(
                F.col("extracted_at").isin([_timestamp_literal(run) for run in pending])
            )
        )
        if finished:
            snapshots = snapshots.unionByName(
                self.table.read(partitions=[True]).selectExpr(*snapshots.columns)
            )
        versions = _versions(snapshots, _timestamp_array(pending)).withColumn(
            "is_open", F.isnull("valid_to")
        )
        self.table.update(
            versions,
            replacing=[True],
            notes={"runs": [run.isoformat() for run in finished + pending]},
        )
