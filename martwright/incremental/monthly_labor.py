"""Monthly labor cost, restated for late-arriving time entries and backdated salary events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import year_month
from martwright.marts.financial import ledger
from martwright.marts.financial.ledger import PROJECT_MONTH_KEYS
from martwright.operators.rows import union_by_name
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging, clean_time_entries, renamed
from martwright.sources.store import VersionedTable


def _compute_labor_cost(raw_entries: DataFrame, staging: Staging) -> DataFrame:
    salaries = ledger.salary_periods(staging.career_events)
    return ledger.monthly_labor(
        clean_time_entries(raw_entries), salaries, staging.deliverables
    )


def _work_month_filter(months: Sequence[int]) -> Column:
    """Build a month filter on the raw date string. The range predicate lets Parquet skip files for other months."""
    prefixes = [f"{month // 100:04d}-{month % 100:02d}-" for month in sorted(months)]
    raw_date = F.col("work_date")
    return raw_date.between(prefixes[0], f"{prefixes[-1]}31") & raw_date.substr(
        1, len(prefixes[0])
    ).isin(prefixes)


class MonthlyLaborTable:
    """Hours and labor cost per project, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="year_month")

    def rebuild(self, sources: Sources) -> None:
        """Recompute all months and overwrite the table."""
        self.table.replace(_compute_labor_cost(sources["time_log"], Staging(sources)))

    def refresh(
        self, sources: Sources, new_raw_entries: DataFrame, new_raw_events: DataFrame
    ) -> list[int]:
        """Overwrite the month partitions that the new rows can affect, and return those months.

        ``sources`` must already contain the new rows. A time entry affects its own month, and a career event
        affects the stored months in which it is effective. Months are fully recomputed rather than adjusted,
        so the refresh is idempotent.
        """
        staging = Staging(sources)
        new_events = renamed(new_raw_events, "title_history")
        new_periods = ledger.career_periods(staging.career_events).join(
            new_events, "record_id", "left_semi"
        )
        stored_months = F.lit(self.table.partitions()).cast("array<int>")
        event_months = new_periods.withColumn(
            "year_month", F.explode(stored_months)
        ).filter(
            F.col("year_month").between(
                year_month("valid_from"),
                F.coalesce(year_month("valid_to"), "year_month"),
            )
        )
        months = self.table.partitions_of(
            union_by_name(
                [clean_time_entries(new_raw_entries), event_months.select("year_month")]
            )
        )
        if months:
            self.table.update(
                _compute_labor_cost(
                    sources["time_log"].filter(_work_month_filter(months)), staging
                ),
                replacing=months,
            )
        return months

    def read(self) -> DataFrame:
        return self.table.read()

    def restatement(self, since_version: int = 1) -> DataFrame:
        """Return each row's current values alongside its values in ``since_version`` (default: the first version)."""
        previous_df = self.table.read(version=since_version).selectExpr(
            *PROJECT_MONTH_KEYS,
            "total_hours AS previous_hours",
            "labor_cost AS previous_cost",
            "true AS is_old",
        )
        measures = ("total_hours", "labor_cost", "previous_hours", "previous_cost")
        return (
            union_by_name([self.read(), previous_df])
            .groupBy(*PROJECT_MONTH_KEYS)
            .agg(
                *(F.max(name).alias(name) for name in measures),
                F.expr("count(is_old) = 0 AS is_new"),
            )
        )
