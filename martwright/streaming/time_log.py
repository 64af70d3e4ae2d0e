"""Streaming jobs that consume time entries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import year_month
from martwright.functions.measures import AMOUNT_TYPE, coalesce_zero, total, sum_or_zero
from martwright.marts.financial import ledger
from martwright.operators.lineage import materialize, persisted
from martwright.operators.rows import get_latest_per_key, union_by_name
from martwright.sources.intake import rejected_rows
from martwright.sources.staging import clean_time_entries
from martwright.streaming.job import (
    StreamJob,
    make_batch_metadata,
    is_batch_uncommitted,
)


class TimeLogIngest(StreamJob):
    """Writes typed entries to ``staged``, partitioned by month, and raw entries without a valid date to ``rejected``.

    Each batch is read once for both tables. It adds one file per month partition, or several for a very large month,
    and small files are compacted as they accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.staged = self._table("staged", partition_by="year_month")
        self.rejected = self._table("rejected")

    def read(self) -> DataFrame:
        """Return the entry count, distinct record count and total hours by destination and month."""
        ingested_df = union_by_name(
            [
                self.staged.read().selectExpr(
                    "'staged' AS destination", "year_month", "record_id", "hours_worked"
                ),
                self.rejected.read().selectExpr(
                    "'rejected' AS destination", "recordid AS record_id", "hours_worked"
                ),
            ]
        )
        return ingested_df.groupBy("destination", "year_month").agg(
            F.count("*").alias("entries"),
            F.count_distinct("record_id").alias("records"),
            sum_or_zero("hours_worked").alias("hours_worked"),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as raw_df:
            rejected_df = rejected_rows(raw_df, "time_log").hint("rebalance")
            for table, df in (
                (self.staged, clean_time_entries(raw_df)),
                (self.rejected, rejected_df),
            ):
                if is_batch_uncommitted(table, batch_id):
                    table.update(df, notes=make_batch_metadata(batch_id))
                table.compact()


class MonthlyLaborStream(StreamJob):
    """Maintains hours and labor cost by project and month, using static deliverables and career events.

    Salary periods are materialized once, at construction. Each micro-batch uses the same costing logic as the
    batch job and appends only its own exact partial aggregates, which are summed on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliverables: DataFrame,
        career_events: DataFrame,
    ):
        super().__init__(spark, folder)
        self.totals = self._table("totals")
        self._deliverables = deliverables
        self._salaries = materialize(ledger.salary_periods(career_events))

    def read(self) -> DataFrame:
        return ledger.finalize_labor_cost(ledger.labor_totals(self.totals.read()))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(self.totals, batch_id):
            batch_totals_df = ledger.labor_totals(
                ledger.project_hours(batch_df, self._salaries, self._deliverables)
            )
            self.totals.update(batch_totals_df, notes=make_batch_metadata(batch_id))
        self.totals.compact(condense=ledger.labor_totals)

    def _prepare(self, raw_stream: DataFrame) -> DataFrame:
        entries_df = clean_time_entries(raw_stream)
        return entries_df.select(
            "consultant_id", "deliverable_id", "work_date", "year_month", "hours_worked"
        )


class OverrunAlerts(StreamJob):
    """Maintains an alert for each deliverable whose logged hours exceed its planned hours.

    Each batch appends its daily totals and a new state row (total hours, overrun date) for every deliverable it
    touches. Daily history is reread only when a deliverable has just exceeded its plan, or when a late-arriving
    entry may have changed its overrun date. Both tables are partitioned by the deliverable's creation quarter:
    completed cohorts receive no more hours, so their partitions are pruned.
    """

    _PLAN = ("deliverable_id", "cohort", "planned_hours")

    def __init__(self, spark: SparkSession, folder: str, deliverables: DataFrame):
        super().__init__(spark, folder)
        self.daily_hours = self._table("daily_hours", partition_by="cohort")
        self.standings = self._table("standings", partition_by="cohort")
        cohort = coalesce_zero(year_month(F.trunc("created_at_ts", "quarter")))
        plans_df = deliverables.filter("planned_hours > 0").withColumn("cohort", cohort)
        self._plans = materialize(plans_df.select(*self._PLAN))

    def read(self) -> DataFrame:
        alerts_df = _get_latest_overrun_states(self.standings.read()).filter(
            "total_hours > planned_hours"
        )
        hours_over = (
            F.expr("total_hours - planned_hours").cast(AMOUNT_TYPE).alias("hours_over")
        )
        return alerts_df.select(
            "deliverable_id", "planned_hours", "total_hours", hours_over, "overrun_date"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_uncommitted(self.daily_hours, batch_id):
            daily_df = batch_df.groupBy("deliverable_id", "work_date").agg(
                total("hours_worked").alias("hours")
            )
            self.daily_hours.update(
                daily_df.join(self._plans, "deliverable_id"),
                notes=make_batch_metadata(batch_id),
            )
        if is_batch_uncommitted(self.standings, batch_id):
            with persisted(
                self._new_totals(self.daily_hours.last_added())
            ) as totals_df:
                states_df = self._with_overrun_dates(totals_df).withColumn(
                    "batch", F.lit(batch_id).cast("long")
                )
                self.standings.update(states_df, notes=make_batch_metadata(batch_id))
        self.daily_hours.compact()
        self.standings.compact(condense=_get_latest_overrun_states)

    def _prepare(self, raw_stream: DataFrame) -> DataFrame:
        return (
            clean_time_entries(raw_stream)
            .select("deliverable_id", "work_date", "hours_worked")
            .dropna()
        )

    def _new_totals(self, new_hours_df: DataFrame) -> DataFrame:
        """Return updated totals for the affected deliverables, keeping each previous overrun date if still valid."""
        delta_df = new_hours_df.groupBy(*self._PLAN).agg(
            total("hours").alias("hours"), F.min("work_date").alias("first_day")
        )
        if not self.standings.exists():
            return delta_df.selectExpr(
                *self._PLAN, "hours AS total_hours", "date(NULL) AS overrun_date"
            )
        affected_df = self.standings.read(
            self.standings.partitions_of(new_hours_df)
        ).join(delta_df, "deliverable_id", "left_semi")
        previous_df = _get_latest_overrun_states(affected_df).select(
            "deliverable_id", F.struct("*").alias("before")
        )
        new_total = (F.col("hours") + coalesce_zero("before.total_hours")).cast(
            AMOUNT_TYPE
        )
        can_reuse_date = F.expr(
            "before.overrun_date < first_day AND before.planned_hours = planned_hours"
        )
        overrun_date = F.when(
            can_reuse_date & (new_total > F.col("planned_hours")),
            F.col("before.overrun_date"),
        )
        return delta_df.join(previous_df, "deliverable_id", "left").select(
            *self._PLAN,
            new_total.alias("total_hours"),
            overrun_date.alias("overrun_date")
        )

    def _with_overrun_dates(self, totals_df: DataFrame) -> DataFrame:
        """Fill missing overrun dates of over-plan deliverables with the first day cumulative hours exceed the plan."""
        needs_date = F.expr("total_hours > planned_hours AND overrun_date IS NULL")
        missing_date_df = totals_df.filter(needs_date).drop("overrun_date")
        daily_df = self.daily_hours.read(
            self.daily_hours.partitions_of(missing_date_df)
        ).drop("cohort", "planned_hours")
        cumulative_window = Window.partitionBy("deliverable_id").orderBy("work_date")
        filled_df = (
            daily_df.join(missing_date_df, "deliverable_id")
            .groupBy(*missing_date_df.columns, "work_date")
            .agg(F.sum("hours").alias("hours"))
            .withColumn(
                "is_over",
                F.sum("hours").over(cumulative_window) > F.col("planned_hours"),
            )
            .groupBy(*missing_date_df.columns)
            .agg(F.expr("min(work_date) FILTER (WHERE is_over) AS overrun_date"))
        )
        return totals_df.filter(~needs_date).unionByName(filled_df)


def _get_latest_overrun_states(standings: DataFrame) -> DataFrame:
    return get_latest_per_key(standings, ["deliverable_id"], ["batch"])
