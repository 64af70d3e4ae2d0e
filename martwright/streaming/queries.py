"""Entry points for the streaming jobs. Each processes all available files in ``source_dir`` and then stops.

Rerunning a job with the same ``output_dir`` processes only new files. With a trigger interval such as
``every="1 minute"``, the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.warehouse import Warehouse
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging
from martwright.streaming.dimensions import ConsultantStatusStream, ProjectHistoryStream
from martwright.streaming.expenses import BillableExpenseStream
from martwright.streaming.time_log import (
    MonthlyLaborStream,
    OverrunAlerts,
    TimeLogIngest,
)


def _folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return f"{Warehouse(spark, output_dir).folder}/streams/{job}"


def stream_time_log_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest time entries into a typed table partitioned by month, quarantine invalid dates, and count both outputs."""
    job = TimeLogIngest(spark, _folder(spark, output_dir, "time_log"))
    return job.run(Sources(spark, source_dir).stream("time_log"), every)


def stream_project_monthly_labor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each project's monthly hours and labor cost as time entries arrive."""
    staging = Staging(Sources(spark, source_dir))
    folder = _folder(spark, output_dir, "monthly_labor")
    job = MonthlyLaborStream(spark, folder, staging.deliverables, staging.career_events)
    return job.run(staging.sources.stream("time_log"), every)


def stream_hours_overrun_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise, update and clear alerts for deliverables that exceed their planned hours."""
    staging = Staging(Sources(spark, source_dir))
    job = OverrunAlerts(
        spark, _folder(spark, output_dir, "overrun_alerts"), staging.deliverables
    )
    return job.run(staging.sources.stream("time_log"), every)


def stream_billable_expenses(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update billable expense totals by category and month, deduplicating resent lines."""
    job = BillableExpenseStream(spark, _folder(spark, output_dir, "billable_expenses"))
    return job.run(Sources(spark, source_dir).stream("project_expense"), every)


def stream_project_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the SCD Type 2 project history as full extracts arrive."""
    job = ProjectHistoryStream(spark, _folder(spark, output_dir, "project_history"))
    return job.run(Sources(spark, source_dir).stream("project_extract"), every)


def stream_consultant_status(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each consultant's status, title and salary from possibly out-of-order career events."""
    job = ConsultantStatusStream(spark, _folder(spark, output_dir, "consultant_status"))
    return job.run(Sources(spark, source_dir).stream("title_history"), every)
