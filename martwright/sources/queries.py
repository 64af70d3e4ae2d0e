"""Loading and staging the exports in ``source_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.sizing import small_tasks_for_cells
from martwright.session import run_in_parallel, new_work_path
from martwright.sources import intake, profile
from martwright.sources.reader import Sources
from martwright.sources.schemas import ALL_SCHEMAS, REQUIRED_DATE_COLUMNS
from martwright.sources.staging import Staging
from martwright.sources.store import VersionedTable


def load_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the exports, quarantine the rows that staging rejects, and return ingestion statistics per table.

    Rejected rows are written to ``<output_dir>/rejected/<table>``. The remaining rows are available through
    ``Staging`` and as the ``stage_*`` SQL views in this session.
    """
    sources = Sources(spark, source_dir)
    sources.validate()
    base_dir = output_dir or new_work_path(spark, "warehouse")

    def write_rejected_rows(table: str) -> None:
        VersionedTable(spark, f"{base_dir}/rejected/{table}").replace(
            intake.rejected_rows(sources[table], table)
        )

    run_in_parallel(spark, write_rejected_rows, REQUIRED_DATE_COLUMNS)
    Staging(sources).register_views()
    return intake.compute_ingestion_stats(sources)


def profile_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of every raw export: null count, distinct count, range and most frequent value.

    The profile, including data types, is written to ``<output_dir>/profile/columns``. The value counts of the
    code columns are written to ``<output_dir>/profile/codes``.
    """
    sources = Sources(spark, source_dir)
    sources.validate(ALL_SCHEMAS)
    tables = {name: sources[name] for name in ALL_SCHEMAS}
    base_dir = output_dir or new_work_path(spark, "warehouse")
    VersionedTable(spark, f"{base_dir}/profile/codes").replace(
        profile.count_code_values(tables)
    )
    # IDs and timestamps are nearly unique, so the number of distinct values to count grows with the input size.
    with small_tasks_for_cells(spark, tables.values()):
        profile_df = VersionedTable(spark, f"{base_dir}/profile/columns").replace(
            profile.profile_tables(tables)
        )
    return profile_df.drop("data_type")


def recover_rejected_dates(
    spark: SparkSession, source_dir: str, formats: Sequence[str] = intake.DATE_FORMATS
) -> DataFrame:
    """Report the hours, expenses and payments that each additional date format would recover, by month."""
    return intake.summarize_by_date_format(Sources(spark, source_dir), formats)


def stage_time_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed time entries with their month keys, dropping rows without a parseable date."""
    return Staging(Sources(spark, source_dir)).time_log


def stage_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed expense lines with their date keys, dropping rows without a parseable date."""
    return Staging(Sources(spark, source_dir)).expenses


def stage_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return typed payments with their month, dropping rows without a parseable date."""
    return Staging(Sources(spark, source_dir)).payroll


def stage_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all projects with columns cast and renamed."""
    return Staging(Sources(spark, source_dir)).projects


def stage_deliverables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all deliverables with columns cast and renamed."""
    return Staging(Sources(spark, source_dir)).deliverables


def stage_title_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all career events with their end date and current-record flag."""
    return Staging(Sources(spark, source_dir)).title_history


def stage_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all clients with columns cast and renamed, enriched with their location's state and city."""
    return Staging(Sources(spark, source_dir)).clients


def stage_consultants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all consultants with columns cast and renamed."""
    return Staging(Sources(spark, source_dir)).consultants


def stage_billing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hourly billing rate for each project and title."""
    return Staging(Sources(spark, source_dir)).billing_rates
