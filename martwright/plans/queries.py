"""Build jobs. Each reads the exports in ``source_dir``, writes tables to ``output_dir`` and returns a summary.

Up-to-date tables are skipped unless ``force`` is set, so an interrupted job can safely be rerun.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.conventions import DEFAULT_AS_OF
from martwright.marts.warehouse import TABLES, get_mart_table_names
from martwright.plans.build import Build
from martwright.plans.refresh import refresh_outlook
from martwright.sources.staging import Staging


def build_all_marts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    force: bool = False,
) -> DataFrame:
    """Build the project history and all three marts, then run the data quality checks and save the results."""
    build = Build.open(spark, source_dir, output_dir, as_of, force)
    build.store(TABLES)
    failure_counts = (
        build.test()
        .groupBy("table_name")
        .agg(F.count_if(~F.col("passed")).cast("int").alias("failed_tests"))
    )
    summary_df = (
        build.summary(TABLES)
        .join(failure_counts, "table_name", "left")
        .fillna(0, ["failed_tests"])
    )
    return summary_df.select("mart", "table_name", "row_count", "failed_tests")


def build_with_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Simulate failure recovery: stop after building the delivery mart, then resume the build in a second run."""
    first_run = Build.open(spark, source_dir, output_dir, as_of)
    first_run.store(get_mart_table_names("history", "financial", "delivery"))
    return build_all_marts(spark, source_dir, first_run.warehouse.folder, as_of)


def build_financial_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    force: bool = False,
) -> DataFrame:
    """Update the project history, build the financial mart and register the staging views for SQL queries."""
    build = Build.open(spark, source_dir, output_dir, as_of, force)
    build.store(get_mart_table_names("history", "financial"))
    Staging(build.sources).register_views(Staging.FINANCIAL_VIEWS)
    summary_df = build.summary(get_mart_table_names("financial"), total_type="double")
    return summary_df.select("schema_name", "table_name", "row_count", "control_total")


def _build_and_summarize_mart(build: Build, mart: str) -> DataFrame:
    build.store(get_mart_table_names(mart))
    return build.summary(get_mart_table_names(mart)).select(
        "table_name", "row_count", "max_key", "control_total"
    )


def build_delivery_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Build the delivery mart: five dimensions and the monthly deliverable fact table."""
    return _build_and_summarize_mart(
        Build.open(spark, source_dir, output_dir, force=force), "delivery"
    )


def build_hr_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Build the HR mart, plus the delivery mart's business unit and month dimensions if they are missing or stale."""
    return _build_and_summarize_mart(
        Build.open(spark, source_dir, output_dir, force=force), "hr"
    )


def refresh_financial_mart(
    spark: SparkSession, source_dir: str, output_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the stored financial mart from updated exports and compare each project's old and new forecast."""
    return refresh_outlook(Build.open(spark, source_dir, output_dir, as_of))
