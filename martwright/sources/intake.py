"""Ingestion statistics: staged rows, rejected rows and unparseable dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import parse_date, parse_date_with_formats, year_month
from martwright.functions.measures import sum_or_zero
from martwright.operators.rows import create_literal_df, union_by_name
from martwright.sources.reader import Sources
from martwright.sources.schemas import REQUIRED_DATE_COLUMNS, SCHEMAS
from martwright.sources.staging import date_parse_exprs

# Staging accepts only the first format; the others are common in manually entered dates.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")

_MEASURE_COLUMN_BY_TABLE = {
    "time_log": "hours_worked",
    "project_expense": "amount",
    "payroll": "amount",
}


def rejected_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Return the raw rows that staging rejects, with ``table_name`` and ``reason`` columns added."""
    date_col = REQUIRED_DATE_COLUMNS[table]
    reason = F.when(F.isnull(date_col), f"missing {date_col}").otherwise(
        f"unreadable {date_col}"
    )
    return raw_df.filter(parse_date(date_col).isNull()).withColumns(
        {"table_name": F.lit(table), "reason": reason}
    )


def compute_ingestion_stats(sources: Sources) -> DataFrame:
    """Count the staged rows, rejected rows and unparseable date values in each raw table."""

    def flag_rows(table: str) -> DataFrame:
        raw_df = sources[table]
        parsed = date_parse_exprs(raw_df)
        error_flags = [
            (F.isnotnull(name) & value.isNull()).cast("int")
            for name, value in parsed.items()
        ]
        rejected = (
            parsed[REQUIRED_DATE_COLUMNS[table]].isNull()
            if table in REQUIRED_DATE_COLUMNS
            else F.lit(False)
        )
        return raw_df.select(
            F.lit(table).alias("table_name"),
            rejected.alias("rejected"),
            sum(error_flags, F.lit(0)).alias("unreadable"),
        )

    table_names_df = create_literal_df(
        sources.spark, "table_name string", [(table,) for table in SCHEMAS]
    )
    return (
        union_by_name([*map(flag_rows, SCHEMAS), table_names_df])
        .groupBy("table_name")
        .agg(
            F.count("rejected").alias("source_rows"),
            F.count_if(~F.col("rejected")).alias("staged_rows"),
            F.count_if("rejected").alias("rejected_rows"),
            sum_or_zero("unreadable", "bigint").alias("unreadable_values"),
        )
    )


def summarize_by_date_format(
    sources: Sources, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count transactions and sum their hours or amounts by table, month and first matching date format.

    Rows are pre-aggregated by raw date string, so the slow format parsers run once per distinct string in each table.
    """
    transactions = union_by_name(
        sources[table].selectExpr(
            f"'{table}' AS table_name",
            f"{date_col} AS text",
            f"{_MEASURE_COLUMN_BY_TABLE[table]} AS quantity",
        )
        for table, date_col in REQUIRED_DATE_COLUMNS.items()
    )
    totals = transactions.groupBy("table_name", "text").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("quantity")
    )
    return (
        totals.withColumn("reading", parse_date_with_formats("text", formats))
        .groupBy(
            "table_name",
            "reading.date_format",
            year_month("reading.day").alias("year_month"),
        )
        .agg(F.sum("n").alias("row_count"), sum_or_zero("quantity").alias("total"))
    )
