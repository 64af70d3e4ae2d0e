"""Staging layer: typed views of the raw tables with standardized column names.

Unparseable date and timestamp strings become null. Nothing is trimmed, recoded or deduplicated.
The module-level functions are stateless row-level transforms, so they work on batch and streaming DataFrames.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.conventions import TITLES_BY_SENIORITY
from martwright.functions.dates import (
    date_key,
    parse_date,
    parse_month,
    parse_timestamp,
    year_month,
)
from martwright.operators.rows import filter_valid_dates
from martwright.operators.temporal import with_end_date
from martwright.sources.reader import Sources
from martwright.sources.schemas import REQUIRED_DATE_COLUMNS

# Source-to-staging column name mappings: those common to all tables, followed by per-table overrides.
_COMMON_RENAMES = {
    "recordid": "record_id",
    "clientid": "client_id",
    "locationid": "location_id",
    "consultantid": "consultant_id",
    "businessunitid": "business_unit_id",
    "unitid": "business_unit_id",
    "titleid": "title_id",
    "projectid": "project_id",
    "deliverableid": "deliverable_id",
    "progress": "progress_pct",
    "created_at": "created_at_ts",
    "last_update": "last_update_ts",
}
_PROJECT_RENAMES = {"price": "contract_value", "status": "project_status"}
_RENAMES_BY_TABLE = {
    "project": _PROJECT_RENAMES,
    "project_extract": _PROJECT_RENAMES,
    "deliverable": {"status": "deliverable_status"},
    "deliverable_extract": {"status": "deliverable_status"},
    "billing_rate": {"rate": "billing_rate"},
    "project_expense": {
        "recordid": "expense_id",
        "amount": "expense_amount",
        "category": "category_name",
    },
    "non_billable_hours": {"table_nonbillablehours": "non_billable_hours"},
}


def date_parse_exprs(raw_df: DataFrame) -> dict[str, Column]:
    """Return a parse expression for each date or timestamp column that is still a string."""
    string_cols = [name for name, data_type in raw_df.dtypes if data_type == "string"]
    date_exprs = {
        name: parse_date(name) for name in string_cols if name.endswith("_date")
    }
    return date_exprs | {
        name: parse_timestamp(name)
        for name in string_cols
        if name in ("created_at", "last_update")
    }


def renamed(raw_df: DataFrame, table: str) -> DataFrame:
    """Rename a raw table's columns to their staging names, without parsing dates."""
    renames = _COMMON_RENAMES | _RENAMES_BY_TABLE.get(table, {})
    return raw_df.toDF(*(renames.get(name, name) for name in raw_df.columns))


def standardize_columns(raw_df: DataFrame, table: str) -> DataFrame:
    """Parse a raw table's dates and timestamps and rename its columns, keeping all rows."""
    return renamed(raw_df.withColumns(date_parse_exprs(raw_df)), table)


def _stage_transactions(raw_df: DataFrame, table: str) -> DataFrame:
    date_col = REQUIRED_DATE_COLUMNS[table]
    return standardize_columns(filter_valid_dates(raw_df, date_col), table).withColumn(
        "year_month", year_month(date_col)
    )


def clean_time_entries(raw_df: DataFrame) -> DataFrame:
    """Stage time entries with a valid work date and add their month keys."""
    return _stage_transactions(raw_df, "time_log").withColumn(
        "month_end_date_key", date_key(F.last_day("work_date"))
    )


def clean_expenses(raw_df: DataFrame) -> DataFrame:
    """Stage expense lines with a valid date. A line is billable only if its ``is_billable`` flag is 1."""
    return _stage_transactions(raw_df, "project_expense").withColumns(
        {
            "is_billable": F.col("is_billable").eqNullSafe(1),
            "expense_date_key": date_key("expense_date"),
        }
    )


class Staging:
    """Staging views over a set of sources. Views are lazy: no data is read until an action runs."""

    FINANCIAL_VIEWS = (
        "business_units",
        "locations",
        "titles",
        "clients",
        "consultants",
        "title_history",
        "projects",
        "deliverables",
        "billing_rates",
        "time_log",
        "expenses",
        "payroll",
    )
    VIEWS = (*FINANCIAL_VIEWS, "project_extracts", "hours_reports")

    def __init__(self, sources: Sources):
        self.sources = sources

    def register_views(self, names: Iterable[str] = VIEWS) -> None:
        """Register each view as a session temp view named ``stage_<name>``."""
        for name in names:
            getattr(self, name).createOrReplaceTempView(f"stage_{name}")

    def all_rows(self, table: str) -> DataFrame:
        """Return a raw table with standardized columns, including rows with missing or invalid dates."""
        return standardize_columns(self.sources[table], table)

    def _code_list(self, list_name: str, *columns: str) -> DataFrame:
        return (
            self.sources["code_list"]
            .filter(F.col("list_name") == list_name)
            .selectExpr("list_name", *columns)
        )

    @cached_property
    def business_units(self) -> DataFrame:
        return self._code_list(
            "business_unit",
            "entryid AS business_unit_id",
            "entry_name AS business_unit_name",
        )

    @cached_property
    def locations(self) -> DataFrame:
        return self._code_list(
            "location",
            "entryid AS location_id",
            "state_name AS state",
            "entry_name AS city",
        )

    @cached_property
    def titles(self) -> DataFrame:
        """Titles with their seniority level, which is null for names not in ``TITLES_BY_SENIORITY``."""
        position = F.array_position(
            F.lit(list(TITLES_BY_SENIORITY)), F.col("title_name")
        )
        titles_df = self._code_list(
            "title", "entry_code AS title_id", "entry_name AS title_name"
        )
        return titles_df.withColumn("title_level", F.nullifzero(position).cast("int"))

    @cached_property
    def clients(self) -> DataFrame:
        """Clients with the state and city of their location, if it is known."""
        return self.all_rows("client").join(
            self.locations.drop("list_name"), "location_id", "left"
        )

    @cached_property
    def consultants(self) -> DataFrame:
        return self.all_rows("consultant")

    @cached_property
    def career_events(self) -> DataFrame:
        """Hires, promotions, raises, layoffs and other events as they were logged, without end dates."""
        return self.all_rows("title_history")

    @cached_property
    def title_history(self) -> DataFrame:
        """Career events with effective date ranges, each ending the day before the consultant's next event."""
        history_df = with_end_date(
            self.career_events, "consultant_id", "start_date", "record_id", "end_date"
        )
        return history_df.selectExpr(
            "record_id",
            "consultant_id",
            "title_id",
            "start_date",
            "end_date",
            "event_type",
            "salary",
            "last_update_ts",
            "end_date IS NULL AS is_current",
        )

    @cached_property
    def projects(self) -> DataFrame:
        return self.all_rows("project")

    @cached_property
    def project_extracts(self) -> DataFrame:
        """Full snapshots of the project table, each with an ``extracted_at`` timestamp."""
        return self.all_rows("project_extract")

    @cached_property
    def deliverables(self) -> DataFrame:
        return self.all_rows("deliverable")

    @cached_property
    def deliverable_extracts(self) -> DataFrame:
        """Full snapshots of the deliverable table, each with an ``extracted_at`` timestamp."""
        return self.all_rows("deliverable_extract")

    @cached_property
    def billing_rates(self) -> DataFrame:
        return self.all_rows("billing_rate")

    @cached_property
    def time_log(self) -> DataFrame:
        return clean_time_entries(self.sources["time_log"])

    @cached_property
    def expenses(self) -> DataFrame:
        return clean_expenses(self.sources["project_expense"])

    @cached_property
    def payroll(self) -> DataFrame:
        return _stage_transactions(self.sources["payroll"], "payroll")

    @cached_property
    def hours_reports(self) -> DataFrame:
        """The billable and non-billable hours that consultants reported to HR."""
        return self.all_rows("non_billable_hours")

    @cached_property
    def indirect_costs(self) -> DataFrame:
        """Overhead postings with a valid month."""
        postings_df = self.all_rows("indirect_costs").withColumn(
            "year_month", parse_month("yearmonth")
        )
        return postings_df.filter("year_month IS NOT NULL").drop("yearmonth")
