"""Warehouse table definitions, dependencies and storage layout."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.marts.history import ProjectHistory
from martwright.session import new_work_path
from martwright.sources.store import CommitMetadata, VersionedTable


@dataclass(frozen=True)
class MartTable:
    """Definition of a materialized table, with its raw sources (``reads``) and upstream mart tables (``needs``).

    A fact with no month column is partitioned by a hidden month column derived from the date key ``by_month_of``.
    ``gathers_months`` marks a fact that is repartitioned by month during its build, while the rows are still narrow.
    The build summary reports the maximum of ``numeric_key`` and the sum of ``control_column``.
    """

    name: str
    schema: str
    reads: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    partition_by: str | None = None
    by_month_of: str | None = None
    gathers_months: bool = False
    follows_as_of: bool = False
    numeric_key: str | None = None
    control_column: str | None = None

    @property
    def mart(self) -> str:
        return _SCHEMA_TO_MART[self.schema]

    @property
    def is_fact(self) -> bool:
        return self.name.startswith("fact_")


_SCHEMA_TO_MART = {
    "financial_snapshots": "history",
    "financial_conformed": "financial",
    "financial": "financial",
    "delivery": "delivery",
    "hr": "hr",
}
HISTORY_TABLE = "project_snapshot"
_PARTITION_MONTH_COLUMN = "layout_month"

_TABLES = (
    MartTable(HISTORY_TABLE, "financial_snapshots", reads=("project_extract",)),
    MartTable("fin_dim_businessunit", "financial_conformed", reads=("code_list",)),
    MartTable("fin_dim_client", "financial_conformed", reads=("client", "code_list")),
    MartTable(
        "fin_dim_consultant",
        "financial_conformed",
        reads=("title_history", "consultant", "code_list"),
    ),
    MartTable("fin_dim_date", "financial_conformed"),
    MartTable("fin_dim_project", "financial_conformed", needs=(HISTORY_TABLE,)),
    MartTable("dim_consultant_title", "financial", reads=("code_list",)),
    MartTable("dim_expense_category", "financial", reads=("project_expense",)),
    MartTable(
        "fin_dim_deliverable",
        "financial",
        reads=("deliverable",),
        needs=("fin_dim_project",),
    ),
    MartTable(
        "fact_project_expense",
        "financial",
        reads=("project_expense", "deliverable"),
        needs=("fin_dim_project",),
        partition_by=_PARTITION_MONTH_COLUMN,
        by_month_of="date_key",
        gathers_months=True,
        control_column="expense_amount",
    ),
    MartTable(
        "fact_labor_cost",
        "financial",
        reads=("time_log", "title_history", "deliverable", "project", "billing_rate"),
        needs=("fin_dim_project", "fin_dim_consultant", "dim_consultant_title"),
        partition_by="month_key",
        gathers_months=True,
        control_column="labor_cost_amount",
    ),
    MartTable(
        "fact_project_financial_snapshot",
        "financial",
        reads=(
            "project",
            "deliverable",
            "billing_rate",
            "title_history",
            "time_log",
            "project_expense",
        ),
        needs=("fin_dim_project",),
        partition_by="month_key",
        follows_as_of=True,
        control_column="revenue_recognized",
    ),
    MartTable(
        "dim_business_unit",
        "delivery",
        reads=("code_list",),
        numeric_key="business_unit_key",
    ),
    MartTable("dim_client", "delivery", reads=("client",), numeric_key="client_key"),
    MartTable("dim_project", "delivery", reads=("project",), numeric_key="project_key"),
    MartTable(
        "dim_deliverable",
        "delivery",
        reads=("deliverable",),
        numeric_key="deliverable_key",
    ),
    MartTable(
        "dim_date",
        "delivery",
        reads=("time_log", "project_expense"),
        numeric_key="date_key",
    ),
    MartTable(
        "fact_project_delivery_snapshot",
        "delivery",
        reads=(
            "time_log",
            "project_expense",
            "deliverable",
            "project",
            "client",
            "code_list",
        ),
        needs=("dim_business_unit", "dim_client", "dim_project", "dim_deliverable"),
        numeric_key="project_delivery_snapshot_key",
        control_column="actual_hours",
    ),
    MartTable(
        "dim_consultant",
        "hr",
        reads=("consultant", "title_history"),
        numeric_key="consultant_key",
    ),
    MartTable("dim_title", "hr", reads=("code_list",), numeric_key="title_key"),
    MartTable(
        "fact_hr_monthly",
        "hr",
        reads=("non_billable_hours", "payroll", "title_history"),
        needs=("dim_consultant", "dim_title", "dim_business_unit", "dim_date"),
        numeric_key="hr_monthly_key",
        control_column="payroll_amount",
    ),
)
TABLES = {table.name: table for table in _TABLES}


def get_mart_table_names(*marts: str) -> list[str]:
    """Return the names of the tables in the given marts."""
    return [table.name for table in _TABLES if table.mart in marts]


class Warehouse:
    """An output directory laid out as ``<schema>/<table>``. Defaults to a new shared work directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_work_path(spark, "warehouse")

    def table(self, name: str) -> VersionedTable:
        get_versions_in_use = partial(self._versions_in_use, name)
        return VersionedTable(
            self.spark,
            self._folder_of(name),
            TABLES[name].partition_by,
            get_versions_in_use,
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        gathered: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``gathered`` skips the shuffle for pre-partitioned data."""
        if date_key_column := TABLES[name].by_month_of:
            df = df.withColumn(
                _PARTITION_MONTH_COLUMN, F.expr(f"{date_key_column} DIV 100")
            )
        return (
            self.table(name).replace(df, notes, gathered).drop(_PARTITION_MONTH_COLUMN)
        )

    def history(self) -> ProjectHistory:
        return ProjectHistory(self.spark, self._folder_of(HISTORY_TABLE))

    def monthly_ledger(self) -> VersionedTable:
        """Return the table of monthly project revenue and cost, used to build the financial snapshot for any close."""
        return VersionedTable(self.spark, f"{self.folder}/intermediate/monthly_ledger")

    def test_results(self) -> VersionedTable:
        """Return the table of data quality test results from the last full build."""
        return VersionedTable(self.spark, f"{self.folder}/quality/test_results")

    def read(self, name: str) -> DataFrame:
        return (
            self.history().read()
            if name == HISTORY_TABLE
            else self.table(name).read().drop(_PARTITION_MONTH_COLUMN)
        )

    def read_year(self, name: str, year: int) -> DataFrame:
        """Read one year of a fact partitioned by the month of its date key. Partition pruning skips other years."""
        partition_filter = F.col(_PARTITION_MONTH_COLUMN).between(
            year * 100 + 1, year * 100 + 12
        )
        return (
            self.table(name)
            .read()
            .filter(partition_filter)
            .drop(_PARTITION_MONTH_COLUMN)
        )

    def read_as_used_by(self, name: str, fact_name: str) -> DataFrame:
        """Read the dimension version used to build ``fact_name``. Its sequential keys may have changed since."""
        return self.table(name).read(version=self.inputs_of(fact_name).get(name))

    def inputs_of(self, name: str) -> dict[str, int]:
        """Return the upstream table versions that a table was built from."""
        return self.table(name).notes.get("tables", {})

    def register_views(self) -> None:
        """Register each materialized mart table as a temporary view with the same name."""
        for name in TABLES:
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def _versions_in_use(self, name: str) -> list[int]:
        return [
            self.inputs_of(downstream.name).get(name, 0)
            for downstream in _TABLES
            if name in downstream.needs
        ]

    def _folder_of(self, name: str) -> str:
        return f"{self.folder}/{TABLES[name].schema}/{name}"
