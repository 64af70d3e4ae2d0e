"""How each mart table derives from staging and from the others."""

from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.conventions import DEFAULT_AS_OF
from martwright.marts import delivery, history, hr
from martwright.marts.financial import dimensions, facts, ledger
from martwright.marts.warehouse import TABLES, Warehouse
from martwright.session import run_in_parallel
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging


def _mart_table(derive: Callable[["Marts"], DataFrame]) -> property:
    """A table that is read from the warehouse if it is among the stored ones, and derived if not.

    Deriving may run Spark jobs, so it happens once even if several threads ask at the same time.
    """
    name = derive.__name__

    def table(marts: "Marts") -> DataFrame:
        with marts._locks[name]:
            if name not in marts._fetched:
                marts._fetched[name] = (
                    marts.warehouse.read(name)
                    if name in marts.stored
                    else derive(marts)
                )
            return marts._fetched[name]

    return property(table)


class Marts:
    """Every mart table as a DataFrame attribute.

    Tables named in ``stored`` are read from ``warehouse``; all others are derived from the sources. Builds,
    reports and tests all go through this class, so a report gives the same answer either way. With
    ``gather_months`` the labor and expense facts are derived with each month's rows together, ready to be written.
    """

    def __init__(
        self,
        sources: Sources,
        as_of: date = DEFAULT_AS_OF,
        warehouse: Warehouse | None = None,
        stored: Collection[str] = (),
        gather_months: bool = False,
    ):
        self.spark = sources.spark
        self.sources = sources
        self.staged = Staging(sources)
        self.as_of = as_of
        self.warehouse = warehouse
        self.stored = stored
        self.gather_months = gather_months
        self._fetched: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in TABLES}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        source_dir: str,
        warehouse_dir: str | None = None,
        as_of: date = DEFAULT_AS_OF,
    ) -> "Marts":
        """The marts as stored in ``warehouse_dir``, or without it as they follow from the sources."""
        if warehouse_dir is None:
            return cls(Sources(spark, source_dir), as_of)
        return cls(
            Sources(spark, source_dir), as_of, Warehouse(spark, warehouse_dir), TABLES
        )

    def of_year(self, year: int) -> "Marts":
        """The same marts, deriving tables from the hours and expenses of one year alone.

        Far less is read. Use only that year's monthly amounts: running totals and outlooks need all years.
        """
        narrowed = {
            table: self.sources.of_year(table, year)
            for table in ("time_log", "project_expense")
        }
        return self.with_sources(narrowed)

    def with_sources(self, overrides: Mapping[str, DataFrame]) -> "Marts":
        """The same marts, with other rows in place of some raw tables."""
        sources = Sources(
            self.spark, self.sources.folder, {**self.sources.overrides, **overrides}
        )
        return Marts(
            sources, self.as_of, self.warehouse, self.stored, self.gather_months
        )

    def expense_star(self, year: int) -> tuple[DataFrame, DataFrame]:
        """One year of the expense fact and a category dimension that covers it, without reading other years."""
        if "fact_project_expense" in self.stored:
            return (
                self.warehouse.read_year("fact_project_expense", year),
                self.dim_expense_category,
            )
        narrowed = self.with_sources(
            {"project_expense": self.sources.of_year("project_expense", year)}
        )
        return narrowed.fact_project_expense, narrowed.dim_expense_category

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Several tables by name. Numbering a table runs Spark jobs, so they are fetched side by side."""
        return dict(
            zip(
                names,
                run_in_parallel(self.spark, lambda name: getattr(self, name), names),
            )
        )

    # Financial dimensions

    @_mart_table
    def project_snapshot(self) -> DataFrame:
        return history.build_project_versions(self.staged.project_extracts)

    @_mart_table
    def fin_dim_project(self) -> DataFrame:
        return dimensions.project_dimension(self.project_snapshot)

    @_mart_table
    def fin_dim_date(self) -> DataFrame:
        return dimensions.date_dimension(self.spark)

    @_mart_table
    def fin_dim_businessunit(self) -> DataFrame:
        return dimensions.business_unit_dimension(self.staged.business_units)

    @_mart_table
    def fin_dim_client(self) -> DataFrame:
        return dimensions.client_dimension(self.staged.clients)

    @_mart_table
    def fin_dim_consultant(self) -> DataFrame:
        return dimensions.consultant_dimension(
            self.staged.title_history, self.staged.consultants, self.staged.titles
        )

    @_mart_table
    def fin_dim_deliverable(self) -> DataFrame:
        return dimensions.deliverable_dimension(
            self.staged.deliverables, self.fin_dim_project
        )

    @_mart_table
    def dim_consultant_title(self) -> DataFrame:
        return dimensions.title_dimension(self.staged.titles)

    @_mart_table
    def dim_expense_category(self) -> DataFrame:
        return dimensions.expense_category_dimension(self.staged.expenses)

    # Financial facts and the steps that lead to them

    @cached_property
    def career_periods(self) -> DataFrame:
        return ledger.career_periods(self.staged.career_events)

    @cached_property
    def salary_periods(self) -> DataFrame:
        return ledger.salary_periods(self.staged.career_events)

    @cached_property
    def monthly_labor(self) -> DataFrame:
        return ledger.monthly_labor(
            self.staged.time_log, self.salary_periods, self.staged.deliverables
        )

    @cached_property
    def monthly_ledger(self) -> DataFrame:
        return self._ledger_with(self.staged.expenses)

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return ledger.monthly_revenue(
            self._ledger_with(self.staged.expenses.filter("is_billable"))
        )

    def _ledger_with(self, expenses: DataFrame) -> DataFrame:
        posted = ledger.build_ledger_entries(
            time_log=self.staged.time_log,
            expenses=expenses,
            deliverables=self.staged.deliverables,
            salaries=self.salary_periods,
            billing_rates=self.staged.billing_rates,
        )
        return ledger.monthly_ledger(posted, self.staged.projects)

    @cached_property
    def reporting_months(self) -> DataFrame:
        return facts.reporting_months(self.staged.projects, self.as_of)

    @_mart_table
    def fact_project_financial_snapshot(self) -> DataFrame:
        return facts.build_financial_snapshot(
            self.reporting_months, self.monthly_ledger, self.fin_dim_project
        )

    @_mart_table
    def fact_labor_cost(self) -> DataFrame:
        return facts.labor_cost(
            time_log=self.staged.time_log,
            salaries=self.salary_periods,
            deliverables=self.staged.deliverables,
            projects=self.staged.projects,
            billing_rates=self.staged.billing_rates,
            project_dim=self.fin_dim_project,
            consultant_dim=self.fin_dim_consultant,
            title_dim=self.dim_consultant_title,
            gather_months=self.gather_months,
        )

    @_mart_table
    def fact_project_expense(self) -> DataFrame:
        expenses = self.staged.expenses
        deliverables = self.staged.deliverables
        return facts.project_expense(
            expenses, deliverables, self.fin_dim_project, self.gather_months
        )

    # Delivery

    @_mart_table
    def dim_business_unit(self) -> DataFrame:
        return delivery.business_unit_dimension(self.staged.business_units)

    @_mart_table
    def dim_client(self) -> DataFrame:
        return delivery.client_dimension(self.sources["client"])

    @_mart_table
    def dim_project(self) -> DataFrame:
        return delivery.project_dimension(self.sources["project"])

    @_mart_table
    def dim_deliverable(self) -> DataFrame:
        return delivery.deliverable_dimension(self.sources["deliverable"])

    @_mart_table
    def dim_date(self) -> DataFrame:
        return delivery.month_dimension(
            self.sources["time_log"], self.sources["project_expense"]
        )

    @cached_property
    def deliverable_bookings(self) -> DataFrame:
        expenses = self.staged.all_rows("project_expense")
        return delivery.monthly_bookings(
            self.staged.time_log, expenses, self.staged.deliverables
        )

    @cached_property
    def delivery_status(self) -> DataFrame:
        """The delivery fact's rows under natural ids. Deriving them needs none of the numbering."""
        if "fact_project_delivery_snapshot" in self.stored:
            return self._stored_with_ids(
                "fact_project_delivery_snapshot", "business_unit"
            )
        reportable = delivery.reportable_deliverables(
            deliverables=self.staged.deliverables,
            projects=self.staged.projects,
            clients=self.staged.all_rows("client"),
            business_units=self.staged.business_units,
        )
        return delivery.monthly_status(self.deliverable_bookings, reportable)

    @_mart_table
    def fact_project_delivery_snapshot(self) -> DataFrame:
        inputs = self.tables(
            "delivery_status",
            "dim_project",
            "dim_deliverable",
            "dim_client",
            "dim_business_unit",
        )
        return delivery.delivery_snapshot(*inputs.values())

    # HR

    @cached_property
    def consultant_profiles(self) -> DataFrame:
        """The consultant dimension without its key."""
        if "dim_consultant" in self.stored:
            return self.dim_consultant.drop("consultant_key")
        return hr.consultant_profiles(
            self.staged.consultants, self.staged.career_events
        )

    @_mart_table
    def dim_consultant(self) -> DataFrame:
        return hr.build_consultant_dimension(self.consultant_profiles)

    @_mart_table
    def dim_title(self) -> DataFrame:
        return hr.build_title_dimension(self.staged.titles)

    @cached_property
    def workforce_months(self) -> DataFrame:
        """The HR fact under natural ids, with each consultant and month once."""
        if "fact_hr_monthly" in self.stored:
            rows = self._stored_with_ids("fact_hr_monthly", "business_unit", "title")
            months = rows.groupBy(*rows.drop("hr_monthly_key").columns)
            return months.agg(F.sum("is_promoted").alias("promotions"))
        units = self.staged.business_units
        titles = self.staged.titles
        return hr.workforce_months(
            self._workforce_totals,
            self.career_periods,
            self.consultant_profiles,
            units,
            titles,
        )

    @_mart_table
    def fact_hr_monthly(self) -> DataFrame:
        keyed = self.tables(
            "dim_consultant", "dim_business_unit", "dim_title", "dim_date"
        )
        return hr.build_hr_monthly_fact(
            self._workforce_totals, self.career_periods, *keyed.values()
        )

    @cached_property
    def _workforce_totals(self) -> DataFrame:
        return hr.aggregate_monthly_totals(
            self.staged.hours_reports,
            self.staged.all_rows("payroll"),
            self.staged.career_events,
        )

    def _stored_with_ids(self, fact: str, *entities: str) -> DataFrame:
        rows = getattr(self, fact)
        for entity in entities:
            members = self.warehouse.read_as_used_by(f"dim_{entity}", fact)
            rows = rows.join(
                members.select(f"{entity}_key", f"{entity}_id"), f"{entity}_key", "left"
            )
        return rows
