"""Test the reconciliations against hand-calculated values and deliberately corrupted marts."""

import shutil
from hashlib import md5

import pytest
from pyspark.sql import functions as F

from martwright.marts.queries import fact_project_expense
from martwright.marts.warehouse import TABLES, Warehouse
from martwright.plans.build import Build
from martwright.quality import queries
from tests.small_firm import all_rows, write_small_firm
from tests.support import collect_sorted, records


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Build a valid warehouse from the small firm dataset and return the source and warehouse directories."""
    build = Build.open(
        spark,
        write_small_firm(tmp_path_factory.mktemp("in")),
        str(tmp_path_factory.mktemp("out")),
    )
    build.store(TABLES)
    return build.sources.folder, build.warehouse.folder


@pytest.fixture
def broken(spark, sound, tmp_path):
    """Provide a function that corrupts one table in a warehouse copy and returns the source and copy directories."""
    warehouse = Warehouse(spark, shutil.copytree(sound[1], str(tmp_path / "out")))

    def corrupt_table(name, transform):
        warehouse.replace(name, transform(warehouse.read(name)))
        return sound[0], warehouse.folder

    return corrupt_table


def test_expense_reconciliation_detects_one_cent_difference(spark, sound, broken):
    assert all_rows(queries.expense_reconciliation(spark, *sound, year=2025)) == [
        ("Travel", 1, 1, 20, 20, True)
    ]
    corrupted_dirs = broken(
        "fact_project_expense",
        lambda df: df.withColumn("expense_amount", F.expr("20.01")),
    )
    assert all_rows(
        queries.expense_reconciliation(spark, *corrupted_dirs, year=2025)
    ) == [("Travel", 1, 1, 20, 20.01, False)]


def test_expense_reconciliation_flags_null_category_and_matches_null_totals(
    spark, small_firm
):
    expenses = records(
        "expense_date is_billable category amount",
        ("2024-01-01", 1, None, 7),
        ("2024-12-31", 1, "", None),
    )
    assert all_rows(
        queries.expense_reconciliation(spark, small_firm(project_expense=expenses))
    ) == [
        (None, 1, 0, 7, None, False),
        ("", 1, 1, None, None, True),
    ]


def test_row_fidelity_detects_changed_id_when_row_counts_match(spark, sound, broken):
    assert collect_sorted(
        queries.mart_row_fidelity(spark, *sound),
        "source_table source_rows mart_rows is_match",
    ) == [
        ("client", 2, 2, True),
        ("consultant", 2, 2, True),
        ("deliverable", 3, 3, True),
        ("project", 3, 3, True),
        ("project_expense", 3, 3, True),
    ]
    corrupted_dirs = broken("fin_dim_client", lambda df: df.replace(2, 7, "client_id"))
    mismatches_df = queries.mart_row_fidelity(spark, *corrupted_dirs).filter(
        "NOT is_match"
    )
    assert all_rows(mismatches_df) == [("client", "fin_dim_client", 2, 2, 1, 1, False)]


def test_missing_dimension_row_leaves_orphans_in_all_referencing_facts(
    spark, sound, broken
):
    def get_violations(*dirs):
        return set(
            all_rows(
                queries.financial_star_integrity(spark, *dirs).filter(
                    "null_rows + orphan_rows > 0"
                )
            )
        )

    baseline = get_violations(*sound)
    assert baseline == {
        ("fact_project_expense", "category_key", 3, 1, 0, 0),
        ("fact_project_expense", "deliverable_key", 3, 2, 0, 2),
        ("fact_project_financial_snapshot", "business_unit_key", 5, 0, 1, 0),
        ("fact_project_financial_snapshot", "client_key", 5, 0, 1, 0),
    }
    assert get_violations(
        *broken("fin_dim_deliverable", lambda df: df.filter("deliverable_id <> 'D1'"))
    ) - baseline == {
        ("fact_labor_cost", "deliverable_key", 6, 0, 3, 0),
        ("fact_project_expense", "deliverable_key", 3, 2, 1, 2),
    }


def test_labor_costs_differ_on_mid_month_raise_partial_month_and_missing_month(
    spark, sound, broken
):
    assert all_rows(queries.ytd_labor_cost_reconciliation(spark, *sound)) == [
        (202501, 100, 100, 100),
        (202502, 300, 280, 300),
        *((month, 340, 320, 300) for month in range(202503, 202507)),
    ]
    corrupted_dirs = broken(
        "fact_labor_cost", lambda df: df.filter("month_key <> 20250131")
    )
    assert all_rows(queries.ytd_labor_cost_reconciliation(spark, *corrupted_dirs))[
        0
    ] == (202501, 100, 0, 100)


@pytest.mark.parametrize("fact", ["fact_labor_cost", "fact_project_financial_snapshot"])
def test_duplicate_fact_row_fails_grain_check(spark, sound, broken, fact):
    def get_failures(*dirs):
        return collect_sorted(
            queries.financial_mart_tests(spark, *dirs).filter(
                F.col("table_name") == fact
            ),
            "failures",
        )

    assert get_failures(*sound) == [(0,)]
    assert get_failures(
        *broken(fact, lambda df: df.union(df.filter("month_key = 20250131")))
    ) == [(1,)]


def test_expense_fact_keeps_rows_with_missing_dimension_keys(spark, small_firm):
    def hash_key(text):
        return md5(text.encode()).hexdigest()

    expenses = records(
        "recordid projectid deliverableid expense_date amount category is_billable description",
        *[("E1", "P1", "D3", "2042-03-04", 5, "Hôtel", 1, "Two nights")] * 2,
        ("E2", "P9", "D9", "2024-03-04", None, None, None, None),
        ("E3", "P1", "D1", "TBD", 5, "Hôtel", 1, None),
    )
    fact_df = fact_project_expense(spark, small_firm(project_expense=expenses)).orderBy(
        "expense_id"
    )
    project_key = hash_key("P1|2025-06-30 00:00:00")
    assert fact_df.collect() == [
        *[
            (
                hash_key("E1"),
                "E1",
                20420304,
                project_key,
                hash_key("D3"),
                hash_key("Hôtel"),
                5,
                True,
                "Two nights",
            )
        ]
        * 2,
        (hash_key("E2"), "E2", 20240304, None, None, None, None, False, None),
    ]


def test_payroll_reconciliation_rounds_half_up_with_one_cent_tolerance(
    spark, small_firm
):
    events = records(
        "recordid consultantid event_type start_date salary",
        (1, "C1", "Hire", "2024-01-02", 100.02),
        (2, "C1", "Layoff", "2024-06-01", 100.02),
    )
    payments = [
        ("C1", f"2024-0{month}-28", amount)
        for month, amount in enumerate((8, 8.32, 8.33, 8.35, 8.36, None), 1)
    ]
    source_dir = small_firm(
        title_history=events,
        payroll=records("consultantid payment_date amount", *payments),
    )
    assert all_rows(queries.payroll_salary_reconciliation(spark, source_dir)) == [
        ("C1", 202401, 8, None, None, "no_salary"),
        ("C1", 202402, 8.32, 8.34, -0.02, "under"),
        ("C1", 202403, 8.33, 8.34, -0.01, "match"),
        ("C1", 202404, 8.35, 8.34, 0.01, "match"),
        ("C1", 202405, 8.36, 8.34, 0.02, "over"),
        ("C1", 202406, 0, None, None, "no_salary"),
    ]


def test_hours_reconciliation_labels_each_month_by_source(spark, small_firm):
    assert all_rows(queries.reported_hours_reconciliation(spark, small_firm())) == [
        ("C1", 202501, 0, 10, -10, "log_only"),
        ("C1", 202502, 80, 3, 77, "both"),
        ("C1", 202503, 0, 2, -2, "log_only"),
        ("C2", 202412, 0, 1, -1, "log_only"),
        ("C2", 202502, 0, 5, -5, "log_only"),
        ("C2", 202504, 40, 0, 40, "report_only"),
    ]


def test_unpriced_labor_assigns_first_matching_reason(spark, small_firm):
    source_dir = small_firm(
        deliverable=records(
            "deliverableid projectid",
            ("fixed", "P1"),
            ("billed", "P2"),
            ("orphan", "P9"),
        ),
        title_history=records(
            "recordid consultantid titleid event_type start_date salary",
            (1, "C1", "T9", "Transfer", "2025-01-02", None),
            (2, "C1", "T9", "Hire", "2025-01-03", None),
            (3, "C1", "T9", "Raise", "2025-01-04", 1),
        ),
        time_log=records(
            "consultantid deliverableid work_date hours_worked",
            ("C1", None, "TBD", 1),
            ("C1", None, "2025-01-01", 2),
            ("C1", "orphan", "2025-01-01", 3),
            *(("C1", "billed", f"2025-01-0{day}", 3 + day) for day in (1, 2, 3, 4)),
            ("C1", "fixed", "2025-01-04", None),
        ),
    )
    reasons = "priced bad_date unknown_deliverable unknown_project no_event other_event no_salary no_billing_rate"
    assert collect_sorted(
        queries.unpriced_labor(spark, source_dir),
        "hours_worked reason year_month entries",
    ) == [
        (hours, reason, None if reason == "bad_date" else 202501, 1)
        for hours, reason in enumerate(reasons.split())
    ]


def test_duplicate_claims_match_on_id_or_non_null_description(spark, small_firm):
    expenses = records(
        "recordid amount description",
        *[("E1", 10, "Taxi"), ("E1", 10, "Taxi"), ("E2", 10, "Taxi")],
        *[("E3", 20, None), ("E3", 20, None), ("E4", 20, None)],
        *[("E5", None, "Lunch"), ("E5", None, "Lunch"), ("E6", 30, "Dinner")],
    )
    source_dir = small_firm(
        project_expense=[
            expense | {"expense_date": "2025-01-01"} for expense in expenses
        ]
    )
    assert collect_sorted(
        queries.repeated_expense_claims(spark, source_dir),
        "first_expense_id claims lines excess_amount",
    ) == [
        ("E1", 2, 3, 20),
        ("E3", 1, 2, 20),
        ("E5", 1, 2, None),
    ]
