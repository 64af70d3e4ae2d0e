"""Test the physical plans Spark produces when no input is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from martwright.marts.catalog import Marts
from martwright.operators.rows import join_dimension
from martwright.plans.build import Build
from martwright.reports import queries as reports
from martwright.sources import queries as sources

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "monthly_labor",
        "fact_project_financial_snapshot",
        "fact_labor_cost",
        "delivery_status",
    ],
)
def test_time_log_is_scanned_once_and_uses_only_equi_joins(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(getattr(Marts.open(spark, sample_dir), name))
    (scan,) = re.findall(r"FileScan .*time_log\.parquet.*", plan)
    assert "last_update" not in scan
    assert "recordid" not in scan
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|Python", plan
    )


def test_required_date_is_parsed_once_per_row(spark, sample_dir, plan_of):
    assert (
        len(
            re.findall(
                r"cast\(payment_date#\d+ as date\)",
                plan_of(sources.stage_payroll(spark, sample_dir)),
            )
        )
        == 1
    )


def test_year_and_billable_filters_are_pushed_down_to_expense_scan(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.billable_expense_by_category_source(spark, sample_dir))
    assert "EqualTo(is_billable,1)" in plan
    assert "GreaterThanOrEqual(expense_date,2024-01-01)" in plan
    assert "description" not in plan


def test_year_filter_is_pushed_down_for_stored_and_derived_expense_mart(
    spark, sample_dir, warehouse_dir, plan_of
):
    stored_plan = plan_of(
        reports.billable_expense_by_category_mart(spark, sample_dir, warehouse_dir)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*layout_month#\w+ >= 202401[^]]*<= 202412",
        stored_plan,
    )
    derived_plan = plan_of(reports.billable_expense_by_category_mart(spark, sample_dir))
    scans = re.findall(r"FileScan .*project_expense\.parquet.*", derived_plan)
    assert scans and all(
        "GreaterThanOrEqual(expense_date,2024-01-01)" in scan for scan in scans
    )


def count_shuffles_above_scan(plan, table):
    """Count the shuffles between the table's first scan and the root of the plan."""
    lines = plan.splitlines()
    scan_index = next(i for i, line in enumerate(lines) if f"{table}.parquet" in line)
    depth, shuffles = len(lines[scan_index]), 0
    for line in lines[scan_index:0:-1]:
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            depth = len(line) - len(operator)
            shuffles = shuffles + operator.startswith("Exchange")
    return shuffles


@pytest.mark.parametrize(
    ("name", "table"),
    [("fact_labor_cost", "time_log"), ("workforce_months", "payroll")],
)
def test_monthly_rows_shuffle_once_for_aggregation_and_twice_for_joins(
    spark, sample_dir, plan_of, name, table
):
    assert (
        count_shuffles_above_scan(
            plan_of(getattr(Marts.open(spark, sample_dir), name)), table
        )
        == 3
    )


def test_snapshot_adds_no_extra_shuffle_for_project_keys(spark, sample_dir, plan_of):
    marts = Marts.open(spark, sample_dir)
    dimension_shuffles = count_shuffles_above_scan(
        plan_of(marts.fin_dim_project), "project_extract"
    )
    assert (
        count_shuffles_above_scan(
            plan_of(marts.fact_project_financial_snapshot), "project_extract"
        )
        == dimension_shuffles
    )


@pytest.mark.parametrize(
    ("name", "months"), [("fact_labor_cost", 4), ("fact_project_expense", 3)]
)
def test_build_hashes_keys_after_last_shuffle(
    spark, small_firm, tmp_path, monkeypatch, plan_of, name, months
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("martwright.operators.sizing._SHUFFLE_PARTITIONS", 4)
    build = Build.open(spark, small_firm(), str(tmp_path))
    build.store([name])
    after_shuffle, _, before_shuffle = plans[-1].partition("Exchange")
    assert "md5" in after_shuffle and "md5" not in before_shuffle
    assert len(build.warehouse.read(name).inputFiles()) == months


def test_ytd_report_prunes_partitions_of_stored_fact(
    spark, sample_dir, warehouse_dir, plan_of
):
    plan = plan_of(reports.ytd_margin_by_project_type(spark, sample_dir, warehouse_dir))
    assert re.search(r"PartitionFilters: \[[^]]*month_key#\d+ >= 20250101", plan)
    assert "time_log" not in plan


def test_ytd_report_pushes_year_filter_down_to_source_scan(spark, sample_dir, plan_of):
    plan = plan_of(reports.ytd_margin_by_project_type(spark, sample_dir))
    assert "GreaterThanOrEqual(work_date,2025-01-01)" in plan


def test_join_dimension_allows_aqe_skew_join_unlike_plain_join(
    spark, configure, plan_of
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS key", "md5(string(id)) AS text"
    )
    dimension_df = (
        spark.range(2_000).selectExpr("id % 997 AS key").groupBy("key").count()
    )

    def uses_skew_join(joined_df):
        totals_df = joined_df.selectExpr("max(text)", "sum(count)")
        totals_df.collect()
        return "skew=true" in plan_of(totals_df)

    assert uses_skew_join(join_dimension(facts_df, dimension_df, "key"))
    assert not uses_skew_join(facts_df.join(dimension_df, "key", "left"))


def test_sliced_salary_periods_are_never_broadcast(
    spark, small_firm, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    plan = plan_of(Marts.open(spark, small_firm()).monthly_labor)
    assert re.findall(r"(\w+Join) .*_slice", plan) == ["ShuffledHashJoin"]
