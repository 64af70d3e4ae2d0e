import shutil
from dataclasses import replace
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from martwright.cli import discover_jobs
from martwright.marts.catalog import Marts
from martwright.marts.financial import ledger
from martwright.marts.warehouse import TABLES, Warehouse, get_mart_table_names
from martwright.plans import queries
from martwright.plans.build import Build
from martwright.plans.refresh import SNAPSHOT_TABLE
from martwright.sources.reader import Sources
from martwright.sources.store import VersionedTable
from tests.support import (
    CODE_LIST,
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    collect_sorted,
    records,
    write_exports,
)

MARTS = ("financial", "delivery", "hr")


def get_table_versions(warehouse):
    return {
        name: warehouse.table(name).version
        for name in TABLES
        if warehouse.table(name).exists()
    }


@pytest.mark.parametrize("table", TABLES.values(), ids=TABLES)
def test_table_reads_exactly_its_declared_sources(
    spark, sample_dir, warehouse_dir, table
):
    accessed_sources = set()

    class TrackingSources(Sources):
        def __getitem__(self, name):
            accessed_sources.add(name)
            return super().__getitem__(name)

    marts = Marts(
        TrackingSources(spark, sample_dir),
        warehouse=Warehouse(spark, warehouse_dir),
        stored=table.needs,
    )
    getattr(marts, table.name)
    assert accessed_sources == set(table.reads)


def test_rerun_writes_no_new_versions(spark, sample_dir, warehouse_dir):
    warehouse = Warehouse(spark, warehouse_dir)
    assert_matches_definition(
        queries.build_all_marts(spark, sample_dir, warehouse_dir),
        sample_dir,
        "build_all_marts",
    )
    assert get_table_versions(warehouse) == dict.fromkeys(TABLES, 1)
    results = warehouse.test_results()
    assert (results.version, results.read().count()) == (1, 56)


def test_stored_marts_are_registered_as_sql_views(spark, warehouse_dir):
    Warehouse(spark, warehouse_dir).register_views()
    assert (
        spark.sql("SELECT count(*) FROM fin_dim_date WHERE is_year_end").first()[0]
        == 11
    )


def test_interrupted_build_resumes_without_rebuilding_committed_tables(
    spark, sample_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_commit = VersionedTable._commit

    def fail_on_fact_commit(table, *args):
        if table.folder.endswith("fact_hr_monthly"):
            raise Stopped
        original_commit(table, *args)

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(VersionedTable, "_commit", fail_on_fact_commit)
        queries.build_hr_mart(spark, sample_dir, warehouse.folder)
    dimension_versions = dict.fromkeys(
        ["dim_business_unit", "dim_date", "dim_consultant", "dim_title"], 1
    )
    assert get_table_versions(warehouse) == dimension_versions

    assert_matches_definition(
        queries.build_hr_mart(spark, sample_dir, warehouse.folder),
        sample_dir,
        "build_hr_mart",
    )
    assert get_table_versions(warehouse) == {**dimension_versions, "fact_hr_monthly": 1}


def test_changed_export_rebuilds_only_downstream_tables(spark, sample_dir, tmp_path):
    source_dir = write_exports(tmp_path / "in")
    for name in {
        source
        for table in get_mart_table_names("delivery")
        for source in TABLES[table].reads
    }:
        shutil.copyfile(f"{sample_dir}/{name}.parquet", f"{source_dir}/{name}.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    queries.build_delivery_mart(spark, source_dir, warehouse.folder)

    pq.write_table(
        pq.read_table(f"{sample_dir}/client.parquet").slice(1),
        f"{source_dir}/client.parquet",
    )
    summary_df = queries.build_delivery_mart(spark, source_dir, warehouse.folder)
    assert_matches_definition(summary_df, source_dir, "build_delivery_mart")
    rebuilt_tables = {
        name for name, version in get_table_versions(warehouse).items() if version == 2
    }
    assert rebuilt_tables == {"dim_client", "fact_project_delivery_snapshot"}


def test_stored_fact_resolves_business_units_after_surrogate_keys_change(
    spark, tmp_path
):
    staff_tables = {
        "consultant": records("consultantid businessunitid", ("C1", 2)),
        "payroll": records("consultantid payment_date", ("C1", "2024-01-31")),
    }
    output_dir = str(tmp_path / "out")
    queries.build_hr_mart(
        spark,
        write_exports(tmp_path / "old", code_list=CODE_LIST, **staff_tables),
        output_dir,
    )

    first_unit = records("entryid list_name entry_code", (0, "business_unit", "U0"))
    source_dir = write_exports(
        tmp_path / "new", code_list=CODE_LIST + first_unit, **staff_tables
    )
    Build.open(spark, source_dir, output_dir).store(["dim_business_unit"])
    assert collect_sorted(
        Marts.open(spark, source_dir, output_dir).workforce_months, "business_unit_id"
    ) == [(2,)]


def test_dimension_version_is_unused_only_when_no_fact_references_it(spark, tmp_path):
    build = Build.open(
        spark,
        write_exports(tmp_path / "in", code_list=CODE_LIST),
        str(tmp_path / "out"),
    )
    dim_table = build.warehouse.table("dim_business_unit")
    build.store(["fact_hr_monthly"])
    replace(build, force=True).store(["dim_business_unit"])
    assert (dim_table.version, dim_table.unused_folders()) == (2, [])
    build.store(["fact_hr_monthly"])
    assert len(dim_table.unused_folders()) == 1


@pytest.fixture(scope="module")
def next_month(spark, tmp_path_factory):
    """Return January's warehouse directory, February's export directory, and the warehouse after a full February build.

    The February exports add a month of data and a business unit that sorts first. They contain only February's
    project extract, in which one price has changed.
    """

    def write_monthly_exports(month, code_list, price):
        days = [f"2024-0{month_number}-15" for month_number in range(1, month + 1)]
        projects = records(
            "projectid unitid clientid planned_start_date price",
            ("P1", 1, 1, "2024-01-01", 10),
            ("P2", 2, 1, "2024-01-01", price),
        )
        return write_exports(
            tmp_path_factory.mktemp("exports"),
            code_list=code_list,
            client=records("clientid", (1,)),
            consultant=records("consultantid businessunitid", ("C1", 1)),
            title_history=records(
                "recordid consultantid event_type start_date",
                (1, "C1", "Hire", "2023-01-01"),
            ),
            project=projects,
            project_extract=[
                {**row, "extracted_at": datetime(2024, month, 28)} for row in projects
            ],
            deliverable=records("deliverableid projectid", ("D1", "P1")),
            time_log=records(
                "consultantid deliverableid work_date",
                *(("C1", "D1", day) for day in days),
            ),
            project_expense=records(
                "recordid projectid expense_date", *((day, "P1", day) for day in days)
            ),
            payroll=records(
                "consultantid payment_date", *(("C1", day) for day in days)
            ),
        )

    january_dir, rebuilt_dir = (
        str(tmp_path_factory.mktemp("warehouse") / "out") for _ in range(2)
    )
    queries.build_all_marts(spark, write_monthly_exports(1, CODE_LIST, 20), january_dir)
    february_source_dir = write_monthly_exports(
        2,
        CODE_LIST + records("entryid list_name entry_code", (0, "business_unit", "U0")),
        25,
    )
    queries.build_all_marts(
        spark, february_source_dir, shutil.copytree(january_dir, rebuilt_dir)
    )
    return january_dir, february_source_dir, Warehouse(spark, rebuilt_dir)


@pytest.mark.parametrize(
    "name",
    [
        *(f"build_{mart}_mart" for mart in MARTS),
        *(table.name for table in TABLES.values() if table.needs),
    ],
)
def test_incremental_job_run_matches_full_build(spark, tmp_path, next_month, name):
    january_dir, february_source_dir, rebuilt_warehouse = next_month
    warehouse = Warehouse(spark, shutil.copytree(january_dir, str(tmp_path / "out")))
    discover_jobs()[name](spark, february_source_dir, warehouse.folder)
    target_tables = (
        [name] if name in TABLES else get_mart_table_names(name.split("_")[1])
    )
    for table in {
        *target_tables,
        *(dependency for table in target_tables for dependency in TABLES[table].needs),
    }:
        assert_same_rows(
            warehouse.read(table).collect(), rebuilt_warehouse.read(table).collect()
        )


def test_second_build_preserves_scd_history_and_key_integrity(spark, next_month):
    _, february_source_dir, rebuilt_warehouse = next_month
    assert collect_sorted(
        rebuilt_warehouse.read("fin_dim_project"), "project_id valid_from is_current"
    ) == [
        ("P1", "2024-01-28 00:00:00", True),
        ("P2", "2024-01-28 00:00:00", False),
        ("P2", "2024-02-28 00:00:00", True),
    ]
    workforce_df = Marts.open(
        spark, february_source_dir, rebuilt_warehouse.folder
    ).workforce_months
    assert collect_sorted(
        workforce_df, "date_key business_unit_key business_unit_id"
    ) == [(20240101, 2, 1), (20240201, 2, 1)]


def test_forced_rebuild_assigns_same_surrogate_keys(spark, sample_dir, tmp_path):
    build = Build.open(spark, sample_dir, str(tmp_path), force=True)
    build.store(["dim_project"])
    build.store(["dim_project"])
    table = build.warehouse.table("dim_project")
    assert sorted(table.read(version=1).collect()) == sorted(
        table.read(version=2).collect()
    )


def test_refresh_retains_scd_versions_missing_from_new_source(spark, tmp_path):
    def write_project_exports(name, extracted_at, *rows):
        projects = [
            {**row, "project_type": "Fixed", "planned_start_date": "2024-01-01"}
            for row in records("projectid price", *rows)
        ]
        extract = [{**row, "extracted_at": extracted_at} for row in projects]
        return write_exports(tmp_path / name, project=projects, project_extract=extract)

    january_dir = write_project_exports(
        "january",
        datetime(2024, 1, 31),
        ("kept", 10),
        ("repriced", 20),
        ("deleted", 30),
    )
    march_dir = write_project_exports(
        "march", datetime(2024, 3, 31), ("kept", 10), ("repriced", 25), ("new", 40)
    )
    build = Build.open(
        spark, january_dir, str(tmp_path / "out"), as_of=date(2024, 1, 31)
    )
    build.store([SNAPSHOT_TABLE])

    changes_df = queries.refresh_financial_mart(
        spark, march_dir, build.warehouse.folder, as_of=date(2024, 3, 31)
    )
    changes_df = changes_df.selectExpr(
        "*", "old_project_key = new_project_key AS same_key"
    )
    assert collect_sorted(
        changes_df,
        "project_id old_months new_months old_expected_profit new_expected_profit same_key",
    ) == [
        ("deleted", 1, 0, 30, None, None),
        ("kept", 1, 3, 10, 10, True),
        ("new", 0, 3, None, 40, None),
        ("repriced", 1, 3, 20, 25, False),
    ]
    assert build.warehouse.read("fin_dim_project").count() == 5


def test_costed_hours_are_recomputed_on_source_change_or_force_but_not_on_new_close_date(
    spark, small_firm, tmp_path
):
    def build_recomputes_costed_hours(source_dir, close_date, force=False):
        build = Build.open(spark, source_dir, str(tmp_path), close_date, force)
        with mock.patch.object(
            ledger, "costed_hours", wraps=ledger.costed_hours
        ) as costed_hours_spy:
            build.store([SNAPSHOT_TABLE])
        expected_df = Marts.open(
            spark, source_dir, as_of=close_date
        ).fact_project_financial_snapshot
        assert_same_rows(
            build.warehouse.read(SNAPSHOT_TABLE).collect(), expected_df.collect()
        )
        return costed_hours_spy.called

    source_dir = small_firm()
    assert build_recomputes_costed_hours(source_dir, date(2025, 1, 31))
    assert not build_recomputes_costed_hours(source_dir, date(2025, 6, 30))

    time_entries = records(
        "consultantid deliverableid work_date hours_worked",
        ("C1", "D1", "2025-01-10", 3),
    )
    corrected_dir = small_firm(time_log=time_entries)
    assert build_recomputes_costed_hours(corrected_dir, date(2025, 6, 30))
    assert build_recomputes_costed_hours(corrected_dir, date(2025, 6, 30), force=True)
