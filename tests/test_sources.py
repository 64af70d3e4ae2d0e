from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.session import new_work_path
from martwright.sources.layouts import select_one_file_per_schema
from martwright.sources.queries import (
    load_sources,
    profile_sources,
    recover_rejected_dates,
)
from martwright.sources.reader import SourceError, Sources
from martwright.sources.schemas import ALL_SCHEMAS
from martwright.sources.staging import Staging
from martwright.sources.store import VersionedTable
from tests.support import (
    assert_same_rows,
    collect_sorted,
    make_raw_table,
    records,
    write_exports,
)

# The unparseable dates are synthetic, created for these tests.
ENTRIES = records(
    "recordid work_date hours_worked last_update",
    (1, "2024-03-15", 8, "2024-03-15 17:00:00"),
    (2, "2024-03-16", 4, ""),
    (3, "15.03.2024", 2, "soon"),
    (4, None, 1, None),
)


def test_load_quarantines_rejected_rows_and_reconciles_row_counts(spark, tmp_path):
    summary_df = load_sources(
        spark, write_exports(tmp_path / "in", time_log=ENTRIES), str(tmp_path / "out")
    )
    counts = {name: tuple(metrics) for name, *metrics in summary_df.collect()}
    assert (len(counts), counts["time_log"], counts["client"]) == (
        12,
        (4, 2, 2, 3),
        (0, 0, 0, 0),
    )
    rejected_df = VersionedTable(spark, str(tmp_path / "out/rejected/time_log")).read()
    assert collect_sorted(
        rejected_df, "recordid work_date last_update table_name reason"
    ) == [
        (3, "15.03.2024", "soon", "time_log", "unreadable work_date"),
        (4, None, None, "time_log", "missing work_date"),
    ]


def test_load_reports_all_schema_errors_before_writing(spark, tmp_path):
    source_dir = write_exports(tmp_path / "in")
    pq.write_table(
        make_raw_table("client", []).drop_columns("email"),
        f"{source_dir}/client.parquet",
    )
    rates = make_raw_table("billing_rate", []).set_column(
        2, "rate", pa.array([], pa.float64())
    )
    pq.write_table(rates, f"{source_dir}/billing_rate.parquet")
    with pytest.raises(
        SourceError,
        match=r"client.email is missing; billing_rate.rate is double, not decimal\(8,2\)",
    ):
        load_sources(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_validate_checks_schema_of_every_file(spark, tmp_path):
    table_dir = tmp_path / "with space" / "time_log.parquet"
    valid_table = make_raw_table("time_log", ENTRIES)
    table_dir.mkdir(parents=True)
    for i in range(5):
        pq.write_table(valid_table, table_dir / f"part-{i}.parquet")
    sources = Sources(spark, str(table_dir.parent))
    sources.validate(["time_log"])
    assert len(select_one_file_per_schema(spark, sources["time_log"].inputFiles())) == 1

    pq.write_table(
        valid_table.drop_columns("hours_worked"), table_dir / "part-2.parquet"
    )
    pq.write_table(
        valid_table.set_column(
            0, "recordid", valid_table["recordid"].cast(pa.string())
        ),
        table_dir / "part-3.parquet",
    )
    error_pattern = r"time_log.hours_worked is missing in \S+/part-2.parquet; time_log.recordid is string, not bigint in \S+-3"
    with pytest.raises(SourceError, match=error_pattern):
        sources.validate(["time_log"])


def test_validate_reports_missing_source_table(spark, tmp_path):
    with pytest.raises(SourceError, match="payroll can't be read"):
        Sources(spark, str(tmp_path)).validate(["payroll"])


def test_fingerprint_changes_only_for_modified_table(spark, tmp_path):
    sources = Sources(spark, write_exports(tmp_path))
    before = sources.fingerprints(["client", "time_log"])
    pq.write_table(make_raw_table("time_log", ENTRIES), tmp_path / "time_log.parquet")
    after = sources.fingerprints(["client", "time_log"])
    assert after["client"] == before["client"]
    assert after["time_log"] != before["time_log"]


def test_recover_rejected_dates_accepts_custom_formats(spark, tmp_path):
    recovered_df = recover_rejected_dates(
        spark, write_exports(tmp_path, time_log=ENTRIES), formats=["dd.MM.yyyy"]
    )
    assert collect_sorted(recovered_df, "date_format year_month row_count total") == [
        (None, None, 3, 13),
        ("dd.MM.yyyy", 202403, 1, 2),
    ]


@pytest.mark.parametrize("exports", ["odd_dir", "empty_dir"])
def test_profile_matches_column_stats_computed_in_python(
    spark, tmp_path, request, exports
):
    source_dir = request.getfixturevalue(exports)
    expected_stats = []
    expected_codes = []
    for table in ALL_SCHEMAS:
        for column, values in (
            pq.read_table(f"{source_dir}/{table}.parquet").to_pydict().items()
        ):
            counts = Counter(sorted(value for value in values if value is not None))
            min_max_mode = (
                map(str, (min(counts), max(counts), max(counts, key=counts.get)))
                if counts
                else [None] * 3
            )
            top_count = max(counts.values(), default=0)
            expected_stats.append(
                (
                    table,
                    column,
                    len(values),
                    values.count(None),
                    len(counts),
                    *min_max_mode,
                    top_count,
                )
            )
            if column in (
                "project_type",
                "status",
                "event_type",
                "category",
                "is_billable",
            ):
                expected_codes += [
                    (table, column, None if code is None else str(code), n)
                    for code, n in Counter(values).items()
                ]
    assert_same_rows(
        profile_sources(spark, source_dir, str(tmp_path)).collect(), expected_stats
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/profile/codes").read().collect(),
        expected_codes,
    )
    stored_df = VersionedTable(spark, f"{tmp_path}/profile/columns").read()
    assert collect_sorted(stored_df.filter("column_name = 'rate'"), "data_type") == [
        ("decimal(8,2)",)
    ]


def test_profile_preserves_extreme_values_empty_strings_and_duplicate_rows(
    spark, tmp_path
):
    min_row = (-(2**63), "-0.5", "")
    max_row = (2**63 - 1, "9999999999999.99", " ")
    projects = records(
        "clientid price status", min_row, max_row, max_row, (None, None, None)
    )
    profile_df = profile_sources(
        spark, write_exports(tmp_path, project=projects)
    ).filter("table_name = 'project'")
    selected_df = profile_df.filter(
        "column_name IN ('clientid', 'price', 'projectid', 'status')"
    )
    assert collect_sorted(
        selected_df,
        "column_name null_count distinct_count min_value max_value top_value top_count",
    ) == [
        (
            "clientid",
            1,
            2,
            "-9223372036854775808",
            "9223372036854775807",
            "9223372036854775807",
            2,
        ),
        ("price", 1, 2, "-0.50", "9999999999999.99", "9999999999999.99", 2),
        ("projectid", 4, 0, None, None, None, 0),
        ("status", 1, 2, "", " ", " ", 2),
    ]


def test_staging_registers_sql_views(spark, tmp_path):
    Staging(Sources(spark, write_exports(tmp_path, time_log=ENTRIES))).register_views()
    assert spark.sql(
        "SELECT DISTINCT month_end_date_key FROM stage_time_log"
    ).collect() == [(20240331,)]
    assert {f"stage_{name}" for name in Staging.VIEWS} <= {
        row.tableName for row in spark.sql("SHOW TABLES").collect()
    }


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=spark_context, conf={}), "step")
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_path(configured_session, "step").startswith("hdfs:///shared/step-")
