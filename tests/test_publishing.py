import json
import shutil
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from martwright.marts.warehouse import TABLES, Warehouse
from martwright.plans.build import Build
from martwright.publishing import publication, queries
from tests.support import Stopped


def test_republishing_overwrites_rows_and_is_readable_as_plain_parquet(
    spark, sample_dir, warehouse_dir, tmp_path
):
    published_tables = queries.publish_two_closes(
        spark, sample_dir, str(tmp_path / "published")
    ).collect()
    tables_per_schema = {
        "financial": 18,
        "financial_conformed": 5,
        "financial_snapshots": 1,
        "default": 9,
    }
    assert Counter(row.schema_name for row in published_tables) == tables_per_schema
    for row in published_tables:
        table_dir = tmp_path / "published" / row.schema_name / row.table_name
        table, metadata = pq.read_table(table_dir), json.loads(
            (table_dir / "_description.json").read_text()
        )
        assert (table.num_rows, metadata["description"], 0) == (
            row.row_count,
            row.description,
            row.undescribed_columns,
        )
        assert row.description and all(
            metadata["columns"][name] for name in table.column_names
        )
        if row.table_name in TABLES:
            stored_df = Warehouse(spark, warehouse_dir).read(row.table_name)
            assert (table.num_rows, table.column_names) == (
                stored_df.count(),
                stored_df.columns,
            )
    snapshot = pq.read_table(
        tmp_path / "published/financial/fact_project_financial_snapshot"
    )
    assert pc.max(snapshot["month_key"]).as_py() == 20250630


def test_failed_publish_preserves_previous_publication(
    spark, sample_dir, warehouse_dir, tmp_path, monkeypatch
):
    publish_dir = tmp_path / "published"
    original_describe = publication.describe_column
    queries.publish_warehouse(spark, sample_dir, warehouse_dir, str(publish_dir))
    files_before = set(publish_dir.rglob("*"))

    def fail_on_payment_date(name):
        if name == "payment_date":
            raise Stopped
        return original_describe(name)

    monkeypatch.setattr(publication, "describe_column", fail_on_payment_date)
    with pytest.raises(Stopped):
        queries.publish_warehouse(spark, sample_dir, warehouse_dir, str(publish_dir))
    assert set(publish_dir.rglob("*")) == files_before


def test_publish_rejects_fact_older_than_its_dimension(
    spark, sample_dir, warehouse_dir, tmp_path
):
    changed_dir = shutil.copytree(warehouse_dir, str(tmp_path / "warehouse"))
    Build.open(spark, sample_dir, changed_dir, force=True).store(["dim_title"])
    with pytest.raises(ValueError, match="Build fact_hr_monthly again"):
        queries.publish_warehouse(
            spark, sample_dir, changed_dir, str(tmp_path / "published")
        )
