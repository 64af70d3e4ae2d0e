"""Publish a stored warehouse to a directory of plain Parquet tables.

Each table is written to ``<folder>/<schema>/<table>/*.parquet`` and contains only its current rows. Descriptions are
stored as column comments, and a ``_description.json`` sidecar file holds the table and column descriptions.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.marts.warehouse import TABLES, Warehouse
from martwright.operators.rows import union_by_name
from martwright.publishing.glossary import TABLE_DESCRIPTIONS, describe_column
from martwright.session import run_in_parallel
from martwright.sources.files import HadoopFolder
from martwright.sources.staging import Staging

DESCRIPTION_FILE = "_description.json"

# Maps each published table name to its staging view.
_STAGING_TABLES = {
    "stg_businessunit": "business_units",
    "stg_location": "locations",
    "stg_title": "titles",
    "stg_client": "clients",
    "stg_consultant": "consultants",
    "stg_consultanttitlehistory": "title_history",
    "stg_project": "projects",
    "stg_deliverable": "deliverables",
    "stg_projectbillingrate": "billing_rates",
    "stg_consultantdeliverable": "time_log",
    "stg_projectexpense": "expenses",
    "stg_payroll": "payroll",
}
# The delivery and HR marts share dimensions, so both are published to the default schema.
_PUBLISHED_SCHEMAS = {
    name: "default" if table.mart in ("delivery", "hr") else table.schema
    for name, table in TABLES.items()
}
_PUBLISHED_SCHEMAS |= dict.fromkeys(_STAGING_TABLES, "financial")


class Publication:
    """Manages the published tables in ``folder``.

    All tables are written to ``<folder>-versions`` before being moved into place, so a failed write leaves the
    previous publication intact. Replaced tables are archived in the same directory rather than deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def publish(self, warehouse: Warehouse, staging: Staging) -> None:
        """Publish the stored mart and history tables, along with the staging views of their sources."""
        _validate_key_consistency(warehouse)
        version_dir = f"{self.folder}-versions/{uuid.uuid4().hex}"

        def write_table(name: str) -> None:
            df = (
                warehouse.read(name)
                if name in TABLES
                else getattr(staging, _STAGING_TABLES[name])
            )
            self._write_described(name, df, f"{version_dir}/new/{name}")

        run_in_parallel(self.spark, write_table, _PUBLISHED_SCHEMAS)
        for name, schema in _PUBLISHED_SCHEMAS.items():
            if HadoopFolder(self.spark, f"{self.folder}/{schema}").has(name):
                HadoopFolder(self.spark, self._path(name)).move_to(
                    f"{version_dir}/replaced/{name}"
                )
            HadoopFolder(self.spark, f"{version_dir}/new/{name}").move_to(
                self._path(name)
            )

    def contents(self) -> DataFrame:
        """Return each table's row count, description and undocumented column count, read from the published files."""
        return union_by_name(
            run_in_parallel(self.spark, self._summary, _PUBLISHED_SCHEMAS)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{_PUBLISHED_SCHEMAS[name]}/{name}"

    def _write_described(self, name: str, df: DataFrame, path: str) -> None:
        comments = {column: describe_column(column) for column in df.columns}
        commented_cols = [
            F.col(column).alias(column, metadata={"comment": text})
            for column, text in comments.items()
        ]
        df.select(commented_cols).write.parquet(path)
        table_metadata = {"description": TABLE_DESCRIPTIONS[name], "columns": comments}
        HadoopFolder(self.spark, path).publish_text(
            DESCRIPTION_FILE, json.dumps(table_metadata, indent=2)
        )

    def _summary(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self._path(name))
        table_metadata = json.loads(
            HadoopFolder(self.spark, self._path(name)).read_text(DESCRIPTION_FILE)
        )
        return df.select(
            F.lit(_PUBLISHED_SCHEMAS[name]).alias("schema_name"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(table_metadata["description"]).alias("description"),
            F.lit(sum(not field.metadata.get("comment") for field in df.schema)).alias(
                "undescribed_columns"
            ),
        )


def _validate_key_consistency(warehouse: Warehouse) -> None:
    """Raise if any table was built from an outdated version of its inputs.

    Published tables are unversioned, so a fact must not be published with a dimension whose surrogate keys were
    reassigned after the fact was built.
    """
    versions = {name: warehouse.table(name).version for name in TABLES}
    stale_tables = [
        name
        for name in TABLES
        if not warehouse.inputs_of(name).items() <= versions.items()
    ]
    if stale_tables:
        raise ValueError(
            f"Build {', '.join(stale_tables)} again before publishing: tables that they refer to have changed"
        )
