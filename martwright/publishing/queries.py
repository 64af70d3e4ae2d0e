"""Jobs that publish the marts as plain Parquet and summarize the published tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.conventions import DEFAULT_AS_OF
from martwright.marts.warehouse import TABLES, Warehouse
from martwright.plans.build import Build
from martwright.publishing.publication import Publication
from martwright.session import new_work_path
from martwright.sources.reader import Sources
from martwright.sources.staging import Staging


def publish_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, publish_dir: str
) -> DataFrame:
    """Publish a stored warehouse and the staging views as documented Parquet tables, replacing existing ones."""
    publication = Publication(spark, publish_dir)
    publication.publish(
        Warehouse(spark, warehouse_dir), Staging(Sources(spark, source_dir))
    )
    return publication.contents()


def publish_two_closes(
    spark: SparkSession,
    source_dir: str,
    publish_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Simulate a republish: build and publish the prior year-end close, then ``as_of``, to the same directory."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark)
    publication = Publication(spark, publish_dir or new_work_path(spark, "published"))
    for close_date in (date(as_of.year - 1, 12, 31), as_of):
        Build(sources, warehouse, close_date).store(TABLES)
        publication.publish(warehouse, Staging(sources))
    return publication.contents()
