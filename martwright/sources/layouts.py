"""Grouping of a table's Parquet files by the schema in their footers."""

import math
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from martwright.sources.files import for_pyarrow

_FILES_PER_TASK = 200


def select_one_file_per_schema(spark: SparkSession, files: Sequence[str]) -> list[str]:
    """Return the first file URI, in sort order, for each distinct Parquet schema. Footers are read on the executors.

    A file that pyarrow can't open, such as one on a file system that only Spark supports, is treated as having
    a unique schema, so it is never skipped.
    """

    def read_schema_key(uri: str) -> str:
        try:
            return pq.read_schema(uri).to_string(show_schema_metadata=False)
        except (pa.ArrowException, OSError):
            return uri

    @F.arrow_udf("string")
    def schema_key_udf(uris: pa.Array) -> pa.Array:
        return pa.array([read_schema_key(uri) for uri in uris.to_pylist()], pa.string())

    files_df = spark.createDataFrame(
        pa.table({"file": files, "uri": list(map(for_pyarrow, files))})
    )
    by_schema = files_df.repartition(math.ceil(len(files) / _FILES_PER_TASK)).groupBy(
        schema_key_udf("uri")
    )
    return sorted(
        row.example
        for row in by_schema.agg(F.min("file").alias("example"))
        .select("example")
        .collect()
    )
