"""Helpers for applying Python functions to a DataFrame in size-bounded Arrow batches."""

import sys
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.arrays import lengths_to_offsets, row_change_mask

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_SLICE_BYTES = 1 << 19


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit."""
    if spark.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, _BATCH_BYTES)


def slice_texts_by_bytes(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return contiguous row slices holding about ``slice_bytes`` of text each. Individual texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(row_change_mask(starts // slice_bytes)), len(texts)]
        )
    ]


def map_texts(
    docs: DataFrame,
    func: Callable[[np.ndarray, pa.Array], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
    key: str = "doc_id",
) -> DataFrame:
    """Apply ``func(keys, texts)`` to each slice of the documents and return its output columns as a DataFrame.

    ``key`` must name an integer column without nulls. Slices are small enough for their intermediate arrays to fit
    in the CPU cache.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            texts = batch.column(1)
            for row_slice in slice_texts_by_bytes(texts, _SLICE_BYTES):
                yield pa.RecordBatch.from_pydict(
                    dict(func(keys[row_slice], texts[row_slice])), arrow_schema
                )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(key, F.make_valid_utf8("text")).mapInArrow(
        process_batches, schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, for row-by-row work such as file I/O."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
