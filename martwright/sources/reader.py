"""Batch and streaming readers for a directory of raw exports."""

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from martwright.operators.rows import union_by_name
from martwright.session import run_in_parallel
from martwright.sources.layouts import select_one_file_per_schema
from martwright.sources.schemas import ALL_SCHEMAS, REQUIRED_DATE_COLUMNS, SCHEMAS


class SourceError(ValueError):
    """Raised when an export is missing or doesn't match its declared schema."""


@dataclass(frozen=True)
class Sources:
    """Reader for the raw tables in ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    ``overrides`` replaces individual tables with DataFrames from elsewhere, such as a catalog or a JDBC source.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.overrides:
            return self.overrides[table]
        return self._open(self.spark.read.schema(ALL_SCHEMAS[table]), table)

    def of_year(self, table: str, year: int) -> DataFrame:
        """Filter transactions to those whose date string falls in ``year``. Staging must still validate the dates.

        Valid dates sort lexicographically, so a plain range predicate works and lets Parquet skip row groups.
        """
        return self[table].filter(
            F.col(REQUIRED_DATE_COLUMNS[table]).between(
                f"{year:04d}-01-01", f"{year:04d}-12-31"
            )
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and future files."""
        # With the default maxFileAge, Spark would skip a late-arriving file a week older than the newest one.
        reader = self.spark.readStream.schema(ALL_SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(self._path("{" + table + "}"))

    def validate(self, tables: Iterable[str] = SCHEMAS) -> None:
        """Validate the schemas, raising ``SourceError`` with every missing table, missing column and type mismatch.

        Every file is checked, since a column missing from one file would silently be read as null. For
        multi-file tables, the error also names the first affected file. Extra columns are allowed.
        """
        errors = [
            error
            for table_errors in run_in_parallel(self.spark, self._problems, tables)
            for error in table_errors
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def fingerprints(self, tables: Iterable[str]) -> dict[str, str]:
        """Return a hash of each table's file paths, sizes and modification times, without opening any file.

        Overridden tables have no files to compare, so they get a new fingerprint on every call.
        """
        digests = {table: uuid.uuid4().hex for table in tables}
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        listing_dfs = [
            reader.load(self._path(table)).withColumn("name", F.lit(table))
            for table in digests
            if table not in self.overrides
        ]
        if listing_dfs:
            digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            digests.update(
                union_by_name(listing_dfs).groupBy("name").agg(digest).collect()
            )
        return digests

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _open(self, reader: DataFrameReader, table: str) -> DataFrame:
        try:
            return reader.parquet(self._path(table))
        except AnalysisException as error:
            raise SourceError(
                f"{table} can't be read from {self.folder} ({error.getCondition()})"
            ) from error

    def _problems(self, table: str) -> list[str]:
        if table in self.overrides:
            return _find_schema_mismatches(table, self.overrides[table])
        try:
            table_df = self._open(self.spark.read, table)
        except SourceError as error:
            return [str(error)]
        files = table_df.inputFiles()
        if len(files) == 1:
            return _find_schema_mismatches(table, table_df)
        reader = self.spark.read.option("basePath", self._path(table))
        return [
            f"{mismatch} in {file}"
            for file in select_one_file_per_schema(self.spark, files)
            for mismatch in _find_schema_mismatches(
                table, reader.parquet(unquote(file))
            )
        ]


def _find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    actual_types = dict(df.dtypes)
    mismatches = []
    for name, expected_type in (
        column.split(" ") for column in ALL_SCHEMAS[table].split(", ")
    ):
        if name not in actual_types:
            mismatches.append(f"{table}.{name} is missing")
        elif actual_types[name] != expected_type:
            mismatches.append(
                f"{table}.{name} is {actual_types[name]}, not {expected_type}"
            )
    return mismatches
