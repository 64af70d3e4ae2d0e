"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so readers can see partial data and
an interrupted job loses the table. Here every write goes to a new directory and becomes visible only once
a small commit file references it::

    <table>/data/write=<level>-<id>/[<partition>=<value>/]part-*.parquet
    <table>/commits/<version>.json

Files are never deleted, so a job can read the table it is overwriting. Concurrent writers are not supported.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from martwright.operators.rows import create_empty_df
from martwright.sources.files import HadoopFolder

CommitMetadata = Mapping[str, object]


@dataclass(frozen=True)
class Commit:
    """Manifest of one table version: its write directory, schema, data directories and commit metadata."""

    write: str
    schema: dict
    folders: list[str]
    notes: dict


class VersionedTable:
    """A versioned table in ``folder``, optionally partitioned by one non-null integer or boolean column.

    ``versions_in_use`` returns the earlier versions that other tables still reference.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str | None = None,
        versions_in_use: Callable[[], Iterable[int]] = tuple,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.partition_by = partition_by
        self._versions_in_use = versions_in_use
        self._data = f"{folder}/data"
        self._commits = HadoopFolder(spark, f"{folder}/commits")
        self._last_seen = 0

    @property
    def version(self) -> int:
        """The latest committed version, starting at 1, or 0 if the table has never been written."""
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        step = 1
        while step:
            if self._commits.has(_commit_file_name(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, step * 2
            else:
                step //= 2
        return self._last_seen

    @property
    def notes(self) -> dict:
        """The latest commit's metadata, such as the progress of the job that wrote it."""
        return self._load(self.version).notes if self.exists() else {}

    def exists(self) -> bool:
        return self.version > 0

    def read(
        self, partitions: Iterable[int | bool] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes don't affect the returned DataFrame."""
        commit = self._load(self.version if version is None else version)
        return self._scan(
            commit,
            (
                commit.folders
                if partitions is None
                else self._holding(commit.folders, partitions)
            ),
        )

    def last_added(self) -> DataFrame:
        """Return the rows written by the latest commit."""
        commit = self._load(self.version)
        return self._scan(
            commit,
            [folder for folder in commit.folders if folder.startswith(commit.write)],
        )

    def replace(
        self, df: DataFrame, notes: CommitMetadata | None = None, gathered: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result.

        Set ``gathered`` to skip the shuffle when ``df`` is already clustered by the partition column.
        """
        self._write(df, self.version, [], notes, gathered=gathered)
        return self.read()

    def update(
        self,
        df: DataFrame,
        replacing: Iterable[int | bool] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append ``df`` and, in the same commit, drop the existing data of the partitions in ``replacing``."""
        version = self.version
        folders = self._load(version).folders if version else []
        dropped_folders = set(self._holding(folders, replacing))
        self._write(
            df,
            version,
            [folder for folder in folders if folder not in dropped_folders],
            notes,
        )

    def compact(
        self,
        most_writes: int = 32,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge a partition's writes once it has more than ``most_writes`` at the same compaction level.

        Tiered compaction rewrites each row only a logarithmic number of times, however long a stream appends.
        ``condense`` may reduce the merged rows in any way that is transparent to readers. Commit metadata is preserved.
        """
        version = self.version
        commit = self._load(version)
        folder_groups = defaultdict(list)
        for folder in commit.folders:
            folder_groups[
                _get_compaction_level(folder), folder.partition("/")[2]
            ].append(folder)
        candidates = [
            folder
            for folders in folder_groups.values()
            if len(folders) > most_writes
            for folder in folders
        ]
        if candidates:
            level = min(map(_get_compaction_level, candidates))
            to_compact = {
                folder
                for folder in candidates
                if _get_compaction_level(folder) == level
            }
            retained_folders = [
                folder for folder in commit.folders if folder not in to_compact
            ]
            self._write(
                condense(self._scan(commit, sorted(to_compact))),
                version,
                retained_folders,
                commit.notes,
                level + 1,
            )

    def partitions(self) -> list[int | bool]:
        """Return the values of the table's non-empty partitions."""
        return sorted(
            {
                json.loads(folder.rpartition("=")[2])
                for folder in self._load(self.version).folders
            }
        )

    def partitions_of(self, df: DataFrame) -> list[int | bool]:
        """Return the distinct partition values in ``df``."""
        return sorted(
            row[0] for row in df.select(self.partition_by).distinct().collect()
        )

    def unused_folders(self) -> list[str]:
        """List directories of aborted writes and unreferenced versions. They can be deleted while no job is running."""
        versions = {self.version, *self._versions_in_use()} - {0}
        in_use = {
            folder.partition("/")[0]
            for version in versions
            for folder in self._load(version).folders
        }
        return [
            f"{self._data}/{name}"
            for name in HadoopFolder(self.spark, self._data).names()
            if name not in in_use
        ]

    def _holding(
        self, folders: list[str], partitions: Iterable[int | bool]
    ) -> list[str]:
        partition_dirs = {
            f"{self.partition_by}={str(value).lower()}" for value in partitions
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_dirs
        ]

    def _scan(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType(list(schema)).add("write", "string")
        ).option("basePath", self._data)
        return reader.parquet(*(f"{self._data}/{folder}" for folder in folders)).to(
            schema
        )

    def _load(self, version: int) -> Commit:
        if not self._commits.has(_commit_file_name(version)):
            raise FileNotFoundError(
                f"No {f'version {version}' if version else 'table'} is stored in {self.folder}"
            )
        return Commit(**json.loads(self._commits.read_text(_commit_file_name(version))))

    def _write(
        self,
        df: DataFrame,
        base_version: int,
        retained_folders: list[str],
        notes: CommitMetadata | None,
        level: int = 0,
        gathered: bool = False,
    ) -> None:
        write_dir = f"write={level}-{uuid.uuid4().hex}"
        target_path = f"{self._data}/{write_dir}"
        if self.partition_by:
            # Rebalancing produces few files per partition while still splitting a large partition across tasks.
            # A boolean column has only two partitions, so it isn't worth a shuffle.
            is_boolean = isinstance(df.schema[self.partition_by].dataType, BooleanType)
            output_df = (
                df
                if gathered or is_boolean
                else df.hint("rebalance", self.partition_by)
            )
            output_df.write.partitionBy(self.partition_by).parquet(target_path)
            new_folders = [
                f"{write_dir}/{name}"
                for name in HadoopFolder(self.spark, target_path).names()
                if "=" in name
            ]
        else:
            df.write.parquet(target_path)
            new_folders = [write_dir]
        schema = df.schema.toNullable().jsonValue()
        self._commit(
            base_version + 1,
            Commit(
                write_dir, schema, retained_folders + new_folders, dict(notes or {})
            ),
        )

    def _commit(self, version: int, commit: Commit) -> None:
        self._commits.publish_text(
            _commit_file_name(version), json.dumps(asdict(commit))
        )


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_compaction_level(folder: str) -> int:
    """Return how many times the rows in a data directory have been compacted."""
    return int(folder.partition("/")[0].removeprefix("write=").rpartition("-")[0] or 0)
