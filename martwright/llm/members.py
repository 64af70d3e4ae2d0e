"""Read and write multi-member gzip files, where each member can be read independently by offset and length.

Tasks open these files directly, on any file system that pyarrow supports: local or mounted, HDFS, S3, GCS, Azure.
"""

import uuid
import zlib
from contextlib import AbstractContextManager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GZIP_WBITS = zlib.MAX_WBITS | 16


class GzipMemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over once a file reaches ``file_bytes``.

    File names are unique, so a retried task never overwrites the output of an earlier attempt. A file is valid
    only after Spark has committed the rows that reference it.
    """

    def __init__(self, folder: str, suffix: str, file_bytes: float = float("inf")):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._name, self._stream = "", None

    def append(self, content: bytes) -> tuple[str, int, int]:
        """Write one gzip member and return its file name, offset and compressed length."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self.close()
            self._files.create_dir(self._folder)
            self._name = f"{uuid.uuid4().hex}{self._suffix}"
            self._stream = self._files.open_output_stream(
                f"{self._folder}/{self._name}", None, 1 << 20
            )
        compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
        offset = self._stream.tell()
        return (
            self._name,
            offset,
            self._stream.write(compressor.compress(content) + compressor.flush()),
        )

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def __exit__(self, *exc_info) -> None:
        self.close()


class GzipMemberReader(AbstractContextManager):
    """Reads gzip members by byte range from the files in a folder, keeping the most recently read file open."""

    def __init__(self, folder: str):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._name, self._file = "", None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self._name:
            self.close()
            self._name, self._file = name, self._files.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()

    def __exit__(self, *exc_info) -> None:
        self.close()


def partition_for_sequential_reads(
    members: DataFrame, together_bytes: int = 4 << 20
) -> DataFrame:
    """Repartition and sort rows by ``file`` and ``offset`` so that each task reads contiguous byte ranges in order.

    The rows are tiny compared with the data they reference. An explicit partition count stops Spark from coalescing
    them into a single partition.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.repartition(
        num_partitions, "file", F.floor(F.col("offset") / together_bytes)
    )
    return partitioned.sortWithinPartitions("file", "offset")
