"""File operations that Spark's reader and writer don't provide, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI, in a form that tasks can open with pyarrow."""
        return for_pyarrow(
            self._files.makeQualified(self._path).toUri().toASCIIString()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def move_to(self, target: str) -> None:
        """Move the directory to ``target``, which must be on the same file system and must not exist."""
        target_path = self._new_path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._path, target_path
        ):
            raise OSError(f"{self._path.toString()} can't be moved to {target}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by another job"
            )


def for_pyarrow(uri: str) -> str:
    """Convert a Hadoop URI to the scheme that pyarrow expects (``s3a`` and ``s3n`` become ``s3``)."""
    return re.sub(r"^s3[an]:", "s3:", uri)
