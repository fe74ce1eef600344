"""File utilities for any Hadoop-compatible file system available to the session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ParquetFileStats(NamedTuple):
    """Row and row group counts from a Parquet file footer."""

    rows: int
    row_groups: int


class Folder:
    """A directory identified by a path or URI; entry names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.location).getFileSystem(self._settings)

    @property
    def qualified(self) -> str:
        """The absolute URI including its scheme, as it appears in file paths reported by Spark."""
        return (
            self._files.makeQualified(self._new_path(self.location))
            .toString()
            .rstrip("/")
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._files.isFile(self._path(name))

    def entries(self, name: str) -> list[str]:
        """List the sorted entry names in a subdirectory, excluding those hidden from Spark.

        Returns an empty list if the subdirectory does not exist.
        """
        statuses = self._files.listStatus(self._path(name)) if self.has(name) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def parquet_layout(self, name: str) -> ParquetFileStats:
        """Return the row and row group counts of a single Parquet file."""
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(reader_class.open(self._settings, self._path(name))) as reader:
            return ParquetFileStats(
                reader.getRecordCount(), reader.getRowGroups().size()
            )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._files.create(self._path(name), False)) as stream:
            stream.write(text.encode())

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to `name`, failing if the target already exists."""
        target = self._path(name)
        self._files.mkdirs(target.getParent())
        if self.has(name) or not self._files.rename(self._path(staging_name), target):
            raise FileExistsError(f"{self.child(name)} was published by another writer")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique hidden staging name and delete any unpublished data under it on exit."""
        staging_name = f"_draft-{uuid4().hex}"
        try:
            yield staging_name
        finally:
            self._files.delete(self._path(staging_name), True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path that is deleted when the process exits."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield self.child(name)
        finally:
            self._files.deleteOnExit(self._path(name))

    def _path(self, name: str):
        return self._new_path(self.child(name))
