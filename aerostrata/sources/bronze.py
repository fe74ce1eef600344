"""Read the raw feeds by name."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.unions import union_by_name
from aerostrata.sinks.files import Folder
from aerostrata.sources.declared import BATCH, SOURCES, Source
from aerostrata.sources.files import FileSet, find_new_files
from aerostrata.sources.intake import get_ingested_files
from aerostrata.sources.lines import LOADED, REJECTED, parse_files


class SchemaMismatchError(ValueError):
    """A source file is missing a declared column or stores it with a different type."""


class AmbiguousSourceError(ValueError):
    """A feed exists in bronze both as text files and as a table that may duplicate them."""


class Delivery(NamedTuple):
    """A set of files from one source: their `names`, `listing`, rows and any rejected lines."""

    names: list[str]
    listing: DataFrame
    rows: DataFrame
    rejected: DataFrame | None


class Bronze:
    """Reader for the raw feeds under one directory that always applies their declared schemas.

    A source is the union of its file sets: the Parquet table `<name>.parquet`, the output of file
    ingestion, and the directory of raw upstream files. Text files are validated as strictly as
    they are in the loaders.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    def read(
        self, name: str, files: Sequence[str] | None = None, *, to_parse: bool = False
    ) -> DataFrame:
        """Read the source `name`. See `FileSet.read` for the other arguments."""
        return union_by_name(
            _select_declared_columns(
                SOURCES[name], file_set, file_set.read(paths, to_parse=to_parse)
            )
            for file_set, paths in self._shares(name, files)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the source as a stream that picks up new files in any of its file sets."""
        self._present_places(name)
        file_sets = self._places(name)
        return union_by_name(
            _select_declared_columns(
                SOURCES[name], file_set, file_set.stream(checked=True)
            )
            for file_set in file_sets
        )

    def next_delivery(
        self, name: str, loaded: DataFrame | None, may_vanish: bool = False
    ) -> Delivery:
        """Return the next files not listed in `loaded`; the delivery is empty if there are none.

        A file must be complete when it appears. A loaded file whose size has changed raises an
        error. So does a missing one unless `may_vanish` is set, because its rows could reappear
        under a new file name. Paths are relative, so the bronze directory can be moved.
        """
        listing_df = union_by_name(
            file_set.listing() for file_set in self._present_places(name)
        )
        new_files = find_new_files(listing_df, loaded, may_vanish)
        file_names = new_files["file"].to_pylist()
        rejected_df = None
        for file_set, paths in self._shares(name, file_names):
            if file_set.schema is None:
                parsed_df = parse_files(file_set.read(paths), SOURCES[name])
                rejected_df = parsed_df.filter(F.col("verdict") == REJECTED).select(
                    "file", "line_text"
                )
        listing_df = self.spark.createDataFrame(new_files).coalesce(1)
        return Delivery(
            file_names,
            listing_df,
            self.read(name, file_names, to_parse=True),
            rejected_df,
        )

    @contextmanager
    def explaining_mismatches(self, name: str) -> Iterator[None]:
        """Re-raise task failures caused by a schema mismatch as `SchemaMismatchError`."""
        try:
            yield
        except (PySparkException, Py4JJavaError) as error:
            file_match = re.search(r"while reading file (\S+)\. ", str(error))
            if file_match and (message := self._mismatch(name, file_match[1])):
                raise SchemaMismatchError(message) from error
            raise

    def _mismatch(self, name: str, uri: str) -> str | None:
        file = unquote(urlsplit(uri).path).removeprefix(
            f"{urlsplit(self._folder.qualified).path}/"
        )
        [(file_set, paths)] = self._shares(name, [file])
        if not paths or file_set.schema is None:
            return None
        stored_types = {
            c.name.lower(): c.dataType.simpleString()
            for c in file_set.stored_schema(file)
        }
        if f"/{BATCH}=" in file:
            stored_types[BATCH] = "string"
        for column in file_set.schema:
            expected = column.dataType.simpleString()
            actual = stored_types.get(column.name, "missing")
            if actual != expected:
                return f"{file}: '{column.name}' is declared {expected} but is {actual}"
        return None

    def _places(self, name: str) -> list[FileSet]:
        source = SOURCES[name]
        partition_col = BATCH if source.batched else None
        table = FileSet(
            self.spark, self._folder, f"{name}.parquet", source.schema(), partition_col
        )
        if source.file_format == "parquet":
            raw_schema = source.schema(as_stored=True)
            return [table, FileSet(self.spark, self._folder, source.folder, raw_schema)]
        text_files = FileSet(self.spark, self._folder, source.folder)
        return [table, get_ingested_files(self.spark, self._folder, source), text_files]

    def _present_places(self, name: str) -> list[FileSet]:
        file_sets = [file_set for file_set in self._places(name) if file_set.exists]
        if not file_sets:
            raise FileNotFoundError(f"{self.location} has no files of {name}")
        if len(file_sets) > 1 and file_sets[-1].schema is None:
            raise AmbiguousSourceError(
                f"{self.location} has both {file_sets[0].name} and {file_sets[-1].name};"
                " keep the text files outside and take in those that the table lacks"
            )
        return file_sets

    def _shares(
        self, name: str, files: Sequence[str] | None
    ) -> list[tuple[FileSet, list | None]]:
        """Group `files` by file set; if none match, return the first file set with no files."""
        file_sets = self._present_places(name)
        if files is None:
            return [(file_set, None) for file_set in file_sets]
        path_groups = (
            [file for file in files if f"{file}/".startswith(f"{file_set.name}/")]
            for file_set in file_sets
        )
        return [
            (file_set, paths)
            for file_set, paths in zip(file_sets, path_groups)
            if paths
        ] or [(file_sets[0], [])]


def _select_declared_columns(
    source: Source, file_set: FileSet, df: DataFrame
) -> DataFrame:
    if file_set.schema is not None:
        return df.toDF(*source.columns)
    return (
        parse_files(df, source)
        .filter(F.col("verdict") == LOADED)
        .select(*source.columns)
    )
