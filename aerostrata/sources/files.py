"""Read files with a declared schema, in batch or streaming mode, and discover new files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aerostrata.sinks.files import Folder

# Maximum input size per micro-batch of a file stream.
BYTES_PER_TRIGGER = 256 * 2**30
# Maximum number of file names to collect and load per step; a backlog takes several steps.
FILES_PER_STEP = 100_000
MISSING_COLUMN_MESSAGE = "A declared column is missing while reading file"
# Minimum number of rows that justifies a separate parsing task.
_ROWS_PER_TASK = 8_000
# Per-type defaults for columns missing from a Parquet file; random to avoid matching real data.
_MISSING_COLUMN_SENTINELS = {
    "string": f"'{uuid4().hex}'",
    "double": f"0.{uuid4().int}E-300D",
}


class SourceFileChangedError(ValueError):
    """A loaded file was modified or removed, so its rows could be lost or duplicated."""


def _escape_glob(name: str) -> str:
    """Escape glob characters so that Spark treats the file name literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI or partition directory name, preserving plus signs."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def find_new_files(
    listing_df: DataFrame, loaded: DataFrame | None, may_vanish: bool
) -> pa.Table:
    """Return up to `FILES_PER_STEP` rows of `listing_df` whose `file` is not in `loaded`."""
    if loaded is not None:
        joined_df = listing_df.join(
            loaded.selectExpr("file", "size AS loaded_size"), "file", "full"
        )
        has_changed = F.coalesce(
            F.expr("size != loaded_size"), F.isnull("size") & (not may_vanish)
        )
        if changed_file := joined_df.filter(has_changed).agg(F.min("file")).first()[0]:
            raise SourceFileChangedError(
                f"{changed_file} has changed or gone since it was loaded"
            )
        listing_df = joined_df.filter("loaded_size IS NULL").drop("loaded_size")
    return listing_df.orderBy("file").limit(FILES_PER_STEP).toArrow()


@dataclass(frozen=True)
class FileSet:
    """The file or directory `name` under `parent`, optionally narrowed by the glob `inside`.

    Without a `schema`, files are read as text, one row per line, with the columns `file`, `block`
    (the input split's offset) and `line_text`. `partition` names an optional partition column.
    """

    spark: SparkSession
    parent: Folder
    name: str
    schema: StructType | str | None = None
    partition: str | None = None
    inside: str = ""

    @cached_property
    def exists(self) -> bool:
        """Whether the file or directory exists."""
        return self.parent.has(self.name)

    @cached_property
    def _is_single_file(self) -> bool:
        return self.parent.is_file(self.name)

    def listing(self) -> DataFrame:
        """List each `file` path relative to `parent`, with its `size` and `modified` time."""
        reader = self.spark.read.format("binaryFile").options(recursiveFileLookup=True)
        return reader.load(self._locations(None)).select(
            self._relative(F.col("path")),
            F.col("length").alias("size"),
            F.unix_millis("modificationTime").alias("modified"),
        )

    def read(
        self, files: Sequence[str] | None = None, *, to_parse: bool = False
    ) -> DataFrame:
        """Read all files, or only the given `files`, which must each contain every column.

        Set `to_parse` to allow repartitioning ahead of expensive per-row processing.
        """
        df = self._load(self.spark.read, self._locations(files), checked=bool(files))
        return self._spread(df) if to_parse else df

    def stream(self, *, checked: bool = False) -> DataFrame:
        """Stream the files, oldest first. The stream can start before any files exist."""
        limits = {"maxBytesPerTrigger": BYTES_PER_TRIGGER, "maxFileAge": "36500d"}
        # Streaming a single file, or a directory that does not exist yet, requires a glob.
        pattern = self.parent.child(f"{{{self.name}}}{self.inside}")
        return self._spread(
            self._load(self.spark.readStream.options(**limits), pattern, checked)
        )

    def stored_schema(self, file: str) -> StructType:
        """Return the schema stored in a Parquet file."""
        return self.spark.read.parquet(*self._locations([file])).schema

    def _load(self, reader, locations: str | list[str], checked: bool) -> DataFrame:
        if self.schema is None:
            return reader.text(locations, recursiveFileLookup=True).select(
                self._relative(percent_decode(F.col("_metadata.file_path"))),
                F.col("_metadata.file_block_start").alias("block"),
                F.col("value").alias("line_text"),
            )
        if self.partition and self.exists and not self._is_single_file:
            reader.options(basePath=self.parent.child(self.name))
        else:
            reader.options(recursiveFileLookup=True)
        if not checked:
            return reader.load(locations, "parquet", self.schema)
        # Spark would read a missing column as nulls. A sentinel default lets the executors detect
        # it during the same scan; a type mismatch already fails the read.
        sentinels = {
            column.name: _MISSING_COLUMN_SENTINELS[column.dataType.typeName()]
            for column in self.schema
        }
        fields_with_defaults = [
            StructField(
                column.name,
                column.dataType,
                True,
                {"EXISTS_DEFAULT": sentinels[column.name]},
            )
            for column in self.schema
        ]
        is_missing_sql = " OR ".join(
            f"`{name}` = {value}" for name, value in sentinels.items()
        )
        error_sql = (
            f"raise_error('{MISSING_COLUMN_MESSAGE} ' || _metadata.file_path || '. ')"
        )
        df = reader.load(locations, "parquet", StructType(fields_with_defaults))
        df = df.filter(f"if({is_missing_sql}, {error_sql}, true)")
        return df.select(
            [F.col(name).alias(name, metadata={"checked": True}) for name in sentinels]
        )

    def _relative(self, location: Column) -> Column:
        return F.substr(location, F.lit(len(self.parent.qualified) + 2)).alias("file")

    def _locations(self, files: Sequence[str] | None) -> list[str]:
        names = (
            [_escape_glob(self.name) + self.inside]
            if files is None
            else map(_escape_glob, files)
        )
        return list(map(self.parent.child, names))

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a single Parquet file that has too few row groups to use all cores.

        A row group is read by a single task, and parsing a row costs far more than shuffling it.
        Directories and files with many row groups are already split and are not shuffled.
        """
        if self.schema is None or not self._is_single_file:
            return rows
        layout = self.parent.parquet_layout(self.name)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism, layout.rows // _ROWS_PER_TASK
        )
        if num_partitions <= layout.row_groups + 2:
            return rows
        partition_id = F.expr(
            f"int(_metadata.row_index * {num_partitions} div {layout.rows})"
        )
        return rows.repartitionById(num_partitions, partition_id)
