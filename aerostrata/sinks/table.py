"""Atomic overwrite, append and upsert operations on plain Parquet.

Spark writes every change to a new directory under `data/`. The change becomes visible when a
numbered manifest under `_versions/` references it. A run that fails before that commit leaves the
previous version intact, and no run overwrites or deletes a file that a reader may be using.

Upserts are merge-on-read: only the incoming rows are written, and reads merge them with the older
layers. A layer is compacted with all newer layers once their combined row count reaches its own.
A table of n rows therefore has at most log n layers, and each row is rewritten about log n times.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.operators.incremental import (
    Combiners,
    combine_by_key,
    filter_by_keys,
    merge_layers_sql,
    require_unique,
)
from aerostrata.operators.screening import EVIDENCE_COLUMN
from aerostrata.sinks.files import Folder

CommitMetadata = Mapping[str, Any]

_QUARANTINE = "quarantine"


@dataclass(frozen=True)
class _VersionManifest:
    """The manifest of one table version. Paths have the form 'data/<version>-<random>[/...]'."""

    schema: dict | None = None
    paths: Sequence[str] = ()
    # For keyed tables: the merge keys, how rows sharing a key combine, and the row count per path.
    keys: Sequence[str] = ()
    combiners: Combiners = field(default_factory=dict)
    sizes: Sequence[int] = ()
    # The schema and paths of each side table.
    sides: Mapping[str, tuple[dict, Sequence[str]]] = field(default_factory=dict)
    compacted_in: int = 0
    notes: CommitMetadata = field(default_factory=dict)


def _manifest_path(version: int) -> str:
    return f"_versions/{version}.json"


def _find_latest_version(folder: Folder) -> int:
    """Find the latest version by binary search, as streams create too many manifests to list."""
    upper_bound = 1
    while folder.has(_manifest_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda n: not folder.has(_manifest_path(n))
    )


def _paths_written_after(version: int, paths: Iterable[str]) -> list[str]:
    return [
        path
        for path in paths
        if int(path.removeprefix("data/").split("-")[0]) > version
    ]


def _get_commit_dir(path: str) -> str:
    return "/".join(path.split("/")[:2])


class Table:
    """A snapshot of a table at the time it was opened, plus commits made through this instance.

    A write raises `FileExistsError` if another writer has committed in the meantime. Every write
    can atomically store commit metadata in `notes`, such as the input it consumed, which lets
    jobs resume after a crash. `rows_written` and `rows_quarantined` count the rows passed to this
    instance. With `afresh`, the existing state is ignored, so the next write supersedes all
    earlier versions.
    """

    def __init__(self, spark: SparkSession, location: str, *, afresh: bool = False):
        self._spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self.version = _find_latest_version(self._folder)
        self.rows_written = self.rows_quarantined = 0
        self._now = _VersionManifest()
        if self.version and not afresh:
            self._now = _VersionManifest(
                **json.loads(self._folder.read_text(_manifest_path(self.version)))
            )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._now.schema is not None

    @property
    def columns(self) -> list[str]:
        """The column names. The table must exist."""
        return StructType.fromJson(self._now.schema).names

    @property
    def keys(self) -> Sequence[str]:
        """The merge key columns; empty for an unkeyed table."""
        return self._now.keys

    @property
    def notes(self) -> CommitMetadata:
        """The accumulated commit metadata, with the latest value for each key."""
        return self._now.notes

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        return self._rows(self._now, self._now.paths)

    def appended_since(self, version: int) -> DataFrame:
        """Read the rows appended after `version`; may include older rows after a compaction."""
        return self._scan(
            self._now.schema, _paths_written_after(version, self._now.paths)
        )

    def read_beside(self, name: str) -> DataFrame | None:
        """Read the side table `name`, or return None if it has never been written."""
        return self._scan(*self._now.sides[name]) if name in self._now.sides else None

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined raw rows with their rejection reasons."""
        if _QUARANTINE not in self._now.sides:
            raise FileNotFoundError(f"{self.location} has no quarantine")
        return self.read_beside(_QUARANTINE).select(f"{EVIDENCE_COLUMN}.*")

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the stored result."""
        path, row_count = self._write(rows)
        updates = {"paths": [path], "sizes": [row_count], "keys": ()}
        self._publish(
            replace(self._now, schema=rows.schema.jsonValue(), **updates), notes
        )
        self.rows_written += row_count
        return self.read()

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append `rows` to the table."""
        manifest = self._accepting(rows)
        path, row_count = self._write(rows)
        self._publish(replace(manifest, paths=[*manifest.paths, path]), notes)
        self.rows_written += row_count

    def append_screened(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        beside: Mapping[str, DataFrame] | None = None,
        from_quarantine: bool = False,
    ) -> None:
        """Append valid rows and quarantine those with a non-null `EVIDENCE_COLUMN`.

        A single partitioned write produces both outputs, so the input is cleaned once and never
        cached. The side tables in `beside` are appended to in the same commit. Set
        `from_quarantine` when reprocessing quarantined rows; it replaces the entire quarantine.
        """
        manifest = self._accepting(rows.drop(EVIDENCE_COLUMN))
        path = self._new_path()
        observation = Observation()
        counts = F.count_if(F.isnull(EVIDENCE_COLUMN)).alias("good"), F.count(
            EVIDENCE_COLUMN
        ).alias("bad")
        flagged_df = rows.observe(observation, *counts).withColumn(
            "quarantined", F.isnotnull(EVIDENCE_COLUMN)
        )
        flagged_df.write.partitionBy("quarantined").parquet(self._folder.child(path))
        valid_count, invalid_count = observation.get.values()
        valid_paths = [f"{path}/quarantined=false"] if valid_count else []
        side_writes = {
            _QUARANTINE: (
                rows.select(EVIDENCE_COLUMN),
                [f"{path}/quarantined=true"] if invalid_count else [],
            )
        }
        side_writes |= {
            name: (side_df, [self._write(side_df)[0]])
            for name, side_df in (beside or {}).items()
        }
        side_tables = dict(manifest.sides)
        if from_quarantine:
            del side_tables[_QUARANTINE]
        for name, (side_df, paths) in side_writes.items():
            _, existing_paths = side_tables.get(name, (None, []))
            side_tables[name] = side_df.schema.jsonValue(), [*existing_paths, *paths]
        self._publish(
            replace(manifest, paths=[*manifest.paths, *valid_paths], sides=side_tables),
            notes,
        )
        self.rows_written += valid_count
        self.rows_quarantined += invalid_count

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
        combiners: Combiners | None = None,
    ) -> DataFrame:
        """Upsert `rows` using merge-on-read and return the newly written rows.

        By default, `rows` must be unique on `keys`, and each row replaces the stored row with the
        same key. With `combiners`, stored and incoming rows are aggregated to one row per key.
        """
        rows = combine_by_key(rows, keys, combiners) if combiners else rows
        manifest = replace(self._accepting(rows, keys), combiners=combiners or {})
        # Sort by key so that reads filtering on a few keys can skip most of each file.
        path, row_count = self._write(rows.sortWithinPartitions(*keys))
        written_df = self._scan(manifest.schema, [path])
        if not combiners:
            require_unique(written_df, keys)
        if row_count or not self.exists:
            updates = {
                "paths": [*manifest.paths, path],
                "sizes": [*manifest.sizes, row_count],
            }
            manifest = self._folded(replace(manifest, **updates))
        self._publish(manifest, notes)
        self.rows_written += row_count
        return written_df

    def compact(self, after_writes: int = 1) -> None:
        """Rewrite the data appended since the last compaction into evenly sized files.

        This is a no-op until `after_writes` commits have accumulated, and for keyed tables,
        which are compacted during merges.
        """
        if self.keys or self.version - self._now.compacted_in < after_writes:
            return

        def compact_paths(schema: dict, paths: Sequence[str]) -> list[str]:
            recent_paths = _paths_written_after(self._now.compacted_in, paths)
            if len(recent_paths) < 2:
                return list(paths)
            path, _ = self._write(self._scan(schema, recent_paths).hint("rebalance"))
            return [*sorted(set(paths) - set(recent_paths)), path]

        paths = compact_paths(self._now.schema, self._now.paths)
        side_tables = {
            name: (entry[0], compact_paths(*entry))
            for name, entry in self._now.sides.items()
        }
        self._publish(
            replace(
                self._now, paths=paths, sides=side_tables, compacted_in=self.version + 1
            )
        )

    def as_one_folder(self) -> str:
        """Return a single Parquet directory for an unkeyed table, rewriting it if necessary."""
        paths = self._now.paths
        if len(paths) != 1 or paths[0] != _get_commit_dir(paths[0]):
            self.replace(self.read())
        return self._folder.child(self._now.paths[0])

    def as_query(self) -> str:
        """Return Spark SQL that reads a keyed table's current snapshot directly from Parquet."""
        escaped_paths = (
            self._folder.child(path).replace("`", "``") for path in self._now.paths
        )
        return self._overlay(
            self._now, [f"parquet.`{location}`" for location in escaped_paths]
        )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and failed runs; deletable once readers finish."""
        data_dirs = [f"data/{name}" for name in self._folder.entries("data")]
        side_paths = (path for _, paths in self._now.sides.values() for path in paths)
        in_use = set(map(_get_commit_dir, [*self._now.paths, *side_paths]))
        in_use.update(_paths_written_after(self.version, data_dirs))
        return [self._folder.child(path) for path in data_dirs if path not in in_use]

    def _folded(self, manifest: _VersionManifest) -> _VersionManifest:
        paths, sizes = manifest.paths, manifest.sizes
        for start in range(len(paths) - 1):
            if sum(sizes[start + 1 :]) >= sizes[start]:
                path, size = paths[-1], sizes[-1]
                if size < sizes[start] or not self._supersedes(
                    manifest, path, paths[start:-1]
                ):
                    merged_df = self._rows(manifest, paths[start:]).hint("rebalance")
                    path, size = self._write(
                        merged_df.sortWithinPartitions(*manifest.keys)
                    )
                return replace(
                    manifest, paths=[*paths[:start], path], sizes=[*sizes[:start], size]
                )
        return manifest

    def _supersedes(
        self, manifest: _VersionManifest, path: str, older_paths: Sequence[str]
    ) -> bool:
        """Check whether `path` replaces every row in `older_paths`, reading only key columns."""
        if manifest.combiners:
            return False
        old_df, new_df = (
            self._scan(manifest.schema, paths) for paths in (older_paths, [path])
        )
        return not filter_by_keys(old_df, new_df, manifest.keys, "left_anti").count()

    def _rows(self, manifest: _VersionManifest, paths: Sequence[str]) -> DataFrame:
        if not manifest.keys or len(paths) == 1:
            return self._scan(manifest.schema, paths)
        layers = {
            f"layer{n}": self._scan(manifest.schema, [path])
            for n, path in enumerate(paths)
        }
        return self._spark.sql(
            self._overlay(manifest, [f"{{{name}}}" for name in layers]), **layers
        )

    @staticmethod
    def _overlay(manifest: _VersionManifest, layers: Sequence[str]) -> str:
        schema = StructType.fromJson(manifest.schema)
        return merge_layers_sql(layers, schema, manifest.keys, manifest.combiners)

    def _accepting(self, rows: DataFrame, keys: Sequence[str] = ()) -> _VersionManifest:
        """Validate a write's schema and keys against the table and return a manifest with them."""
        if self.exists:
            stored_schema = StructType.fromJson(self._now.schema).simpleString()
            if (incoming_schema := rows.schema.simpleString()) != stored_schema:
                raise ValueError(
                    f"{self.location} holds {stored_schema}, not {incoming_schema}"
                )
            if list(keys) != list(self.keys):
                raise ValueError(
                    f"{self.location} has the keys {self.keys}, not {keys}"
                )
        return replace(self._now, schema=rows.schema.jsonValue(), keys=list(keys))

    def _scan(self, schema: dict, paths: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*map(self._folder.child, paths))

    def _new_path(self) -> str:
        return f"data/{self.version + 1}-{uuid4().hex}"

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        path = self._new_path()
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            self._folder.child(path)
        )
        return path, observation.get["rows"]

    def _publish(
        self, manifest: _VersionManifest, notes: CommitMetadata | None = None
    ) -> None:
        manifest = replace(manifest, notes={**self.notes, **(notes or {})})
        with self._folder.draft() as staging_path:
            self._folder.write_text(staging_path, json.dumps(asdict(manifest)))
            self._folder.publish(staging_path, _manifest_path(self.version + 1))
        self._now, self.version = manifest, self.version + 1
