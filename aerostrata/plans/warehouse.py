"""Incrementally build the silver and gold tables from bronze."""

import json
import logging
import time
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.incremental import filter_by_keys, filter_after_watermark
from aerostrata.operators.lookups import join_lookup, prefilter_history
from aerostrata.operators.screening import CleaningRules, ValidationResult
from aerostrata.plans.gold import TableReader
from aerostrata.plans.models import (
    GOLD_TABLES,
    MODELS,
    STAGES,
    STANDARD_BUILD,
    DerivedModel,
    SilverModel,
)
from aerostrata.plans.silver import normalize_departure_date
from aerostrata.session import run_concurrently
from aerostrata.sinks.database import Database
from aerostrata.sinks.files import Folder
from aerostrata.sinks.scratch import (
    materialize_and_count,
    materialized,
    new_scratch_path,
)
from aerostrata.sinks.table import Table
from aerostrata.sources.bronze import Bronze
from aerostrata.sources.declared import BATCH
from aerostrata.sources.files import FILES_PER_STEP

log = logging.getLogger(__name__)

LOAD_RUN = "load_run"
# Metadata key: the last version that changed the table's data rather than just its file layout.
_BUILD_RUN_KEY = "built_in"
# Metadata key: the version of the table's initial build or latest full refresh.
_START_RUN_KEY = "begun_in"
# Metadata key: the upstream silver versions that the table is known to have fully processed.
_UPSTREAM_STATE_KEY = "reflects"
# Sidecar datasets stored with a silver table.
LOADED_FILES = "loaded_files"
REJECTED_LINES = "rejected_lines"


@dataclass
class ModelRunResult:
    """The result for one model in a run report.

    `status` is 'built', 'up_to_date', 'failed' or 'not_reached'; `rows` counts the rows written.
    """

    model: str
    status: str = "not_reached"
    rows: int = 0
    seconds: float = 0.0
    details: dict[str, Any] = field(default_factory=dict)


class Warehouse:
    """Manages the silver and gold tables built from one bronze directory.

    A table that is not materialized acts as a view and is computed from its inputs on read. Any
    table or report can therefore run directly on bronze, and gets cheaper as more is materialized.

    Without a `location`, tables are written to a new directory in the shared scratch space.
    `lookback` sets how far before the watermark a booking fact refresh starts. With `changed_keys`,
    a refresh instead recomputes exactly the bookings and flights affected by new silver rows.
    `lineage` stores each row's `batch`, if it has one, and the `load_run` that wrote it.
    `repair_days` normalizes departure dates from topic sources before deriving keys from them.
    `bronze_expires` indicates that ingested files are intentionally deleted and never redelivered.
    """

    def __init__(
        self,
        bronze: Bronze,
        location: str | None = None,
        *,
        lookback: timedelta = timedelta(0),
        changed_keys: bool = False,
        lineage: bool = False,
        repair_days: bool = False,
        bronze_expires: bool = False,
    ):
        self.spark = bronze.spark
        self.bronze = bronze
        self._location = location
        self._lookback = lookback
        self._changed_keys = changed_keys
        self._lineage = lineage
        self._repair_days = repair_days
        self._bronze_expires = bronze_expires

    @classmethod
    def open(
        cls, spark: SparkSession, bronze_dir: str, location: str | None = None
    ) -> "Warehouse":
        """Open a warehouse with default settings."""
        return cls(Bronze(spark, bronze_dir), location)

    def path(self, name: str) -> str:
        """Return the path of a table, model or stream in this warehouse."""
        self._location = self._location or new_scratch_path(self.spark, "warehouse")
        return f"{self._location}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Read a model from storage, or compute it if not materialized. Defaults to all columns."""
        stored_df = self._stored(name, columns)
        return self.recomputed(name, *columns) if stored_df is None else stored_df

    def reusable_rows(self, name: str, *columns: str) -> DataFrame:
        """Like `rows`, but materialize computed results so repeated reads do not recompute them."""
        stored_df = self._stored(name, columns)
        return (
            materialized(self.recomputed(name, *columns), name)
            if stored_df is None
            else stored_df
        )

    def recomputed(self, name: str, *columns: str) -> DataFrame:
        """Compute the model in full from its current inputs, ignoring its stored rows."""
        model = MODELS[name]
        if isinstance(model, DerivedModel):
            return model.compute(self.rows, columns or model.columns)
        valid_df = self.screening(name).accepted
        if (
            columns
            and not model.reshapes
            and set(columns) <= set(model.rules().cleaned)
        ):
            return valid_df.select(*columns)
        result_df = model.finished(valid_df, self.rows)
        return result_df.select(*columns) if columns else result_df

    def screening(self, name: str, carry: Sequence[str] = ()) -> ValidationResult:
        """Validate all source rows of a silver model."""
        model = MODELS[name]
        return self.screen(
            model, self.bronze.read(model.source.name, to_parse=True), carry
        )

    def register_views(self, names: Collection[str] = STANDARD_BUILD) -> None:
        """Register each table's current snapshot as a same-named temp view for `spark.sql`."""
        for name in names:
            self.rows(name).createOrReplaceTempView(name)

    def publish(self, database: str, names: Collection[str] = GOLD_TABLES) -> None:
        """Publish the current snapshots of stored tables to the catalog for all its clients."""
        catalog = Database(self.spark, database, self.path("published"))
        for name in names:
            catalog.publish(name, self.table(name))

    def build(
        self,
        names: Collection[str] = STANDARD_BUILD,
        *,
        scope: Column | None = None,
        afresh: bool = False,
    ) -> list[ModelRunResult]:
        """Refresh the named tables and write a run report under `runs/`.

        Each table tracks its inputs and is skipped if they are unchanged, so a rerun after a
        failure builds only the unfinished tables. `scope` filters the rows that merges write,
        for example to a rolling window of departures. `afresh` forces a full refresh from all
        input data, for example after a rule change.
        """
        if unknown := set(names) - set(MODELS):
            raise ValueError(f"no such models: {', '.join(sorted(unknown))}")
        stages = [
            [ModelRunResult(m.name) for m in stage if m.name in names]
            for stage in STAGES
        ]
        results = [result for stage in stages for result in stage]
        reports_dir = Folder(self.spark, self.path("runs"))
        report_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}.json"
        try:
            for stage in stages:
                tasks = [
                    partial(self._refresh, result, scope, afresh) for result in stage
                ]
                run_concurrently(self.spark, tasks)
        finally:
            reports_dir.write_text(
                report_name, json.dumps(list(map(asdict, results)), indent=2)
            )
        return results

    def screen(
        self,
        model: SilverModel,
        raw_df: DataFrame,
        carry: Sequence[str],
        rules: CleaningRules | None = None,
    ) -> ValidationResult:
        """Validate raw rows with this warehouse's settings; `rules` overrides the model's rules."""
        if self._repair_days and model.source.topic:
            raw_df = normalize_departure_date(raw_df)
        return (rules or model.rules()).screen(raw_df, carry)

    def screened_rows(
        self,
        model: SilverModel,
        raw_df: DataFrame,
        table: Table,
        rules: CleaningRules | None = None,
    ) -> DataFrame:
        """Return the rows to append to a silver table together with the rows to quarantine."""
        carry = [BATCH] if self._has_lineage(table) and model.source.batched else []
        validation = self.screen(model, raw_df, carry, rules)
        if model.reshapes:
            df = model.finished(validation.accepted, self.rows)
            if model.distinct and table.exists:
                df = filter_by_keys(df, table.read(), df.columns, "left_anti")
            return df.unionByName(validation.evidence, allowMissingColumns=True)
        if not (model.parents and table.exists):
            return model.finished(validation.marked, self.rows)
        new_df, row_count = materialize_and_count(validation.marked, "new")
        return model.finished(
            new_df,
            lambda name, key, *columns: prefilter_history(
                self.rows(name, key, *columns), new_df, row_count, key
            ),
        )

    def stamped(
        self, rows: DataFrame, table: Table
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the rows, with `load_run` if lineage is enabled, and the next write's metadata."""
        run_id = table.notes.get(LOAD_RUN, 0) + 1
        output_df = (
            rows.withColumn(LOAD_RUN, F.lit(run_id))
            if self._has_lineage(table)
            else rows
        )
        start_version = table.notes.get(_START_RUN_KEY, table.version + 1)
        return output_df, {
            LOAD_RUN: run_id,
            _START_RUN_KEY: start_version,
            _BUILD_RUN_KEY: table.version + 1,
        }

    def _has_lineage(self, table: Table) -> bool:
        return self._lineage or (table.exists and LOAD_RUN in table.columns)

    def _stored(self, name: str, columns: Sequence[str]) -> DataFrame | None:
        if self._location is None or not (table := self.table(name)).exists:
            return None
        return (
            table.read().select(*columns)
            if columns
            else table.read().drop(BATCH, LOAD_RUN)
        )

    def _refresh(
        self, result: ModelRunResult, scope: Column | None, afresh: bool
    ) -> None:
        model = MODELS[result.model]
        start_time = time.monotonic()
        try:
            table = Table(self.spark, self.path(model.name), afresh=afresh)
            previous_version = table.version
            if isinstance(model, SilverModel):
                result.details = self._append_deliveries(model, table)
            else:
                result.details = self._recompute(model, table, scope)
            result.status = (
                "built" if table.version > previous_version else "up_to_date"
            )
            result.rows = table.rows_written
        except Exception as error:
            result.status, result.details = "failed", {"error": str(error)}
            raise
        finally:
            result.seconds = round(time.monotonic() - start_time, 3)
            log.info("%s", result)

    def _append_deliveries(self, model: SilverModel, table: Table) -> dict[str, Any]:
        source_name = model.source.name
        file_count = 0
        rejected_count = 0
        while True:
            loaded_files = table.read_beside(LOADED_FILES)
            batch = self.bronze.next_delivery(
                source_name, loaded_files, self._bronze_expires
            )
            if batch.names or not table.exists:
                sidecars = {LOADED_FILES: batch.listing}
                if batch.rejected is not None:
                    sidecars[REJECTED_LINES], line_count = materialize_and_count(
                        batch.rejected, "rejected"
                    )
                    rejected_count += line_count
                with self.bronze.explaining_mismatches(source_name):
                    df = self.screened_rows(model, batch.rows, table)
                    table.append_screened(*self.stamped(df, table), beside=sidecars)
            file_count += len(batch.names)
            if len(batch.names) < FILES_PER_STEP:
                error_counts = {
                    "quarantined": table.rows_quarantined,
                    REJECTED_LINES: rejected_count,
                }
                return {"new_deliveries": file_count, **error_counts}

    def _built_in(self, names: Collection[str]) -> dict[str, int | None]:
        return {name: self.table(name).notes.get(_BUILD_RUN_KEY) for name in names}

    def _recompute(
        self, model: DerivedModel, table: Table, scope: Column | None
    ) -> dict[str, Any]:
        use_changed_keys = bool(self._changed_keys and model.changes)
        use_watermark = bool(model.watermark and not use_changed_keys)
        versions = self._built_in(
            model.changes.tables if use_changed_keys else model.parents
        )
        inputs = {
            "parents": versions,
            "scope": model.key and str(scope),
            "lookback": use_watermark and str(self._lookback),
        }
        if all(versions.values()) and table.notes.get("inputs") == inputs:
            return {}
        if use_changed_keys:
            read_table = self._changed(model, table)
        else:
            read_table = (
                self._increment(model, table)
                if use_watermark and table.exists
                else self.rows
            )
        df, metadata = self.stamped(
            model.compute(read_table, model.columns + model.flags), table
        )
        metadata["inputs"] = inputs
        if model.key and scope is not None:
            df = df.filter(scope)
        elif use_changed_keys and all(versions.values()):
            metadata[_UPSTREAM_STATE_KEY] = versions
        observation = Observation()
        if model.flags:
            flag_counts = (F.count_if(flag).alias(flag) for flag in model.flags)
            df = df.observe(observation, *flag_counts).drop(*model.flags)
        if model.key:
            table.merge(df, [model.key], metadata)
        else:
            table.replace(df, metadata)
        return observation.get if model.flags else {}

    def _changed(self, model: DerivedModel, table: Table) -> TableReader:
        """Return a parent reader limited to changed keys, or unfiltered if others may be stale."""
        versions, keys_df, key_count = table.notes.get(_UPSTREAM_STATE_KEY), None, 0

        def read_appended(name: str, *columns: str) -> DataFrame:
            return (
                self.table(name).appended_since(versions[name]).select(*columns or "*")
            )

        def read_table(name: str, *columns: str) -> DataFrame:
            # A stored gold parent may lag behind the silver versions that this refresh records.
            df = (self.rows if name in model.changes.tables else self.recomputed)(
                name, *columns
            )
            if keys_df is None or model.key not in df.columns:
                return df
            df = prefilter_history(df, keys_df, key_count, model.key)
            is_driving_table = name == model.parents[0]
            return (
                join_lookup(df, keys_df, [model.key], "left_semi")
                if is_driving_table
                else df
            )

        # An upstream full refresh may have deleted rows, which cannot be detected from appends.
        if versions and all(
            self.table(name).notes.get(_START_RUN_KEY, 0) <= versions[name]
            for name in versions
        ):
            keys_df, key_count = materialize_and_count(
                model.changes.touched(read_appended, table.read()), "touched"
            )
        return read_table

    def _increment(self, model: DerivedModel, table: Table) -> TableReader:
        """Return a reader for rows after the watermark and the related rows of other parents."""
        watermark = model.watermark
        source_df = self.rows(watermark.parent, *watermark.columns)
        new_df, row_count = materialize_and_count(
            filter_after_watermark(
                source_df, table.read(), watermark.time, self._lookback
            ),
            "new",
        )

        def read_table(name: str, *columns: str) -> DataFrame:
            if name == watermark.parent:
                return new_df.select(*columns)
            df = self.rows(name, *columns)
            return (
                prefilter_history(df, new_df, row_count, model.key)
                if model.key in df.columns
                else df
            )

        return read_table
