"""Running aggregates and as-of joins over per-key time series.

A window partitioned by key sorts all of a key's rows in one task. For skewed keys, the time range
is split into slices of roughly equal row count: each slice of a key is scanned independently, and
only one aggregate row per slice is combined across slices. Slice boundaries are quantiles of the
data, so even a burst within one second is distributed evenly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.functions.times import MICROSECOND, time_bucket
from aerostrata.operators.incremental import filter_by_keys
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.unions import union_by_name
from aerostrata.sinks.scratch import materialize_and_count

# A task scans this many rows in about a second, which is less than the overhead of slicing them.
ROWS_PER_SLICE = 250_000
_SLICE_COLUMN = "_slice"


def _partition_by_time_slice(
    rows: DataFrame, keys: Sequence[str], time_col: str, num_slices: int
) -> DataFrame:
    """Repartition the rows by `_SLICE_COLUMN`, a struct of the key and time quantile bucket."""
    discretizer = QuantileDiscretizer(
        numBuckets=num_slices,
        relativeError=0.1 / num_slices,
        inputCol="_tick",
        outputCol="_span",
    )
    with_ticks = rows.withColumn("_tick", time_bucket(F.col(time_col), MICROSECOND))
    slice_key = F.struct(
        F.struct(*keys).alias("key"), F.col("_span").cast("int").alias("span")
    )
    sliced = (
        discretizer.fit(with_ticks)
        .transform(with_ticks)
        .select(*rows.columns, slice_key.alias(_SLICE_COLUMN))
    )
    return sliced.repartition(
        max(num_slices, rows.sparkSession.sparkContext.defaultParallelism),
        _SLICE_COLUMN,
    )


def _preceding_window(
    group: Sequence[str], order_col: str, reverse: bool
) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(
        F.desc(order_col) if reverse else F.asc(order_col)
    )
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timelines:
    """Time-ordered window scans over rows that are unique on the keys and a non-null timestamp."""

    _keys: Sequence[str]
    _time: str
    # The rows of non-skewed keys, followed by the time-sliced rows of skewed keys, if any.
    _parts: Sequence[DataFrame]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], time_col: str) -> Self:
        """Materialize and count the rows, and time-slice keys that exceed `ROWS_PER_SLICE`."""
        rows, row_count = materialize_and_count(rows, "timelines")
        if row_count > ROWS_PER_SLICE:
            key_counts = rows.groupBy(*keys).count()
            skewed_keys, num_skewed = materialize_and_count(
                key_counts.filter(F.col("count") > ROWS_PER_SLICE), "long-keys"
            )
            if num_skewed:
                non_skewed = filter_by_keys(rows, skewed_keys, keys, "left_anti")
                skewed = filter_by_keys(rows, skewed_keys, keys, "left_semi")
                num_slices = row_count // ROWS_PER_SLICE + 1
                return cls(
                    keys,
                    time_col,
                    [
                        non_skewed,
                        _partition_by_time_slice(skewed, keys, time_col, num_slices),
                    ],
                )
        return cls(keys, time_col, [rows])

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return union_by_name(part.drop(_SLICE_COLUMN) for part in self._parts)

    def with_previous(self, name: str, value: Column, reverse: bool = False) -> Self:
        """Add the last non-null `value` before each row, or the first after it if `reverse`."""
        value_time = F.when(value.isNotNull(), F.col(self._time))
        return self._scanned(
            name,
            value,
            running=lambda column: F.last(column, ignorenulls=True),
            per_slice=(F.min_by if reverse else F.max_by)(value, value_time),
            result=F.coalesce,
            reverse=reverse,
        )

    def with_running_count(self, name: str, condition: Column) -> Self:
        """Add a per-key running count of rows matching `condition`, including the current row.

        With a condition that is always true this is the row number.
        """
        increment = F.when(condition, 1)
        return self._scanned(
            name,
            increment,
            running=F.sum,
            per_slice=F.sum(increment),
            result=lambda *preceding: sum(
                map(F.zeroifnull, preceding), F.zeroifnull(increment)
            ),
        )

    def _scanned(
        self,
        name: str,
        value: Column,
        *,
        running: Callable[[Column], Column],
        per_slice: Column,
        result: Callable[..., Column],
        reverse: bool = False,
    ) -> Self:
        """Add a column derived from the `running` aggregate of `value` over the preceding rows.

        `result` receives that aggregate within the row's own slice and, for sliced keys, a second
        argument: the running aggregate of the `per_slice` totals of the preceding slices.
        """

        def scan_part(part: DataFrame) -> DataFrame:
            if _SLICE_COLUMN not in part.columns:
                preceding_agg = running(value).over(
                    _preceding_window(self._keys, self._time, reverse)
                )
                return part.withColumn(name, result(preceding_agg))
            preceding_slices = _preceding_window(
                [f"{_SLICE_COLUMN}.key"], f"{_SLICE_COLUMN}.span", reverse
            )
            cross_slice_agg = running(F.col("_carried")).over(preceding_slices)
            slice_totals = part.groupBy(_SLICE_COLUMN).agg(per_slice.alias("_carried"))
            in_slice_agg = running(value).over(
                _preceding_window([_SLICE_COLUMN], self._time, reverse)
            )
            joined = part.join(
                slice_totals.withColumn("_carried", cross_slice_agg), _SLICE_COLUMN
            )
            return joined.withColumn(
                name, result(in_slice_agg, F.col("_carried"))
            ).drop("_carried")

        return replace(self, _parts=[scan_part(part) for part in self._parts])


def _join_asof(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    asof_time: Column,
    columns: Sequence[str],
    reverse: bool,
) -> DataFrame:
    """Find the matching event once per distinct key and as-of time, then join back to the facts."""
    timed_facts = facts.withColumn("_instant", asof_time)
    fact_times = timed_facts.select(*keys, "_instant", F.lit(True).alias("_asked"))
    event_rows = events.select(
        *keys, F.col(columns[0]).alias("_instant"), F.struct(*columns).alias("_event")
    )
    tie_breaker = F.min if reverse else F.max
    timeline = (
        fact_times.unionByName(event_rows, allowMissingColumns=True)
        .groupBy(*keys, "_instant")
        .agg(tie_breaker("_event").alias("_event"), F.max("_asked").alias("_asked"))
        .filter(F.col("_instant").isNotNull())
    )
    matches = (
        Timelines.of(timeline, keys, "_instant")
        .with_previous("_other", F.col("_event"), reverse)
        .rows.filter("_asked")
        .select(*keys, "_instant", F.coalesce("_event", "_other").alias("_event"))
    )
    return join_lookup(timed_facts, matches, [*keys, "_instant"]).select(
        *facts.columns, "_event.*"
    )


def join_latest(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each fact to the `columns` of its key's latest event at or before its `time_col`.

    The first of `columns` is the event timestamp; ties go to the greatest remaining values.
    """
    return _join_asof(facts, events, keys, F.col(time_col), columns, reverse=False)


def join_next(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each fact to the `columns` of its key's first event strictly after its `time_col`.

    The first of `columns` is the event timestamp; ties go to the smallest remaining values.
    """
    next_microsecond = F.col(time_col) + F.lit(MICROSECOND)
    return _join_asof(facts, events, keys, next_microsecond, columns, reverse=True)
