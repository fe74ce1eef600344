"""Pack pieces into as few training sequences as possible, using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so bins are planned from the length histogram, which
has at most `capacity` entries regardless of corpus size. The plan is therefore global, and
partitioning adds no slack. Spark numbers the pieces of each length and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.prefix_sums import prefix_sums

_PLACEMENT_COLUMNS = ["size", "first", "stop", "per_bin", "first_bin", "first_offset"]


def pack(
    pieces: DataFrame,
    capacity: int,
    order_by: Sequence[Column | str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack pieces by `length`, adding a `sequence_id` and a contiguous `offset` within it.

    Pieces of equal length are assigned to bins in `order_by` order; tied and duplicate rows each
    get their own slot. Pieces whose length is null or below 1 get nulls, and any piece longer than
    `capacity` raises ValueError. Existing columns with the output names are overwritten.
    Empty input gives an empty result.
    """
    ordered = prefix_sums(pieces, F.col("length"), [-F.zeroifnull("length"), *order_by])
    by_length = ordered.sums.filter("size > 0").groupBy(
        F.least("size", F.lit(capacity + 1))
    )
    histogram = dict(by_length.count().collect())
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    # The plan's size is bounded by a function of the capacity alone; see `plan_bins`.
    runs = np.array(list(_places(histogram, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(runs.T), _PLACEMENT_COLUMNS)
    )
    join_condition = F.expr(
        "piece.size = run.size AND position >= first AND position < stop"
    )
    joined = ordered.sums.alias("piece").join(
        F.broadcast(plan.alias("run")), join_condition, "left"
    )
    return ordered.attach(
        joined.selectExpr(
            "row_id",
            "first_bin + (position - first) div per_bin AS sequence_id",
            "first_offset + (position - first) % per_bin * run.size AS offset",
        )
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped = packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length), each with the number of bins that use it.

    Each bin is seeded with the longest remaining piece, so hard-to-fit pieces are not left until
    last (Fleszar and Hindi's MBS'), then filled with the combination that leaves the least slack.
    The pattern stays optimal while enough pieces remain, so it is applied in bulk. Afterwards, one
    of its lengths is either exhausted or reduced to fewer than `capacity` pieces and half its
    previous count, so there are O(capacity log capacity) iterations.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Select the pieces with the largest total within `capacity`, preferring lengths listed first.

    `reachable` is a bitset in which bit `s` is set if a subset of the pieces seen so far sums to
    `s`. Each length's count is split into groups of 1, 2, 4 and so on (binary decomposition),
    which can combine to form any smaller count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, available in histogram.items():
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    target = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _places(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the plan as position ranges over all pieces sorted by descending length."""
    lengths = sorted(histogram, reverse=True)
    next_position = dict(
        zip(lengths, accumulate((histogram[size] for size in lengths), initial=0))
    )
    first_bin = 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            first = next_position[length]
            next_position[length] += per_bin * num_bins
            yield length, first, next_position[length], per_bin, first_bin, offset
            offset += length * per_bin
        first_bin += num_bins
