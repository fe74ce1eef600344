"""Split an ordered table into contiguous, byte-balanced shards using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.prefix_sums import prefix_sums


def record_size(overhead: int = 16) -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus a fixed per-record overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + overhead


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it, both in `order_by` order.

    The cumulative byte range is split evenly, and each row goes to the shard containing its
    midpoint. Shard sizes therefore differ from the mean by at most the largest row size. A row
    larger than the mean shard size may leave an adjacent shard empty.

    Null keys sort first, and a null or negative size counts as 0. Tied and duplicate rows get
    consecutive slots in unspecified order. Input columns named `shard` or `slot` are replaced.
    Empty input returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    ordered = prefix_sums(df, F.greatest(size, F.lit(0)), order_by)
    doubled_midpoint = "2 * CAST(before AS DECIMAL(20)) + size"
    shard = F.expr(
        f"int(least(({doubled_midpoint}) * {shards} div {2 * ordered.total or 1}, {shards - 1}))"
    )
    sharded = ordered.sums.withColumn("shard", shard)
    # One row per shard, so this is small enough to broadcast.
    shard_starts = F.broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slots = sharded.join(shard_starts, "shard").selectExpr(
        "row_id", "shard", "position - first AS slot"
    )
    return ordered.attach(slots)


def write_shards(sharded: DataFrame, shards: int, output_path: str) -> None:
    """Write each shard as one Parquet file sorted by slot; `output_path` must not already exist."""
    sorted_df = sharded.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
