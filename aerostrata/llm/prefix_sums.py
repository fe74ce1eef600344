"""Compute running totals over a whole table without moving it to a single partition."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.tables import materialize_with_metric, stored


class PrefixSums(NamedTuple):
    """Prefix sums over globally ordered rows.

    For each `row_id`, `sums` holds the row's `size`, its zero-based `position` and the exclusive
    prefix sum `before`. The full `rows` are stored under the same id and excluded from the sort.
    """

    rows: DataFrame
    sums: DataFrame
    total: int

    def attach(self, results: DataFrame) -> DataFrame:
        """Join `results` to the original rows on `row_id`, replacing columns of the same name."""
        result_cols = [name for name in results.columns if name != "row_id"]
        input_cols = self.rows.schema["row"].dataType.names
        retained_cols = [
            F.col("row")[name].alias(name)
            for name in input_cols
            if name.lower() not in result_cols
        ]
        return self.rows.join(results, "row_id").select(*retained_cols, *result_cols)


def prefix_sums(
    df: DataFrame, size: Column, order_by: Sequence[Column | str]
) -> PrefixSums:
    """Compute prefix sums of `size` by `order_by`, as per-partition sums plus partition offsets.

    Tied keys can be split across range partitions, so a hot key does not cause skew. Partitions
    are materialized before summing because resampling could change their boundaries.
    """
    indexed = df.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.struct(*order_by).alias("key"),
        size.cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    indexed, total = materialize_with_metric(
        indexed, "rows", F.zeroifnull(F.sum("size"))
    )
    partitioned = indexed.drop("row").repartitionByRange("key", "row_id")
    partitioned = partitioned.withColumn("part", F.spark_partition_id())
    partitioned, max_partition_id = materialize_with_metric(
        partitioned, "ranges", F.zeroifnull(F.max("part"))
    )

    # One row per partition keeps both the unpartitioned window and the broadcast small.
    totals = partitioned.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum("size").alias("sizes")
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in ("rows", "sizes")
        )
    )
    partition_window = Window.partitionBy("part").orderBy("key", "row_id")
    running_total = F.sum("size").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = (
        partitioned.repartitionById(max_partition_id + 1, "part")
        .join(F.broadcast(offsets), "part")
        .select(
            "row_id",
            "size",
            (F.col("rows") + F.row_number().over(partition_window) - 1).alias(
                "position"
            ),
            (F.col("sizes") + running_total - F.col("size")).alias("before"),
        )
    )
    return PrefixSums(indexed.select("row_id", "row"), sums, total)
