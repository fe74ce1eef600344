"""Deduplication state that live tables persist across micro-batches to avoid double counting.

Messages can arrive days late and be retried after any delay, yet each must be counted once. A
watermark would evict state too early, and without one Spark's state store would have to hold the
entire feed. Previously seen rows are instead stored as Parquet, partitioned into buckets such as
the event date, and each micro-batch reads only the buckets that its own rows fall into.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.incremental import filter_by_keys
from aerostrata.operators.lookups import prefilter_history
from aerostrata.sinks.files import Folder
from aerostrata.streaming.runner import MicroBatch


def day_bucket(time_column: str) -> Column:
    """Bucket a timestamp column by days since the Unix epoch, mapping nulls to bucket 0."""
    return F.zeroifnull(F.unix_date(F.col(time_column).cast("date")))


def deduplicate_across_batches(
    batch_df: DataFrame, bucket: Column, location: str, batch: MicroBatch
) -> DataFrame:
    """Return distinct rows not seen in earlier micro-batches, and store them under `location`.

    `bucket` is an integer derived deterministically from a row's values. `batch_df` is read
    several times, so it should be cached. A retried micro-batch ignores the state it wrote
    itself, and therefore returns the same rows.
    """
    spark = batch_df.sparkSession
    state_folder = Folder(batch_df.sparkSession, location)
    bucket_counts = dict(batch_df.groupBy(bucket).count().collect())
    bucket_dirs = filter(
        state_folder.has, (f"shelf={bucket_id}" for bucket_id in bucket_counts)
    )
    distinct_df = batch_df.distinct().withColumn(
        "digest", F.xxhash64(*batch_df.columns)
    )
    batch_metadata = {"micro_batch": F.lit(batch.number).cast("long")}
    state_df = spark.read.schema(
        distinct_df.withColumns(batch_metadata).schema
    ).parquet(*map(state_folder.child, bucket_dirs))
    history_df = state_df.filter(F.col("micro_batch") < batch.number)
    candidates_df = prefilter_history(
        history_df, distinct_df, sum(bucket_counts.values()), "digest"
    )
    new_df = filter_by_keys(distinct_df, candidates_df, batch_df.columns, "left_anti")
    bucketed_df = new_df.withColumns({**batch_metadata, "shelf": bucket}).hint(
        "rebalance", "shelf"
    )
    bucketed_df.write.parquet(location, mode="append", partitionBy="shelf")
    return new_df.drop("digest")
