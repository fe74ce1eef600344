"""Read corpus tables and materialize intermediate results so that they survive executor loss."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.session import with_defaults
from aerostrata.sinks.files import Folder
from aerostrata.sinks.scratch import materialized

_WRITE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows hold entire documents, so batches with the default row count would be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, repartitioning a single-row-group file to spread it across tasks."""
    parent = Folder(spark, folder)
    filename = f"{name}.parquet"
    df = spark.read.parquet(parent.child(filename))
    if parent.is_file(filename) and parent.parquet_layout(filename).row_groups == 1:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the rows to shared scratch storage and return a DataFrame that reads them."""
    with with_defaults(rows.sparkSession, _WRITE_CONF):
        return materialized(rows, label)


def materialize_with_metric(
    rows: DataFrame, label: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute one aggregate over them during the write."""
    observation = Observation()
    table = stored(rows.observe(observation, aggregate.alias("value")), label)
    return table, observation.get["value"]


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Build a null-safe join key that sorts by `doc_id` and distinguishes texts sharing an id."""
    return F.struct("doc_id", F.xxhash64("doc_id", "text").alias("digest")).alias(
        "document"
    )
