"""Load the lines of delivered JSON and CSV files into Parquet tables for `Bronze`.

The `landing_lines` table has one row per line of a delivered file. Every stored row records its
source file and line number, which makes loading idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.lookups import join_lookup
from aerostrata.session import held
from aerostrata.sinks.files import Folder
from aerostrata.sinks.scratch import new_scratch_path
from aerostrata.sources.declared import BATCH, TEXT_FEEDS
from aerostrata.sources.files import FileSet
from aerostrata.sources.lines import LOADED, REJECTED, get_line_columns, parse_lines

LINE_SCHEMA = (
    "file_id bigint, line_no bigint, feed string, batch string, line_text string"
)
LINE_KEY = ["file_id", "line_no"]


def append_missing_lines(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Append rows with a new `LINE_KEY`, partitioned by batch if present, and return the table."""
    reader = df.sparkSession.read.schema(df.schema)
    if folder.has(name):
        file_ids_df = df.select("file_id").distinct()
        existing_df = join_lookup(
            reader.parquet(folder.child(name)), file_ids_df, ["file_id"], "left_semi"
        )
        df = df.join(existing_df, LINE_KEY, "left_anti")
    partition_cols = [BATCH] if BATCH in df.columns else []
    df.write.parquet(folder.child(name), mode="append", partitionBy=partition_cols)
    return reader.parquet(folder.child(name))


def load_feed(lines_df: DataFrame, feed: str, bronze_dir: str) -> DataFrame:
    """Append one feed's lines to its bronze table and return the table's declared columns.

    For JSON feeds, lines that are not a single well-formed object go to `rejected/<source>`.
    """
    source = TEXT_FEEDS[feed]
    verdict = F.col("verdict")
    folder = Folder(lines_df.sparkSession, bronze_dir)
    parsed_df = parse_lines(
        lines_df.filter(F.col("feed") == feed), source, F.col("line_no") == 1
    )
    # Partition paths cannot distinguish an empty batch from null, so also store it as a column.
    batch_cols = (
        [BATCH, F.col(BATCH).alias("delivered_batch")] if source.batched else []
    )

    def append_valid_rows(df: DataFrame) -> DataFrame:
        valid_df = df.filter(verdict == LOADED).select(
            *get_line_columns(source), *LINE_KEY, *batch_cols
        )
        return append_missing_lines(valid_df, folder, f"{source.name}.parquet")

    if source.file_format == "csv":
        stored_df = append_valid_rows(parsed_df)
    else:
        text_if_rejected = F.when(verdict == REJECTED, parsed_df.line_text)
        with held(parsed_df.withColumn("line_text", text_if_rejected)) as cached_df:
            rejected_df = cached_df.filter(verdict == REJECTED).select(
                *LINE_KEY, "line_text"
            )
            append_missing_lines(rejected_df, folder, f"rejected/{source.name}")
            stored_df = append_valid_rows(cached_df)
    return (
        stored_df.drop(BATCH)
        .withColumnRenamed("delivered_batch", BATCH)
        .select(*source.columns)
    )


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw lines of all feeds from the landing table."""
    file_set = FileSet(
        spark, Folder(spark, landing_dir), "landing_lines.parquet", LINE_SCHEMA
    )
    return file_set.read(to_parse=True)


def _load_landing_feed(
    feed: str, spark: SparkSession, landing_dir: str, bronze_dir: str | None
) -> DataFrame:
    location = bronze_dir or new_scratch_path(spark, "bronze")
    return load_feed(read_lines(spark, landing_dir), feed, location)


def bronze_payments_load(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load JSON payment records into `raw_payments`, partitioned by batch."""
    return _load_landing_feed("payment", spark, landing_dir, bronze_dir)


def bronze_coin_change_load(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load JSON exchange rate records into `raw_coin_change`."""
    return _load_landing_feed("coin_change", spark, landing_dir, bronze_dir)


def bronze_bookings_load(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load headerless CSV bookings into `raw_flight_booking`, partitioned by batch."""
    return _load_landing_feed("booking", spark, landing_dir, bronze_dir)


def bronze_flights_load(
    spark: SparkSession, landing_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Load CSV flight operations data into `raw_flights`, skipping each file's header."""
    return _load_landing_feed("flights", spark, landing_dir, bronze_dir)
