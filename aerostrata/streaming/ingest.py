"""Ingest the two topics into bronze: one Parquet directory each, and one for rejected records.

Each micro-batch is written in one pass to hidden staging directories, which are then renamed to
`<day>/flush-<stream>-<number>` using the date of its latest record. Readers therefore see only
complete flushes, files are never overwritten, and a retried micro-batch skips the directories it
already published. The output is plain Parquet alongside any existing files, with no transaction
log that other engines would need to support.
"""

import logging
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.times import format_iso_date
from aerostrata.sinks.files import Folder
from aerostrata.sinks.scratch import new_scratch_path
from aerostrata.sources.declared import TOPIC_SOURCES
from aerostrata.streaming.broker import FLUSH_RECORDS, Broker, read_kafka_stream
from aerostrata.streaming.messages import (
    FIELD_NAMES,
    MESSAGE_SCHEMA,
    MESSAGE_ID_COLUMNS,
    REJECTION_REASONS,
    decode_messages,
    replay_archive,
)
from aerostrata.streaming.runner import MicroBatch, StreamJob

log = logging.getLogger(__name__)

_REJECTED = "rejected"
# Output directories for each topic and for rejected records.
_FOLDERS = {
    **{source.topic: source.folder for source in TOPIC_SOURCES},
    _REJECTED: "rejected/flight_messages",
}


def _to_bronze_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to bronze rows, keeping the raw payload to preserve undeclared fields."""
    utc_now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    route = F.when(F.isnull("reason"), F.col("topic")).otherwise(_REJECTED)
    return (
        decode_messages(messages)
        .withColumns({"ingestion_timestamp": utc_now.cast("string"), "route": route})
        .withColumnsRenamed(FIELD_NAMES)
    )


def land(
    bronze: Folder, flush_records: int, messages: DataFrame, batch: MicroBatch
) -> None:
    """Write a micro-batch of Kafka records to bronze, skipping any output already published."""
    rejection_metrics = Observation()
    date_metrics = Observation()
    rejection_counts = (
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in REJECTION_REASONS
    )
    latest_date = F.coalesce(
        format_iso_date(F.max("msg_time")), F.lit("undated")
    ).alias("day")
    bronze_df = (
        _to_bronze_rows(messages)
        .observe(rejection_metrics, *rejection_counts)
        .observe(date_metrics, latest_date)
    )
    writer = bronze_df.write.options(
        maxRecordsPerFile=flush_records, compression="snappy"
    )
    with bronze.draft() as staging_dir:
        writer.parquet(bronze.child(staging_dir), partitionBy="route")
        flush_dir = (
            f"{date_metrics.get['day']}/flush-{batch.stream_id}-{batch.number:08d}"
        )
        for route, folder in _FOLDERS.items():
            if bronze.has(f"{staging_dir}/route={route}") and not bronze.has(
                f"{folder}/{flush_dir}"
            ):
                bronze.publish(f"{staging_dir}/route={route}", f"{folder}/{flush_dir}")
    if any(rejection_metrics.get.values()):
        log.warning("%s skipped records: %s", flush_dir, rejection_metrics.get)


def build_ingestion_job(
    messages: DataFrame, bronze_dir: str, flush_records: int = FLUSH_RECORDS
) -> StreamJob:
    """Build a job that writes Kafka records to bronze, at most `flush_records` per file."""
    bronze = Folder(messages.sparkSession, bronze_dir)
    checkpoint = bronze.child("checkpoints/ingestion")
    return StreamJob(messages, checkpoint, partial(land, bronze, flush_records))


def _read_flushed_files(
    spark: SparkSession, bronze_dir: str, schema: str, *routes: str
) -> DataFrame:
    bronze = Folder(spark, bronze_dir)
    paths = [
        bronze.child(_FOLDERS[route]) for route in routes if bronze.has(_FOLDERS[route])
    ]
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_landed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read both topics' ingested records; columns specific to one topic are null for the other."""
    string_columns = [*FIELD_NAMES.values(), "ingestion_timestamp"]
    schema = ", ".join(
        [MESSAGE_SCHEMA, *(f"`{name}` string" for name in string_columns)]
    )
    bronze_df = _read_flushed_files(
        spark, bronze_dir, schema, *(source.topic for source in TOPIC_SOURCES)
    )
    return bronze_df.select(*MESSAGE_ID_COLUMNS, *string_columns).toDF(
        *MESSAGE_ID_COLUMNS, *FIELD_NAMES, "ingestion_timestamp"
    )


def summarize_landed_offsets(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Summarize ingested offsets per topic partition; more rows than offsets means duplicates."""
    return (
        read_landed(spark, bronze_dir)
        .groupBy("topic", "msg_partition")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("min_offset"),
            F.max("msg_offset").alias("max_offset"),
        )
    )


def read_rejected(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read rejected records with their raw payload and rejection reason, ready for replay."""
    return _read_flushed_files(
        spark, bronze_dir, f"{MESSAGE_SCHEMA}, reason string", _REJECTED
    )


def _ingest_archive(
    spark: SparkSession,
    archive_dir: str,
    bronze_dir: str | None,
    flush_records: int = FLUSH_RECORDS,
) -> str:
    location = bronze_dir or new_scratch_path(spark, "bronze")
    build_ingestion_job(
        replay_archive(spark, archive_dir), location, flush_records
    ).catch_up()
    return location


def stream_ingest_topics(
    spark: SparkSession,
    archive_dir: str,
    bronze_dir: str | None = None,
    flush_records: int = FLUSH_RECORDS,
) -> DataFrame:
    """Ingest the archived Kafka records and return all accepted records in bronze."""
    return read_landed(
        spark, _ingest_archive(spark, archive_dir, bronze_dir, flush_records)
    )


def broker_live_ingest(
    spark: SparkSession,
    archive_dir: str,
    bronze_dir: str | None = None,
    shutdown: Event | None = None,
    flush_records: int = FLUSH_RECORDS,
) -> DataFrame:
    """Ingest from the broker in the session config and return a summary of ingested offsets.

    With a `shutdown` event, run continuously until it is set; otherwise stop after processing all
    available records. If the session has no Kafka settings, replay the archive instead.
    """
    if Broker.from_session(spark).properties:
        messages = read_kafka_stream(spark, "ingestion", flush_records)
    else:
        log.warning("no broker is configured; replaying the archive in %s", archive_dir)
        messages = replay_archive(spark, archive_dir)
    location = bronze_dir or new_scratch_path(spark, "bronze")
    job = build_ingestion_job(messages, location, flush_records)
    if shutdown is None:
        job.catch_up()
    else:
        job.serve(shutdown)
    return summarize_landed_offsets(spark, location)


def stream_rejected_messages(
    spark: SparkSession, archive_dir: str, bronze_dir: str | None = None
) -> DataFrame:
    """Ingest the archived Kafka records and return the rejected ones with their reasons."""
    rejected = read_rejected(spark, _ingest_archive(spark, archive_dir, bronze_dir))
    payload_bytes = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return rejected.select(*MESSAGE_ID_COLUMNS, "msg_time", "reason", payload_bytes)
