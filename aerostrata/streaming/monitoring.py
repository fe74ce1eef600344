"""Monitoring reports on the Kafka records archived in the bronze directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.json_text import json_member_types
from aerostrata.sources.declared import TOPIC_SOURCES, Source
from aerostrata.streaming.messages import decode_messages, read_archive


def _is_declared(source: Source) -> Column:
    field_pattern = "|".join(map(source.stored_name, source.columns))
    return (F.col("topic") == source.topic) & F.col("field_name").rlike(
        rf"(?i)^({field_pattern})\z"
    )


def message_field_census(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect schema drift."""
    valid_df = decode_messages(read_archive(spark, archive_dir), fields=()).filter(
        F.isnull("reason")
    )
    fields = F.inline(json_member_types(F.col("payload").cast("string")))
    return (
        valid_df.select("topic", "msg_time", fields)
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("declared", F.greatest(*map(_is_declared, TOPIC_SOURCES)))
    )


def topic_partition_health(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count archived records, missing offsets and producer retries per topic partition."""
    partition_keys = ["topic", "msg_partition"]
    # Compare payloads by hash to avoid shuffling their full contents.
    payload_stats = (
        read_archive(spark, archive_dir)
        .groupBy(*partition_keys, F.unhex(F.sha2("payload", 256)).alias("digest"))
        .agg(
            F.count("*").alias("copies"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_time").alias("last_sent"),
        )
    )
    record_count = F.sum("copies")
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    duplicate_count = F.when(F.isnull("digest"), 0).otherwise(F.col("copies") - 1)
    return payload_stats.groupBy(*partition_keys).agg(
        record_count.alias("records"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - record_count).alias("missing_offsets"),
        F.sum(duplicate_count).alias("repeated_payloads"),
        F.max("last_sent").alias("last_sent"),
    )
