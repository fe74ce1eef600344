"""Read archived Kafka records, and validate and decode message payloads."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.json_text import is_json, json_members, get_member_ignore_case
from aerostrata.operators.screening import Columns, with_parsed
from aerostrata.sinks.files import Folder
from aerostrata.sources.declared import TOPIC_SOURCES, Source
from aerostrata.sources.files import FileSet

TOPICS = tuple(source.topic for source in TOPIC_SOURCES)
MESSAGE_ID_COLUMNS = ("topic", "msg_partition", "msg_offset")
MESSAGE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key string, payload binary"
)
ARCHIVE = "flight_messages.parquet"
# Rejection reasons in order of precedence; only the first match is reported.
REJECTION_REASONS = (
    "unknown_topic",
    "no_payload",
    "bad_utf8",
    "bad_json",
    "not_object",
)
# Maps both topics' declared columns to their payload field names, with shared columns first.
FIELD_NAMES = {
    column: source.stored_name(column)
    for source in TOPIC_SOURCES
    for column in ("flight_number", "departure_date", *source.columns)
}


def _get_archive_files(spark: SparkSession, archive_dir: str) -> FileSet:
    return FileSet(spark, Folder(spark, archive_dir), ARCHIVE, MESSAGE_SCHEMA)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived Kafka records as a batch DataFrame."""
    return _get_archive_files(spark, archive_dir).read(to_parse=True)


def replay_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the archived Kafka records as a stream with the same columns as `read_kafka_stream`."""
    return _get_archive_files(spark, archive_dir).stream()


def _declared_field(column: str) -> Column:
    topics = [source.topic for source in TOPIC_SOURCES if column in source.columns]
    value = get_member_ignore_case(F.col("members"), FIELD_NAMES[column])
    return F.when(F.col("topic").isin(*topics), value)


@cache
def _decoding_steps(fields: tuple[str, ...]) -> list[Columns]:
    text, members = F.col("text"), F.col("members")
    reason = (
        F.when(~F.col("topic").isin(*TOPICS), "unknown_topic")
        .when(F.isnull("payload"), "no_payload")
        .when(text.isNull(), "bad_utf8")
        .when(
            members.isNull(), F.when(is_json(text), "not_object").otherwise("bad_json")
        )
    )
    return [
        {"text": F.try_validate_utf8(F.col("payload").cast("string"))},
        {"members": json_members(text)},
        {"reason": reason, **{column: _declared_field(column) for column in fields}},
    ]


def decode_messages(
    messages: DataFrame, fields: Iterable[str] = FIELD_NAMES
) -> DataFrame:
    """Add a rejection `reason` (null for valid records) and the requested payload fields.

    A field is null for records whose topic does not declare it.
    """
    return with_parsed(messages, *_decoding_steps(tuple(fields)))


def decode_topic_rows(messages: DataFrame, source: Source) -> DataFrame:
    """Return the valid records from the source's topic, with its declared columns added."""
    topic_messages = messages.filter(F.col("topic") == source.topic)
    return (
        decode_messages(topic_messages, source.columns)
        .filter(F.isnull("reason"))
        .drop("reason")
    )
