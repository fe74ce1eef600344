"""Read the two topics from a live Kafka broker. Requires Spark's Kafka connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.streaming.messages import TOPICS

SETTINGS_PREFIX = "spark.aerostrata.kafka."
CONNECTOR = "org.apache.spark:spark-sql-kafka-0-10_2.13"
# Default flush size, in records per topic.
FLUSH_RECORDS = 2000
# Maximum number of records per micro-batch when processing a backlog.
RECORDS_PER_TRIGGER = 100_000_000


@dataclass(frozen=True)
class Broker:
    """Kafka client properties, excluded from `repr` because they may contain credentials."""

    properties: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Broker":
        """Take every `spark.aerostrata.kafka.<property>` from the session's settings."""
        settings = spark.conf.getAll.items()
        return cls(
            {
                name.removeprefix(SETTINGS_PREFIX): value
                for name, value in settings
                if name.startswith(SETTINGS_PREFIX)
            }
        )

    def source_options(
        self, job_name: str, flush_records: int | None = None
    ) -> dict[str, str]:
        """Build options to read both topics from their earliest offsets, over TLS by default.

        Each job uses its own consumer group, `<group.id>-<job_name>`. With `flush_records`, a
        micro-batch waits up to a minute for that many records times the number of topics.
        """
        if "bootstrap.servers" not in self.properties:
            raise ValueError(
                f"set {SETTINGS_PREFIX}bootstrap.servers to reach the broker"
            )
        group_id = f"{self.properties.get('group.id', 'aerostrata')}-{job_name}"
        client_config = {
            "security.protocol": "SSL",
            **self.properties,
            "group.id": group_id,
        }
        options = {
            "subscribe": ",".join(TOPICS),
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "maxOffsetsPerTrigger": str(RECORDS_PER_TRIGGER),
            **{f"kafka.{name}": value for name, value in client_config.items()},
        }
        if flush_records:
            min_offsets = min(flush_records * len(TOPICS), RECORDS_PER_TRIGGER)
            options |= {
                "minOffsetsPerTrigger": str(min_offsets),
                "maxTriggerDelay": "1m",
            }
        return options


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the library's message schema, with timestamps in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        (F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch).alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def read_kafka_stream(
    spark: SparkSession, job_name: str, flush_records: int | None = None
) -> DataFrame:
    """Read both topics as one stream. Broker errors or lost offsets fail the streaming query."""
    options = Broker.from_session(spark).source_options(job_name, flush_records)
    try:
        return normalize_kafka_records(spark.readStream.load(format="kafka", **options))
    except AnalysisException as error:
        if "Failed to find data source" in str(error):
            raise RuntimeError(
                f"to read a broker, add the package {CONNECTOR}"
            ) from error
        raise
