"""Tests for exactly-once topic ingestion across failures and shutdowns."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event, Thread
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamReader

from aerostrata.plans.warehouse import Warehouse
from aerostrata.sinks.files import Folder
from aerostrata.sources.declared import CHECK_IN_TOPIC, UPDATES_TOPIC
from aerostrata.streaming import ingest
from aerostrata.streaming.broker import Broker, normalize_kafka_records
from aerostrata.streaming.messages import replay_archive
from tests.support import (
    at,
    to_multiset,
    make_check_in,
    append_raw_files,
    make_message,
    update,
)


@pytest.fixture
def archive(tmp_path):
    return lambda *records: append_raw_files(
        tmp_path / "archive", flight_messages=records
    )


@pytest.fixture
def bronze(tmp_path):
    return tmp_path / "bronze"


def offsets(df) -> list[int]:
    return sorted(row.msg_offset for row in df.collect())


def test_every_record_is_landed_or_rejected_with_raw_payload(spark, archive, bronze):
    # The malformed payloads are synthetic.
    reason_by_payload = {
        None: "no_payload",
        b"\xff{}": "bad_utf8",
        b"{} x": "bad_json",
        b"[]": "not_object",
    }
    archive_path = archive(
        *(
            make_message(offset, payload)
            for offset, payload in enumerate(reason_by_payload)
        ),
        make_message(4, b"{}", topic="other"),
        make_message(5, b" {} "),
        make_message(
            6, b'{"ID": 17, "flight number": " QV1", "status": "x", "seat": "1A"}'
        ),
    )
    landed_df = ingest.stream_ingest_topics(spark, archive_path, str(bronze))
    parsed_fields = to_multiset(
        landed_df, "msg_offset", "id", "flight_number", "status"
    )
    assert parsed_fields == to_multiset(
        [(5, None, None, None), (6, "17", " QV1", None)]
    )
    ingested_at = at(landed_df.first().ingestion_timestamp).replace(tzinfo=UTC)
    assert abs(datetime.now(UTC) - ingested_at) < timedelta(minutes=10)

    rejected_df = ingest.read_rejected(spark, str(bronze)).select("payload", "reason")
    assert dict(rejected_df.collect()) == {**reason_by_payload, b"{}": "unknown_topic"}
    stored_table = pq.read_table(bronze / CHECK_IN_TOPIC)
    assert any(
        b'"seat": "1A"' in payload for payload in stored_table["payload"].to_pylist()
    )


def test_files_are_snappy_compressed_and_capped_at_flush_size(spark, archive, bronze):
    archive_path = archive(
        *(make_message(offset, make_check_in()) for offset in range(7)),
        make_message(7, update()),
    )
    ingest.build_ingestion_job(
        replay_archive(spark, archive_path), str(bronze), flush_records=3
    ).catch_up()
    for topic, row_counts in {CHECK_IN_TOPIC: [1, 3, 3], UPDATES_TOPIC: [1]}.items():
        footers = list(
            map(pq.read_metadata, bronze.glob(f"{topic}/2025-03-10/*/*.parquet"))
        )
        assert sorted(footer.num_rows for footer in footers) == row_counts
        assert footers[0].row_group(0).column(0).compression == "SNAPPY"


def test_partially_failed_flush_recovers_without_duplicates(
    spark, archive, bronze, monkeypatch
):
    archive_path = archive(make_message(0, make_check_in()))
    ingest.stream_ingest_topics(spark, archive_path, str(bronze))
    archive(
        make_message(1, make_check_in()),
        make_message(2, update()),
        make_message(3, None),
    )
    original_publish = Folder.publish

    def fail_on_updates(folder, staged_file, name):
        if name.startswith(UPDATES_TOPIC):
            raise OSError("storage is unreachable")
        original_publish(folder, staged_file, name)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish", fail_on_updates)
        ingest.stream_ingest_topics(spark, archive_path, str(bronze))
    assert offsets(ingest.read_landed(spark, str(bronze))) == [0, 1]

    for _ in range(2):
        assert offsets(
            ingest.stream_ingest_topics(spark, archive_path, str(bronze))
        ) == [0, 1, 2]
    assert offsets(ingest.read_rejected(spark, str(bronze))) == [3]
    expected_summary = [(CHECK_IN_TOPIC, 0, 2, 2, 0, 1), (UPDATES_TOPIC, 0, 1, 1, 2, 2)]
    assert to_multiset(
        ingest.summarize_landed_offsets(spark, str(bronze))
    ) == to_multiset(expected_summary)
    assert not list(bronze.glob("_draft*"))


def test_service_flushes_pending_records_on_shutdown(spark, archive, bronze):
    job = ingest.build_ingestion_job(
        replay_archive(spark, archive(make_message(0, make_check_in()))), str(bronze)
    )
    shutdown = Event()

    def send_last_record_and_stop():
        deadline = monotonic() + 60
        while not (bronze / CHECK_IN_TOPIC).exists() and monotonic() < deadline:
            sleep(0.05)
        archive(make_message(1, make_check_in()))
        shutdown.set()

    Thread(target=send_last_record_and_stop).start()
    job.serve(shutdown, every="1 day")
    assert offsets(ingest.read_landed(spark, str(bronze))) == [0, 1]


def test_warehouse_loads_each_flush_exactly_once(spark, archive, bronze, tmp_path):
    warehouse = Warehouse.open(spark, str(bronze), str(tmp_path / "warehouse"))
    for offset in range(2):
        ingest.stream_ingest_topics(
            spark, archive(make_message(offset, make_check_in(offset))), str(bronze)
        )
        warehouse.build(["silver_check_in"])
    assert to_multiset(warehouse.rows("silver_check_in", "booking_id")) == {
        ("0",): 1,
        ("1",): 1,
    }


def test_broker_options_use_session_config_and_default_to_tls(spark):
    # The address and password are dummy values.
    properties = {
        "bootstrap.servers": "broker.invalid:9093",
        "ssl.key.password": "made-up",
    }
    session = spark.newSession()
    for name, value in properties.items():
        session.conf.set(f"spark.aerostrata.kafka.{name}", value)
    broker = Broker.from_session(session)
    expected = {
        **{f"kafka.{name}": value for name, value in properties.items()},
        "kafka.security.protocol": "SSL",
        "kafka.group.id": "aerostrata-ingestion",
        "subscribe": f"{CHECK_IN_TOPIC},{UPDATES_TOPIC}",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "minOffsetsPerTrigger": "4000",
    }
    assert broker.source_options("ingestion", 2000).items() >= expected.items()
    assert "made-up" not in repr(broker)
    with pytest.raises(ValueError, match="bootstrap.servers"):
        Broker.from_session(spark).source_options("ingestion")


def test_kafka_records_are_normalized_to_archive_schema(spark, archive):
    kafka_df = spark.sql(
        "SELECT binary('QV1') key, binary('{}') value, 't' topic, 3 partition, 7L offset,"
        " TIMESTAMP '2025-03-09 02:30:00Z' timestamp"
    )
    normalized_df = normalize_kafka_records(kafka_df)
    assert normalized_df.dtypes == replay_archive(spark, archive()).dtypes
    assert normalized_df.first() == ("t", 3, 7, at("2025-03-09 02:30"), "QV1", b"{}")


def test_ingestion_passes_broker_options_and_fails_without_connector(
    spark, archive, monkeypatch
):
    session = spark.newSession()
    load_calls = []
    original_load = DataStreamReader.load
    # The address is a dummy value.
    session.conf.set("spark.aerostrata.kafka.bootstrap.servers", "broker.invalid:9093")

    def load_without_connector(reader, **options):
        load_calls.append(options)
        return original_load(reader, format="kafka")

    monkeypatch.setattr(DataStreamReader, "load", load_without_connector)
    with pytest.raises(
        RuntimeError, match="add the package org.apache.spark:spark-sql-kafka"
    ):
        ingest.broker_live_ingest(session, archive(), flush_records=5)
    options = Broker.from_session(session).source_options("ingestion", 5)
    assert load_calls == [{"format": "kafka", **options}]


def test_service_stops_on_source_failure_and_resumes_on_restart(spark, archive, bronze):
    archive_path = archive(make_message(0, make_check_in()))
    ingest.broker_live_ingest(spark, archive_path, str(bronze))
    # Simulate an outage by temporarily corrupting the next source file.
    source_file = Path(
        archive(make_message(1, make_check_in())),
        "flight_messages.parquet/part-1.parquet",
    )
    original_bytes = source_file.read_bytes()
    source_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        ingest.broker_live_ingest(spark, archive_path, str(bronze), shutdown=Event())
    source_file.write_bytes(original_bytes)
    offset_summary_df = ingest.broker_live_ingest(spark, archive_path, str(bronze))
    assert offset_summary_df.collect() == [(CHECK_IN_TOPIC, 0, 2, 2, 0, 1)]
