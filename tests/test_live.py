"""Test that streaming table results are independent of micro-batch boundaries and failures."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from aerostrata.sinks.table import Table
from aerostrata.streaming import jobs, live
from aerostrata.streaming.runner import MicroBatch
from aerostrata.streaming.state import day_bucket, deduplicate_across_batches
from tests.support import (
    at,
    to_multiset,
    make_check_in,
    append_raw_files,
    make_df,
    make_message,
    make_payment,
    update,
)

STREAMING_SOURCES = ("flight_messages", "raw_updates", "raw_payments")


def test_alerts_update_when_either_join_side_arrives_late(spark, tmp_path):
    def ingest_and_get_alerts(*payloads):
        append_raw_files(
            tmp_path, flight_messages=[make_message(0, payload) for payload in payloads]
        )
        alerts_df = jobs.stream_cancellation_alerts(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
        return {row.booking_id: row.cancelled_at for row in alerts_df.collect()}

    assert ingest_and_get_alerts(make_check_in("1")) == {}
    assert ingest_and_get_alerts(update("Cancelled", "09:00")) == {
        "1": at("2025-03-10 09:00")
    }
    expected_alerts = dict.fromkeys("12", at("2025-03-10 07:00"))
    assert (
        ingest_and_get_alerts(make_check_in("2"), update("Cancelled", "07:00"))
        == expected_alerts
    )


def test_small_files_are_compacted_during_streaming(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live, "COMPACT_AFTER_WRITES", 3)
    for status in "ABC":
        append_raw_files(
            tmp_path, raw_updates=[update(status), update(update_time="soon")]
        )
        updates_df = jobs.stream_silver_updates(
            spark, str(tmp_path), str(tmp_path / "tables")
        )
    assert (to_multiset(updates_df, "status"), len(updates_df.inputFiles())) == (
        to_multiset("ABC"),
        1,
    )
    assert (
        Table(spark, f"{tmp_path}/tables/live_updates").read_quarantine().count() == 3
    )


def test_deduplication_drops_late_duplicates_and_reads_only_matching_day_bucket(
    tmp_path,
):
    def deduplicate_batch(batch_id: int, *days: str | None):
        batch_df = make_df("time timestamp_ntz", [(day and at(day),) for day in days])
        return deduplicate_across_batches(
            batch_df, day_bucket("time"), str(tmp_path), MicroBatch("test", batch_id)
        )

    assert (
        deduplicate_batch(0, "2025-01-01", "2025-01-01", "2025-01-02", None).count()
        == 3
    )
    for _ in ("a run that dies", "its repeat"):
        assert deduplicate_batch(1, "2025-09-01", None).collect() == [
            (at("2025-09-01"),)
        ]
    retried_df = deduplicate_batch(2, "2025-01-01")
    assert retried_df.isEmpty() and len(retried_df.inputFiles()) == 1


def test_new_payments_do_not_rewrite_stored_totals(spark, large_bronze, tmp_path):
    bronze_path = append_raw_files(tmp_path, raw_payments=[])
    tables_path = str(tmp_path / "tables")
    shutil.copy(
        f"{large_bronze}/raw_payments.parquet", tmp_path / "raw_payments.parquet"
    )
    before_df = jobs.stream_payment_totals(spark, bronze_path, tables_path)
    max_booking_id = before_df.agg({"booking_id": "max"}).first()[0]
    append_raw_files(
        bronze_path, raw_payments=[make_payment(max_booking_id - i) for i in range(20)]
    )
    after_df = jobs.stream_payment_totals(spark, bronze_path, tables_path)
    assert (
        spark.read.parquet(
            *set(after_df.inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 20
    )
    payment_counts = [
        totals_df.agg({"payments": "sum"}).first()[0]
        for totals_df in (before_df, after_df)
    ]
    assert payment_counts[1] == payment_counts[0] + 20


def test_stream_rejects_table_not_written_from_its_checkpoint(spark, tmp_path):
    Table(spark, f"{tmp_path}/tables/live_updates").append(make_df("id int", [(1,)]))
    append_raw_files(tmp_path, raw_updates=[update()])
    with pytest.raises(
        StreamingQueryException, match="not written from this stream's checkpoint"
    ):
        jobs.stream_silver_updates(spark, str(tmp_path), str(tmp_path / "tables"))
