"""Test that each bronze row is loaded into silver exactly once, or the build reports why not."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aerostrata.plans import warehouse as building
from aerostrata.plans.warehouse import LOADED_FILES, REJECTED_LINES, Warehouse
from aerostrata.sources import declared, files, landing
from aerostrata.sources.bronze import AmbiguousSourceError, Bronze, SchemaMismatchError
from aerostrata.sources.files import SourceFileChangedError
from aerostrata.sources.intake import read_rejected_lines, ingest_text_feeds
from aerostrata.streaming import ingest, jobs
from tests.support import (
    to_multiset,
    make_check_in,
    append_raw_files,
    make_landing_lines,
    make_message,
    make_payment,
    put,
    make_rate,
    update,
)

RATE_LINE = '{"date_used": "2025-3-1", "ILS_to_USD": 0.25, "ILS_to_EUR": 0.2}'
PAYMENT_LINE = json.dumps(make_payment())
# Synthetic malformed JSON: a truncated line, one with trailing junk and one with single quotes.
MALFORMED_LINES = [
    PAYMENT_LINE[:-9],
    f"{PAYMENT_LINE} junk",
    "{'payment_id': 'PAY-A-10001', 'payment_data': '{}'}",
]


@pytest.fixture
def bronze(tmp_path) -> Path:
    """Create a bronze directory whose path requires URI escaping."""
    (tmp_path / "a bronze+").mkdir()
    return tmp_path / "a bronze+"


@pytest.fixture
def warehouse(spark, bronze, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(bronze), str(tmp_path / "warehouse"))


def write_file(path: Path, *records: dict) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records)), path)


def test_renamed_column_in_first_file_fails_entire_load(spark, bronze, warehouse):
    renamed = {
        name.replace("flight_number", "flight"): value
        for name, value in update().items()
    }
    write_file(bronze / "raw_updates.parquet/part-0.parquet", *[renamed] * 5)
    append_raw_files(bronze, raw_updates=[update()])
    with pytest.raises(
        SchemaMismatchError, match="part-0.parquet: 'flight_number'.* missing"
    ):
        warehouse.build(["silver_updates"])
    assert not warehouse.table("silver_updates").exists
    with pytest.raises(
        StreamingQueryException, match="column is missing.*part-0.parquet"
    ):
        jobs.stream_silver_updates(spark, str(bronze))

    write_file(bronze / "raw_updates.parquet/part-0.parquet", *[update()] * 5)
    assert warehouse.build(["silver_updates"])[0].rows == 6


def test_topic_feed_unions_raw_table_with_ingested_messages(spark, bronze, warehouse):
    write_file(bronze / "raw_check_in.parquet", make_check_in("old"))
    append_raw_files(
        bronze,
        flight_messages=[
            make_message(offset, make_check_in("new")) for offset in range(3)
        ],
    )
    warehouse.build(["silver_check_in"])
    ingest.stream_ingest_topics(spark, str(bronze), str(bronze))
    warehouse.build(["silver_check_in"])
    assert to_multiset(warehouse.rows("silver_check_in", "booking_id")) == {
        ("old",): 1,
        ("new",): 3,
    }


def test_feed_with_both_text_files_and_raw_table_is_rejected(spark, bronze, warehouse):
    put(bronze / "coin-change/a.json", RATE_LINE)
    warehouse.build(["silver_coin_change"])
    append_raw_files(bronze, landing_lines=make_landing_lines("coin_change", RATE_LINE))
    landing.bronze_coin_change_load(spark, str(bronze), str(bronze))
    with pytest.raises(
        AmbiguousSourceError, match="raw_coin_change.parquet and coin-change"
    ):
        warehouse.build(["silver_coin_change"])
    assert warehouse.rows("silver_coin_change").count() == 2


def test_new_file_in_loaded_batch_is_appended(spark, bronze, warehouse):
    for file_id in (1, 2):
        append_raw_files(
            bronze,
            landing_lines=make_landing_lines(
                "payment", PAYMENT_LINE, file_id=file_id, batch="b1"
            ),
        )
        landing.bronze_payments_load(spark, str(bronze), str(bronze))
        assert warehouse.build(["silver_payments"])[0].rows == 1
    assert jobs.stream_payment_totals(spark, str(bronze)).count() == 1


def test_loaded_file_is_immutable_and_removal_requires_bronze_expires(
    spark, bronze, warehouse
):
    loaded_file = bronze / "raw_updates.parquet/first.parquet"
    write_file(loaded_file, update())
    warehouse.build(["silver_updates"])
    write_file(loaded_file, update(), update("Delayed"))
    with pytest.raises(SourceFileChangedError, match="first.parquet"):
        warehouse.build(["silver_updates"])
    loaded_file.rename(loaded_file.with_name("second.parquet"))
    with pytest.raises(SourceFileChangedError, match="first.parquet"):
        warehouse.build(["silver_updates"])
    lenient_warehouse = Warehouse(
        warehouse.bronze, warehouse.path(""), bronze_expires=True
    )
    assert lenient_warehouse.build(["silver_updates"])[0].rows == 2


def test_file_backlog_is_loaded_in_chunks(bronze, warehouse, monkeypatch):
    for module in (files, building):
        monkeypatch.setattr(module, "FILES_PER_STEP", 2)
    for _ in range(3):
        append_raw_files(bronze, raw_coin_change=[make_rate()])
    [result] = warehouse.build(["silver_coin_change"])
    table = warehouse.table("silver_coin_change")
    assert (result.rows, table.version, table.read_beside(LOADED_FILES).count()) == (
        6,
        2,
        3,
    )


def test_json_directory_load_quarantines_malformed_lines(bronze, warehouse):
    put(bronze / "payment/batch=b1/a.json", "\n".join([PAYMENT_LINE, *MALFORMED_LINES]))
    [result] = warehouse.build(["silver_payments"])
    assert (result.rows, result.details[REJECTED_LINES]) == (1, 3)
    rejected_df = warehouse.table("silver_payments").read_beside(REJECTED_LINES)
    assert to_multiset(rejected_df) == to_multiset(
        ("payment/batch=b1/a.json", line) for line in MALFORMED_LINES
    )


def test_csv_directory_is_parsed_like_landing_lines(spark, bronze, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "64",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    put(bronze / "booking/batch=b%2F1/a.csv", 'x,,,,,D_D\r\n\ufeffa,"b,""c"""\r\n\r\n')
    put(bronze / "flights/a.csv", "row\n" * 100)
    read = Bronze(spark, str(bronze)).read
    bookings = to_multiset(
        read("raw_flight_booking"), "row_date", "booking_id", "batch"
    )
    assert bookings == {("\ufeffa", 'b,"c"', "b/1"): 1}
    assert read("raw_flights").count() == 99


def test_ingestion_records_each_file_exactly_once(
    spark, bronze, warehouse, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "inbox"

    def run_ingestion() -> dict:
        return {
            row.file: row[2:]
            for row in ingest_text_feeds(spark, str(landing_dir), str(bronze)).collect()
        }

    def simulate_crash(*_):
        raise OSError("the process dies here")

    put(
        first_file := landing_dir / "payment/batch=b1/a.json",
        "\n".join([PAYMENT_LINE, " ", *MALFORMED_LINES]),
    )
    run_ingestion()
    put(landing_dir / "payment/batch=b1/b.json", first_file.read_text())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files.Folder, "publish", simulate_crash)
        run_ingestion()
    put(landing_dir / "flights/a.csv", "\nd,QV1\n")
    os.utime(first_file, (1, 1))
    assert run_ingestion() == {
        "payment/batch=b1/a.json": ("b1", 1, 1, 3, 1),
        "payment/batch=b1/b.json": ("b1", 3, 1, 3, 1),
        "flights/a.csv": (None, 3, 1, 0, 1),
    }
    assert warehouse.build(["silver_payments"])[0].rows == 2
    assert read_rejected_lines(spark, str(bronze), declared.PAYMENTS).count() == 6

    put(first_file, first_file.read_text().replace("10001", "10002"))
    with pytest.raises(SourceFileChangedError, match="payment/batch=b1/a.json"):
        run_ingestion()
