"""Tests for bronze file reads, catalog registration and ingestion from the landing zone."""

import json
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerostrata.plans.warehouse import Warehouse
from aerostrata.sources import declared, landing
from aerostrata.sources.bronze import Bronze, SchemaMismatchError
from aerostrata.sources.catalog import BronzeCatalog
from tests.support import (
    to_multiset,
    append_raw_files,
    make_df,
    make_landing_lines,
    make_payment,
    put,
    make_rate,
    update,
    write_bronze,
)

# Synthetic values that text formats tend to corrupt on a round trip.
EDGE_CASE_STRINGS = [
    *("\ufeffmarked", " padded\t", 'say "hi", ok', "two\nlines", "cr\r\nlf", "end\r"),
    *("back\\", "#x", "שלום😀"),
]


@pytest.fixture
def catalog(spark, tmp_path):
    return BronzeCatalog(
        spark, f"bronze_{uuid4().hex}", str(tmp_path), quoted_line_breaks=True
    )


def test_text_files_are_read_with_declared_schemas(spark, tmp_path):
    put(
        tmp_path / "payment/batch=2025-03-03/a.json",
        '{"payment_id": "P", "extra": 1}\n',
    )
    put(
        tmp_path / "coin-change/a.json",
        '{"date_used": "d", "ILS_to_USD": 0.5, "ils_to_eur": 1}',
    )
    put(tmp_path / "booking/batch=007/a.csv", 'd,1,2,"A, B"\n')
    put(tmp_path / "flights/a.csv", "any,names\nd,QV1\n")
    reader = Bronze(spark, str(tmp_path))
    assert to_multiset(reader.read("raw_payments")) == {
        ("P", None, None, "2025-03-03"): 1
    }
    assert to_multiset(reader.read("raw_coin_change")) == {("d", 0.5, None): 1}
    assert to_multiset(reader.read("raw_flight_booking"), "destination", "batch") == {
        ("A, B", "007"): 1
    }
    assert to_multiset(reader.read("raw_flights"), "row_date", "flight_number") == {
        ("d", "QV1"): 1
    }


def test_registered_sources_preserve_special_characters(catalog, tmp_path):
    for source in declared.SOURCES.values():
        rows = [
            [0.5 if name in source.numeric else text for name in source.columns]
            for text in EDGE_CASE_STRINGS
        ]
        source_df = make_df(source.name, [*rows, {"batch": "b"}])
        source_df = source_df.toDF(*source.schema(as_stored=True).names)
        if source.topic:
            source_df = source_df.selectExpr("'now' AS ingestion_timestamp", "*")
        writer = source_df.coalesce(1).write.partitionBy(
            ["batch"] if source.batched else []
        )
        writer.options(**source.options).save(
            str(tmp_path / source.folder), source.file_format
        )
    catalog.register_all()
    totals = {row[:2]: row[2:] for row in catalog.control_totals().collect()}
    value_count = len(EDGE_CASE_STRINGS)
    char_count = sum(map(len, EDGE_CASE_STRINGS))
    assert len(totals) == sum(
        len(source.columns) for source in declared.SOURCES.values()
    )
    assert totals.pop(("raw_coin_change", "ils_to_usd")) == (
        value_count + 1,
        value_count,
        0,
    )
    assert totals.pop(("raw_coin_change", "ils_to_eur")) == (
        value_count + 1,
        value_count,
        0,
    )
    for (_, column), actual in totals.items():
        assert actual == (
            value_count + 1,
            value_count + (column == "batch"),
            char_count + (column == "batch"),
        )


def test_sync_adds_new_batch_partitions_and_keeps_existing_ones(catalog, tmp_path):
    source = declared.PAYMENTS
    line = json.dumps(make_payment()) + "\n"
    put(tmp_path / "payment/batch=a/1.json", line * 2)
    catalog.register(source)
    assert catalog.sync(source) == ["a"]
    put(tmp_path / "payment/batch=b%2Fc/1.json", line)
    assert catalog.read(source).count() == 2
    assert catalog.sync(source) == ["b/c"]
    assert catalog.sync(source) == []
    assert dict(catalog.batch_sizes(source).collect()) == {"a": 2, "b/c": 1}


def test_next_delivery_returns_only_new_files(spark, tmp_path):
    reader = Bronze(spark, append_raw_files(tmp_path, raw_updates=[update("first")]))
    loaded_files_df = reader.next_delivery("raw_updates", None).listing
    new_updates = pa.Table.from_pylist([update("second")])
    pq.write_table(new_updates, tmp_path / "raw_updates.parquet/late [1] {a}.parquet")
    delivery = reader.next_delivery("raw_updates", loaded_files_df)
    assert to_multiset(delivery.rows, "status") == {("second",): 1}
    empty_delivery = reader.next_delivery(
        "raw_updates", loaded_files_df.union(delivery.listing)
    )
    assert empty_delivery.names == [] and empty_delivery.rows.isEmpty()


@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        (make_rate(usd="0.25"), "'ils_to_usd' is declared double but is string"),
        ({"day": "2025-03-01"}, "'date_used' is declared string but is missing"),
    ],
)
def test_build_raises_on_schema_mismatch(spark, tmp_path, stored, complaint):
    pq.write_table(pa.Table.from_pylist([stored]), tmp_path / "raw_coin_change.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        Warehouse.open(spark, str(tmp_path)).build(["silver_coin_change"])


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Bronze(spark, str(tmp_path)).next_delivery("raw_updates", None)


def test_repartitioning_single_file_for_parsing_preserves_rows(spark, large_bronze):
    reader = Bronze(spark, large_bronze)
    repartitioned_df = reader.read("raw_check_in", to_parse=True)
    assert to_multiset(repartitioned_df) == to_multiset(reader.read("raw_check_in"))


def test_landing_lines_are_loaded_or_rejected_exactly_once(spark, tmp_path):
    valid_line = json.dumps(make_payment())
    # The truncated line is synthetic test data.
    first_batch = make_landing_lines(
        "payment", valid_line, valid_line, "", valid_line[:20], batch="b1"
    )
    landing_dir = write_bronze(tmp_path / "landing", landing_lines=first_batch)
    bronze = tmp_path / "bronze"
    landing.bronze_payments_load(spark, landing_dir, str(bronze))
    append_raw_files(
        landing_dir,
        landing_lines=make_landing_lines(
            "payment", valid_line, "[]", file_id=2, batch="b2"
        ),
    )
    payments_df = landing.bronze_payments_load(spark, landing_dir, str(bronze))

    assert to_multiset(payments_df, "batch") == {("b1",): 2, ("b2",): 1}
    assert to_multiset(Bronze(spark, str(bronze)).read("raw_payments")) == to_multiset(
        payments_df
    )
    assert len(list(bronze.glob("raw_payments.parquet/batch=b[12]"))) == 2
    rejected_df = spark.read.parquet(str(bronze / "rejected/raw_payments"))
    assert to_multiset(rejected_df) == to_multiset(
        [(1, 4, valid_line[:20]), (2, 2, "[]")]
    )


def test_csv_parsing_handles_special_characters_long_fields_and_extra_columns(
    spark, tmp_path
):
    long_field = 'a"",' * 20_000
    lines = ["\ufeffa,\uffffb", f'"{long_field}",b' + ",surplus" * 30_000]
    landing_dir = append_raw_files(
        tmp_path, landing_lines=make_landing_lines("booking", *lines)
    )
    actual = to_multiset(
        landing.bronze_bookings_load(spark, landing_dir), "row_date", "booking_id"
    )
    assert actual == to_multiset([("\ufeffa", "\uffffb"), ('a",' * 20_000, "b")])
