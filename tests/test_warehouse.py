"""Tests for incremental warehouse builds: appends, merges, watermarks, failures and restarts."""

import json
from datetime import timedelta
from decimal import Decimal
from hashlib import md5
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aerostrata.plans.models import MODELS, SILVER_MODELS, STAGES, STANDARD_BUILD
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import quality
from aerostrata.sources.bronze import Bronze
from tests.support import (
    at,
    to_multiset,
    make_booking,
    make_check_in,
    append_raw_files,
    make_flight_report,
    make_payment,
    make_scheduled_flight,
    make_rate,
    update,
    write_bronze,
)


@pytest.fixture
def bronze(tmp_path) -> str:
    """Write bronze data for one flight with one amended booking, two USD payments and two check-ins."""
    return write_bronze(
        tmp_path / "bronze",
        raw_payments=[make_payment(currency="USD"), make_payment(currency="USD")],
        raw_flight_booking=[
            make_booking(price="10.55"),
            make_booking(booking_date="2025-02-01"),
        ],
        raw_coin_change=[make_rate(usd=0.5), make_rate(usd=0.274)],
        raw_flight_schedule=[
            make_scheduled_flight(),
            make_scheduled_flight(departuretime="6:00", airline="A"),
        ],
        raw_flights=[
            make_flight_report(),
            make_flight_report(fuel_consumption=None, crew_members="9"),
        ],
        raw_check_in=[
            make_check_in("0010001"),
            make_check_in(check_in_time="11:00 AM"),
        ],
        raw_updates=[update("delayed", "09:00"), update("Boarding", "08:00")],
    )


@pytest.fixture
def warehouse(spark, bronze, tmp_path):
    return lambda **options: Warehouse(
        Bronze(spark, bronze), f"{tmp_path}/warehouse", **options
    )


def status_by_model(outcomes) -> dict[str, str]:
    return {outcome.model: outcome.status for outcome in outcomes}


def test_build_deduplicates_by_key_and_is_idempotent(spark, bronze, warehouse):
    assert status_by_model(warehouse().build()) == dict.fromkeys(
        STANDARD_BUILD, "built"
    )
    assert status_by_model(warehouse().build()) == dict.fromkeys(
        STANDARD_BUILD, "up_to_date"
    )

    warehouse().register_views()
    flight_id = md5(b"QV1_2025-03-10").hexdigest()
    departure_time = at("2025-03-10 12:00")
    schedule = (flight_id, "QV1", departure_time, "AAA", "BBB", "QUILL AIR")
    status = ("DELAYED", at("2025-03-10 09:00"), departure_time)
    expected_flight = (*schedule, 4, 2000, Decimal("4.5"), 5, *status)
    assert spark.sql("SELECT * FROM gold_flights").collect() == [expected_flight]
    times = (at("2025-03-01 10:00"), at("2025-03-10 09:30"))
    expected_booking = (
        10001,
        1,
        flight_id,
        2,
        "USD",
        *times,
        Decimal("38.50"),
        2,
        150,
        215,
        "BBB",
    )
    assert spark.sql("SELECT * FROM gold_booking").collect() == [expected_booking]

    append_raw_files(bronze, raw_updates=[update(None, "10:00")])
    rebuilt = {
        name
        for name, status in status_by_model(warehouse().build()).items()
        if status == "built"
    }
    assert rebuilt == {"silver_updates", "gold_updates", "gold_flights", "gold_booking"}
    assert to_multiset(warehouse().rows("gold_flights", "status")) == {(None,): 1}
    assert warehouse().rows("gold_updates").count() == 3


def test_batches_are_appended_and_quarantined_once(bronze, warehouse):
    def load():
        [outcome] = warehouse(lineage=True).build(["silver_payments"])
        return outcome.rows, outcome.details["quarantined"]

    assert load() == (2, 0)
    malformed_payment = make_payment(
        amount="12,50", payment_date="soon", batch="a-late"
    )
    null_id_payment = make_payment(payment_id=None, batch="c")
    append_raw_files(
        bronze,
        raw_payments=[make_payment(batch="a-late"), malformed_payment, null_id_payment],
    )
    assert [load(), load()] == [(1, 1), (0, 0)]

    table = warehouse().table("silver_payments")
    assert to_multiset(table.read(), "batch", "load_run") == {
        ("b1", 1): 2,
        ("a-late", 2): 1,
    }
    [quarantined_row] = table.read_quarantine().collect()
    assert {
        name: quarantined_row[name] for name in malformed_payment
    } == malformed_payment
    assert quarantined_row.source_name == "raw_payments"
    assert quarantined_row.reason == "unreadable payment_date, payment_data"


def test_invalid_rate_is_quarantined_without_dropping_valid_rate_for_same_date(
    bronze, warehouse
):
    append_raw_files(
        bronze, raw_coin_change=[make_rate("2025-3-2", usd=1e-9), make_rate("someday")]
    )
    warehouse().build(["silver_coin_change"])
    table = warehouse().table("silver_coin_change")
    second_day_df = table.read().filter("day(change_date) = 2")
    assert to_multiset(second_day_df, "currency_type", "coin_value") == {("EUR", 5): 1}
    reasons = [("unreadable ils_to_usd",), ("unreadable date_used",)]
    assert to_multiset(table.read_quarantine(), "reason") == to_multiset(reasons)


def test_schedule_is_deduplicated_across_loads(bronze, warehouse):
    warehouse().build(["silver_flight_schedule"])
    reformatted_duplicate = make_scheduled_flight(
        flightnumber="qv-1", departuredate="10/3/2025"
    )
    append_raw_files(
        bronze,
        raw_flight_schedule=[
            reformatted_duplicate,
            make_scheduled_flight(flightnumber="QV2"),
        ],
    )
    [outcome] = warehouse().build(["silver_flight_schedule"])
    assert (outcome.rows, warehouse().rows("silver_flight_schedule").count()) == (1, 3)


@pytest.mark.parametrize(
    ("repair_days", "status"), [(False, "DELAYED"), (True, "CANCELLED")]
)
def test_nonstandard_date_matches_flight_only_with_repair_days(
    bronze, warehouse, repair_days, status
):
    append_raw_files(
        bronze, raw_updates=[update("Cancelled", "11:00", departure_date="10-03-2025")]
    )
    warehouse(repair_days=repair_days).build(["silver_updates"])
    assert to_multiset(warehouse().rows("gold_flights", "status")) == {(status,): 1}


def test_rolling_merge_leaves_flights_outside_window_unchanged(bronze, warehouse):
    april_departure = {"departure_date": "2025-04-10"}
    append_raw_files(
        bronze, raw_flight_schedule=[make_scheduled_flight(departuredate="2025-04-10")]
    )
    warehouse().build(["gold_flights"])
    append_raw_files(
        bronze,
        raw_updates=[
            update("Cancelled", "11:00"),
            update("Cancelled", **april_departure),
        ],
    )
    warehouse().build(["gold_flights"], scope=F.month("departure_date") >= 4)
    flights_df = (
        warehouse().rows("gold_flights").select(F.month("departure_date"), "status")
    )
    assert dict(flights_df.collect()) == {3: "DELAYED", 4: "CANCELLED"}


@pytest.mark.parametrize(
    ("lookback_days", "kept", "drift"),
    [
        (
            0,
            {10001: (2, 1), 10004: (0, 2)},
            {10001: "stale", 10002: "missing", 10003: "missing"},
        ),
        (14, {10001: (3, 2), 10002: (0, 2), 10004: (0, 2)}, {10003: "missing"}),
    ],
)
def test_watermark_and_lookback_determine_refreshed_bookings(
    spark, bronze, warehouse, tmp_path, lookback_days, kept, drift
):
    def refresh_bookings(**options):
        wh = warehouse(lookback=timedelta(days=lookback_days), lineage=True)
        wh.build(["gold_booking"], **options)
        bookings_df = wh.rows(
            "gold_booking", "booking_id", "num_of_payments", "load_run"
        )
        return {row[0]: row[1:] for row in bookings_df.collect()}

    def get_drift():
        drift_df = quality.gold_booking_drift(spark, bronze, f"{tmp_path}/warehouse")
        return dict(drift_df.select("booking_id", "drift").collect())

    refresh_bookings()
    append_raw_files(
        bronze,
        raw_payments=[make_payment(currency="USD", batch="b2")],
        raw_flight_booking=[
            make_booking(10002, batch="b2"),
            make_booking(10003, booking_date="2025-02-15T10:00:00", batch="b2"),
            make_booking(10004, booking_date="2025-03-01T10:00:01", batch="b2"),
        ],
    )
    assert refresh_bookings() == kept
    assert get_drift() == drift
    assert len(refresh_bookings(afresh=True)) == 4
    assert get_drift() == {}


def test_changed_keys_mode_recomputes_only_affected_bookings(
    spark, bronze, warehouse, tmp_path
):
    def ingest_and_get_load_runs(changed_keys: bool = True, **sources) -> list[int]:
        append_raw_files(bronze, **sources)
        wh = warehouse(changed_keys=changed_keys, lineage=True)
        wh.build([*MODELS["gold_booking"].changes.tables, "gold_booking"])
        bookings_df = wh.rows("gold_booking", "booking_id", "load_run")
        return [load_run for _, load_run in sorted(bookings_df.collect())]

    new_bookings = [
        make_booking(10002),
        make_booking(10003, f_n="QV2"),
        make_booking(10004),
    ]
    assert (
        ingest_and_get_load_runs(
            raw_flight_booking=new_bookings, raw_check_in=[make_check_in("10005")]
        )
        == [1] * 4
    )
    schedule = [make_scheduled_flight(), make_scheduled_flight(flightnumber="QV2")]
    assert ingest_and_get_load_runs(
        raw_coin_change=[make_rate(usd=0.1)], raw_flight_schedule=schedule
    ) == [2, 1, 2, 1]
    late_data = {
        "raw_flight_booking": [make_booking(10005)],
        "raw_payments": [make_payment(10002)],
    }
    assert ingest_and_get_load_runs(changed_keys=False, **late_data) == [2, 1, 2, 1]
    assert ingest_and_get_load_runs() == [2, 4, 2, 1, 4]
    assert quality.gold_booking_drift(spark, bronze, f"{tmp_path}/warehouse").isEmpty()


def test_changed_keys_mode_recomputes_only_affected_flights(spark, tmp_path):
    schedule = [
        make_scheduled_flight(flightnumber=f"QV{number}") for number in range(1, 6)
    ]
    bronze_dir = write_bronze(
        tmp_path / "feeds",
        raw_flight_schedule=schedule[:4],
        raw_flight_booking=[
            make_booking(10001, f_n="QV2"),
            make_booking(10002, f_n="QV5"),
        ],
        raw_flights=[
            make_flight_report(flight_number="QV2"),
            make_flight_report(flight_number="QV5"),
        ],
        raw_updates=[update("Delayed", "09:00", flight_number="QV4")],
    )
    wh = Warehouse(Bronze(spark, bronze_dir), changed_keys=True, lineage=True)
    model_names = [*MODELS["gold_flights"].changes.tables, "gold_flights"]
    wh.build([*model_names, "gold_updates"])
    # Each source changes one flight. QV1 is only a redelivered duplicate, and QV9 is not scheduled.
    append_raw_files(
        bronze_dir,
        raw_flight_booking=[
            make_booking(10003, f_n="QV2"),
            make_booking(10004, f_n="QV9"),
        ],
        raw_flights=[make_flight_report(flight_number="QV3")],
        raw_updates=[update("Boarding", "10:00", flight_number="QV4")],
        raw_flight_schedule=[schedule[0], schedule[4]],
    )
    assert wh.build(model_names)[-1].rows == 4
    recomputed_df = wh.table("gold_flights").read().filter("load_run = 2")
    assert to_multiset(recomputed_df, "flight_number") == to_multiset(
        [("QV2",), ("QV3",), ("QV4",), ("QV5",)]
    )
    full_refresh_df = Warehouse.open(spark, bronze_dir).rows("gold_flights")
    assert to_multiset(wh.rows("gold_flights")) == to_multiset(full_refresh_df)
    assert status_by_model(wh.build(["gold_flights"])) == {"gold_flights": "up_to_date"}


def test_changed_keys_mode_detects_rows_removed_by_silver_full_refresh(spark, tmp_path):
    bronze_dir = write_bronze(
        tmp_path / "feeds", raw_flight_schedule=[make_scheduled_flight()]
    )
    append_raw_files(bronze_dir, raw_updates=[update("Cancelled", "09:00")])
    wh = Warehouse(Bronze(spark, bronze_dir), changed_keys=True)
    wh.build([*MODELS["gold_flights"].changes.tables, "gold_flights"])
    Path(bronze_dir, "raw_updates.parquet/part-1.parquet").unlink()
    wh.build(["silver_updates"], afresh=True)
    wh.build(["gold_flights"])
    assert to_multiset(wh.rows("gold_flights", "status")) == {(None,): 1}


def test_build_counts_foreign_currency_prices_without_exchange_rate(bronze, warehouse):
    append_raw_files(
        bronze,
        raw_flight_booking=[
            make_booking(10002),
            make_booking(10003),
            make_booking(10004),
        ],
        raw_payments=[
            make_payment(10002, currency="GBP"),
            make_payment(10003, currency="ILS"),
        ],
    )
    [outcome] = warehouse().build(["gold_booking"])
    assert outcome.details == {"price_without_rate": 1}
    assert (
        to_multiset(warehouse().rows("gold_booking", "flight_price_ils"))[(100,)] == 3
    )


def test_restart_after_failure_builds_only_incomplete_models(bronze, warehouse):
    # Simulate a corrupt file that the producer later replaces with a valid copy of the other file.
    corrupt_file = Path(bronze, "raw_flight_booking.parquet/damaged.parquet")
    corrupt_file.write_bytes(b"not a Parquet file")
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse().build()

    completed_models = {model.name for model in STAGES[0]}
    assert {
        name for name in STANDARD_BUILD if warehouse().table(name).exists
    } == completed_models
    [report_path] = Path(warehouse().path("runs")).glob("*.json")
    reported_statuses = {
        entry["model"]: entry["status"] for entry in json.loads(report_path.read_text())
    }
    assert reported_statuses["silver_flight_booking"] == "failed"
    assert reported_statuses["gold_booking"] == "not_reached"

    corrupt_file.write_bytes(corrupt_file.with_name("part-0.parquet").read_bytes())
    restart_statuses = status_by_model(warehouse().build())
    assert {
        name for name, status in restart_statuses.items() if status == "up_to_date"
    } == completed_models
    assert [
        warehouse().rows(name).count() for name in ("gold_payments", "gold_booking")
    ] == [2, 1]


def test_published_tables_change_only_when_republished(spark, bronze, warehouse):
    def get_published_flight_numbers() -> list[str]:
        flights_df = spark.newSession().sql(
            "SELECT flight_number FROM shared.gold_flights"
        )
        return sorted(number for (number,) in flights_df.collect())

    warehouse().build(["gold_flights"])
    warehouse().publish("shared", ["gold_flights"])
    append_raw_files(
        bronze, raw_flight_schedule=[make_scheduled_flight(flightnumber="QV2")]
    )
    warehouse().build(["gold_flights"])
    assert get_published_flight_numbers() == ["QV1"]
    warehouse().publish("shared", ["gold_flights"])
    assert get_published_flight_numbers() == ["QV1", "QV2"]


def test_compaction_does_not_trigger_downstream_rebuild(warehouse):
    model_names = ["silver_updates", "gold_updates"]
    warehouse().build(model_names)
    warehouse().table("silver_updates").compact()
    assert status_by_model(warehouse().build(model_names)) == dict.fromkeys(
        model_names, "up_to_date"
    )


def test_build_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="no such models: gold_typo"):
        warehouse().build(["gold_booking", "gold_typo"])


def test_silver_and_quarantine_row_counts_match_audit(
    spark, small_bronze, small_warehouse
):
    wh = Warehouse.open(spark, small_bronze, small_warehouse)
    audit_rows = quality.silver_row_audit(spark, small_bronze).collect()
    audit_by_source = {row.source_name: row for row in audit_rows}
    for model in SILVER_MODELS:
        table = wh.table(model.name)
        expected = audit_by_source[model.source.name]
        assert table.read().count() == expected.silver_rows
        fully_quarantined_df = table.read_quarantine().filter("size(faults) > 0")
        assert fully_quarantined_df.count() == expected.quarantined_rows
