"""Tests that quarantine replay and event recovery backfill missing rows idempotently."""

from aerostrata.plans import repairs
from aerostrata.plans.warehouse import Warehouse
from tests.support import (
    at,
    to_multiset,
    make_booking,
    make_check_in,
    make_flight_report,
    make_message,
    make_payment,
    make_scheduled_flight,
    make_rate,
    update,
    write_bronze,
)


def test_quarantine_replay_loads_repaired_rows_and_leaves_invalid_rows_unchanged(
    spark, tmp_path
):
    partially_repairable = update(
        new_departure_date="10/03/2025", update_time="31/02/2025"
    )
    bronze = write_bronze(
        tmp_path / "bronze",
        raw_payments=[
            make_payment(10002),
            make_payment(currency="USD", payment_date=" 01/03/2025 9:05"),
        ],
        raw_coin_change=[make_rate(usd=1e-9), make_rate("2025/03/02", eur=1e-9)],
        raw_check_in=[make_check_in(check_in_time="9:05 pm")] * 2,
        raw_updates=[partially_repairable, update(update_time="2025/03/10T07:00")],
        raw_flight_schedule=[
            make_scheduled_flight(),
            make_scheduled_flight(departuredate="2025/03/10 a/b"),
        ],
        raw_flight_booking=[
            make_booking(booking_date="01/03/2025"),
            make_booking(booking_date="1/3/2025"),
        ],
        raw_flights=[make_flight_report(departure="10/03/2025")],
    )
    location = str(tmp_path / "warehouse")
    first_replay_df = repairs.quarantine_replay(spark, bronze, location)
    assert to_multiset(
        first_replay_df, "model", "state", "row_time", "row_count"
    ) == to_multiset(
        [
            ("silver_payments", "original", None, 1),
            ("silver_payments", "replayed", at("2025-03-01 09:05"), 1),
            ("silver_coin_change", "original", None, 1),
            ("silver_coin_change", "replayed", at("2025-03-02"), 1),
            ("silver_check_in", "replayed", at("2025-03-10 21:05"), 2),
            ("silver_updates", "replayed", at("2025-03-10 07:00"), 1),
            ("silver_updates", "quarantined", None, 1),
            ("silver_flight_schedule", "original", None, 1),
            ("silver_flight_booking", "replayed", at("2025-03-01"), 1),
            ("silver_flight_booking", "quarantined", None, 1),
            ("silver_flights", "replayed", at("2025-03-10"), 1),
        ]
    )
    warehouse = Warehouse.open(spark, bronze, location)
    assert to_multiset(warehouse.rows("silver_flight_booking", "currency_type")) == {
        ("USD",): 1
    }
    assert to_multiset(warehouse.rows("silver_flights", "total_seats")) == {(2,): 1}
    [quarantined_row] = warehouse.table("silver_updates").read_quarantine().collect()
    assert {
        name: quarantined_row[name] for name in partially_repairable
    } == partially_repairable
    assert quarantined_row.reason == "unreadable update_time"
    assert quarantined_row.faults == [("update_time", "31/02/2025")]
    assert warehouse.table("silver_coin_change").read_quarantine().count() == 2

    second_replay_df = (
        repairs.quarantine_replay(spark, bronze, location)
        .groupBy("state")
        .sum("row_count")
    )
    assert dict(second_replay_df.collect()) == {"original": 10, "quarantined": 2}


def test_topic_loss_recovery_restores_each_event_once_from_earliest_offset(
    spark, tmp_path
):
    events = [
        make_check_in(" 0010001"),
        make_check_in("7"),
        update("Late", "08:00:30"),
        update("late"),
    ]
    bronze = write_bronze(
        tmp_path / "bronze",
        raw_check_in=[make_check_in()],
        flight_messages=[
            make_message(offset, payload) for offset, payload in enumerate(events)
        ],
    )
    location = str(tmp_path / "warehouse")
    restored_df = repairs.topic_loss_recovery(spark, bronze, location)
    assert to_multiset(restored_df, "subject", "records", "msg_offset") == to_multiset(
        [("7", 1, 1), ("LATE", 2, 2)]
    )
    assert repairs.topic_loss_recovery(spark, bronze, location).isEmpty()
    warehouse = Warehouse.open(spark, bronze, location)
    assert to_multiset(warehouse.rows("silver_updates", "update_time")) == {
        (at("2025-03-10 08:00:30"),): 1
    }
    assert warehouse.rows("silver_check_in").count() == 2
