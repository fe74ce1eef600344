"""Tests that compare report output on small inputs with hand-calculated values."""

from datetime import date
from decimal import Decimal

from aerostrata.reports import customers, finance, operations, quality
from tests.support import (
    DAY,
    at,
    to_multiset,
    make_booking,
    make_flight_report,
    make_payment,
    make_scheduled_flight,
    update,
    write_bronze,
)


def test_payment_reconciliation_assigns_all_seven_states(spark, tmp_path):
    amounts = {10002: [60, 40], 10003: [100], 10004: [60, 60, 40], 10005: [100, -100]}
    amounts |= {10006: [100, -30], 10007: [100, 5]}
    payments = [
        make_payment(booking_id, amount)
        for booking_id in amounts
        for amount in amounts[booking_id]
    ]
    bookings = [
        make_booking(n, price=None if n == 10003 else "100")
        for n in range(10001, 10008)
    ]
    payments += [make_payment(10001, None), make_payment(10002, 1, "USD")]
    bronze = write_bronze(tmp_path, raw_flight_booking=bookings, raw_payments=payments)
    assert sorted(finance.payment_reconciliation(spark, bronze).collect()) == [
        (10001, "ILS", 100, 0, 100, "unpaid"),
        (10002, "ILS", 100, 100, 0, "mixed_currency"),
        (10003, "ILS", None, 100, None, "no_price"),
        (10004, "ILS", 100, 100, 0, "settled"),
        (10005, "ILS", 100, 0, 100, "refunded"),
        (10006, "ILS", 100, 70, 30, "underpaid"),
        (10007, "ILS", 100, 105, -5, "overpaid"),
    ]


def test_punctuality_with_an_even_number_of_delays(spark, tmp_path):
    new_departure_times = {1: "11:57:30", 2: "12:15:59", 3: "12:16", 4: "13:00"}
    updates = [
        update(None, flight_number=f"QV{number}", new_departure_date=f"{DAY}T{time}")
        for number, time in new_departure_times.items()
    ]
    bronze = write_bronze(
        tmp_path,
        raw_flight_schedule=[
            make_scheduled_flight(flightnumber=f"QV{number}") for number in range(1, 7)
        ],
        raw_updates=[*updates, update("cancelled", flight_number="QV5")],
    )
    [row] = operations.airline_punctuality(spark, bronze).collect()
    assert row == (
        "QUILL AIR",
        date(2025, 3, 1),
        6,
        1,
        4,
        2,
        (-2 + 15 + 16 + 60) / 4,
        15.5,
    )


def test_booking_curve_cumulative_share_reaches_one_in_final_week(spark, tmp_path):
    bookings = [
        make_booking(
            10001, booking_date="2025-03-03T12:00", passenger_count="1", price="90"
        ),
        make_booking(
            10002, booking_date="2025-03-03T12:01", passenger_count="2", price="300"
        ),
        make_booking(
            10003, booking_date=f"{DAY}T12:00", passenger_count="1", price="0"
        ),
        make_booking(10004, booking_date=f"{DAY}T12:01"),
    ]
    sources = {
        "raw_flight_booking": bookings,
        "raw_flight_schedule": [make_scheduled_flight()],
    }
    curve_df = customers.booking_curve(spark, write_bronze(tmp_path, **sources))
    assert sorted(curve_df.collect()) == [
        ("BBB", 0, 2, 3, 1, 150),
        ("BBB", 1, 1, 1, 0.25, 90),
    ]


def test_route_margin_excludes_flights_without_costs(spark, tmp_path):
    bronze = write_bronze(
        tmp_path,
        raw_flight_schedule=[
            make_scheduled_flight(),
            make_scheduled_flight(flightnumber="QV2"),
        ],
        raw_flights=[
            make_flight_report(fuel_consumption="10", fuel_price_per_liter="4.1234")
        ],
        raw_flight_booking=[
            make_booking(),
            make_booking(10002, f_n="QV2"),
            make_booking(10003, f_n="QV9"),
        ],
    )
    [route] = finance.route_profit(spark, bronze).collect()
    assert route == ("AAA", "BBB", 2, 1, 200, Decimal("41.234"), Decimal("58.766"))


def test_seven_day_rolling_sum_uses_calendar_days(spark, tmp_path):
    day_amounts = [(1, 10), (1, 10), (1, -4), (7, 20), (8, 1)]
    payments = [
        make_payment(amount=amount, payment_date=f"2025-03-{day}")
        for day, amount in day_amounts
    ]
    cash_flow_df = finance.daily_cash_flow(
        spark, write_bronze(tmp_path, raw_payments=payments)
    )
    assert sorted(cash_flow_df.collect()) == [
        ("ILS", date(2025, 3, 1), 2, 10, 4, 6, 6, 6),
        ("ILS", date(2025, 3, 7), 1, 20, 0, 20, 26, 26),
        ("ILS", date(2025, 3, 8), 1, 1, 0, 1, 21, 27),
    ]


def test_row_at_watermark_counts_as_late(spark, tmp_path):
    batch_times = [
        ("a", "2025-03-05"),
        ("b", "2025-03-05"),
        ("b", "2025-03-03T22:30"),
        ("b", None),
    ]
    payments = [
        make_payment(batch=batch, payment_date=time)
        for batch, time in [*batch_times, ("c", DAY)]
    ]
    lateness_df = quality.batch_lateness(
        spark, write_bronze(tmp_path, raw_payments=payments)
    )
    watermark = at("2025-03-05")
    expected = [
        ("a", 1, None, 0, None),
        ("b", 3, watermark, 2, 25),
        ("c", 1, watermark, 0, None),
    ]
    assert to_multiset(lateness_df.drop("model")) == to_multiset(expected)
