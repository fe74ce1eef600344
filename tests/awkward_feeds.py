"""Small feeds with many nulls, duplicates, ties and malformed values, and one hot key each.

All data here, including the deliberately corrupted text, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random
from typing import Any

from tests.support import BATCHED_COPIES, Record, make_landing_lines, make_message

_START = datetime(2025, 3, 1)
_AIRPORTS = ("HUB", "HUB", "AAA", "BBB", "CCC", "DDD", "ÉÉÉ")
_INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2025-02-30",
    "2025-03-04T24:00",
    "2025-03-04T10:00Z",
    "2025",
)
_EDGE_CASE_NUMBERS = (
    None,
    "",
    "2.0",
    "two",
    "-3",
    " +4\t",
    "12,50",
    "$9",
    "99999999999",
    "0",
)
_EDGE_CASE_PAYMENTS = (
    None,
    "",
    "{}",
    "null",
    "[1, 2]",
    '{"currency": "ILS", "amount": 5',
    '{"currency": "ILS", "amount": 5} trailing',
    "{'currency': 'ILS'}",
    '{"currency": {"code": "ILS"}, "transaction_type": true, "amount": [5]}',
    '{"Currency": "ILS", "amount": "12,50"}',
    '{"currency": "{ILS}", "amount": " 7.005 ", "note": "a \\"quoted\\", word"}',
    '{"currency": null, "amount": 1.5e2}',
    '{"currency": "USD", "amount": 123456789}',
)
_EDGE_CASE_PAYLOADS = (
    None,
    b"",
    b"{}",
    b"\xff\xfe{}",
    b"[1]",
    b'"text"',
    b"null",
    b'{"id": ',
    b"{} {}",
)


class _DirtyValueGenerator(Random):
    """Generates valid values in the feeds' various formats, with occasional malformed ones."""

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def skewed(self, options: list) -> Any:
        return options[0] if self.random() < 1 / 3 else self.choice(options)

    def before(self, timestamp: datetime, hours: int) -> datetime:
        return timestamp - timedelta(minutes=20 * self.randrange(-3, 3 * hours))

    def time(self, timestamp: datetime) -> str | None:
        formats = (
            "%Y-%m-%dT%H:%M:%S",
            "%Y-%m-%d %H:%M",
            "\t%Y-%m-%dT%H:%M:%S.250 ",
            "%Y-%m-%d",
        )
        return self.mostly(
            timestamp.strftime(self.choice(formats)), *_INVALID_TIMESTAMPS
        )

    def day(self, timestamp: datetime) -> str | None:
        variants = (
            f"{timestamp:%d-%m-%Y}",
            f"{timestamp:%Y/%m/%d}",
            f" {timestamp:%Y-%m-%d}\t",
            "NULL",
            None,
        )
        return self.mostly(f"{timestamp:%Y-%m-%d}", *variants)

    def flight(self, flight_number: int) -> str | None:
        return self.mostly(
            self.choice(("QV{}", "qv-{}", " QV {}\t")).format(flight_number), None, "--"
        )

    def airport(self) -> str | None:
        return self.mostly(self.choice(_AIRPORTS), None, " ", "hub ", "unknown")

    def batch(self, timestamp: datetime) -> str:
        delivery_date = timestamp + timedelta(
            days=7 - timestamp.weekday() + self.mostly(0, 21)
        )
        return f"{delivery_date:%Y-%m-%d}"

    def number(self, value: Any) -> str | None:
        return self.mostly(str(value), *_EDGE_CASE_NUMBERS)

    def with_repeats(self, rows: list[Record]) -> list[Record]:
        return self.sample(
            rows + self.sample(rows, len(rows) // 8), len(rows) + len(rows) // 8
        )


def _generate_flight_feeds(
    gen: _DirtyValueGenerator, flights: list[tuple[int, datetime]]
) -> dict[str, list[Record]]:
    schedule = [
        {
            "flightnumber": gen.flight(flight_number),
            "departuredate": gen.mostly(
                f"{departs_at:%d/%m/%Y}", f"{departs_at}", "31/02/2025", None
            ),
            "departuretime": gen.mostly(
                f"{departs_at.hour}:{departs_at:%M}", None, "24:00", "7:05 PM"
            ),
            "departure": gen.airport(),
            "destination": gen.airport(),
            "airline": gen.mostly(
                gen.choice(("Quill Air", " quill air", "Zéphyr")), None, ""
            ),
        }
        for flight_number, departs_at in flights[:-4] + flights[:15]
    ]
    reports = [
        {
            "row_date": gen.time(departs_at),
            "flight_number": gen.flight(flight_number),
            "departure": gen.choice((gen.time(departs_at), " ", None)),
            "total_seats": gen.number(gen.choice((4, 120))),
            "fuel_consumption": gen.number(gen.choice((900, 2000))),
            "fuel_price_per_liter": gen.number(gen.choice(("4.12345", "3.9"))),
            "crew_members": gen.number(gen.randrange(3, 7)),
        }
        for flight_number, departs_at in gen.choices(flights, k=110)
    ]
    updates = [
        {
            "flight_number": gen.flight(flight_number),
            "departure_date": gen.day(departs_at),
            "status": gen.choice(
                ("On Time", " on time", "Delayed", "cancelled", None, "")
            ),
            "new_departure_date": gen.time(
                departs_at + timedelta(minutes=gen.choice((0, 15, 40)))
            ),
            "update_time": gen.time(gen.before(departs_at, 8)),
        }
        for flight_number, departs_at in (gen.skewed(flights) for _ in range(400))
    ]
    return {
        "raw_flight_schedule": schedule,
        "raw_flights": reports,
        "raw_updates": updates,
    }


def _generate_booking_feeds(
    gen: _DirtyValueGenerator, flights: list[tuple[int, datetime]]
) -> dict[str, list[Record]]:
    trips = []
    for booking_id in (*range(10000, 10200), 2**40):
        flight_number, departs_at = gen.skewed(flights)
        price = gen.choice(("100.00", "49.995", "250"))
        currency = gen.choice(("ILS", "ILS", "USD", "EUR", "GBP"))
        trips.append(
            (
                booking_id,
                flight_number,
                departs_at,
                gen.before(departs_at, 700),
                price,
                currency,
            )
        )
    bookings = [
        {
            "row_date": gen.day(booked_at),
            "booking_id": gen.mostly(
                gen.choice(("BK-", "#00")) + str(booking_id), None, "BK-"
            ),
            "user_id": gen.mostly(
                f"U{gen.skewed(list(range(777, 800)))}", None, "U" + "9" * 20
            ),
            "destination": gen.airport(),
            "f_n": gen.flight(flight_number),
            "d_d": gen.day(departs_at),
            "passenger_count": gen.number(gen.randrange(1, 5)),
            "price": gen.number(price),
            "booking_date": gen.time(booked_at),
            "batch": gen.batch(booked_at),
        }
        for booking_id, flight_number, departs_at, booked_at, price, _ in trips
        + gen.choices(trips, k=90)
    ]
    payments = []
    for booking_id, _, _, booked_at, price, currency in (
        gen.skewed(trips) for _ in range(500)
    ):
        paid_at = booked_at + timedelta(minutes=5 * gen.randrange(30))
        payment_data = {
            "currency": gen.mostly(currency, "usd", "EUR"),
            "transaction_type": gen.choice(("card", " Card", "wallet")),
            "amount": gen.choice((price, price, 100, -100, "-" + price)),
        }
        payment_id = f"PAY-{gen.choice('AAB')}-{booking_id}"
        payments.append(
            {
                "payment_id": gen.mostly(
                    payment_id, None, "PAY-12", f"PAY-7{booking_id}"
                ),
                "payment_date": gen.time(paid_at),
                "payment_data": gen.mostly(
                    json.dumps(payment_data), *_EDGE_CASE_PAYMENTS
                ),
                "batch": gen.batch(paid_at),
            }
        )
    check_ins = []
    for booking_id, flight_number, departs_at, *_ in (
        gen.skewed(trips) for _ in range(350)
    ):
        checked_in_at = gen.before(departs_at, 6)
        check_in_time = checked_in_at.strftime(
            gen.choice(("%H:%M", "%I:%M %p", " %H:%M\n"))
        )
        check_ins.append(
            {
                "check_in_date": gen.mostly(
                    f"{checked_in_at.year}-{checked_in_at.month}-{checked_in_at.day}",
                    *_INVALID_TIMESTAMPS,
                ),
                "check_in_time": gen.mostly(
                    check_in_time, None, "9:05 pm", "24:00", "13:00 PM", "noon"
                ),
                "id": gen.mostly(
                    str(booking_id), f" 00{booking_id}", "BK-1", "55555", "", None
                ),
                "flight_number": gen.flight(flight_number),
                "departure_date": gen.day(departs_at),
            }
        )
    return {
        "raw_flight_booking": bookings,
        "raw_payments": payments,
        "raw_check_in": check_ins,
    }


def _generate_rates(gen: _DirtyValueGenerator) -> list[Record]:
    edge_case_rates = (None, 0.0, -0.5, 1e-9, float("nan"))
    return [
        {
            "date_used": gen.mostly(
                f"{day.year}-{day.month}-{day.day}", *_INVALID_TIMESTAMPS
            ),
            "ils_to_usd": gen.mostly(gen.choice((0.27, 0.28)), *edge_case_rates),
            "ils_to_eur": gen.mostly(0.25, *edge_case_rates),
        }
        for day in (_START + timedelta(days=gen.randrange(-20, 50)) for _ in range(90))
    ]


def _generate_messages(gen: _DirtyValueGenerator, events: list[Record]) -> list[Record]:
    records = []
    for offset, event in enumerate(gen.with_repeats(events)):
        mixed_case_event = {
            name.upper() if "date" in name else name: value
            for name, value in event.items()
        }
        extended_event = event | {
            "id": 10001,
            "bags": [1],
            "meta": {"id": "x"},
            "vip": True,
            "n": "5",
        }
        record = make_message(
            3 * offset,
            gen.mostly(
                gen.choice((event, event, mixed_case_event, extended_event)),
                *_EDGE_CASE_PAYLOADS,
            ),
            msg_partition=gen.randrange(3),
            msg_time=_START + timedelta(hours=offset * 2.5),
        )
        records.append(
            record | {"topic": gen.mostly(record["topic"], "Flight-Checkin-Topic")}
        )
    return records


def _generate_landing_lines() -> list[Record]:
    payment_json = json.dumps(
        {"payment_id": "PAY-é-10001", "payment_data": '{"amount": 5', "extra": [1]}
    )
    booking_csv = (
        '2025-03-01,BK-1,U1,"Big, ""Old"" Town",QV1,2025-03-10,2,10.00,2025-03-01'
    )
    header = (
        "date,booking_id,user_id,destination,F_N,D_D,passenger_count,price,booking_date"
    )
    flight_csv = "2025-03-10,QV1,, 100 ,2000,NULL,5"
    rate_json = '{"date_used": "2025-3-1", "ILS_to_USD": 0.27, "ILS_to_EUR": "0.25"}'
    return [
        *make_landing_lines(
            "payment",
            payment_json,
            payment_json,
            " ",
            payment_json[:-4],
            "[1]",
            "{}",
            file_id=1,
            batch="2025-03-03",
        ),
        *make_landing_lines(
            "payment", '{"payment_id": 12345, "Payment_Date": "x"}', file_id=2, batch=""
        ),
        *make_landing_lines("payment", payment_json, file_id=3, batch=None),
        *make_landing_lines(
            "booking",
            booking_csv,
            header,
            "",
            'a,"",c',
            booking_csv + ",x",
            file_id=4,
            batch="007",
        ),
        *make_landing_lines(
            "booking",
            "#1, b ,NULL",
            ",,,",
            booking_csv * 3000,
            file_id=5,
            batch="a/b=c d",
        ),
        *make_landing_lines(
            "flights",
            flight_csv,
            flight_csv,
            "\t",
            "a\uffffb,c",
            "2025-03-11,QV2",
            file_id=6,
        ),
        *make_landing_lines("flights", "only,a,header", file_id=7),
        *make_landing_lines(
            "coin_change",
            rate_json,
            '{"ils_to_usd": 1, "ILS_to_EUR": 0}',
            "{",
            "",
            file_id=8,
        ),
        *make_landing_lines("Payment", payment_json, file_id=9, batch="2025-03-03"),
    ]


def generate_dirty_feeds(seed: int = 1) -> dict[str, list[Record]]:
    """Generate the rows of every raw table, keyed by table name."""
    gen = _DirtyValueGenerator(seed)
    # Cluster departures in three windows so that flights connect and span a month boundary.
    window_starts = [_START + timedelta(days=days) for days in (-2, 28, 60)]
    flights = [
        (flight_number, gen.choice(window_starts) + timedelta(hours=gen.randrange(120)))
        for flight_number in range(90)
    ]
    feeds = {
        **_generate_flight_feeds(gen, flights),
        **_generate_booking_feeds(gen, flights),
        "raw_coin_change": _generate_rates(gen),
    }
    return {
        **{name: gen.with_repeats(rows) for name, rows in feeds.items()},
        "flight_messages": _generate_messages(
            gen, feeds["raw_check_in"] + feeds["raw_updates"]
        ),
        "landing_lines": _generate_landing_lines(),
        **{
            name.replace("raw", "batched"): [
                row | {"batch": gen.batch(_START + timedelta(days=gen.randrange(40)))}
                for row in gen.with_repeats(feeds[name])
            ]
            for name in BATCHED_COPIES
        },
    }
