"""The silver layer: each raw feed cleaned, typed and keyed.

A row that lacks what identifies it is dropped. A row with a value that cannot be read is
quarantined, so one bad row never stops a load. Repeated rows stay, because silver records what
was delivered. The rules are built on first use, when a session exists, and then shared by all
jobs and micro-batches.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.json_text import (
    has_plain_layout,
    is_json,
    json_amount,
    json_members,
    json_scalar,
    plain_value,
)
from aerostrata.functions.keys import embedded_number, flight_key, trailing_number
from aerostrata.functions.numbers import decimal_number, inverted_rate, whole_number
from aerostrata.functions.text import (
    UNKNOWN,
    alphanumeric_code,
    is_blank,
    normalize_label,
    label_or_unknown,
)
from aerostrata.functions.times import (
    day_text,
    format_iso_date,
    start_of_day,
    repaired_day,
    schedule_day,
    time_of_day,
    timestamp_text,
)
from aerostrata.operators.lookups import backfill, join_lookup
from aerostrata.operators.screening import (
    CleaningRules,
    all_not_null,
    any_not_null,
    is_unparseable,
)
from aerostrata.sources import declared

# The currencies that the exchange-rate feed quotes, and the raw column of each.
RATE_COLUMNS = {"USD": "ils_to_usd", "EUR": "ils_to_eur"}
# The fields of a payment's JSON, in the order in which they are usually sent.
PAYMENT_FIELDS = ("currency", "transaction_type", "amount")


@cache
def update_rules() -> CleaningRules:
    """Status announcements get a flight key, an upper-case status and typed times."""
    return CleaningRules(
        declared.UPDATES.name,
        usable=all_not_null(
            "flight_number", "departure_date", "new_departure_date", "update_time"
        ),
        parsed=[
            {
                "expected_at": timestamp_text(F.col("new_departure_date")),
                "announced_at": timestamp_text(F.col("update_time")),
            }
        ],
        faults={
            "new_departure_date": F.isnull("expected_at"),
            "update_time": F.isnull("announced_at"),
        },
        cleaned={
            "flight_id": flight_key(F.col("flight_number"), F.col("departure_date")),
            "status": normalize_label(F.col("status")),
            "new_departure_date": F.col("expected_at"),
            "update_time": F.col("announced_at"),
        },
    )


@cache
def check_in_rules() -> CleaningRules:
    """Check-ins get a flight key and one timestamp; the booking id stays text as sent."""
    return CleaningRules(
        declared.CHECK_IN.name,
        usable=all_not_null(
            "flight_number", "departure_date", "check_in_date", "check_in_time"
        ),
        parsed=[
            {
                "day": day_text(F.col("check_in_date")),
                "clock": time_of_day(F.col("check_in_time"), twelve_hour=True),
            }
        ],
        faults={"check_in_date": F.isnull("day"), "check_in_time": F.isnull("clock")},
        cleaned={
            "flight_id": flight_key(F.col("flight_number"), F.col("departure_date")),
            "booking_id": F.col("id"),
            "check_in_date": F.col("day") + F.col("clock"),
        },
    )


@cache
def payment_rules() -> CleaningRules:
    """Payments get their booking number, a typed time and the fields of the embedded JSON."""
    data = F.col("payment_data")
    plain = F.col("plain")
    members = F.col("members")

    def field(name: str) -> Column:
        cut_out = plain_value(data, PAYMENT_FIELDS.index(name))
        return F.when(plain, cut_out).otherwise(json_scalar(data, members, name))

    return CleaningRules(
        declared.PAYMENTS.name,
        usable=all_not_null("payment_id", "payment_data"),
        parsed=[
            {"plain": has_plain_layout(data, PAYMENT_FIELDS)},
            {"members": F.when(~plain, json_members(data))},
            {"amount_text": field("amount")},
            {
                "booking_id": trailing_number(F.col("payment_id")),
                "paid_at": timestamp_text(F.col("payment_date")),
                "well_formed": plain | members.isNotNull() | is_json(data),
                "currency": field("currency"),
                "transaction_type": field("transaction_type"),
                "amount_text": F.col("amount_text"),
                "amount": json_amount(data, F.col("amount_text"), "amount"),
            },
        ],
        faults={
            "payment_date": is_unparseable("payment_date", "paid_at"),
            "payment_data": ~F.col("well_formed")
            | is_unparseable("amount_text", "amount"),
        },
        cleaned={
            "payment_id": F.col("payment_id"),
            "booking_id": F.col("booking_id"),
            "payment_date": F.col("paid_at"),
            "currency": F.col("currency"),
            "transaction_type": F.col("transaction_type"),
            "amount": F.col("amount"),
        },
    )


@cache
def rate_rules() -> CleaningRules:
    """Each day's rates become ILS per foreign unit, in one column per currency.

    A rate that cannot be inverted is set aside alone; the day's other rate still counts.
    """
    inverses = {
        currency: inverted_rate(F.col(name)) for currency, name in RATE_COLUMNS.items()
    }
    return CleaningRules(
        declared.COIN_CHANGE.name,
        usable=all_not_null("date_used"),
        parsed=[{"change_date": day_text(F.col("date_used")), **inverses}],
        faults={"date_used": F.isnull("change_date")},
        flaws={
            name: is_unparseable(name, currency)
            for currency, name in RATE_COLUMNS.items()
        },
        cleaned={name: F.col(name) for name in ("change_date", *RATE_COLUMNS)},
    )


@cache
def booking_rules() -> CleaningRules:
    """Booking versions get numeric ids, a flight key and typed figures.

    A booking whose departure day cannot be repaired belongs to no flight and is dropped. An
    unreadable price or passenger count only becomes null.
    """
    return CleaningRules(
        declared.FLIGHT_BOOKING.name,
        usable=all_not_null("f_n", "d_d", "departure_day"),
        parsed=[
            {
                "departure_day": repaired_day(F.col("d_d")),
                "booking_number": embedded_number(F.col("booking_id")),
                "user_number": embedded_number(F.col("user_id")),
                "booked_at": timestamp_text(F.col("booking_date")),
            }
        ],
        faults={
            "booking_id": is_unparseable("booking_id", "booking_number"),
            "user_id": is_unparseable("user_id", "user_number"),
            "booking_date": is_unparseable("booking_date", "booked_at"),
        },
        cleaned={
            "booking_id": F.col("booking_number"),
            "user_id": F.col("user_number"),
            "flight_id": flight_key(F.col("f_n"), F.col("departure_day")),
            "destination": normalize_label(F.col("destination")),
            "passenger_count": whole_number(F.col("passenger_count")),
            "price": decimal_number(F.col("price"), 2),
            "booking_date": F.col("booked_at"),
        },
    )


@cache
def schedule_rules() -> CleaningRules:
    """Planned flights get one departure time; a missing or unreadable time means midnight."""
    day = F.col("day")
    return CleaningRules(
        declared.FLIGHT_SCHEDULE.name,
        usable=all_not_null("flightnumber", "departuredate"),
        parsed=[{"day": schedule_day(F.col("departuredate"))}],
        faults={"departuredate": day.isNull()},
        cleaned={
            "flight_id": flight_key(F.col("flightnumber"), format_iso_date(day)),
            "flight_number": alphanumeric_code(F.col("flightnumber")),
            "departure_airport": label_or_unknown(F.col("departure")),
            "destination_airport": label_or_unknown(F.col("destination")),
            "airline_name": label_or_unknown(F.col("airline")),
            "departure_date": F.coalesce(
                day + time_of_day(F.col("departuretime")), day
            ),
        },
    )


@cache
def flight_rules() -> CleaningRules:
    """Operating figures get a flight key; the report's day stands in for a blank departure."""
    departure = F.col("departure")
    reported = F.col("row_date")
    left_at = F.col("left_at")
    has_departure = departure.isNotNull() & ~is_blank(departure)
    falls_back = ~has_departure & reported.isNotNull() & ~is_blank(reported)
    return CleaningRules(
        declared.FLIGHTS.name,
        usable=all_not_null("flight_number") & any_not_null("departure", "row_date"),
        parsed=[
            {
                "left_at": timestamp_text(
                    F.when(has_departure, departure).otherwise(reported)
                )
            }
        ],
        faults={
            "departure": has_departure & left_at.isNull(),
            "row_date": falls_back & left_at.isNull(),
        },
        cleaned={
            "flight_id": flight_key(F.col("flight_number"), format_iso_date(left_at)),
            "flight_number": alphanumeric_code(F.col("flight_number")),
            "departure_timestamp": start_of_day(left_at),
            "fuel_consumption": whole_number(F.col("fuel_consumption")),
            "fuel_price_per_liter": decimal_number(F.col("fuel_price_per_liter"), 4),
            "crew_members": whole_number(F.col("crew_members")),
        },
    )


def normalize_departure_date(raw: DataFrame) -> DataFrame:
    """Respell the departure day of raw check-ins or announcements so that their keys match."""
    day = F.col("departure_date")
    return raw.withColumn("departure_date", F.coalesce(repaired_day(day), day))


def rates_by_currency(rates: DataFrame) -> DataFrame:
    """Turn cleaned days of rates into one row per day and quoted currency."""
    long = rates.unpivot(
        "change_date", list(RATE_COLUMNS), "currency_type", "coin_value"
    )
    return long.filter(all_not_null("coin_value"))


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Per booking, its number of payments and its currency (of several, the smallest)."""
    return payments.groupBy("booking_id").agg(
        F.min("currency").alias("currency_type"), F.count("*").alias("num_of_payments")
    )


def with_currency(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the currency of each booking's price, which only its payments reveal."""
    paid = join_lookup(bookings, summarize_payments(payments), ["booking_id"])
    return paid.select(*bookings.columns, "currency_type")


def with_booked_destinations(schedule: DataFrame, bookings: DataFrame) -> DataFrame:
    """The schedule with unknown destinations taken from the bookings of the same flight."""
    booked = bookings.select(
        "flight_id", F.col("destination").alias("destination_airport")
    )
    return backfill(schedule, booked, "flight_id", "destination_airport", UNKNOWN)


def with_booked_seats(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add `total_seats`: the seats booked on each flight, not those the aircraft has."""
    seats = bookings.groupBy("flight_id").agg(
        F.sum("passenger_count").alias("total_seats")
    )
    figures_start = flights.columns.index("fuel_consumption")
    return join_lookup(flights, seats, ["flight_id"]).select(
        *flights.columns[:figures_start],
        F.zeroifnull("total_seats").alias("total_seats"),
        *flights.columns[figures_start:],
    )
