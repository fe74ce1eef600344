"""The gold layer: one row per flight and one row per booking.

Silver retains duplicates and amendments, so every input is first reduced to one row per key. This
prevents join fan-out, makes the result independent of arrival order, and shrinks hot keys before
the shuffle.

Both tables support column pruning. Only the inputs needed for the requested columns are read, so
a report neither requires nor lists the files of a feed that it does not use.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.keys import plain_number
from aerostrata.functions.numbers import HOME_CURRENCY, convert_currency
from aerostrata.functions.times import HOUR, MINUTE, elapsed, start_of_day, time_bucket
from aerostrata.operators.dedup import max_per_key
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.silver import summarize_payments, with_booked_seats

CANCELLED = "CANCELLED"

# Sort columns, in priority order, used to select one row per key during deduplication.
FLIGHT_UPDATE_COLUMNS = ("update_time", "new_departure_date", "status")
BOOKING_VERSION_COLUMNS = (
    "booking_date",
    "price",
    "passenger_count",
    "user_id",
    "flight_id",
)
OPERATING_METRIC_COLUMNS = ("fuel_consumption", "fuel_price_per_liter", "crew_members")
SCHEDULE_LABEL_COLUMNS = ("departure_airport", "destination_airport", "airline_name")

FLIGHT_INPUT_TABLES = (
    "silver_flight_schedule",
    "silver_flights",
    "silver_flight_booking",
    "silver_updates",
)
FLIGHT_COLUMNS = (
    "flight_id",
    "flight_number",
    "departure_date",
    *SCHEDULE_LABEL_COLUMNS,
    "total_seats",
    *OPERATING_METRIC_COLUMNS,
    "status",
    "update_time",
    "new_departure_date",
)
BOOKING_COLUMNS = (
    "booking_id",
    "user_id",
    "flight_id",
    "passenger_count",
    "original_currency_type",
    "booking_date",
    "check_in_date",
    "flight_price_ils",
    "num_of_payments",
    "checkin_to_departure_minutes",
    "from_booking_to_check_in_hours",
    "destination",
)


class TableReader(Protocol):
    """Reads the given columns of a warehouse table, or all columns if none are specified."""

    def __call__(self, name: str, *columns: str) -> DataFrame: ...


def get_latest_status_updates(updates: DataFrame) -> DataFrame:
    """Return the latest status update for each flight."""
    return max_per_key(updates, ["flight_id"], FLIGHT_UPDATE_COLUMNS)


def get_latest_schedule(schedule: DataFrame) -> DataFrame:
    """Return the schedule entry with the latest departure for each flight.

    Ties are broken by airport and airline names in ascending order.
    """
    entry = F.struct("flight_number", "departure_date", *SCHEDULE_LABEL_COLUMNS)
    sort_key = F.struct(
        -time_bucket(F.col("departure_date"), MINUTE), *SCHEDULE_LABEL_COLUMNS
    )
    latest = schedule.groupBy("flight_id").agg(F.min_by(entry, sort_key).alias("plan"))
    return latest.select("flight_id", "plan.*")


def flight_table(
    read_table: TableReader, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Return each scheduled flight with its operating metrics, booked seats and latest status.

    Seat totals are recomputed because a silver row only reflects bookings that arrived before it.
    """
    requested = set(columns)
    flights = get_latest_schedule(read_table("silver_flight_schedule"))
    if requested & {"total_seats", *OPERATING_METRIC_COLUMNS}:
        reported_metrics = read_table(
            "silver_flights", "flight_id", *OPERATING_METRIC_COLUMNS
        )
        metrics = max_per_key(reported_metrics, ["flight_id"], OPERATING_METRIC_COLUMNS)
        if "total_seats" in requested:
            bookings = read_table(
                "silver_flight_booking", "flight_id", "passenger_count"
            )
            metrics = with_booked_seats(metrics, bookings)
        flights = flights.join(metrics, "flight_id", "left")
    if requested & set(FLIGHT_UPDATE_COLUMNS):
        flights = flights.join(
            get_latest_status_updates(read_table("gold_updates")), "flight_id", "left"
        )
    return flights.select(*columns)


def touched_flights(read_increment: TableReader, flights: DataFrame) -> DataFrame:
    """Return each distinct `flight_id` in the new silver rows, whether or not it is in `flights`."""
    return (
        union_by_name(read_increment(name, "flight_id") for name in FLIGHT_INPUT_TABLES)
        .dropna()
        .distinct()
    )


def get_latest_bookings(read_table: TableReader) -> DataFrame:
    """Return the latest version of each booking with a non-null `booking_id`."""
    versions = read_table(
        "silver_flight_booking", "booking_id", *BOOKING_VERSION_COLUMNS
    )
    versions_with_id = versions.filter("booking_id IS NOT NULL")
    return max_per_key(versions_with_id, ["booking_id"], BOOKING_VERSION_COLUMNS)


def parse_check_in_booking_ids(check_ins: DataFrame) -> DataFrame:
    """Parse each check-in's string `booking_id` as a number; invalid ids become null."""
    return check_ins.withColumn("booking_id", plain_number(F.col("booking_id")))


def deduplicate_daily_rates(rates: DataFrame) -> DataFrame:
    """Return one exchange rate per currency and day, keeping the highest if it was revised."""
    grouped = rates.groupBy("currency_type", "change_date")
    return grouped.agg(F.max("coin_value").alias("coin_value"))


def with_booking_day_rate(bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `coin_value`, the exchange rate for `currency_type` on the booking day, or null."""
    dated_bookings = bookings.withColumn(
        "change_date", start_of_day(F.col("booking_date"))
    )
    return join_lookup(
        dated_bookings, deduplicate_daily_rates(rates), ["currency_type", "change_date"]
    )


def touched_bookings(read_increment: TableReader, facts: DataFrame) -> DataFrame:
    """Return each distinct `booking_id` whose row in `facts` is affected by the new silver rows."""
    rates = read_increment(
        "silver_coin_change", "currency_type", "change_date"
    ).distinct()
    flights = read_increment("silver_flight_schedule", "flight_id").distinct()
    day = start_of_day(F.col("booking_date"))
    currency = F.col("original_currency_type")
    dated_facts = facts.withColumns({"change_date": day, "currency_type": currency})
    affected_dfs = [
        read_increment("silver_flight_booking"),
        read_increment("silver_payments"),
        parse_check_in_booking_ids(read_increment("silver_check_in")),
        join_lookup(dated_facts, rates, rates.columns, "left_semi"),
        join_lookup(facts, flights, flights.columns, "left_semi"),
    ]
    return (
        union_by_name(df.select("booking_id") for df in affected_dfs)
        .dropna()
        .distinct()
    )


def booking_fact(
    read_table: TableReader, columns: Sequence[str] = BOOKING_COLUMNS
) -> DataFrame:
    """Return each booking with its price in ILS, payment count, first check-in and lead times.

    The currency is rederived from the payments, which may arrive after the booking. A price
    without an exchange rate is treated as ILS; the optional `price_without_rate` column flags
    foreign-currency prices where this fallback applied.
    """
    requested = set(columns)
    # Bookings, payments and check-ins are all grouped by booking_id, so the joins need no shuffle.
    facts = get_latest_bookings(read_table)
    needs_rate = requested & {"flight_price_ils", "price_without_rate"}
    if needs_rate or requested & {"original_currency_type", "num_of_payments"}:
        facts = facts.join(
            summarize_payments(read_table("silver_payments")), "booking_id", "left"
        )
    if requested & {
        "check_in_date",
        "checkin_to_departure_minutes",
        "from_booking_to_check_in_hours",
    }:
        grouped_check_ins = parse_check_in_booking_ids(
            read_table("silver_check_in")
        ).groupBy("booking_id")
        first_check_ins = grouped_check_ins.agg(
            F.min("check_in_date").alias("check_in_date")
        )
        facts = facts.join(first_check_ins, "booking_id", "left")
    if needs_rate:
        facts = with_booking_day_rate(facts, read_table("silver_coin_change"))
    if requested & {"checkin_to_departure_minutes", "destination"}:
        flights = read_table(
            "gold_flights", "flight_id", "departure_date", "destination_airport"
        )
        facts = join_lookup(facts, flights, ["flight_id"])

    currency = F.col("currency_type")
    price = F.col("price")
    rate = F.col("coin_value")
    booked_at = F.col("booking_date")
    checked_in_at = F.col("check_in_date")
    derived = {
        "original_currency_type": currency,
        "flight_price_ils": convert_currency(price, F.coalesce(rate, F.lit(1))),
        "price_without_rate": (currency != HOME_CURRENCY)
        & price.isNotNull()
        & rate.isNull(),
        "num_of_payments": F.zeroifnull("num_of_payments"),
        "checkin_to_departure_minutes": elapsed(
            checked_in_at, F.col("departure_date"), MINUTE
        ),
        "from_booking_to_check_in_hours": elapsed(booked_at, checked_in_at, HOUR),
        "destination": F.col("destination_airport"),
    }
    return facts.select(*(derived[c].alias(c) if c in derived else c for c in columns))
