"""Gold table views and column expressions shared by several reports and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.numbers import whole_number
from aerostrata.functions.times import MINUTE, elapsed
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.screening import all_not_null
from aerostrata.plans.gold import CANCELLED
from aerostrata.plans.warehouse import Warehouse

# A flight counts as delayed when it is expected more than this many minutes late.
DELAY_TOLERANCE_MINUTES = 15


def is_cancelled() -> Column:
    """Return true for cancelled flights, treating a null status as not cancelled."""
    return F.col("status").eqNullSafe(CANCELLED)


def delay_minutes() -> Column:
    """Return minutes from scheduled to expected departure; null if cancelled or never updated."""
    delay = elapsed(F.col("departure_date"), F.col("new_departure_date"), MINUTE)
    return F.when(~is_cancelled(), delay)


def join_bookings_with_flights(
    warehouse: Warehouse,
    booking_columns: Sequence[str],
    flight_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join bookings to flights on `flight_id`; 'inner' drops bookings for unscheduled flights."""
    bookings = warehouse.rows("gold_booking", "flight_id", *booking_columns)
    flights = warehouse.rows("gold_flights", "flight_id", *flight_columns)
    flight_lookup = flights.withColumnRenamed("destination_airport", "destination")
    return join_lookup(bookings, flight_lookup, ["flight_id"], how)


def get_seat_capacity(warehouse: Warehouse) -> DataFrame:
    """Return the maximum reported seat count per flight, or null if none is positive."""
    reports = warehouse.screening("silver_flights", carry=["total_seats"]).accepted
    seats = F.max(whole_number(F.col("total_seats")))
    per_flight = reports.groupBy("flight_id").agg(
        F.when(seats > 0, seats).alias("declared_seats")
    )
    return per_flight.filter(all_not_null("flight_id"))
