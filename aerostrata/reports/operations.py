"""Flight operations reports: load factor, punctuality, status history and booking outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.numbers import safe_divide
from aerostrata.functions.text import is_known
from aerostrata.functions.times import MINUTE, elapsed, month_start
from aerostrata.operators.dedup import max_per_key
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.timeline import Timelines, join_latest, join_next
from aerostrata.plans.gold import FLIGHT_UPDATE_COLUMNS
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports.facts import (
    DELAY_TOLERANCE_MINUTES,
    join_bookings_with_flights,
    get_seat_capacity,
    delay_minutes,
    is_cancelled,
)


def flight_load_factor(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute booked passengers over seat capacity per flight, counting amended bookings once."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "flight_id", "passenger_count")
    passenger_totals = bookings.groupBy("flight_id").agg(
        F.sum("passenger_count").alias("booked")
    )
    passengers = F.zeroifnull("booked")
    seats = F.col("declared_seats")
    return (
        get_seat_capacity(warehouse)
        .join(passenger_totals, "flight_id", "left")
        .select(
            "flight_id",
            seats,
            passengers.alias("passengers"),
            safe_divide(passengers, seats).alias("load_factor"),
            (passengers > seats).alias("overbooked"),
        )
    )


def airline_punctuality(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate cancellations and departure delays per airline and month.

    Uses each flight's latest status. The exact median is computed from a histogram of delays in
    whole minutes, which avoids sorting all of a group's flights in one task.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    flights = warehouse.rows(
        "gold_flights", "airline_name", "departure_date", *FLIGHT_UPDATE_COLUMNS
    )
    month = month_start(F.col("departure_date")).alias("departure_month")
    histogram = flights.groupBy(
        "airline_name", month, delay_minutes().alias("delay")
    ).agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.count(delay_minutes()).alias("timed"),
    )
    window = Window.partitionBy("airline_name", "departure_month")
    delay, frequency = F.col("delay"), F.col("timed")
    median_offset = F.sum(frequency).over(window.orderBy(delay)) * 2 - F.sum(
        frequency
    ).over(window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, delay))
    upper_median = F.min(F.when(F.col("past_half") > 0, delay))
    return (
        histogram.withColumn("past_half", median_offset)
        .groupBy("airline_name", "departure_month")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("cancelled").alias("cancelled"),
            F.sum(frequency).alias("timed"),
            F.sum(
                F.when(delay > DELAY_TOLERANCE_MINUTES, frequency).otherwise(0)
            ).alias("delayed"),
            safe_divide(F.sum(delay * frequency), F.sum(frequency)).alias(
                "avg_delay_minutes"
            ),
            ((lower_median + upper_median) / 2).alias("median_delay_minutes"),
        )
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change in flight status or expected departure."""
    key_columns = ["flight_id"]
    time_column = "update_time"
    state = F.struct("status", "new_departure_date")
    is_change = ~state.eqNullSafe(F.col("state_before"))
    deduplicated = max_per_key(
        updates, [*key_columns, time_column], FLIGHT_UPDATE_COLUMNS[1:]
    )
    lagged = Timelines.of(deduplicated, key_columns, time_column).with_previous(
        "state_before", state
    )
    versioned = lagged.with_running_count("own_version", is_change).rows
    # An update that starts a new version also supplies the previous version's `valid_to`.
    version = F.col("own_version").cast("int")
    affected_versions = F.sequence(
        version - (is_change & (version > 1)).cast("int"), version
    )
    is_own_version = F.col("version") == version
    return (
        versioned.withColumn("version", F.explode(affected_versions))
        .groupBy(*key_columns, "version")
        .agg(
            F.max(F.when(is_own_version, F.col("status"))).alias("status"),
            F.max(F.when(is_own_version, F.col("new_departure_date"))).alias(
                "new_departure_date"
            ),
            F.min(time_column).alias("valid_from"),
            F.max(F.when(~is_own_version, F.col(time_column))).alias("valid_to"),
            F.count_if(is_own_version).alias("announcements"),
        )
    )


def flight_status_history(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return `flight_status_history`, the validity periods of each flight's statuses."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    history = build_status_history(warehouse.rows("silver_updates"))
    return warehouse.table("flight_status_history").replace(history)


def status_at_check_in(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each check-in with the flight status and expected departure as of check-in time."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    check_ins = warehouse.reusable_rows("silver_check_in").distinct()
    updates = warehouse.rows("silver_updates")
    enriched = join_latest(
        check_ins, updates, ["flight_id"], "check_in_date", FLIGHT_UPDATE_COLUMNS
    )
    minutes_to_departure = elapsed(
        F.col("check_in_date"), F.col("new_departure_date"), MINUTE
    )
    return enriched.select(
        *check_ins.columns,
        "status",
        "update_time",
        "new_departure_date",
        minutes_to_departure.alias("minutes_to_expected_departure"),
    )


def cancelled_flight_rebooking(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return bookings on cancelled flights with their refund status and the route's next flight."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    route = ["departure_airport", "destination_airport"]
    columns = ("flight_id", *route, "departure_date", "status")
    flights = warehouse.reusable_rows("gold_flights", *columns)
    next_flight_columns = ["next_departure_date", "next_flight_id"]
    operating = (
        flights.filter(
            ~is_cancelled() & is_known(F.col(route[0])) & is_known(F.col(route[1]))
        )
        .select(*route, "departure_date", "flight_id")
        .toDF(*route, *next_flight_columns)
    )
    cancelled = join_next(
        flights.filter(is_cancelled()),
        operating,
        route,
        "departure_date",
        next_flight_columns,
    )
    refunds = (
        warehouse.rows("silver_payments")
        .filter("amount < 0")
        .groupBy("booking_id")
        .count()
    )
    bookings = warehouse.rows(
        "gold_booking", "booking_id", "flight_id", "passenger_count"
    )
    bookings_with_refunds = bookings.join(refunds, "booking_id", "left")
    return join_lookup(bookings_with_refunds, cancelled, ["flight_id"], "inner").select(
        *bookings.columns,
        F.isnotnull("count").alias("refunded"),
        "next_flight_id",
        "next_departure_date",
    )


def booking_funnel(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the booking, payment and check-in funnel and no-show rate per airline and month."""
    bookings = join_bookings_with_flights(
        Warehouse.open(spark, bronze_dir, warehouse_dir),
        ["num_of_payments", "check_in_date"],
        ["airline_name", "departure_date", "status"],
        "left",
    )
    is_paid = F.col("num_of_payments") > 0
    is_checked_in = F.isnotnull("check_in_date")
    is_operating = ~is_cancelled()
    return (
        bookings.groupBy(
            "airline_name",
            month_start(F.col("departure_date")).alias("departure_month"),
        )
        .agg(
            F.count("*").alias("bookings"),
            F.count_if(is_paid).alias("paid"),
            F.count_if(is_checked_in).alias("checked_in"),
            F.count_if(is_paid & is_checked_in).alias("paid_and_checked_in"),
            F.count_if(is_operating).alias("due"),
            F.count_if(is_operating & ~is_checked_in).alias("no_shows"),
        )
        .withColumn("no_show_rate", safe_divide(F.col("no_shows"), F.col("due")))
    )
