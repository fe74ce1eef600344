"""Deduplication reports: the latest, first or distinct versions of source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.times import MIN_TIMESTAMP, timestamp_text
from aerostrata.operators.dedup import (
    distinct_on,
    first_complete_per_key,
    first_per_key,
)
from aerostrata.operators.screening import all_not_null
from aerostrata.operators.timeline import Timelines
from aerostrata.plans.gold import (
    FLIGHT_UPDATE_COLUMNS,
    BOOKING_VERSION_COLUMNS,
    OPERATING_METRIC_COLUMNS,
    parse_check_in_booking_ids,
)
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sources import declared

# Raw sort columns, in priority order, used to select the latest delivered version of a booking.
_DELIVERY_ORDER = (
    "batch",
    "booking_date",
    "price",
    "passenger_count",
    "user_id",
    "f_n",
    "d_d",
    "destination",
    "row_date",
)
_PAYMENT_ORDER = ("payment_date", "payment_id", "amount", "transaction_type")


def dedup_latest_booking(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest delivered bronze row for each raw booking ID, with its row number."""
    raw = Warehouse.open(spark, bronze_dir, warehouse_dir).bronze.read(
        declared.FLIGHT_BOOKING.name
    )
    order = [F.desc_nulls_last(name) for name in _DELIVERY_ORDER]
    return first_per_key(raw, ["booking_id"], order, rank_column="rn")


def dedup_first_payment(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the first payment for each booking and currency."""
    payments = Warehouse.open(spark, bronze_dir, warehouse_dir).rows("silver_payments")
    order = [F.asc_nulls_last(name) for name in _PAYMENT_ORDER]
    return first_per_key(payments, ["booking_id", "currency"], order)


def dedup_complete_updates(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each flight's latest update if it is complete, with no fallback to older updates."""
    updates = Warehouse.open(spark, bronze_dir, warehouse_dir).rows("silver_updates")
    order = [F.desc_nulls_last(name) for name in FLIGHT_UPDATE_COLUMNS]
    return first_complete_per_key(updates, ["flight_id"], order)


def latest_flight_reports(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest operating metrics for each flight, sorted by flight number and date.

    The gold layer keeps a flight's highest metrics, whereas this report reflects later corrections.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    reports = (
        warehouse.screening("silver_flights", carry=["row_date"])
        .accepted.filter(all_not_null("flight_id"))
        .withColumn("reported_at", timestamp_text(F.col("row_date")))
        .drop("row_date")
    )
    order = [
        F.desc_nulls_last(name) for name in ("reported_at", *OPERATING_METRIC_COLUMNS)
    ]
    return distinct_on(reports, ["flight_number", "departure_timestamp"], order)


def booking_amendments(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return bookings with multiple versions and the changes between the first and the last."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    version = F.struct(*BOOKING_VERSION_COLUMNS)
    first = F.col("first")
    last = F.col("last")
    return (
        warehouse.rows("silver_flight_booking", "booking_id", *BOOKING_VERSION_COLUMNS)
        .filter(all_not_null("booking_id"))
        .distinct()
        .groupBy("booking_id")
        .agg(
            F.count("*").alias("versions"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .filter("versions > 1")
        .select(
            "booking_id",
            "versions",
            first.booking_date.alias("first_booked"),
            last.booking_date.alias("last_amended"),
            (last.price - first.price).alias("price_change"),
            (last.passenger_count.cast("bigint") - first.passenger_count).alias(
                "passenger_change"
            ),
            (last.flight_id != first.flight_id).alias("flight_changed"),
        )
    )


def booking_check_in_pairs(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each booking with its distinct check-in times, numbered from 1, or nulls if none.

    A join would be skewed, sending all check-ins for a placeholder booking ID to one task. Instead,
    each booking's timeline starts with a sentinel row, which is kept only if no check-in follows.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    event_time = F.col("check_in_date")
    sentinel_time = F.expr(MIN_TIMESTAMP)
    sentinels = warehouse.rows("silver_flight_booking", "booking_id").select(
        "*", sentinel_time
    )
    check_ins = parse_check_in_booking_ids(
        warehouse.rows("silver_check_in", "booking_id", "check_in_date")
    )
    events = check_ins.union(sentinels).filter(all_not_null("booking_id")).distinct()
    is_check_in = event_time > sentinel_time
    return (
        Timelines.of(events, ["booking_id"], "check_in_date")
        .with_running_count("number", is_check_in)
        .with_running_count("openings", ~is_check_in)
        .with_previous("next_visit", event_time, reverse=True)
        .rows.filter((F.col("openings") > 0) & (is_check_in | F.isnull("next_visit")))
        .select(
            "booking_id",
            F.when(is_check_in, event_time).alias("check_in_date"),
            F.when(is_check_in, F.col("number")).cast("int").alias("check_in_no"),
        )
    )
