"""Incrementally refresh each live table from the bronze directory and return its rows.

Kafka records are replayed from the archive in that directory. Checkpoints are stored with the
table, so calling a function again with the same `warehouse_dir` processes only new data.
`LIVE_TABLES` builds the same jobs for any message stream, such as a live Kafka source.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerostrata.plans import silver
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sinks.scratch import materialized
from aerostrata.sources.declared import PAYMENTS, UPDATES
from aerostrata.streaming import live
from aerostrata.streaming.messages import replay_archive
from aerostrata.streaming.runner import StreamJob

MessageStreamFactory = Callable[[], DataFrame]


def _copy_sorted_by_flight(
    warehouse: Warehouse, table_name: str, *columns: str
) -> DataFrame:
    """Materialize a copy clustered by `flight_id` so micro-batches can skip most unrelated data."""
    df = warehouse.rows(table_name, "flight_id", *columns).hint(
        "rebalance", "flight_id"
    )
    return materialized(df.sortWithinPartitions("flight_id"), table_name)


def _build_hourly_check_ins_job(
    warehouse: Warehouse, messages: MessageStreamFactory, location: str
) -> StreamJob:
    airports = _copy_sorted_by_flight(warehouse, "gold_flights", "departure_airport")
    return live.build_hourly_check_ins_job(messages(), airports, location)


def _build_check_in_progress_job(
    warehouse: Warehouse, messages: MessageStreamFactory, location: str
) -> StreamJob:
    bookings = _copy_sorted_by_flight(
        warehouse, "gold_booking", "booking_id", "passenger_count"
    )
    return live.build_check_in_progress_job(messages(), bookings, location)


def _build_updates_job(
    warehouse: Warehouse, _: MessageStreamFactory, location: str
) -> StreamJob:
    return live.build_cleaning_job(
        warehouse.bronze.stream(UPDATES.name), silver.update_rules(), location
    )


def _build_payment_totals_job(
    warehouse: Warehouse, _: MessageStreamFactory, location: str
) -> StreamJob:
    return live.build_payment_totals_job(
        warehouse.bronze.stream(PAYMENTS.name), location
    )


def _adapt_topic_job(
    build_job: Callable[[DataFrame, str], StreamJob],
) -> Callable[..., StreamJob]:
    return lambda _, messages, location: build_job(messages(), location)


LIVE_TABLES: dict[str, Callable[[Warehouse, MessageStreamFactory, str], StreamJob]] = {
    "live_check_in": _adapt_topic_job(live.check_in_cleaning),
    "live_updates": _build_updates_job,
    "live_flight_status": _adapt_topic_job(live.flight_status),
    "live_check_ins_per_hour": _build_hourly_check_ins_job,
    "live_check_in_progress": _build_check_in_progress_job,
    "live_cancellation_alerts": _adapt_topic_job(live.cancellation_alerts),
    "live_topic_lag": _adapt_topic_job(live.topic_lag),
    "live_payment_totals": _build_payment_totals_job,
}


def _catch_up_and_read_table(
    table_name: str, spark: SparkSession, bronze_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    stream_factory = partial(replay_archive, spark, bronze_dir)
    LIVE_TABLES[table_name](
        warehouse, stream_factory, warehouse.path(table_name)
    ).catch_up()
    return warehouse.table(table_name).read()


def stream_silver_check_in(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return cleaned check-ins from the topic, with their Kafka partition and offset."""
    df = _catch_up_and_read_table("live_check_in", spark, bronze_dir, warehouse_dir)
    return df.select(
        "msg_partition", "msg_offset", "flight_id", "booking_id", "check_in_date"
    )


def stream_silver_updates(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return cleaned flight status updates, streamed from files as they land in bronze."""
    return _catch_up_and_read_table("live_updates", spark, bronze_dir, warehouse_dir)


def stream_flight_status(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest status and expected departure for each flight."""
    df = _catch_up_and_read_table(
        "live_flight_status", spark, bronze_dir, warehouse_dir
    )
    return df.select("flight_id", "status", "new_departure_date", "update_time")


def stream_check_ins_per_hour(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct check-ins per departure airport and hour, for desk and security staffing."""
    return _catch_up_and_read_table(
        "live_check_ins_per_hour", spark, bronze_dir, warehouse_dir
    )


def stream_check_in_progress(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return running counts of checked-in bookings and passengers per flight."""
    return _catch_up_and_read_table(
        "live_check_in_progress", spark, bronze_dir, warehouse_dir
    )


def stream_cancellation_alerts(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the checked-in bookings whose flight has been cancelled."""
    return _catch_up_and_read_table(
        "live_cancellation_alerts", spark, bronze_dir, warehouse_dir
    )


def stream_topic_lag(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the message count, late message count and maximum lag per topic and hour."""
    return _catch_up_and_read_table("live_topic_lag", spark, bronze_dir, warehouse_dir)


def stream_payment_totals(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the payment count, total amount and latest payment date per booking and currency."""
    return _catch_up_and_read_table(
        "live_payment_totals", spark, bronze_dir, warehouse_dir
    )
