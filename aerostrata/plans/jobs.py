"""Job entry points: one per warehouse table, plus one for the full warehouse build.

Each job takes the bronze directory, refreshes its table under `warehouse_dir` and returns the
stored rows. Upstream tables are read from storage if materialized, and computed otherwise.
If `warehouse_dir` is omitted, a new warehouse is created in the shared scratch space.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.unions import union_by_name
from aerostrata.plans.models import MODELS, STANDARD_BUILD
from aerostrata.plans.warehouse import Warehouse


def _refresh_and_read_table(
    name: str, spark: SparkSession, bronze_dir: str, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    warehouse.build([name])
    return warehouse.table(name).read()


def silver_payments(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new payment batches with the booking ID, timestamp and JSON fields parsed."""
    return _refresh_and_read_table("silver_payments", spark, bronze_dir, warehouse_dir)


def silver_coin_change(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new exchange rates, one row per day and currency, as ILS per foreign unit."""
    return _refresh_and_read_table(
        "silver_coin_change", spark, bronze_dir, warehouse_dir
    )


def silver_check_in(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new check-ins with a flight key and a timestamp parsed from 12- or 24-hour time."""
    return _refresh_and_read_table("silver_check_in", spark, bronze_dir, warehouse_dir)


def silver_updates(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new status updates with a flight key, uppercase status and parsed timestamps."""
    return _refresh_and_read_table("silver_updates", spark, bronze_dir, warehouse_dir)


def silver_flight_schedule(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append scheduled flights that are not already in the table."""
    return _refresh_and_read_table(
        "silver_flight_schedule", spark, bronze_dir, warehouse_dir
    )


def silver_flight_booking(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new booking batches with numeric IDs, a flight key and the payment currency."""
    return _refresh_and_read_table(
        "silver_flight_booking", spark, bronze_dir, warehouse_dir
    )


def silver_flights(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new operational metrics with each flight's booked seat count at load time."""
    return _refresh_and_read_table("silver_flights", spark, bronze_dir, warehouse_dir)


def silver_schedule_backfill(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the schedule, backfilling unknown destinations from each flight's bookings."""
    return _refresh_and_read_table(
        "silver_schedule_backfill", spark, bronze_dir, warehouse_dir
    )


def gold_updates(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of all cleaned status updates."""
    return _refresh_and_read_table("gold_updates", spark, bronze_dir, warehouse_dir)


def gold_payments(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of all cleaned payments."""
    return _refresh_and_read_table("gold_payments", spark, bronze_dir, warehouse_dir)


def gold_coin_change(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot of all cleaned exchange rates."""
    return _refresh_and_read_table("gold_coin_change", spark, bronze_dir, warehouse_dir)


def gold_flights(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every scheduled flight with its metrics, booked seats and latest status."""
    return _refresh_and_read_table("gold_flights", spark, bronze_dir, warehouse_dir)


def gold_booking(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert bookings newer than the watermark, with ILS price, payments and lead times."""
    return _refresh_and_read_table("gold_booking", spark, bronze_dir, warehouse_dir)


def _get_table_stats(name: str, rows: DataFrame) -> DataFrame:
    # Merged tables have already been checked for uniqueness.
    is_unique = MODELS[name].write_mode == "merge"
    counts_df = (
        rows.selectExpr("1L AS count")
        if is_unique
        else rows.groupBy(*rows.columns).count()
    )
    return counts_df.agg(
        F.lit(name).alias("model"),
        F.lit(name.split("_")[0]).alias("layer"),
        F.lit(MODELS[name].write_mode).alias("write_mode"),
        F.zeroifnull(F.sum("count")).alias("row_count"),
        F.count("*").alias("distinct_rows"),
    )


def warehouse_build(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the seven silver and five gold tables and return their row counts."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    warehouse.build()
    return union_by_name(
        _get_table_stats(name, warehouse.table(name).read()) for name in STANDARD_BUILD
    )
