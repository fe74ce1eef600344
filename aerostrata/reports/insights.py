"""Summary metrics for the booking fact table."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.numbers import rounded_quotient
from aerostrata.plans.warehouse import Warehouse

PREVIEW_ROWS = 10


def bookings_preview(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the first ten bookings by `booking_id` as a deterministic preview."""
    bookings = Warehouse.open(spark, bronze_dir, warehouse_dir).rows("gold_booking")
    return bookings.orderBy("booking_id").limit(PREVIEW_ROWS)


def revenue_by_destination(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank destinations by booking revenue in ILS, grouping unscheduled flights under null.

    Writes the ranking to the warehouse, along with `revenue_chart`, a null-free copy for plotting.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "destination", "flight_price_ils")
    revenue = bookings.groupBy("destination").agg(
        F.sum("flight_price_ils").alias("revenue")
    )
    # An unpartitioned window is safe here because the input has only one row per airport.
    rank_window = Window.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("destination")
    )
    ranked = revenue.withColumn("revenue_rank", F.row_number().over(rank_window))
    stored_ranking = warehouse.table("revenue_by_destination").replace(ranked)
    warehouse.table("revenue_chart").replace(stored_ranking.dropna())
    return stored_ranking.orderBy("revenue_rank")


def average_booking_price(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the average booking price in ILS, rounded to two decimal places."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "flight_price_ils")
    avg_price = rounded_quotient(F.sum("flight_price_ils"), F.count("flight_price_ils"))
    return bookings.agg(avg_price.alias("avg_price_ils"))


def average_days_before_trip(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the average days from booking to check-in, rounded to two decimal places."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "from_booking_to_check_in_hours")
    hours = F.col("from_booking_to_check_in_hours")
    avg_days = rounded_quotient(F.sum(hours), F.count(hours) * 24)
    return bookings.agg(avg_days.cast("double").alias("avg_days_before_trip"))


def bookings_by_payment_count(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return a histogram of bookings by number of payments."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "num_of_payments")
    histogram = bookings.groupBy("num_of_payments").agg(F.count("*").alias("bookings"))
    return histogram.orderBy("num_of_payments")


def to_pandas_bounded(report: DataFrame, max_rows: int = 10_000) -> pd.DataFrame:
    """Collect a report into pandas, raising `ValueError` if it exceeds `max_rows`."""
    pandas_df = report.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise ValueError(
            f"the report has more than {max_rows} rows; aggregate it in Spark first"
        )
    return pandas_df
