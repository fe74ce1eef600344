"""Customer reports: lifetime value, booking lead time and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.numbers import safe_divide
from aerostrata.functions.text import is_known
from aerostrata.functions.times import WEEK, elapsed, month_start
from aerostrata.operators.screening import all_not_null
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports.facts import join_bookings_with_flights

TOP_N_DESTINATIONS = 3


def booking_curve(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return cumulative demand and average fare by destination and weeks before departure."""
    trips = join_bookings_with_flights(
        Warehouse.open(spark, bronze_dir, warehouse_dir),
        ["booking_date", "passenger_count", "flight_price_ils"],
        ["destination_airport", "departure_date"],
        "inner",
    )
    booking_date = F.col("booking_date")
    departure_date = F.col("departure_date")
    passengers = F.col("passenger_count")
    price = F.col("flight_price_ils")
    fare = safe_divide(
        F.sum(F.when(price > 0, price)), F.sum(F.when(price > 0, passengers))
    )
    weekly_totals = (
        trips.filter((passengers > 0) & (booking_date <= departure_date))
        .groupBy(
            "destination",
            elapsed(booking_date, departure_date, WEEK)
            .cast("int")
            .alias("weeks_before"),
        )
        .agg(
            F.count("*").alias("bookings"),
            F.sum(passengers).alias("passengers"),
            fare.alias("fare_per_passenger"),
        )
    )
    window = Window.partitionBy("destination")
    running_total = F.sum("passengers").over(window.orderBy(F.desc("weeks_before")))
    share = safe_divide(running_total, F.sum("passengers").over(window)).alias(
        "booked_share"
    )
    return weekly_totals.select(
        "destination",
        "weeks_before",
        "bookings",
        "passengers",
        share,
        "fare_per_passenger",
    )


def customer_value(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each customer's bookings, spend, check-ins, booking date range and top destination."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    columns = (
        "user_id",
        "destination",
        "booking_date",
        "check_in_date",
        "flight_price_ils",
    )
    bookings = warehouse.rows("gold_booking", *columns)
    per_destination = (
        bookings.filter(all_not_null("user_id"))
        .groupBy("user_id", "destination")
        .agg(
            F.count("*").alias("trips"),
            F.count("check_in_date").alias("checked_in"),
            F.sum("flight_price_ils").alias("revenue"),
            F.min("booking_date").alias("first_booking"),
            F.max("booking_date").alias("last_booking"),
        )
    )
    has_destination = is_known(F.col("destination"))
    sort_key = F.when(has_destination, F.struct(-F.col("trips"), "destination"))
    return per_destination.groupBy("user_id").agg(
        F.sum("trips").alias("bookings"),
        F.sum("checked_in").alias("checked_in"),
        F.zeroifnull(F.sum("revenue")).cast("decimal(28,2)").alias("revenue_ils"),
        F.min("first_booking").alias("first_booking"),
        F.max("last_booking").alias("last_booking"),
        F.count_if(has_destination).alias("destinations"),
        F.min(sort_key).destination.alias("favourite_destination"),
    )


def top_customers_by_destination(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top three customers by revenue per destination, with their revenue share."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows(
        "gold_booking", "user_id", "destination", "flight_price_ils"
    )
    totals = (
        bookings.filter(all_not_null(*bookings.columns))
        .groupingSets(
            [["destination", "user_id"], ["destination"]], "destination", "user_id"
        )
        .agg(
            F.count("*").alias("bookings"),
            F.sum("flight_price_ils").alias("revenue_ils"),
        )
    )
    # Rank the destination subtotal (null user_id) first so that it passes the top-N filter.
    # Spark applies that limit in every task before the shuffle.
    rank_window = Window.partitionBy("destination").orderBy(
        F.isnotnull("user_id"), F.desc("revenue_ils"), "user_id"
    )
    ranked = totals.withColumn("rank", F.row_number().over(rank_window))
    share = safe_divide(F.col("revenue_ils"), F.first("revenue_ils").over(rank_window))
    return (
        ranked.filter(F.col("rank") <= TOP_N_DESTINATIONS + 1)
        .select(
            "destination",
            (F.col("rank") - 1).alias("place"),
            "user_id",
            "bookings",
            "revenue_ils",
            share.alias("revenue_share"),
        )
        .filter("place > 0")
    )


def customer_cohorts(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first booking month."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "user_id", "booking_date")
    # Pre-aggregate to one row per user and month so high-volume agencies do not skew the window.
    active_months = (
        bookings.filter(all_not_null(*bookings.columns))
        .groupBy("user_id", month_start(F.col("booking_date")).alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every user is active in their first month, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_users"), F.sum("count").alias("bookings"))
        .withColumn("cohort_users", cohort_users)
        .withColumn(
            "retention", safe_divide(F.col("active_users"), F.col("cohort_users"))
        )
    )
