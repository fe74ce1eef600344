"""Predict no-shows, fares, delays and demand. Train on rows before a cutoff and score the rest."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.numbers import HOME_CURRENCY, safe_divide
from aerostrata.functions.times import DAY, HOUR, elapsed
from aerostrata.learning.runs import ModelRun, is_before
from aerostrata.operators.screening import all_not_null
from aerostrata.plans.gold import SCHEDULE_LABEL_COLUMNS
from aerostrata.plans.silver import RATE_COLUMNS
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports.facts import (
    DELAY_TOLERANCE_MINUTES,
    join_bookings_with_flights,
    get_seat_capacity,
    delay_minutes,
    is_cancelled,
)

DEPARTURE_CUTOFF = date(2025, 5, 1)
BOOKING_CUTOFF = date(2025, 4, 15)
FORECAST_HORIZON = timedelta(days=14)

_SALE_COLUMNS = ("flight_price_ils", "passenger_count")


def _clip(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _lead_days() -> Column:
    hours = elapsed(F.col("booking_date"), F.col("departure_date"), HOUR)
    return _clip(hours / (DAY / HOUR), 0, 90)


def _departure_hour_bucket() -> Column:
    return F.floor(F.hour("departure_date") / 2).cast("string")


def no_show_model(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEPARTURE_CUTOFF,
) -> DataFrame:
    """Predict a booking's no-show probability from features available before check-in opens."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    booking_columns = [
        "booking_id",
        "user_id",
        "booking_date",
        "passenger_count",
        "num_of_payments",
    ]
    trips_df = join_bookings_with_flights(
        warehouse,
        [*booking_columns, "check_in_date"],
        ["departure_date", "status"],
        "inner",
    )
    is_no_show = F.isnull("check_in_date").alias("no_show")
    samples_df = trips_df.filter(~is_cancelled()).select(
        *booking_columns, "departure_date", is_no_show
    )
    features = {
        "lead_months": _lead_days() / 30,
        "undated": F.isnull("booking_date"),
        "party": _clip(F.col("passenger_count"), 1, 6) - 2,
        "unpaid": F.col("num_of_payments") == 0,
        # Only high-volume customers, such as agencies, get a meaningful coefficient.
        "customer": F.col("user_id").cast("string"),
        "part_of_day": _departure_hour_bucket(),
    }
    scored_df = ModelRun(warehouse, "no_show").classify(
        samples_df, F.col("no_show"), features, is_before("departure_date", cutoff)
    )
    return scored_df.select("booking_id", "no_show", "probability")


def flight_delay_model(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEPARTURE_CUTOFF,
) -> DataFrame:
    """Predict the probability of a departure delay over 15 minutes from schedule data only."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    is_delayed = (delay_minutes() > DELAY_TOLERANCE_MINUTES).alias("delayed")
    schedule_columns = [
        "flight_id",
        "departure_date",
        "departure_airport",
        "airline_name",
    ]
    flights_df = warehouse.rows(
        "gold_flights", *schedule_columns, "status", "new_departure_date"
    )
    samples_df = flights_df.select(*schedule_columns, is_delayed).filter(
        all_not_null("delayed")
    )
    features = {
        "airline": F.col("airline_name"),
        "airport": F.col("departure_airport"),
        "lateness_of_day": F.hour("departure_date") / 6,
        "part_of_day": _departure_hour_bucket(),
        # The schedule defaults to midnight when the departure time is unknown.
        "untimed": F.hour("departure_date") + F.minute("departure_date") == 0,
    }
    scored_df = ModelRun(warehouse, "flight_delay").classify(
        samples_df, F.col("delayed"), features, is_before("departure_date", cutoff)
    )
    return scored_df.select("flight_id", "delayed", "probability")


def fare_model(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = BOOKING_CUTOFF,
) -> DataFrame:
    """Compare actual and predicted per-passenger fares of holdout bookings to detect mispricing."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    price = F.col("flight_price_ils")
    passenger_count = F.col("passenger_count")
    fare = F.col("fare_ils")
    is_convertible = F.col("original_currency_type").isin(HOME_CURRENCY, *RATE_COLUMNS)
    trips_df = join_bookings_with_flights(
        warehouse,
        ["booking_id", "booking_date", "original_currency_type", *_SALE_COLUMNS],
        ["departure_date", *SCHEDULE_LABEL_COLUMNS],
        "inner",
    )
    valid_df = trips_df.filter(
        all_not_null("booking_date")
        & is_convertible
        & (price > 0)
        & (passenger_count > 0)
    )
    samples_df = valid_df.withColumn(
        "fare_ils", safe_divide(price, passenger_count)
    ).drop("flight_id", *_SALE_COLUMNS)
    route_columns = ("departure_airport", "destination")
    features = {
        # Fares depend on distance, which is the same in both directions.
        "airport_pair": F.concat_ws(
            "|", F.least(*route_columns), F.greatest(*route_columns)
        ),
        "airline": F.col("airline_name"),
        "urgency": F.exp(-_lead_days() / 14),
    }
    run = ModelRun(warehouse, "fare")
    scored_df = run.regress(
        samples_df, F.log(fare), features, is_before("booking_date", cutoff)
    )
    fares_df = scored_df.select(
        "booking_id", fare, F.exp("estimate").alias("predicted_fare_ils")
    )
    metrics_df = fares_df.agg(
        F.count("*").alias("scored"),
        F.avg(fare).alias("mean_fare"),
        F.avg(F.abs(F.col("predicted_fare_ils") - fare)).alias("mean_absolute_error"),
    )
    run.report(metrics_df.first().asDict())
    return fares_df


def _flight_demand(warehouse: Warehouse) -> DataFrame:
    """Return the seat capacity and early and final passenger counts of each scheduled flight."""
    passenger_count = F.col("passenger_count")
    is_early = F.col("booking_date") <= F.col("departure_date") - F.lit(
        FORECAST_HORIZON
    )
    trips_df = join_bookings_with_flights(
        warehouse, ["booking_date", "passenger_count"], ["departure_date"], "inner"
    )
    passenger_totals_df = (
        trips_df.filter(passenger_count > 0)
        .groupBy("flight_id")
        .agg(
            F.sum(F.when(is_early, passenger_count)).alias("early"),
            F.sum(passenger_count).alias("final"),
        )
    )
    return (
        warehouse.rows("gold_flights", "flight_id", "departure_date")
        .join(passenger_totals_df, "flight_id", "left")
        .join(get_seat_capacity(warehouse), "flight_id", "left")
        .select(
            "flight_id",
            "departure_date",
            "declared_seats",
            F.zeroifnull("early").alias("early_passengers"),
            F.zeroifnull("final").alias("final_passengers"),
        )
    )


def flight_demand_forecast(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = DEPARTURE_CUTOFF,
) -> DataFrame:
    """Forecast final passengers per flight as those booked two weeks out plus predicted pickup."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    early_count, final_count, seats = map(
        F.col, ("early_passengers", "final_passengers", "declared_seats")
    )
    features = {
        "size": F.log(seats),
        "size_unknown": seats.isNull(),
        "interest": F.log1p(early_count),
        "interest_without_size": F.when(seats.isNull(), F.log1p(early_count)),
    }
    run = ModelRun(warehouse, "flight_demand")
    is_train = is_before("departure_date", cutoff)
    scored_df = run.regress(
        _flight_demand(warehouse),
        F.log1p(final_count - early_count),
        features,
        is_train,
    )
    pickup = F.greatest(F.expm1("estimate"), F.lit(0.0))
    forecasts_df = scored_df.select(
        "flight_id", early_count, final_count, (early_count + pickup).alias("forecast")
    )
    metrics_df = forecasts_df.agg(
        F.count("*").alias("scored"),
        F.percentile_approx(F.abs(F.col("forecast") - final_count), 0.5).alias(
            "median_absolute_error"
        ),
        F.percentile_approx(final_count - early_count, 0.5).alias(
            "median_absolute_error_without_pick_up"
        ),
    )
    run.report(metrics_df.first().asDict())
    return forecasts_df
