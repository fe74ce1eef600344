"""Post-build data quality checks for source format drift and gold table integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.text import is_known, trimmed
from aerostrata.operators.screening import Columns
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.models import MODELS
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sources import declared

# Raw date and time columns, by source.
_TIME_COLUMNS = {
    declared.PAYMENTS.name: ["payment_date"],
    declared.COIN_CHANGE.name: ["date_used"],
    declared.CHECK_IN.name: ["check_in_date", "check_in_time", "departure_date"],
    declared.UPDATES.name: ["departure_date", "new_departure_date", "update_time"],
    declared.FLIGHT_BOOKING.name: ["d_d", "booking_date"],
    declared.FLIGHT_SCHEDULE.name: ["departuredate", "departuretime"],
    declared.FLIGHTS.name: ["row_date", "departure"],
}


def date_layout_census(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count values by date/time format for each source column, masking every digit as 9.

    An upstream format change appears as a new row, regardless of whether silver quarantines
    the values, drops them or derives unmatched join keys from them.
    """
    bronze = Warehouse.open(spark, bronze_dir, warehouse_dir).bronze
    unpivoted = union_by_name(
        bronze.read(name)
        .withColumn("source_name", F.lit(name))
        .unpivot("source_name", columns, "column_name", "value")
        for name, columns in _TIME_COLUMNS.items()
    )
    text = trimmed(F.col("value"))
    return (
        unpivoted.filter(F.isnotnull("value"))
        .groupBy(
            "source_name",
            "column_name",
            F.regexp_replace(text, r"\d", "9").alias("layout"),
        )
        .agg(F.count("*").alias("row_count"))
    )


def summarize_failed_checks(
    df: DataFrame, key: str, failure_conditions: Columns
) -> DataFrame:
    """Compute the failing row count and minimum failing key for each check in one pass."""
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(condition).alias("failing_rows"),
            F.min(F.when(condition, F.col(key))).cast("string").alias("first_key"),
        )
        for name, condition in failure_conditions.items()
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def gold_integrity_checks(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count gold rows that fail completeness or consistency checks, with a sample key per check."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    origin = F.col("departure_airport")
    destination = F.col("destination_airport")
    failure_conditions = {
        "gold_flights": {
            "unknown_airport": ~(is_known(origin) & is_known(destination)),
            "lands_where_it_left": is_known(origin) & (origin == destination),
            "no_fuel_figures": F.isnull("fuel_consumption")
            | F.isnull("fuel_price_per_liter"),
            "never_announced": F.isnull("update_time"),
        },
        "gold_booking": {
            "unscheduled_flight": F.isnull("destination"),
            "no_customer": F.isnull("user_id"),
            "no_passengers": F.zeroifnull("passenger_count") <= 0,
            "no_positive_price": F.zeroifnull("flight_price_ils") <= 0,
            "checked_in_before_booking": F.col("check_in_date") < F.col("booking_date"),
            "checked_in_after_departure": F.col("checkin_to_departure_minutes") < 0,
        },
    }
    return union_by_name(
        summarize_failed_checks(
            warehouse.rows(name), MODELS[name].key, conditions
        ).select(F.lit(name).alias("model"), "*")
        for name, conditions in failure_conditions.items()
    )
