"""Data quality reports on the source feeds and their impact on the warehouse."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.keys import flight_key, tail_number
from aerostrata.functions.numbers import HOME_CURRENCY
from aerostrata.functions.text import alphanumeric_code, trimmed
from aerostrata.functions.times import HOUR, elapsed, format_iso_date, repaired_day
from aerostrata.operators.incremental import join_before_after
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.screening import all_not_null
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.gold import parse_check_in_booking_ids, with_booking_day_rate
from aerostrata.plans.models import SILVER_MODELS, SilverModel
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sources.declared import BATCH


def silver_quarantine(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count quarantined rows per invalid raw value, so the values can be fixed upstream.

    Also writes the full quarantined rows from all feeds to `silver_quarantine` as JSON.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    quarantined = union_by_name(
        warehouse.screening(model.name).quarantined.select(
            "source_name",
            "reason",
            "faults",
            F.to_json(
                F.struct(*model.source.columns), {"ignoreNullFields": "false"}
            ).alias("row"),
        )
        for model in SILVER_MODELS
    )
    stored = warehouse.table("silver_quarantine").replace(quarantined.hint("rebalance"))
    violations = stored.select("source_name", F.inline("faults"))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def _label_rows_for_audit(warehouse: Warehouse, model: SilverModel) -> DataFrame:
    """Return one row per record at each stage, with its audit category in the `tally` column."""
    validation = warehouse.screening(model.name)
    labelled_dfs = [
        warehouse.bronze.read(model.source.name).select(F.lit("raw").alias("tally")),
        validation.verdicts.selectExpr(
            "if(quarantined, 'quarantined', 'accepted') AS tally"
        ),
    ]
    if model.reshapes:
        silver = model.finished(validation.accepted, warehouse.rows)
        labelled_dfs.append(silver.select(F.lit("silver").alias("tally")))
    return union_by_name(labelled_dfs)


def silver_row_audit(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile bronze row counts with the rows each silver job dropped, quarantined or accepted."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    raw_count, quarantined_count, accepted_count, silver_count = (
        F.count_if(F.col("tally") == label)
        for label in ("raw", "quarantined", "accepted", "silver")
    )
    return union_by_name(
        _label_rows_for_audit(warehouse, model).agg(
            F.lit(model.source.name).alias("source_name"),
            raw_count.alias("raw_rows"),
            (raw_count - quarantined_count - accepted_count).alias("dropped_rows"),
            quarantined_count.alias("quarantined_rows"),
            accepted_count.alias("accepted_rows"),
            (silver_count if model.reshapes else accepted_count).alias("silver_rows"),
        )
        for model in SILVER_MODELS
    )


def merge_key_conflicts(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate merge keys in silver tables, which the gold layer must deduplicate."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    check_ins = parse_check_in_booking_ids(
        warehouse.rows("silver_check_in", "booking_id", "check_in_date")
    )
    rate_key = F.concat_ws(" ", "currency_type", format_iso_date(F.col("change_date")))
    keys_by_model = {
        "silver_flight_booking": warehouse.rows("silver_flight_booking", "booking_id"),
        "silver_flight_schedule": warehouse.rows("silver_flight_schedule", "flight_id"),
        "silver_flights": warehouse.rows("silver_flights", "flight_id"),
        "silver_coin_change": warehouse.rows("silver_coin_change").select(rate_key),
        "silver_check_in": check_ins.distinct().select("booking_id"),
    }
    return union_by_name(
        df.toDF("key")
        .groupBy("key")
        .agg(F.count("key").alias("row_count"))
        .filter("row_count > 1")
        .selectExpr(
            f"'{model}' AS model", "CAST(key AS STRING) AS key_text", "row_count"
        )
        for model, df in keys_by_model.items()
    )


def missing_rate_report(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize bookings with a missing or zero ILS exchange rate, per currency and day."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    currency = F.col("original_currency_type")
    rate = F.col("coin_value")
    columns = ("original_currency_type", "booking_date", "flight_price_ils")
    fx_bookings = warehouse.rows("gold_booking", *columns).filter(
        ~currency.eqNullSafe(HOME_CURRENCY)
    )
    bookings_with_rates = with_booking_day_rate(
        fx_bookings.withColumn("currency_type", currency),
        warehouse.rows("silver_coin_change"),
    )
    problem = (
        F.when(currency.isNull(), "no_currency")
        .when(rate.isNull(), "no_rate")
        .when(rate == 0, "zero_rate")
    )
    return (
        bookings_with_rates.filter(problem.isNotNull())
        .groupBy(
            currency,
            F.to_date("booking_date").alias("booking_day"),
            problem.alias("problem"),
        )
        .agg(
            F.count("*").alias("bookings"), F.sum("flight_price_ils").alias("value_ils")
        )
    )


def unmatched_flight_keys(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find flight keys in check-ins and status updates that have no match in the schedule.

    These feeds build the flight key from the raw departure date. `repaired_flight_id` is the
    scheduled flight, if any, that matches once the date format is normalized.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    key_parts = union_by_name(
        warehouse.screening(
            model, carry=["flight_number", "departure_date"]
        ).accepted.select(
            F.lit(model).alias("model"),
            alphanumeric_code(F.col("flight_number")).alias("flight_number"),
            trimmed(F.col("departure_date")).alias("departure_text"),
        )
        for model in ("silver_check_in", "silver_updates")
    )
    flight_number = F.col("flight_number")
    raw_date = F.col("departure_text")
    key_counts = (
        key_parts.groupBy(*key_parts.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn("flight_id", flight_key(flight_number, raw_date))
    )
    scheduled_ids = warehouse.rows("silver_flight_schedule", "flight_id").distinct()
    matches_repaired_key = flight_key(flight_number, repaired_day(raw_date)) == F.col(
        "repaired_flight_id"
    )
    return (
        key_counts.join(scheduled_ids, "flight_id", "left_anti")
        .join(scheduled_ids.toDF("repaired_flight_id"), matches_repaired_key, "left")
        .select(
            "model",
            "flight_id",
            flight_number,
            raw_date,
            "row_count",
            "repaired_flight_id",
        )
    )


def orphan_booking_references(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find booking IDs referenced by payments or check-ins that match no accepted booking."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    payments = warehouse.rows("silver_payments").select(
        "booking_id",
        F.col("payment_date").alias("seen"),
        F.lit(True).alias("is_payment"),
    )
    check_ins = parse_check_in_booking_ids(warehouse.rows("silver_check_in")).select(
        "booking_id",
        F.col("check_in_date").alias("seen"),
        F.lit(False).alias("is_payment"),
    )
    references = (
        payments.unionByName(check_ins)
        .filter(all_not_null("booking_id"))
        .groupBy("booking_id")
        .agg(
            F.count_if("is_payment").alias("payments"),
            F.count_if(~F.col("is_payment")).alias("check_ins"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    booking_ids = warehouse.rows("silver_flight_booking", "booking_id").distinct()
    return references.join(booking_ids, "booking_id", "left_anti")


def payment_id_tails(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group payments by the last five digits of their ID and flag collisions across bookings."""
    payments = Warehouse.open(spark, bronze_dir, warehouse_dir).rows("silver_payments")
    return (
        payments.groupBy(tail_number(F.col("payment_id")).alias("tail_id"))
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("booking_id").alias("bookings"),
        )
        .withColumn("ambiguous", F.col("bookings") > 1)
    )


def batch_lateness(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the number of late-arriving rows and the maximum lateness per batch.

    A row is late if its event time is at or before the watermark set by earlier batches. An
    incremental refresh misses such rows, so this shows how long its lookback window must be.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    time_columns = {
        "silver_flight_booking": "booking_date",
        "silver_payments": "payment_date",
    }
    events = union_by_name(
        warehouse.screening(model, carry=[BATCH]).accepted.select(
            F.lit(model).alias("model"), BATCH, F.col(time_column).alias("time")
        )
        for model, time_column in time_columns.items()
    )
    # Both passes below reuse this shuffle, so the feeds are parsed only once.
    event_counts = events.groupBy("model", BATCH, "time").count()
    preceding_window = (
        Window.partitionBy("model")
        .orderBy(BATCH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batches = (
        event_counts.groupBy("model", BATCH)
        .agg(F.sum("count").alias("row_count"), F.max("time").alias("newest"))
        .select(
            "model",
            BATCH,
            "row_count",
            F.max("newest").over(preceding_window).alias("watermark"),
        )
    )
    event_time = F.col("time")
    watermark = F.col("watermark")
    is_late = event_time <= watermark
    return (
        join_lookup(event_counts, batches, ["model", BATCH])
        .groupBy(*batches.columns)
        .agg(
            F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_rows"),
            F.max(F.when(is_late, elapsed(event_time, watermark, HOUR))).alias(
                "max_late_hours"
            ),
        )
    )


def detect_booking_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find bookings missing or stale in the incrementally loaded fact table versus a rebuild."""
    before, after = F.col("before"), F.col("after")
    changed_columns = [
        F.when(~before[name].eqNullSafe(after[name]), name)
        for name in sorted(rebuilt.columns)
    ]
    price_diff = F.zeroifnull(after.flight_price_ils) - F.zeroifnull(
        before.flight_price_ils
    )
    return (
        join_before_after(stored, rebuilt, ["booking_id"])
        .filter(~before.eqNullSafe(after))
        .select(
            "booking_id",
            F.when(before.isNull(), "missing").otherwise("stale").alias("drift"),
            F.when(before.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
                "stale_columns"
            ),
            price_diff.alias("price_gap_ils"),
        )
    )


def gold_booking_drift(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str
) -> DataFrame:
    """Report bookings left missing or stale in `gold_booking` by watermark-based loads."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    stored = warehouse.table("gold_booking").read()
    return detect_booking_drift(stored, warehouse.recomputed("gold_booking"))
