"""Finance reports: payment reconciliation, cash flow, revenue and conversion to ILS."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.numbers import (
    HOME_CURRENCY,
    RATE_TYPE,
    convert_currency,
    safe_divide,
)
from aerostrata.functions.text import label_or_unknown
from aerostrata.functions.times import month_start
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.screening import all_not_null
from aerostrata.operators.timeline import Timelines
from aerostrata.plans.gold import (
    OPERATING_METRIC_COLUMNS,
    get_latest_bookings,
    deduplicate_daily_rates,
)
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports.facts import join_bookings_with_flights
from aerostrata.sinks.scratch import materialized

DOUBLE_CHARGE_WINDOW = timedelta(minutes=10)
_TOTAL_TYPE = "decimal(28,2)"
# The key that duplicate charges share, and the columns that identify an individual charge.
_DUPLICATE_CHARGE_KEY = ("currency", "amount", "booking_id")
_CHARGE_COLUMNS = ("payment_id", "payment_date", *_DUPLICATE_CHARGE_KEY)


def payment_reconciliation(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each booking's price against the deduplicated payments in its currency."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    per_currency = (
        warehouse.rows("silver_payments")
        .distinct()
        .groupBy("booking_id", "currency")
        .agg(
            F.count("amount").alias("payments"),
            F.sum("amount").alias("total"),
            F.min("amount").alias("least"),
        )
    )
    # A booking's currency is the minimum currency code of its payments; `min_by` gets its totals.
    per_booking = per_currency.groupBy("booking_id").agg(
        F.min("currency").alias("currency_type"),
        F.min_by("total", "currency").alias("own_total"),
        F.min_by("payments", "currency").alias("own_payments"),
        F.sum("payments").alias("payments"),
        (F.min("least") < 0).alias("has_refund"),
    )
    price = F.col("price")
    paid = F.zeroifnull("own_total")
    balance = price - paid
    state = (
        F.when(F.zeroifnull("payments") == 0, "unpaid")
        .when(F.col("payments") > F.zeroifnull("own_payments"), "mixed_currency")
        .when(price.isNull(), "no_price")
        .when(balance == 0, "settled")
        .when(F.col("has_refund") & (paid <= 0), "refunded")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    bookings = get_latest_bookings(warehouse.rows)
    return bookings.join(per_booking, "booking_id", "left").select(
        "booking_id",
        "currency_type",
        price,
        paid.alias("paid"),
        balance.alias("balance"),
        state.alias("state"),
    )


def _find_duplicate_candidates(payments: DataFrame) -> DataFrame:
    """Return distinct charges that share a booking, currency and amount with another payment ID."""
    charges = (
        payments.select(*_CHARGE_COLUMNS)
        .filter(all_not_null(*_CHARGE_COLUMNS))
        .filter("amount > 0")
    )
    has_multiple_ids = F.min("payment_id") != F.max("payment_id")
    duplicate_keys = (
        charges.groupBy(*_DUPLICATE_CHARGE_KEY)
        .agg(has_multiple_ids.alias("contested"))
        .filter("contested")
    )
    return materialized(
        join_lookup(
            charges, duplicate_keys, _DUPLICATE_CHARGE_KEY, "left_semi"
        ).distinct(),
        "suspects",
    )


def find_duplicate_charges(
    payments: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Return charges made within `max_gap` after a matching charge with a different payment ID.

    `previous_date` is the timestamp of the matching charge. To avoid a pairwise self-join, charges
    are aggregated to one row per key and timestamp, then scanned in time order. When timestamps
    tie, the charge with the lowest ID is treated as the first.
    """
    charges = _find_duplicate_candidates(payments)
    payment_date = F.col("payment_date")
    id_aggs = F.min("payment_id").alias("first_id"), F.count("*").alias("ids")
    timelines = Timelines.of(
        charges.groupBy(*_DUPLICATE_CHARGE_KEY, payment_date).agg(*id_aggs),
        _DUPLICATE_CHARGE_KEY,
        "payment_date",
    )
    simultaneous_duplicates = (
        join_lookup(
            charges,
            timelines.rows.filter("ids > 1"),
            [*_DUPLICATE_CHARGE_KEY, "payment_date"],
            "inner",
        )
        .filter("payment_id != first_id")
        .select(*_CHARGE_COLUMNS, payment_date.alias("previous_date"))
    )
    sole_id = F.when(F.col("ids") == 1, F.col("first_id")).alias("sole_id")
    previous_row = F.col("before")
    previous_date = F.col("previous_date")
    # For consecutive rows with the same payment ID, the latest different ID precedes the whole run.
    date_before_run = F.when(
        ~previous_row.sole_id.eqNullSafe(F.col("first_id")), previous_row.payment_date
    )
    later_duplicates = (
        timelines.with_previous("before", F.struct(payment_date, sole_id))
        .with_previous("previous_date", date_before_run)
        .rows.withColumn("previous_date", F.coalesce(date_before_run, previous_date))
        .filter(previous_date >= payment_date - F.lit(max_gap))
        .withColumnRenamed("first_id", "payment_id")
        .select(*_CHARGE_COLUMNS, "previous_date")
    )
    return later_duplicates.unionByName(simultaneous_duplicates)


def duplicate_charges(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return repeat charges for the same booking and amount within ten minutes."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    return find_duplicate_charges(
        warehouse.reusable_rows("silver_payments", *_CHARGE_COLUMNS)
    )


def with_last_known_rate(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `rate_day` and `rate` from the latest positive exchange rate as of each payment date.

    Rates are forward-filled to one row per currency and day. The as-of join then needs only
    equi-joins to lookup tables bounded by the date range, and payments are never sorted or grouped.
    """
    daily_rates = deduplicate_daily_rates(rates.filter("coin_value > 0")).select(
        F.col("currency_type").alias("currency"),
        F.to_date("change_date").alias("rate_day"),
        F.col("coin_value").alias("rate"),
    )
    next_rate_day = F.lead("rate_day").over(
        Window.partitionBy("currency").orderBy("rate_day")
    )
    filled_rates = daily_rates.withColumn(
        "until", F.coalesce(F.date_sub(next_rate_day, 1), "rate_day")
    ).select(
        *daily_rates.columns, F.explode(F.sequence("rate_day", "until")).alias("day")
    )
    last_rate_days = daily_rates.groupBy("currency").agg(
        F.max("rate_day").alias("last_day")
    )
    payment_day = F.to_date("payment_date")
    keyed_payments = join_lookup(payments, last_rate_days, ["currency"]).withColumn(
        "day",
        F.when(payment_day > F.col("last_day"), F.col("last_day")).otherwise(
            payment_day
        ),
    )
    with_rates = join_lookup(keyed_payments, filled_rates, ["currency", "day"])
    return with_rates.select(*payments.columns, "rate_day", "rate")


def with_amount_ils(payments: DataFrame, rates: DataFrame) -> DataFrame:
    """Apply `with_last_known_rate` and add `amount_ils`, using a rate of 1 for ILS payments."""
    rate = (
        F.when(F.col("currency") == HOME_CURRENCY, 1)
        .otherwise(F.col("rate"))
        .cast(RATE_TYPE)
    )
    with_rates = with_last_known_rate(payments, rates)
    return with_rates.withColumns(
        {"rate": rate, "amount_ils": convert_currency(F.col("amount"), rate)}
    )


def payments_in_ils(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Convert each payment to ILS at the last known rate, or to null if no rate is available."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    payments = warehouse.rows(
        "silver_payments", "payment_id", "payment_date", "currency", "amount"
    )
    return with_amount_ils(payments, warehouse.rows("silver_coin_change"))


def payment_method_mix(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the charge count, ILS total and share of charges by month and payment method."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    charges = warehouse.rows("silver_payments").filter(
        "amount > 0 AND payment_date IS NOT NULL"
    )
    month = month_start(F.col("payment_date")).alias("payment_month")
    month_total = F.sum("charges").over(Window.partitionBy("payment_month"))
    return (
        with_amount_ils(charges.distinct(), warehouse.rows("silver_coin_change"))
        .groupBy(month, label_or_unknown(F.col("transaction_type")).alias("method"))
        .agg(
            F.count("*").alias("charges"),
            F.count_if(F.isnull("amount_ils")).alias("unconverted_charges"),
            F.sum("amount_ils").alias("charged_ils"),
        )
        .withColumn("charge_share", safe_divide(F.col("charges"), month_total))
    )


def daily_cash_flow(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return charges, refunds, rolling seven-day net and running balance by currency and day."""
    payments = Warehouse.open(spark, bronze_dir, warehouse_dir).rows("silver_payments")
    amount = F.col("amount")
    daily_totals = (
        payments.filter(all_not_null("payment_date", "amount"))
        .distinct()
        .groupBy("currency", F.to_date("payment_date").alias("payment_day"))
        .agg(
            F.count("*").alias("payments"),
            F.sum(F.greatest(amount, F.lit(0))).cast(_TOTAL_TYPE).alias("charged"),
            F.sum(F.greatest(-amount, F.lit(0))).cast(_TOTAL_TYPE).alias("refunded"),
            F.sum(amount).cast(_TOTAL_TYPE).alias("net"),
        )
    )
    window = Window.partitionBy("currency").orderBy(F.unix_date("payment_day"))
    return daily_totals.withColumns(
        {
            "net_7_days": F.sum("net")
            .over(window.rangeBetween(-6, 0))
            .cast(_TOTAL_TYPE),
            "running_net": F.sum("net").over(window).cast(_TOTAL_TYPE),
        }
    )


def revenue_subtotals(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up revenue by airline, destination and month; `depth` counts the grouping columns."""
    trips = join_bookings_with_flights(
        Warehouse.open(spark, bronze_dir, warehouse_dir),
        ["booking_date", "passenger_count", "flight_price_ils"],
        ["airline_name", "destination_airport"],
        "left",
    )
    month = month_start(F.col("booking_date")).alias("booking_month")
    # Pre-aggregate at the finest grain to avoid replicating every booking for each grouping set.
    base_totals = trips.groupBy("airline_name", "destination", month).agg(
        F.count("*").alias("bookings"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("flight_price_ils").alias("revenue_ils"),
    )
    dimensions = base_totals.columns[:3]
    measures = [
        F.zeroifnull(F.sum("bookings")).alias("bookings"),
        F.sum("passengers").alias("passengers"),
        F.sum("revenue_ils").cast(_TOTAL_TYPE).alias("revenue_ils"),
    ]
    depth = len(dimensions) - F.bit_count(F.grouping_id())
    subtotals = base_totals.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(depth.alias("depth"), *measures)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = base_totals.agg(F.lit(0).alias("depth"), *measures)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("depth", *base_totals.columns)


def route_profit(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return revenue, fuel cost and margin per route; margin excludes flights with unknown cost."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows("gold_booking", "flight_id", "flight_price_ils")
    sales = bookings.groupBy("flight_id").agg(F.sum("flight_price_ils").alias("sales"))
    revenue = F.zeroifnull("sales")
    fuel_cost = F.col("fuel_consumption") * F.col("fuel_price_per_liter")
    route_key = ("departure_airport", "destination_airport")
    return (
        warehouse.rows(
            "gold_flights", "flight_id", *route_key, *OPERATING_METRIC_COLUMNS
        )
        .join(sales, "flight_id", "left")
        .groupBy(*route_key)
        .agg(
            F.count("*").alias("flights"),
            F.count(fuel_cost).alias("costed_flights"),
            F.sum(revenue).cast(_TOTAL_TYPE).alias("revenue_ils"),
            F.sum(fuel_cost).cast("decimal(32,4)").alias("fuel_cost_ils"),
            F.sum(revenue - fuel_cost).cast("decimal(32,4)").alias("margin_ils"),
        )
    )
