"""Column profiles and approximate aggregates built on mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.text import is_blank
from aerostrata.functions.times import MINUTE, elapsed, month_start
from aerostrata.operators.screening import all_not_null
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports.facts import join_bookings_with_flights
from aerostrata.sources.declared import SOURCES

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# With this many counters, the error in a key's count is below 0.05% of the total row count.
_MAX_TRACKED_KEYS = 6000
# Midpoint between a 1% row share (must be reported) and a 0.9% share (must not be reported).
_HOT_KEY_MIN_SHARE = 0.0095
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 256

SKEW_CHECK_KEYS = {
    "silver_payments": "booking_id",
    "silver_flight_booking": "user_id",
    "silver_updates": "flight_id",
    "silver_check_in": "flight_id",
}


def _merge_group() -> Column:
    """Return a salt derived from the partition ID to distribute sketch merging across tasks."""
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _text_metrics(text: Column) -> Column:
    # Hash the values so that empty strings, which the HLL sketch would skip, are counted.
    metrics = F.struct(
        is_blank(text).alias("blank"),
        F.length(text).alias("size"),
        F.xxhash64(text).alias("hash"),
    )
    return F.when(text.isNotNull(), metrics)


def _partial_profile(metrics: Column) -> Column:
    return F.struct(
        F.count("*").alias("rows"),
        F.count_if(metrics.isNull()).alias("nulls"),
        F.count_if(metrics["blank"]).alias("blanks"),
        F.max(metrics["size"]).alias("longest"),
        F.hll_sketch_agg(metrics["hash"], _REGISTER_BITS).alias("sketch"),
    )


def _merge_profiles(name: str) -> Column:
    partial = F.col(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.zeroifnull(F.sum(partial.rows)).alias("row_count"),
        F.zeroifnull(F.sum(partial.nulls)).alias("null_count"),
        F.zeroifnull(F.sum(partial.blanks)).alias("blank_count"),
        F.max(partial.longest).alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg(partial.sketch)).alias(
            "distinct_estimate"
        ),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts and an approximate distinct count per string column in one pass."""
    columns = df.columns
    return (
        df.select(
            _merge_group(),
            *(_text_metrics(F.col(name)).alias(name) for name in columns),
        )
        .groupBy("merge_group")
        .agg(*(_partial_profile(F.col(name)).alias(name) for name in columns))
        .agg(F.array(*map(_merge_profiles, columns)).alias("profiles"))
        .select(F.inline("profiles"))
    )


def bronze_column_profile(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile each bronze string column: nulls, blanks, max length and estimated cardinality."""
    bronze = Warehouse.open(spark, bronze_dir, warehouse_dir).bronze
    return union_by_name(
        profile_text_columns(bronze.read(name).drop(*source.numeric)).select(
            F.lit(name).alias("source_name"), "*"
        )
        for name, source in SOURCES.items()
    )


def approx_customers_by_destination(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per destination, by month and overall (null month).

    Writes one HLL sketch per destination and month to `customer_sketches`. These can be merged
    to get totals for any range of months without rescanning the bookings.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    sketches = (
        warehouse.rows("gold_booking", "user_id", "destination", "booking_date")
        .filter(all_not_null("user_id", "destination", "booking_date"))
        .groupBy(
            "destination", month_start(F.col("booking_date")).alias("booking_month")
        )
        .agg(
            F.count("*").alias("bookings"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("customers"),
        )
    )
    stored_sketches = warehouse.table("customer_sketches").replace(sketches)
    grouping_sets = [["destination", "booking_month"], ["destination"]]
    return stored_sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("bookings").alias("bookings"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers_estimate"),
    )


def approx_check_in_lead_quantiles(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the p05, p50 and p95 minutes from check-in to departure for each airport."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    trips = join_bookings_with_flights(
        warehouse, ["check_in_date"], ["departure_airport", "departure_date"], "inner"
    )
    lead_minutes = elapsed(F.col("check_in_date"), F.col("departure_date"), MINUTE)
    quantiles = F.percentile_approx(lead_minutes, [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        trips.filter(all_not_null("check_in_date"))
        .groupBy("departure_airport")
        .agg(
            F.count("*").alias("bookings"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
    )


def find_hot_keys(
    df: DataFrame, key: str, min_share: float = _HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Return the keys estimated to account for at least `min_share` of rows with a non-null key.

    Uses a frequent-items sketch to find them in one pass, without shuffling by key.
    """
    partial_sketches = df.groupBy(_merge_group()).agg(
        F.count(key).alias("rows"),
        F.call_function("approx_top_k_accumulate", key, F.lit(_MAX_TRACKED_KEYS)).alias(
            "sketch"
        ),
    )
    merged = F.call_function("approx_top_k_combine", "sketch", F.lit(_MAX_TRACKED_KEYS))
    # At most 1 / min_share keys can qualify; double that to allow for null and estimation error.
    candidates = F.call_function(
        "approx_top_k_estimate", merged, F.lit(int(2 / min_share))
    )
    # Spark cannot combine zero sketches; group by a constant so empty tasks skip the aggregate.
    return (
        partial_sketches.groupBy(F.lit(key))
        .agg(F.sum("rows").alias("total_rows"), candidates.alias("candidates"))
        .select("total_rows", F.inline("candidates").alias("key", "rows_estimate"))
        .filter(
            all_not_null("key")
            & (F.col("rows_estimate") >= F.col("total_rows") * min_share)
        )
        .select(
            F.col("key").cast("string").alias("key_text"), "total_rows", "rows_estimate"
        )
    )


def approx_dominant_keys(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find hot keys with 1% or more of a feed's rows, e.g. from placeholders, agencies or loops."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    return union_by_name(
        find_hot_keys(warehouse.rows(model), key).select(
            F.lit(model).alias("model"), "*"
        )
        for model, key in SKEW_CHECK_KEYS.items()
    )
