"""Recommend destinations based on co-occurrence in customers' booking histories.

The model counts how often two destinations are adjacent in a customer's history. This needs
one row per customer and destination, whereas counting all pairs would be quadratic. Each
customer is recommended the top neighbours of their latest destination, falling back to the most
popular destinations overall.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.text import is_known
from aerostrata.learning.predictions import BOOKING_CUTOFF
from aerostrata.learning.runs import ModelRun, is_before
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.screening import all_not_null
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sinks.scratch import materialized

TOP_K = 5
# Sentinel anchor for the global popularity ranking; it cannot collide with an airport name.
_GLOBAL_ANCHOR = ""


def build_travel_histories(trips_df: DataFrame) -> DataFrame:
    """Return each customer's distinct destinations, sequenced by latest booking date.

    `following` is the next destination and `visited` is the running count. Even an agency has
    only one row per airport, which bounds the window partition size.
    """
    visits_df = trips_df.groupBy("user_id", "destination").agg(
        F.max("booking_date").alias("booked")
    )
    history_window = Window.partitionBy("user_id").orderBy("booked", "destination")
    return visits_df.withColumns(
        {
            "following": F.lead("destination").over(history_window),
            "visited": F.row_number().over(history_window),
        }
    )


def rank_neighbours(histories_df: DataFrame) -> DataFrame:
    """Rank destinations for each `anchor` by co-occurrence count, breaking ties by popularity."""
    pairs_df = histories_df.selectExpr(
        "stack(3, destination, following, following, destination,"
        f" '{_GLOBAL_ANCHOR}', destination) AS (anchor, destination)"
    )
    pair_counts_df = (
        pairs_df.dropna()
        .groupBy("anchor", "destination")
        .agg(F.count("*").alias("strength"))
    )
    global_count = F.when(F.col("anchor") == _GLOBAL_ANCHOR, F.col("strength"))
    rank_window = Window.partitionBy("anchor").orderBy(
        F.desc("strength"), F.desc("customers"), "destination"
    )
    return pair_counts_df.withColumn(
        "customers", F.max(global_count).over(Window.partitionBy("destination"))
    ).withColumn("rank", F.row_number().over(rank_window))


def recommend(histories_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Rank unvisited destinations per customer by model (`place`) and popularity (`popular_place`).

    At least `TOP_K` of the first `visited + TOP_K` entries in a ranking are new to the
    customer, so lower-ranked candidates can be pruned safely.
    """
    lookup_keys_df = (
        histories_df.filter(F.isnull("following"))
        .withColumn("anchor", F.explode(F.array("destination", F.lit(_GLOBAL_ANCHOR))))
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("visited") + TOP_K)))
        .select("user_id", "anchor", "rank")
    )
    is_global = F.col("anchor") == _GLOBAL_ANCHOR
    candidates_df = (
        join_lookup(lookup_keys_df, model_df, ["anchor", "rank"], "inner")
        .groupBy("user_id", "destination")
        .agg(
            F.min(F.when(~is_global, F.col("rank"))).alias("nearness"),
            F.min(F.when(is_global, F.col("rank"))).alias("popularity"),
        )
        .join(histories_df, ["user_id", "destination"], "left_anti")
    )
    customer_window = Window.partitionBy("user_id")
    popularity_order = F.asc_nulls_last("popularity")
    rank_window = customer_window.orderBy(
        F.asc_nulls_last("nearness"), popularity_order
    )
    return candidates_df.select(
        "user_id",
        F.row_number().over(rank_window).alias("place"),
        "destination",
        F.row_number()
        .over(customer_window.orderBy(popularity_order))
        .alias("popular_place"),
    ).filter(F.least("place", "popular_place") <= TOP_K)


def destination_recommendations(
    spark: SparkSession,
    bronze_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = BOOKING_CUTOFF,
) -> DataFrame:
    """Recommend five new destinations per customer, training on trips booked before the cutoff.

    The report compares hits on holdout bookings against a popularity baseline.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings_df = warehouse.rows(
        "gold_booking", "user_id", "destination", "booking_date"
    )
    is_complete = all_not_null("user_id", "booking_date") & is_known(
        F.col("destination")
    )
    trips_df = materialized(bookings_df.filter(is_complete), "trips")
    is_train = is_before("booking_date", cutoff)
    histories_df = build_travel_histories(trips_df.filter(is_train))
    run = ModelRun(warehouse, "destination_recommendations")
    model_df = run.stored(rank_neighbours(histories_df), "model")
    recommendations_df = run.stored(recommend(histories_df, model_df), "offers")

    holdout_df = trips_df.filter(~is_train).select("user_id", "destination").distinct()
    metrics_df = recommendations_df.join(holdout_df, holdout_df.columns).agg(
        F.count_if(F.col("place") <= TOP_K).alias("hits"),
        F.count_if(F.col("popular_place") <= TOP_K).alias("hits_by_popularity"),
    )
    run.report(metrics_df.first().asDict())
    return recommendations_df.filter(F.col("place") <= TOP_K).drop("popular_place")
