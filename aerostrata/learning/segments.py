"""Segment customers by the recency, frequency and monetary value (RFM) of their bookings."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.learning.runs import ModelRun
from aerostrata.operators.screening import all_not_null
from aerostrata.plans.warehouse import Warehouse
from aerostrata.session import held, run_concurrently
from aerostrata.sinks.scratch import materialized

NUM_SEGMENTS = 5
_RFM_COLUMNS = ("recency_days", "bookings", "spend_ils")


def _compute_rfm_features(bookings: DataFrame) -> DataFrame:
    spend = F.sum(F.greatest("flight_price_ils", F.lit(0)))
    customers = materialized(
        bookings.filter(all_not_null("user_id", "booking_date"))
        .groupBy("user_id")
        .agg(
            F.unix_date(F.to_date(F.max("booking_date"))).alias("last_day"),
            F.count("*").alias("bookings"),
            spend.alias("spend_ils"),
        ),
        "customers",
    )
    latest_day = customers.agg(F.zeroifnull(F.max("last_day"))).first()[0]
    recency = (latest_day - F.col("last_day")).alias("recency_days")
    return customers.select("user_id", recency, "bookings", "spend_ils")


def _fit_best_kmeans(scaled_df: DataFrame) -> KMeansModel:
    """Fit k-means with both initialization modes and return the model with the lower cost.

    On its own, k-means|| tends to waste clusters on a few outliers such as travel agencies.
    """
    # The default solver fails when there are fewer distinct points than clusters.
    make_kmeans = partial(
        KMeans, k=NUM_SEGMENTS, seed=1, tol=0.005, solver="row", predictionCol="segment"
    )
    with held(scaled_df.select("features")) as features:
        fit_tasks = [
            partial(make_kmeans(initMode=mode).fit, features)
            for mode in ("k-means||", "random")
        ]
        models = run_concurrently(scaled_df.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign customers to five k-means segments and save the scaler and centroids as one model.

    RFM features are log-transformed so that a single travel agency does not form its own segment.
    """
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    bookings = warehouse.rows(
        "gold_booking", "user_id", "booking_date", "flight_price_ils"
    )
    customers = _compute_rfm_features(bookings)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "measures", array_to_vector(F.array(*map(F.log1p, _RFM_COLUMNS)))
    )
    scaler = StandardScaler(
        inputCol="measures", outputCol="features", withMean=True
    ).fit(features_df)
    kmeans_model = _fit_best_kmeans(scaler.transform(features_df))
    run = ModelRun(warehouse, "customer_segments")
    summary = kmeans_model.summary
    run.report(
        {"sizes": summary.clusterSizes, "squared_distances": summary.trainingCost}
    )
    segmented = run.saved(PipelineModel([scaler, kmeans_model])).transform(features_df)
    return run.stored(segmented.select(*customers.columns, "segment"), "scores")
