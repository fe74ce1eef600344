"""Run one pipeline cycle, from ingesting new files and broker records to analyst reports."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import insights
from aerostrata.sources.bronze import Bronze
from aerostrata.sources.intake import ingest_text_feeds
from aerostrata.streaming.ingest import build_ingestion_job

HEADLINE_REPORTS = (
    insights.bookings_preview,
    insights.revenue_by_destination,
    insights.average_booking_price,
    insights.average_days_before_trip,
    insights.bookings_by_payment_count,
)


def run_cycle(
    spark: SparkSession,
    delivery_dir: str,
    messages: DataFrame,
    bronze_dir: str,
    warehouse_dir: str,
) -> dict[str, pd.DataFrame]:
    """Ingest new data, refresh all tables and return the headline reports by name.

    `messages` is a stream of broker records. Late-arriving rows always reach gold, and every step
    tracks its progress, so a failed cycle can safely be rerun.
    """
    ingest_text_feeds(spark, delivery_dir, bronze_dir)
    build_ingestion_job(messages, bronze_dir).catch_up()
    Warehouse(Bronze(spark, bronze_dir), warehouse_dir, changed_keys=True).build()
    return {
        report.__name__: insights.to_pandas_bounded(
            report(spark, bronze_dir, warehouse_dir)
        )
        for report in HEADLINE_REPORTS
    }
