"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from aerostrata import plain_sql
from aerostrata.cli import REPORTS, TOPIC_REPORTS
from aerostrata.operators import timeline
from aerostrata.plans import jobs as tables
from aerostrata.plans import repairs
from aerostrata.plans.models import MODELS
from aerostrata.sources import landing
from aerostrata.streaming import ingest
from aerostrata.streaming import jobs as live_tables
from tests.support import assert_matches_sql

WAREHOUSE_JOBS = [
    *(getattr(tables, name) for name in MODELS),
    tables.warehouse_build,
    *(report for name, report in REPORTS.items() if name in plain_sql.names()),
]
INTAKE_JOBS = [
    landing.bronze_payments_load,
    landing.bronze_coin_change_load,
    landing.bronze_bookings_load,
    landing.bronze_flights_load,
    ingest.stream_rejected_messages,
    repairs.topic_loss_recovery,
    *TOPIC_REPORTS.values(),
]
LIVE_JOBS = [
    live_tables.stream_silver_check_in,
    live_tables.stream_silver_updates,
    live_tables.stream_flight_status,
    live_tables.stream_check_ins_per_hour,
    live_tables.stream_check_in_progress,
    live_tables.stream_cancellation_alerts,
    live_tables.stream_topic_lag,
    live_tables.stream_payment_totals,
]


@pytest.mark.parametrize("job", WAREHOUSE_JOBS + INTAKE_JOBS)
def test_job_matches_sql_on_dirty_feeds(spark, job, awkward_bronze):
    result_df = job(spark, awkward_bronze)
    assert_matches_sql(
        result_df, plain_sql.build_statement(job.__name__), awkward_bronze
    )


@pytest.mark.parametrize("job", INTAKE_JOBS)
def test_ingestion_job_matches_sql_on_sample_feeds(spark, job, small_bronze):
    assert_matches_sql(
        job(spark, small_bronze), plain_sql.build_statement(job.__name__), small_bronze
    )


@pytest.mark.parametrize("name", ["booking_check_in_pairs", "flight_status_history"])
def test_report_matches_sql_with_timelines_split_across_tasks(
    spark, name, awkward_bronze, monkeypatch
):
    monkeypatch.setattr(timeline, "ROWS_PER_SLICE", 5)
    result_df = REPORTS[name](spark, awkward_bronze)
    assert_matches_sql(result_df, plain_sql.build_statement(name), awkward_bronze)


def test_landed_messages_match_sql(spark, awkward_bronze):
    landed_df = ingest.stream_ingest_topics(spark, awkward_bronze).drop(
        "ingestion_timestamp"
    )
    reference_sql = plain_sql.inline_dependencies(
        "SELECT * EXCLUDE (msg_time) FROM landed_messages"
    )
    assert_matches_sql(landed_df, reference_sql, awkward_bronze)
