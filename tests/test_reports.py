"""Tests for report persistence, empty-input handling and duplicate charge detection."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from aerostrata.cli import REPORTS
from aerostrata.operators import timeline
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import finance, insights, operations, quality, versions
from tests.support import at, to_multiset, make_df
from tests.test_plain_sql import INTAKE_JOBS, LIVE_JOBS

# Reports that return rows even for empty input: totals, or one row per source, column or check.
EMPTY_INPUT_ROW_COUNTS = {
    "average_booking_price": 1,
    "average_days_before_trip": 1,
    "revenue_subtotals": 1,
    "silver_row_audit": 7,
    "gold_integrity_checks": 10,
    "bronze_column_profile": 38,
}


@pytest.fixture(scope="module")
def empty_warehouse(spark, empty_bronze, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("warehouse"))
    Warehouse.open(spark, empty_bronze, location).build()
    return location


@pytest.mark.parametrize("job", [*REPORTS.values(), *LIVE_JOBS, *INTAKE_JOBS])
def test_jobs_handle_empty_input(spark, job, empty_bronze, empty_warehouse):
    paths = [empty_bronze] if job in INTAKE_JOBS else [empty_bronze, empty_warehouse]
    assert len(job(spark, *paths).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        job.__name__, 0
    )


def test_revenue_chart_table_excludes_rows_with_nulls(
    spark, small_bronze, small_warehouse
):
    ranking = insights.revenue_by_destination(
        spark, small_bronze, small_warehouse
    ).collect()
    chart_df = (
        Warehouse.open(spark, small_bronze, small_warehouse)
        .table("revenue_chart")
        .read()
    )
    assert [row.revenue_rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert (
        to_multiset(chart_df)
        == to_multiset(row for row in ranking if None not in tuple(row))
        != to_multiset(ranking)
    )


def test_status_history_and_quarantine_are_persisted(
    spark, small_bronze, small_warehouse
):
    warehouse = Warehouse.open(spark, small_bronze, small_warehouse)
    history_df = operations.flight_status_history(spark, small_bronze, small_warehouse)
    assert to_multiset(warehouse.table("flight_status_history").read()) == to_multiset(
        history_df
    )
    summary_rows = quality.silver_quarantine(
        spark, small_bronze, small_warehouse
    ).collect()
    quarantined_rows = warehouse.table("silver_quarantine").read().collect()
    assert sum(len(row.faults) for row in quarantined_rows) == sum(
        row.row_count for row in summary_rows
    )
    assert all(
        row.source_name and row.reason and row.row.startswith("{")
        for row in quarantined_rows
    )


def test_latest_flight_reports_are_unique_and_sorted(spark, awkward_bronze):
    reports = versions.latest_flight_reports(spark, awkward_bronze).collect()
    flight_keys = [(row.flight_number, row.departure_timestamp) for row in reports]
    assert flight_keys == sorted(set(flight_keys))


def test_to_pandas_bounded_enforces_row_limit(spark):
    assert list(insights.to_pandas_bounded(spark.range(3), max_rows=3)["id"]) == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError, match="more than 3 rows"):
        insights.to_pandas_bounded(spark.range(4), max_rows=3)


@pytest.mark.parametrize("rows_per_slice", [10, timeline.ROWS_PER_SLICE])
def test_duplicate_charges_match_brute_force_comparison(rows_per_slice, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_SLICE", rows_per_slice)
    rng, window = Random(1), timedelta(minutes=10)
    charges = [
        (
            rng.choice("AAAABC"),
            at("2025-03-01 22:00") + timedelta(seconds=150 * rng.randrange(120)),
            rng.choice(["ILS", "ILS", "ils"]),
            Decimal(rng.choice([5, 5, 5, 7, -5])),
            rng.choice([1, 1, 2]),
        )
        for _ in range(500)
    ]

    def iter_prior_match_times(payment_id, time, *match_key):
        for other_id, other_time, *other_key in charges:
            is_earlier = (other_time, other_id) < (time, payment_id)
            if tuple(other_key) == match_key and other_id != payment_id and is_earlier:
                yield from [other_time] if time - other_time <= window else []

    match_times = {
        charge: list(iter_prior_match_times(*charge))
        for charge in charges
        if charge[3] > 0
    }
    schema = (
        "payment_id string, payment_date timestamp_ntz, currency string, amount decimal(10,2),"
        " booking_id bigint"
    )
    duplicates_df = finance.find_duplicate_charges(
        make_df(schema, [*charges, (None,) * 5])
    )
    assert to_multiset(duplicates_df) == to_multiset(
        (*charge, max(times)) for charge, times in match_times.items() if times
    )
