"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from aerostrata.functions.text import WHITE_SPACE
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import estimates
from aerostrata.sources.declared import SOURCES
from tests.support import run_sql


@pytest.fixture(params=["awkward", "large"])
def folders(request) -> tuple[str, str | None]:
    if request.param == "awkward":
        return request.getfixturevalue("awkward_bronze"), None
    return request.getfixturevalue("large_bronze"), request.getfixturevalue(
        "large_warehouse"
    )


def approx_cardinality(distinct_count: int):
    return pytest.approx(distinct_count, rel=0.05, abs=2)


def test_column_profile(spark, folders):
    profile_rows = estimates.bronze_column_profile(spark, *folders).collect()
    profile = {row[:2]: row[2:] for row in profile_rows}
    for source in SOURCES.values():
        columns, rows = run_sql(f"FROM {source.name}", folders[0])
        for column, values in zip(columns, zip(*rows)):
            if column not in source.numeric:
                texts = [value for value in values if value is not None]
                blank_count = sum(not text.strip(WHITE_SPACE) for text in texts)
                exact_stats = (
                    len(rows),
                    len(rows) - len(texts),
                    blank_count,
                    max(map(len, texts)),
                )
                assert profile.pop((source.name, column)) == (
                    *exact_stats,
                    approx_cardinality(len(set(texts))),
                )
    assert not profile


def test_customers_by_destination(spark, folders):
    columns = ("user_id", "destination", "booking_date")
    bookings_df = (
        Warehouse.open(spark, *folders).rows("gold_booking", *columns).dropna()
    )
    users_by_group = defaultdict(list)
    for user_id, destination, booking_date in bookings_df.collect():
        for month in (booking_date.date().replace(day=1), None):
            users_by_group[destination, month].append(user_id)
    estimated = estimates.approx_customers_by_destination(spark, *folders).collect()
    expected = {
        group: (len(users), approx_cardinality(len(set(users))))
        for group, users in users_by_group.items()
    }
    assert {row[:2]: row[2:] for row in estimated} == expected


def test_check_in_lead_quantiles(spark, folders):
    warehouse = Warehouse.open(spark, *folders)
    lead_times_df = warehouse.rows(
        "gold_booking", "flight_id", "checkin_to_departure_minutes"
    ).dropna()
    airports_df = warehouse.rows("gold_flights", "flight_id", "departure_airport")
    lead_times_by_airport = defaultdict(list)
    for _, lead_minutes, airport in lead_times_df.join(
        airports_df, "flight_id"
    ).collect():
        lead_times_by_airport[airport].append(lead_minutes)
    estimated = estimates.approx_check_in_lead_quantiles(spark, *folders).collect()
    for airport, row_count, *quantile_values in estimated:
        values = sorted(lead_times_by_airport.pop(airport))
        assert row_count == len(values) and quantile_values == sorted(quantile_values)
        for quantile, value in zip((0.05, 0.5, 0.95), quantile_values):
            assert value in values
            assert bisect_left(values, value) <= (quantile + 0.01) * row_count + 1
            assert bisect_right(values, value) >= (quantile - 0.01) * row_count - 1
    assert not lead_times_by_airport


def test_dominant_keys(spark, folders):
    estimated = estimates.approx_dominant_keys(spark, *folders).collect()
    for model, key in estimates.SKEW_CHECK_KEYS.items():
        keys = Warehouse.open(spark, *folders).rows(model, key).dropna().collect()
        counts, total = Counter(str(key) for (key,) in keys), len(keys)
        hot_keys = {row.key_text: row for row in estimated if row.model == model}
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert counts[key] >= 0.009 * total and row.total_rows == total
            assert abs(row.rows_estimate - counts[key]) <= 0.001 * total


def test_find_hot_keys_applies_threshold_on_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 10000 BETWEEN 10 AND 98 THEN -2 ELSE id END"
    df = spark.range(1_000_000, numPartitions=16).selectExpr(f"{key_expr} AS key")
    assert estimates.find_hot_keys(df, "key").collect() == [
        ("-1", 1_000_000, pytest.approx(10_000, abs=1000))
    ]
