"""Tests for the physical plan properties that jobs rely on with large, skewed input."""

import re

import pytest
from pyspark.sql import functions as F

from aerostrata.operators.dedup import first_per_key
from aerostrata.operators.incremental import filter_after_watermark
from aerostrata.operators.lookups import join_lookup, prune_history
from aerostrata.operators.timeline import ROWS_PER_SLICE, Timelines
from aerostrata.plans.models import MODELS
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import (
    customers,
    finance,
    insights,
    network,
    operations,
    quality,
)
from aerostrata.sinks.table import Table
from aerostrata.sources.bronze import Bronze
from tests.support import make_booking, get_final_plan, make_df, make_payment

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(200_000, numPartitions=8).selectExpr(
        "id", "id % 2 * id % 5000 AS key"
    )


def test_join_lookup_splits_skewed_partition(skewed, settings, capsys):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    counts_df = skewed.groupBy("key").count()
    total = F.sum("count")
    assert "skew=true" not in get_final_plan(
        skewed.join(counts_df, "key", "left").agg(total), capsys
    )
    assert "skew=true" in get_final_plan(
        join_lookup(skewed, counts_df, ["key"]).agg(total), capsys
    )


def test_running_count_distributes_hot_key_across_partitions(spark):
    time_expr = "TIMESTAMP_NTZ '2025-03-01' + INTERVAL 1 MICROSECOND * id AS time"
    row_count = 6 * ROWS_PER_SLICE
    hot_key_df = spark.range(row_count).selectExpr("id", "'stuck' AS key", time_expr)
    numbered_df = (
        Timelines.of(hot_key_df, ["key"], "time")
        .with_running_count("number", F.lit(True))
        .rows
    )
    partition_sizes = (
        numbered_df.filter("number = id + 1")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == row_count
        and len(partition_sizes) > 2
    )


def test_deduplication_applies_window_group_limit_before_shuffle(skewed, capsys):
    plan = get_final_plan(first_per_key(skewed, ["key"], [F.desc("id")]), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_booking_fact_scans_each_source_once_with_column_pruning(
    spark, small_bronze, capsys
):
    Warehouse.open(spark, small_bronze).rows("gold_booking").explain()
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*/(raw_\w+)\.parquet", capsys.readouterr().out
    )
    columns_by_source = {source: columns for columns, source in scans}
    assert len(scans) == len(columns_by_source) == 5
    assert "row_date" not in columns_by_source["raw_flight_booking"]
    assert "batch" not in columns_by_source["raw_payments"]


def test_report_reads_only_required_sources(spark, small_bronze):
    files = insights.average_days_before_trip(spark, small_bronze).inputFiles()
    assert set(re.findall(r"raw_\w+", " ".join(files))) == {
        "raw_check_in",
        "raw_flight_booking",
    }


def test_watermark_filter_is_pushed_down_to_parquet_scan(
    spark, small_bronze, small_warehouse, capsys
):
    warehouse = Warehouse.open(spark, small_bronze, small_warehouse)
    bookings_df = warehouse.rows("silver_flight_booking")
    target_df = warehouse.rows("gold_booking")
    plan = get_final_plan(
        filter_after_watermark(bookings_df, target_df, "booking_date"), capsys
    )
    assert re.search(r"PushedFilters: \[.*GreaterThan\(booking_date", plan)


def test_incremental_read_skips_already_loaded_files(spark, tmp_path):
    payments_df = make_df(
        "raw_payments", [make_payment(batch=name) for name in ("b1", "b2", "b3")]
    )
    payments_df.write.partitionBy("batch").json(str(tmp_path / "payment"))
    reader = Bronze(spark, str(tmp_path))
    loaded_files_df = reader.next_delivery("raw_payments", None).listing.filter(
        "file LIKE '%batch=b1%'"
    )
    input_files = reader.next_delivery(
        "raw_payments", loaded_files_df
    ).rows.inputFiles()
    assert sorted(re.findall(r"batch=(b\d)", " ".join(input_files))) == ["b2", "b3"]


def test_booking_append_prunes_payments_with_semi_join_before_shuffle(
    spark, small_bronze, small_warehouse, settings, capsys
):
    settings(NO_BROADCASTS)
    warehouse = Warehouse.open(spark, small_bronze, small_warehouse)
    model_name = "silver_flight_booking"
    raw_df = make_df("raw_flight_booking", [make_booking(10000)])
    plan = get_final_plan(
        warehouse.screened_rows(
            MODELS[model_name], raw_df, warehouse.table(model_name)
        ),
        capsys,
    )
    assert re.search(
        r"(?s)partial_min\(currency.*Broadcast.*LeftSemi.*silver_payments", plan
    )


def test_small_key_set_is_pushed_down_to_merged_table_scan(spark, tmp_path, capsys):
    table = Table(spark, str(tmp_path))
    for size in (100, 3):
        table.merge(spark.range(size).selectExpr("id", f"{size} AS value"), ["id"])
    pruned_df = prune_history(table.read(), spark.range(2, 4), "id")
    assert sorted(pruned_df.collect()) == [(2, 3), (3, 100)]
    assert re.search(
        r"data/1-.*PushedFilters: \[In\(id, \[2,3\]", get_final_plan(pruned_df, capsys)
    )


@pytest.mark.parametrize(
    "report",
    [
        customers.top_customers_by_destination,
        finance.duplicate_charges,
        finance.payments_in_ils,
        network.flight_connections,
        operations.cancelled_flight_rebooking,
        operations.status_at_check_in,
        quality.batch_lateness,
    ],
)
def test_temporal_and_ranking_reports_avoid_unscalable_operators(
    spark, report, small_bronze, settings, capsys
):
    settings(NO_BROADCASTS)
    report(spark, small_bronze).explain()
    plan = capsys.readouterr().out
    assert not re.search("Broadcast|CartesianProduct|SinglePartition|EvalPython", plan)
