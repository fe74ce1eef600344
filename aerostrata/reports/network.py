"""Flight network reports: connections, reachability and airport centrality.

The schedule has no arrival times, so connection time is measured from departure to departure.
Hubs can heavily skew the data, so no report joins arrivals to departures pairwise.
"""

from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.text import is_known
from aerostrata.functions.times import MINUTE, time_bucket
from aerostrata.operators.graph import shortest_paths, page_rank
from aerostrata.operators.lookups import join_lookup
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.warehouse import Warehouse
from aerostrata.sinks.scratch import materialized

MIN_CONNECTION_TIME = timedelta(hours=3)
MAX_CONNECTION_TIME = timedelta(hours=24)
MAX_STOPOVER_TIME = timedelta(hours=72)

# Events with the same timestamp sort as open, query, close, which makes both bounds inclusive.
_OPENS, _ASKS, _CLOSES = range(3)


def get_flight_legs(warehouse: Warehouse) -> DataFrame:
    """Return the scheduled flights between two different known airports."""
    legs = warehouse.rows(
        "gold_flights",
        "flight_id",
        "departure_airport",
        "destination_airport",
        "departure_date",
    ).toDF("flight_id", "origin", "destination", "departure_date")
    origin = F.col("origin")
    destination = F.col("destination")
    return legs.filter(
        is_known(origin) & is_known(destination) & (origin != destination)
    )


def _build_connection_events(
    legs: DataFrame, min_gap: timedelta, max_gap: timedelta
) -> DataFrame:
    """Build sweep-line events per airport, expressed in inbound flights' departure times.

    Each outbound flight opens an interval `max_gap` before it departs and closes it `min_gap`
    before it departs; each inbound flight queries the open intervals. Events are grouped into time
    buckets of width `max_gap`, and open and close events are replicated to both buckets that their
    interval can overlap.
    """
    departure = F.col("departure_date")
    open_time = departure - F.lit(max_gap)
    close_time = departure - F.lit(min_gap)
    interval_buckets = F.sequence(
        time_bucket(open_time, max_gap), time_bucket(close_time, max_gap)
    )

    def make_event(
        kind: int,
        airport_col: str,
        other_col: str,
        time: Column,
        delta: Column,
        buckets: Column,
    ):
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(airport_col).alias("airport"),
            F.col(other_col).alias("other"),
            time.alias("time"),
            delta.alias("change"),
            buckets.alias("spans"),
        )

    flight_count = F.col("count")
    query_buckets = F.array(time_bucket(departure, max_gap))
    events = F.array(
        make_event(
            _OPENS, "origin", "destination", open_time, flight_count, interval_buckets
        ),
        make_event(
            _CLOSES,
            "origin",
            "destination",
            close_time,
            -flight_count,
            interval_buckets,
        ),
        make_event(
            _ASKS, "destination", "origin", departure, flight_count * 0, query_buckets
        ),
    )
    slot_counts = legs.groupBy("origin", "destination", departure).count()
    return (
        slot_counts.select(F.inline(events))
        .withColumn("span", F.explode("spans"))
        .drop("spans")
    )


def count_onward_connections(
    legs: DataFrame,
    min_gap: timedelta = MIN_CONNECTION_TIME,
    max_gap: timedelta = MAX_CONNECTION_TIME,
) -> DataFrame:
    """Count each leg's onward flights and destinations, excluding returns to its origin.

    A single sweep over each airport's events keeps running counts of open intervals per airport
    and per route. Flights with the same route and departure minute are pre-aggregated, so window
    partition size is bounded by the time range and number of airports, not the number of flights.
    """
    airport_window = Window.partitionBy("airport", "span")
    sweep_window = airport_window.orderBy("time", "kind", "other")
    route_window = Window.partitionBy("airport", "span", "other").orderBy(
        "time", "kind"
    )
    lookahead_window = airport_window.orderBy(
        F.desc("time"), F.desc("kind"), F.desc("other")
    ).rowsBetween(Window.unboundedPreceding, -1)
    is_close = F.col("kind") == _CLOSES
    route_flights = F.col("on_route")
    next_close = F.col("upcoming")
    route_delta = (route_flights > 0).cast("int") - (
        route_flights > F.col("change")
    ).cast("int")
    # Intervals close in departure order. If the next departure returns to the leg's origin,
    # use the first subsequent departure with a different destination.
    other_route_close = F.when(next_close.other != F.col("other"), next_close.time)
    fallback_close = F.last(F.when(is_close, other_route_close), ignorenulls=True).over(
        lookahead_window
    )
    next_close_expr = F.last(
        F.when(is_close, F.struct("time", "other")), ignorenulls=True
    ).over(lookahead_window)
    running_counts = (
        _build_connection_events(legs, min_gap, max_gap)
        .withColumn("upcoming", next_close_expr)
        .withColumn("first_closing", F.coalesce(other_route_close, fallback_close))
        .withColumn("on_route", F.sum("change").over(route_window))
        .withColumns(
            {
                "onward_flights": F.sum("change").over(sweep_window) - route_flights,
                "onward_destinations": F.sum(route_delta).over(sweep_window)
                - (route_flights > 0).cast("int"),
            }
        )
    )
    first_onward = F.when(
        F.col("onward_flights") > 0, F.col("first_closing") + F.lit(min_gap)
    )
    connections = running_counts.filter(F.col("kind") == _ASKS).select(
        F.col("other").alias("origin"),
        F.col("airport").alias("destination"),
        F.col("time").alias("departure_date"),
        "onward_flights",
        "onward_destinations",
        first_onward.alias("first_onward_departure"),
    )
    join_keys = ["origin", "destination", "departure_date"]
    return join_lookup(legs, connections, join_keys).drop(*join_keys)


def flight_connections(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each flight's onward flights and destinations within a 3 to 24 hour window."""
    return count_onward_connections(
        get_flight_legs(Warehouse.open(spark, bronze_dir, warehouse_dir))
    )


def compute_min_legs_to_airport(
    legs: DataFrame,
    target: str | None,
    min_gap: timedelta = MIN_CONNECTION_TIME,
    max_gap: timedelta = MAX_STOPOVER_TIME,
) -> DataFrame:
    """Return the minimum legs to `target` starting with each flight, subject to connection times.

    Runs a breadth-first search backwards from the target, one connection per iteration. Time
    buckets are as wide as the connection window, so a window always covers the end of one bucket
    and the start of the next. Testing it for a frontier departure needs only two values per airport
    and bucket: the last departure in that bucket and the first departure in the next.
    """
    bucket_width = (max_gap - min_gap) // MINUTE
    departure_minute = time_bucket(F.col("departure_date"), MINUTE)
    window_start = departure_minute + min_gap // MINUTE
    bucket = F.floor(departure_minute / bucket_width)
    is_same_bucket = F.col("block") == bucket
    has_connection = (F.col("last_in_block") >= window_start) | (
        F.col("first_in_next") <= window_start + bucket_width
    )

    state = legs.withColumn("legs", F.when(F.col("destination") == target, 1))
    levels = []
    for path_length in count(2):
        frontier = state.filter("legs IS NOT NULL")
        unvisited = state.filter("legs IS NULL")
        if frontier.isEmpty():
            break
        levels.append(frontier)
        bucket_bounds = (
            frontier.withColumn("block", F.explode(F.array(bucket, bucket - 1)))
            .groupBy(F.col("origin").alias("destination"), "block")
            .agg(
                F.max(F.when(is_same_bucket, departure_minute)).alias("last_in_block"),
                F.min(F.when(~is_same_bucket, departure_minute)).alias("first_in_next"),
            )
        )
        candidates = unvisited.withColumn("block", F.floor(window_start / bucket_width))
        joined = join_lookup(candidates, bucket_bounds, ["destination", "block"])
        next_state = joined.select(
            *legs.columns, F.when(has_connection, path_length).alias("legs")
        )
        state = materialized(next_state, "journeys")
    return union_by_name([*levels, unvisited]).select("flight_id", "legs")


def flight_legs_to_hub(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the minimum legs from each flight to the hub, the airport with the most arrivals."""
    legs = materialized(
        get_flight_legs(Warehouse.open(spark, bronze_dir, warehouse_dir)), "legs"
    )
    arrivals = legs.groupBy("destination").count()
    hub = arrivals.agg(
        F.min_by("destination", F.struct(-F.col("count"), "destination"))
    ).first()[0]
    return compute_min_legs_to_airport(legs, hub).select(
        "flight_id",
        F.lit(hub).cast("string").alias("hub"),
        F.col("legs").alias("legs_to_hub"),
    )


def airport_fewest_legs(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the shortest path length and first stop for each connected pair of airports."""
    legs = get_flight_legs(Warehouse.open(spark, bronze_dir, warehouse_dir))
    return shortest_paths(legs).withColumnRenamed("hops", "legs")


def airport_importance(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each airport's traffic and PageRank, with routes weighted by flight count."""
    legs = get_flight_legs(Warehouse.open(spark, bronze_dir, warehouse_dir))
    routes = legs.groupBy("origin", "destination").agg(F.count("*").alias("weight"))
    routes = materialized(routes, "routes")
    endpoints = routes.selectExpr(
        "stack(2, origin, weight, 0L, destination, 0L, weight) AS (airport, leaving, arriving)"
    )
    traffic = endpoints.groupBy("airport").agg(
        F.sum("leaving").alias("departures"), F.sum("arriving").alias("arrivals")
    )
    return traffic.join(page_rank(routes).toDF("airport", "importance"), "airport")
