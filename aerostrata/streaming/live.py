"""Streaming jobs that update tables incrementally as records arrive.

Each function takes a stream and a table location, and returns the job that maintains the table.
Results are the same regardless of how the stream is split into micro-batches and runs.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.times import SECOND, elapsed, hour_start
from aerostrata.operators.incremental import Combiners
from aerostrata.operators.lookups import join_lookup, prune_history
from aerostrata.operators.screening import CleaningRules, all_not_null
from aerostrata.plans import gold, silver
from aerostrata.session import held, run_concurrently
from aerostrata.sinks.table import Table
from aerostrata.sources.declared import CHECK_IN, UPDATES
from aerostrata.streaming.messages import decode_topic_rows
from aerostrata.streaming.runner import MicroBatch, StreamJob
from aerostrata.streaming.state import day_bucket, deduplicate_across_batches

# A message counts as late when it is sent more than this long after its event.
LATE_AFTER_SECONDS = 3600
# Compact small files after this many micro-batches.
COMPACT_AFTER_WRITES = 100
# Deduplication state for checked-in bookings is bucketed into ranges of this many booking IDs.
BOOKINGS_PER_BUCKET = 10_000_000


def _parse_valid_check_ins(messages: DataFrame, *carry: str) -> DataFrame:
    return (
        silver.check_in_rules()
        .screen(decode_topic_rows(messages, CHECK_IN), carry)
        .accepted
    )


def _parse_valid_updates(messages: DataFrame, *carry: str) -> DataFrame:
    return (
        silver.update_rules()
        .screen(decode_topic_rows(messages, UPDATES), carry)
        .accepted
    )


def _build_exactly_once_job(
    stream: DataFrame,
    location: str,
    write_batch: Callable[[Table, DataFrame, MicroBatch], object],
) -> StreamJob:
    """Apply each micro-batch exactly once; `write_batch` must commit `batch.notes` with its data."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = Table(stream.sparkSession, location)
        if not batch.is_in(table):
            write_batch(table, batch_df, batch)
        table.compact(COMPACT_AFTER_WRITES)

    return StreamJob(stream, f"{location}/checkpoint", process_batch)


def _build_combiners(**agg_funcs: str) -> Combiners:
    return {column: f"{agg_func}({column})" for column, agg_func in agg_funcs.items()}


def _build_aggregation_job(
    stream: DataFrame,
    location: str,
    keys: Sequence[str],
    combiners: Combiners,
    compute_increments: Callable[[DataFrame, MicroBatch], DataFrame] | None = None,
) -> StreamJob:
    """Merge each micro-batch, or the increments computed from it, into per-key aggregates."""

    def merge_batch(table: Table, batch_df: DataFrame, batch: MicroBatch) -> None:
        table.merge(batch_df, keys, batch.notes, combiners)

    def merge_increments(table: Table, batch_df: DataFrame, batch: MicroBatch) -> None:
        with held(batch_df):
            merge_batch(table, compute_increments(batch_df, batch), batch)

    return _build_exactly_once_job(
        stream, location, merge_increments if compute_increments else merge_batch
    )


def build_cleaning_job(
    raw: DataFrame, rules: CleaningRules, location: str, carry: Sequence[str] = ()
) -> StreamJob:
    """Append a stream of raw rows to a silver table, applying the same cleaning rules as batch."""

    def append_batch(table: Table, batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append_screened(batch_df, batch.notes)

    return _build_exactly_once_job(
        rules.screen(raw, carry).marked, location, append_batch
    )


def check_in_cleaning(messages: DataFrame, location: str) -> StreamJob:
    """Clean check-in messages directly into a silver table, keeping their partition and offset."""
    offset_cols = ["msg_partition", "msg_offset"]
    return build_cleaning_job(
        decode_topic_rows(messages, CHECK_IN),
        silver.check_in_rules(),
        location,
        offset_cols,
    )


def flight_status(messages: DataFrame, location: str) -> StreamJob:
    """Maintain the latest status per flight, ignoring older updates that arrive out of order."""
    latest_expr = f"max(struct({', '.join(gold.FLIGHT_UPDATE_COLUMNS)}))"
    combiners = {name: f"{latest_expr}.{name}" for name in gold.FLIGHT_UPDATE_COLUMNS}
    return _build_aggregation_job(
        _parse_valid_updates(messages), location, ["flight_id"], combiners
    )


def topic_lag(messages: DataFrame, location: str) -> StreamJob:
    """Track the lag between event time and send time, per topic and hour sent."""

    def compute_lag_metrics(df: DataFrame, event_time_col: str) -> DataFrame:
        lag = elapsed(F.col(event_time_col), F.col("msg_time"), SECOND)
        return df.select(
            "topic",
            hour_start(F.col("msg_time")).alias("hour_start"),
            F.lit(1).cast("bigint").alias("messages"),
            (lag > LATE_AFTER_SECONDS).cast("bigint").alias("late_messages"),
            lag.alias("max_lag_seconds"),
        )

    check_in_lags = compute_lag_metrics(
        _parse_valid_check_ins(messages, "topic", "msg_time"), "check_in_date"
    )
    update_lags = compute_lag_metrics(
        _parse_valid_updates(messages, "topic", "msg_time"), "update_time"
    )
    all_lags = check_in_lags.unionByName(update_lags)
    combiners = _build_combiners(
        messages="sum", late_messages="sum", max_lag_seconds="max"
    )
    return _build_aggregation_job(
        all_lags, location, ["topic", "hour_start"], combiners
    )


def build_hourly_check_ins_job(
    messages: DataFrame, flights: DataFrame, location: str
) -> StreamJob:
    """Count distinct check-ins per departure airport and event-time hour, including late data."""

    def compute_increments(batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        new_check_ins = deduplicate_across_batches(
            batch_df, day_bucket("check_in_date"), f"{location}/seen", batch
        )
        airports = prune_history(flights, batch_df, "flight_id").select(
            "flight_id", "departure_airport"
        )
        return join_lookup(new_check_ins, airports, ["flight_id"]).select(
            "departure_airport",
            hour_start(F.col("check_in_date")).alias("hour_start"),
            F.lit(1).cast("bigint").alias("check_ins"),
        )

    keys = ["departure_airport", "hour_start"]
    combiners = _build_combiners(check_ins="sum")
    return _build_aggregation_job(
        _parse_valid_check_ins(messages), location, keys, combiners, compute_increments
    )


def build_check_in_progress_job(
    messages: DataFrame, bookings: DataFrame, location: str
) -> StreamJob:
    """Maintain running counts of checked-in bookings and passengers per flight."""
    booking_keys = ["flight_id", "booking_id"]
    bucket = F.expr(f"booking_id div {BOOKINGS_PER_BUCKET}")

    def compute_increments(batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        flight_bookings = prune_history(bookings, batch_df, "flight_id")
        matched = join_lookup(
            batch_df.select(booking_keys), flight_bookings, booking_keys, "left_semi"
        )
        new_check_ins = deduplicate_across_batches(
            matched, bucket, f"{location}/seen", batch
        ).join(flight_bookings, booking_keys)
        check_in_counts = new_check_ins.groupBy("flight_id").agg(
            F.count("*").alias("checked_in_bookings"),
            F.sum("passenger_count").alias("checked_in_passengers"),
        )
        booking_counts = flight_bookings.groupBy("flight_id").agg(
            F.count("*").alias("bookings")
        )
        latest = batch_df.groupBy("flight_id").agg(
            F.max("check_in_date").alias("last_check_in")
        )
        return (
            latest.join(booking_counts, "flight_id", "left")
            .join(check_in_counts, "flight_id", "left")
            .fillna(0)
        )

    check_ins = gold.parse_check_in_booking_ids(_parse_valid_check_ins(messages))
    combiners = _build_combiners(
        bookings="max",
        checked_in_bookings="sum",
        checked_in_passengers="sum",
        last_check_in="max",
    )
    return _build_aggregation_job(
        check_ins, location, ["flight_id"], combiners, compute_increments
    )


def build_payment_totals_job(raw_payments: DataFrame, location: str) -> StreamJob:
    """Maintain payment counts and totals per booking and currency, deduplicating resent payments."""

    def compute_increments(batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        return deduplicate_across_batches(
            batch_df, day_bucket("payment_date"), f"{location}/seen", batch
        ).select(
            "booking_id",
            "currency",
            F.lit(1).cast("bigint").alias("payments"),
            F.col("amount").cast("decimal(20,2)").alias("total_amount"),
            F.col("payment_date").alias("last_payment"),
        )

    payments = (
        silver.payment_rules()
        .screen(raw_payments)
        .accepted.filter(all_not_null("booking_id"))
    )
    combiners = _build_combiners(payments="sum", total_amount="sum", last_payment="max")
    return _build_aggregation_job(
        payments, location, ["booking_id", "currency"], combiners, compute_increments
    )


def cancellation_alerts(messages: DataFrame, location: str) -> StreamJob:
    """Track checked-in bookings on cancelled flights, regardless of which event arrives first.

    A stream-stream join would pair every check-in for a flight with each of its cancellations.
    Instead, each side keeps the earliest timestamp per key in its own state table, and each
    micro-batch joins only its rows from one side to the other side's state for the same flights.
    """
    spark = messages.sparkSession
    booking_keys = ["flight_id", "booking_id"]
    flight_keys = ["flight_id"]

    def upsert_earliest(
        state_table: Table, batch_df: DataFrame, keys: list[str], time_col: str
    ) -> DataFrame:
        valid_df = batch_df.filter(all_not_null(*keys, time_col))
        return state_table.merge(
            valid_df, keys, combiners={time_col: f"min({time_col})"}
        )

    def upsert_alerts(alerts: Table, batch_df: DataFrame, batch: MicroBatch) -> None:
        check_in_state = Table(spark, f"{location}/passengers")
        cancellation_state = Table(spark, f"{location}/cancellations")
        upserts = [
            partial(
                upsert_earliest, check_in_state, batch_df, booking_keys, "check_in_date"
            ),
            partial(
                upsert_earliest,
                cancellation_state,
                batch_df,
                flight_keys,
                "cancelled_at",
            ),
        ]
        with held(batch_df):
            checked_in, cancelled = run_concurrently(spark, upserts)
        # Avoid rewriting all of a flight's alerts when it is cancelled again.
        earliest_cancellations = cancellation_state.read()
        new_cancellations = prune_history(
            earliest_cancellations, cancelled, "flight_id"
        ).join(cancelled, cancelled.columns)
        from_check_ins = join_lookup(
            checked_in,
            prune_history(earliest_cancellations, checked_in, "flight_id"),
            flight_keys,
            "inner",
        )
        from_cancellations = join_lookup(
            prune_history(check_in_state.read(), new_cancellations, "flight_id"),
            new_cancellations,
            flight_keys,
            "inner",
        )
        combiners = _build_combiners(check_in_date="min", cancelled_at="min")
        alerts.merge(
            from_check_ins.unionByName(from_cancellations),
            booking_keys,
            batch.notes,
            combiners,
        )

    cancellation_updates = _parse_valid_updates(messages).filter(
        F.col("status") == gold.CANCELLED
    )
    events = _parse_valid_check_ins(messages).unionByName(
        cancellation_updates.select(
            "flight_id", F.col("update_time").alias("cancelled_at")
        ),
        allowMissingColumns=True,
    )
    return _build_exactly_once_job(events, location, upsert_alerts)
