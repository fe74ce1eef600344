"""Recover missing silver rows by replaying quarantined rows and backfilling from the broker."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.text import trimmed
from aerostrata.functions.times import hour_start, normalize_date_prefix
from aerostrata.operators.incremental import filter_by_keys
from aerostrata.operators.screening import EVIDENCE_COLUMN, CleaningRules
from aerostrata.operators.unions import union_by_name
from aerostrata.plans.models import MODELS, SILVER_MODELS, STAGES, SilverModel
from aerostrata.plans.warehouse import Warehouse
from aerostrata.session import run_concurrently
from aerostrata.sinks.scratch import materialize_and_count
from aerostrata.sinks.table import Table
from aerostrata.streaming.messages import read_archive, decode_topic_rows

# The key and timestamp columns that identify each silver table's rows in the replay report.
_KEY_AND_TIME_COLUMNS = {
    "silver_payments": ("payment_id", "payment_date"),
    "silver_coin_change": ("currency_type", "change_date"),
    "silver_check_in": ("flight_id", "check_in_date"),
    "silver_updates": ("flight_id", "update_time"),
    "silver_flight_schedule": ("flight_id", "departure_date"),
    "silver_flight_booking": ("flight_id", "booking_date"),
    "silver_flights": ("flight_id", "departure_timestamp"),
}
_EVENT_KEY = ["flight_id", "subject", "event_minute"]
_MESSAGE_ORDER = ["msg_time", "msg_partition", "msg_offset"]


def build_lenient_rules() -> dict[str, CleaningRules]:
    """Extend each silver table's rules to accept 'dd/MM/yyyy', 'yyyy/MM/dd' and lowercase am/pm."""

    def normalize_dates(*columns: str) -> dict[str, Column]:
        return {name: normalize_date_prefix(F.col(name)) for name in columns}

    # A slash anywhere in the schedule date determines its format, so strip what follows the date.
    schedule_date = F.regexp_replace(
        "departuredate", r"(?s)^(\s*\d{4}/\d\d/\d\d) .*", "$1"
    )
    check_in_time = F.translate("check_in_time", "apm", "APM")
    normalizations = {
        "silver_payments": normalize_dates("payment_date"),
        "silver_coin_change": normalize_dates("date_used"),
        "silver_check_in": normalize_dates("check_in_date")
        | {"check_in_time": check_in_time},
        "silver_updates": normalize_dates("new_departure_date", "update_time"),
        "silver_flight_schedule": {
            "departuredate": normalize_date_prefix(schedule_date)
        },
        "silver_flight_booking": normalize_dates("booking_date"),
        "silver_flights": normalize_dates("departure", "row_date"),
    }
    base_rules = {name: MODELS[name].rules() for name in normalizations}
    return {
        name: replace(rules, parsed=[normalizations[name], *rules.parsed])
        for name, rules in base_rules.items()
    }


def replay_quarantines(
    warehouse: Warehouse, rules: Mapping[str, CleaningRules]
) -> None:
    """Revalidate quarantined rows against corrected `rules`, keyed by silver table name.

    Rows that now pass are moved to their table atomically, so a replay is idempotent. The rest
    stay in quarantine with their raw values and current failure reasons.
    """
    for stage in STAGES:
        tasks = [
            partial(_replay_quarantine, warehouse, m, rules[m.name])
            for m in stage
            if m.name in rules
        ]
        run_concurrently(warehouse.spark, tasks)


def _replay_quarantine(
    warehouse: Warehouse, model: SilverModel, rules: CleaningRules
) -> None:
    table = warehouse.table(model.name)
    quarantine_df = table.read_quarantine()
    # Rows with only non-fatal errors were already loaded, without the invalid values.
    rejected_df = quarantine_df.filter("size(faults) > 0")
    non_fatal_df = quarantine_df.filter("size(faults) = 0")
    raw_df = rejected_df.select(*model.source.columns)
    if not rules.screen(raw_df).accepted.isEmpty():
        df = warehouse.screened_rows(model, raw_df, table, rules)
        retained_df = non_fatal_df.select(F.struct("*").alias(EVIDENCE_COLUMN))
        df = df.unionByName(retained_df, allowMissingColumns=True)
        table.append_screened(*warehouse.stamped(df, table), from_quarantine=True)


def quarantine_replay(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay all quarantined rows with lenient date rules and return row counts by state."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    warehouse.build([model.name for model in SILVER_MODELS])
    before = {name: warehouse.table(name) for name in _KEY_AND_TIME_COLUMNS}
    replay_quarantines(warehouse, build_lenient_rules())
    states_df = union_by_name(
        _label_replay_states(name, before[name], warehouse.table(name))
        for name in before
    )
    return states_df.groupBy(*states_df.columns).agg(F.count("*").alias("row_count"))


def _label_replay_states(name: str, before: Table, after: Table) -> DataFrame:
    def label_rows(
        state: str, df: DataFrame, key: str = "NULL", time: str = "NULL"
    ) -> DataFrame:
        labels = f"'{name}' AS model", f"'{state}' AS state"
        return df.selectExpr(
            *labels, f"string({key}) AS key_text", f"{time} AS row_time"
        )

    return union_by_name(
        [
            label_rows(
                "replayed",
                after.appended_since(before.version),
                *_KEY_AND_TIME_COLUMNS[name],
            ),
            label_rows("original", before.read()),
            label_rows(
                "quarantined", after.read_quarantine().filter("size(faults) > 0")
            ),
        ]
    )


def backfill_missing_events(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Append events found in broker messages but missing from silver, and return them.

    Events are keyed by flight, booking or status, and minute. The earliest message for each event
    is restored, and `records` gives its message count. Events already in silver are skipped, so
    the backfill is idempotent.
    """
    booking_id = F.regexp_replace(trimmed(F.col("booking_id")), "^0+", "")
    tasks = [
        partial(
            _backfill_table_events,
            warehouse,
            messages,
            "silver_check_in",
            booking_id,
            "check_in_date",
        ),
        partial(
            _backfill_table_events,
            warehouse,
            messages,
            "silver_updates",
            F.col("status"),
            "update_time",
        ),
    ]
    return union_by_name(run_concurrently(warehouse.spark, tasks))


def _backfill_table_events(
    warehouse: Warehouse, messages: DataFrame, name: str, subject: Column, time: str
) -> DataFrame:
    model, table = MODELS[name], warehouse.table(name)
    minute = hour_start(F.col(time)) + F.make_dt_interval(mins=F.minute(time))
    key_exprs = {"subject": subject, "event_minute": minute}
    cleaned_cols = list(model.rules().cleaned)
    valid_df = warehouse.screen(
        model, decode_topic_rows(messages, model.source), _MESSAGE_ORDER
    ).accepted
    events = valid_df.withColumns(key_exprs).groupBy(_EVENT_KEY)
    events = events.agg(
        F.count("*").alias("records"),
        F.min(F.struct(*_MESSAGE_ORDER, *cleaned_cols)).alias("first"),
    )
    existing_df = table.read().withColumns(key_exprs).select(_EVENT_KEY).distinct()
    missing_df, row_count = materialize_and_count(
        filter_by_keys(events, existing_df, _EVENT_KEY, "left_anti"), "lost-events"
    )
    if row_count:
        table.append(
            *warehouse.stamped(
                missing_df.select([f"first.{column}" for column in cleaned_cols]), table
            )
        )
    topic = F.lit(model.source.topic).alias("topic")
    return missing_df.select(
        topic, *_EVENT_KEY, "records", "first.msg_partition", "first.msg_offset"
    )


def topic_loss_recovery(
    spark: SparkSession, bronze_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing check-ins and status updates from the broker archive."""
    warehouse = Warehouse.open(spark, bronze_dir, warehouse_dir)
    warehouse.build(["silver_check_in", "silver_updates"])
    return backfill_missing_events(warehouse, read_archive(spark, bronze_dir))
