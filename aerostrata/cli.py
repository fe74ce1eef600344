"""The command line: one sub-command per kind of job. Run `python -m aerostrata --help`."""

import argparse
import logging
import signal
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from aerostrata.learning import predictions, recommendations, segments
from aerostrata.plans import repairs
from aerostrata.plans.cycle import run_cycle
from aerostrata.plans.models import GOLD_TABLES, MODELS, SILVER_MODELS, STANDARD_BUILD
from aerostrata.plans.warehouse import Warehouse
from aerostrata.reports import (
    customers,
    estimates,
    finance,
    insights,
    integrity,
    network,
    operations,
    quality,
    versions,
)
from aerostrata.session import start_session
from aerostrata.sources import landing
from aerostrata.sources.bronze import Bronze
from aerostrata.sources.catalog import BronzeCatalog
from aerostrata.sources.declared import TEXT_FEEDS
from aerostrata.sources.intake import ingest_text_feeds
from aerostrata.streaming import monitoring
from aerostrata.streaming.broker import FLUSH_RECORDS, read_kafka_stream
from aerostrata.streaming.ingest import build_ingestion_job
from aerostrata.streaming.jobs import LIVE_TABLES
from aerostrata.streaming.messages import replay_archive
from aerostrata.streaming.runner import StreamJob

Arguments = argparse.Namespace

# Everything that `report` can run; each takes the session, the bronze and the warehouse folder.
REPORTS = {
    report.__name__: report
    for report in (
        insights.bookings_preview,
        insights.revenue_by_destination,
        insights.average_booking_price,
        insights.average_days_before_trip,
        insights.bookings_by_payment_count,
        finance.payment_reconciliation,
        finance.duplicate_charges,
        finance.payments_in_ils,
        finance.payment_method_mix,
        finance.daily_cash_flow,
        finance.revenue_subtotals,
        finance.route_profit,
        operations.flight_load_factor,
        operations.airline_punctuality,
        operations.flight_status_history,
        operations.status_at_check_in,
        operations.cancelled_flight_rebooking,
        operations.booking_funnel,
        customers.booking_curve,
        customers.customer_value,
        customers.top_customers_by_destination,
        customers.customer_cohorts,
        network.flight_connections,
        network.flight_legs_to_hub,
        network.airport_fewest_legs,
        network.airport_importance,
        versions.dedup_latest_booking,
        versions.dedup_first_payment,
        versions.dedup_complete_updates,
        versions.latest_flight_reports,
        versions.booking_amendments,
        versions.booking_check_in_pairs,
        quality.silver_quarantine,
        quality.silver_row_audit,
        quality.merge_key_conflicts,
        quality.missing_rate_report,
        quality.unmatched_flight_keys,
        quality.orphan_booking_references,
        quality.payment_id_tails,
        quality.batch_lateness,
        quality.gold_booking_drift,
        integrity.date_layout_census,
        integrity.gold_integrity_checks,
        estimates.bronze_column_profile,
        estimates.approx_customers_by_destination,
        estimates.approx_check_in_lead_quantiles,
        estimates.approx_dominant_keys,
        predictions.no_show_model,
        predictions.fare_model,
        predictions.flight_delay_model,
        predictions.flight_demand_forecast,
        segments.customer_segments,
        recommendations.destination_recommendations,
    )
}
# Everything that `topics` can run; each takes the session and the folder of the archive.
TOPIC_REPORTS = {
    "fields": monitoring.message_field_census,
    "partitions": monitoring.topic_partition_health,
}
# Everything that `repair` can run; each takes the same arguments as a report.
REPAIRS = {
    "quarantine": repairs.quarantine_replay,
    "topics": repairs.topic_loss_recovery,
}


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _run_stream(job: StreamJob, args: Arguments) -> None:
    if args.once:
        job.catch_up()
        return
    shutdown = Event()
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: shutdown.set())
    job.serve(shutdown)


def _read_messages(
    spark: SparkSession, args: Arguments, job: str, flush: int | None = None
) -> DataFrame:
    return (
        replay_archive(spark, args.archive)
        if args.archive
        else read_kafka_stream(spark, job, flush)
    )


def intake(spark: SparkSession, args: Arguments) -> None:
    """Load new JSON and CSV files from the delivery folders, and account for their lines."""
    _write_or_show(ingest_text_feeds(spark, args.deliveries, args.bronze), args)


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the lines of delivered JSON and CSV files into bronze tables."""
    lines = landing.read_lines(spark, args.landing)
    for feed in args.feed:
        landing.load_feed(lines, feed, args.bronze)


def register(spark: SparkSession, args: Arguments) -> None:
    """Register the feed folders and their new batches in a database, and give control totals."""
    catalog = BronzeCatalog(spark, args.database, args.bronze, args.quoted_line_breaks)
    catalog.register_all()
    _write_or_show(catalog.control_totals(), args)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Land the check-in and update topics in bronze."""
    messages = _read_messages(spark, args, "ingestion", args.flush_records)
    _run_stream(build_ingestion_job(messages, args.bronze, args.flush_records), args)


def topics(spark: SparkSession, args: Arguments) -> None:
    """Report on the broker records that are archived in bronze."""
    _write_or_show(TOPIC_REPORTS[args.name](spark, args.bronze), args)


def build(spark: SparkSession, args: Arguments) -> None:
    """Bring the silver and gold tables up to date."""
    warehouse = Warehouse(
        Bronze(spark, args.bronze),
        args.warehouse,
        lookback=timedelta(days=args.lookback_days),
        changed_keys=args.changed_keys,
        lineage=args.lineage,
        repair_days=args.repair_days,
        bronze_expires=args.bronze_expires,
    )
    for line in warehouse.build(args.select, afresh=args.afresh):
        print(
            f"{line.model:26}{line.status:12}{line.rows:14,} rows{line.seconds:9.1f} s"
        )


def cycle(spark: SparkSession, args: Arguments) -> None:
    """Carry new files and broker records through to gold, and print the headline figures."""
    messages = _read_messages(spark, args, "ingestion")
    headlines = run_cycle(spark, args.deliveries, messages, args.bronze, args.warehouse)
    for name, figures in headlines.items():
        print(f"{name}\n{figures.to_string(index=False)}\n")


def repair(spark: SparkSession, args: Arguments) -> None:
    """Bring quarantined rows or lost events into silver."""
    _write_or_show(REPAIRS[args.name](spark, args.bronze, args.warehouse), args)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Offer the gold tables to the other SQL clients of the catalog."""
    Warehouse.open(spark, args.bronze, args.warehouse).publish(
        args.database, args.select
    )


def live(spark: SparkSession, args: Arguments) -> None:
    """Keep one live table current."""
    warehouse = Warehouse.open(spark, args.bronze, args.warehouse)
    name = args.table
    job = LIVE_TABLES[name](
        warehouse, lambda: _read_messages(spark, args, name), warehouse.path(name)
    )
    _run_stream(job, args)


def report(spark: SparkSession, args: Arguments) -> None:
    """Run a report, or train and apply a model."""
    _write_or_show(REPORTS[args.name](spark, args.bronze, args.warehouse), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query on the silver and gold tables."""
    Warehouse.open(spark, args.bronze, args.warehouse).register_views()
    _write_or_show(spark.sql(args.query), args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite the tables' small files, and list the folders that they no longer use."""
    warehouse = Warehouse.open(spark, args.bronze, args.warehouse)
    for table in map(warehouse.table, args.select):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _format_job_list(jobs: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    bronze, warehouse, result, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    bronze.add_argument("--bronze", required=True, help="folder of the raw feeds")
    warehouse.add_argument("--warehouse", required=True, help="folder of the tables")
    result.add_argument("--output", help="write all rows to this new Parquet folder")
    result.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    stream.add_argument(
        "--archive", help="replay archived records from here, not from the broker"
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    parser = argparse.ArgumentParser(prog="aerostrata")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *shared: argparse.ArgumentParser, menu: str = ""
    ) -> Callable:
        own = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            epilog=menu,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            parents=[bronze, *shared],
        )
        own.set_defaults(run=run)
        return own.add_argument

    option = command(intake, result)
    option("--deliveries", required=True, help="folder that holds the feeds' folders")
    option = command(load)
    option("--landing", required=True, help="folder that holds landing_lines.parquet")
    option("--feed", nargs="+", choices=TEXT_FEEDS, default=list(TEXT_FEEDS))
    option = command(register, result)
    option("--database", default="bronze")
    option(
        "--quoted-line-breaks", action="store_true", help="CSV fields may span lines"
    )
    option = command(ingest, stream)
    option(
        "--flush-records",
        type=int,
        default=FLUSH_RECORDS,
        help="records per topic and file",
    )
    option = command(topics, result, menu=_format_job_list(TOPIC_REPORTS))
    option("name", choices=TOPIC_REPORTS)
    option = command(build, warehouse)
    option(
        "--select", nargs="+", choices=MODELS, default=STANDARD_BUILD, metavar="TABLE"
    )
    option(
        "--lookback-days", type=float, default=0, help="also redo bookings this recent"
    )
    option(
        "--changed-keys",
        action="store_true",
        help="redo the gold rows that new rows touch",
    )
    option(
        "--bronze-expires",
        action="store_true",
        help="accept that loaded files are gone",
    )
    option("--afresh", action="store_true", help="rebuild from all input")
    option("--lineage", action="store_true", help="store each row's batch and load run")
    option(
        "--repair-days", action="store_true", help="respell the topics' departure days"
    )
    option = command(cycle, warehouse)
    option("--deliveries", required=True, help="folder that holds the feeds' folders")
    option("--archive", help="replay archived records from here, not from the broker")
    option = command(repair, warehouse, result, menu=_format_job_list(REPAIRS))
    option("name", choices=REPAIRS)
    option = command(publish, warehouse)
    option("--database", default="gold")
    option("--select", nargs="+", default=GOLD_TABLES, metavar="TABLE")
    option = command(live, warehouse, stream)
    option("table", choices=LIVE_TABLES)
    option = command(report, warehouse, result, menu=_format_job_list(REPORTS))
    option("name", choices=REPORTS, metavar="name", help="one of those listed below")
    option = command(sql, warehouse, result)
    option("query")
    option = command(compact, warehouse)
    option(
        "--select",
        nargs="+",
        default=[model.name for model in SILVER_MODELS],
        metavar="TABLE",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; a failure ends the process with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerostrata").setLevel(logging.INFO)
    args.run(start_session(f"aerostrata {args.run.__name__}"), args)
