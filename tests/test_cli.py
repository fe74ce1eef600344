"""Test the CLI end to end, from landing lines and broker messages to reports."""

import pytest

from aerostrata.cli import main
from tests.awkward_feeds import generate_dirty_feeds
from tests.support import make_booking, append_raw_files, put, write_bronze


def test_commands_run_end_to_end(spark, tmp_path, capsys):
    feeds = generate_dirty_feeds()
    landing_dir, bronze, warehouse = (
        str(tmp_path / name) for name in ("inbox", "bronze", "warehouse")
    )
    append_raw_files(
        landing_dir,
        landing_lines=feeds["landing_lines"],
        flight_messages=feeds["flight_messages"],
    )
    append_raw_files(bronze, raw_flight_schedule=feeds["raw_flight_schedule"])
    path_args = ["--bronze", bronze, "--warehouse", warehouse]

    def run_cli(*args: str) -> str:
        main(args)
        return capsys.readouterr().out

    main(["load", "--landing", landing_dir, "--bronze", bronze])
    main(["ingest", "--archive", landing_dir, "--bronze", bronze, "--once"])
    assert run_cli("build", *path_args).count(" built ") == 12
    assert "up_to_date" in run_cli("build", "--select", "silver_check_in", *path_args)
    assert "HUB" in run_cli(
        "sql", "SELECT mode(departure_airport) FROM gold_flights", *path_args
    )
    assert "missing_offsets" in run_cli("topics", "partitions", "--bronze", landing_dir)

    main(["live", "live_flight_status", "--archive", landing_dir, "--once", *path_args])
    assert (tmp_path / "warehouse/live_flight_status/_versions/1.json").exists()
    main(
        [
            "report",
            "airline_punctuality",
            "--output",
            str(tmp_path / "report"),
            *path_args,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).filter("timed > 0").count() > 0

    run_cli("build", "--select", "silver_updates", "--afresh", *path_args)
    data_and_manifest_dirs = run_cli("compact", *path_args).split()
    assert ["/silver_updates/data/1-" in path for path in data_and_manifest_dirs] == [
        True,
        True,
    ]


def test_unknown_report_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--bronze", "b", "--warehouse", "w"])
    assert "revenue_by_destination" in capsys.readouterr().err


def test_cycle_includes_late_arriving_booking_in_metrics(tmp_path, capsys):
    bronze = write_bronze(tmp_path / "bronze", raw_flight_booking=[make_booking()])
    put(
        tmp_path / "inbox/booking/batch=a/1.csv",
        "d,BK-10002,U1,BBB,QV1,2025-03-10,1,51,2024-1-1",
    )
    path_args = ["--bronze", bronze, "--warehouse", str(tmp_path / "warehouse")]
    main(
        [
            "cycle",
            "--deliveries",
            str(tmp_path / "inbox"),
            "--archive",
            bronze,
            *path_args,
        ]
    )
    assert "75.50" in capsys.readouterr().out
