"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.sources.declared import CHECK_IN, SOURCES, UPDATES
from aerostrata.sources.landing import LINE_SCHEMA
from aerostrata.streaming.messages import MESSAGE_SCHEMA

Record = dict[str, Any]
Expression = Callable[[Column], Column]

# Feeds that also have a `batched_<name>` variant with a delivery batch column.
BATCHED_COPIES = ("raw_check_in", "raw_coin_change", "raw_flight_schedule")
SCHEMAS = {
    **{name: source.schema().simpleString() for name, source in SOURCES.items()},
    **{
        name.replace("raw", "batched"): SOURCES[name]
        .schema()
        .add("batch", "string")
        .simpleString()
        for name in BATCHED_COPIES
    },
    "flight_messages": MESSAGE_SCHEMA,
    "landing_lines": LINE_SCHEMA,
}
DAY = "2025-03-10"

at = datetime.fromisoformat


def _make_arrow_table(schema: str, rows: Iterable[Record | Sequence]) -> pa.Table:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(schema: str, rows: Iterable[Record | Sequence]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. `schema` is a DDL string or a raw table name."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        _make_arrow_table(schema, rows), schema
    )


def append_raw_files(bronze: Path | str, **feeds: Iterable[Record]) -> str:
    """Append one Parquet file to each of the named raw tables."""
    for name, rows in feeds.items():
        table_dir = Path(bronze, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(_make_arrow_table(SCHEMAS[name], rows), file_path)
    return str(bronze)


def put(path: Path, content: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)


def write_bronze(bronze: Path, **feeds: Iterable[Record]) -> str:
    """Write all raw tables to the bronze directory, leaving unspecified tables empty."""
    return append_raw_files(bronze, **{name: feeds.get(name, []) for name in SCHEMAS})


def make_payment(
    booking_number: int = 10001,
    amount: Any = 10,
    currency: str = "ILS",
    **overrides: Any,
) -> Record:
    payment_data = {"currency": currency, "transaction_type": "card", "amount": amount}
    return {
        "payment_id": f"PAY-A-{booking_number}",
        "payment_date": "2025-03-01T10:05:00",
        "payment_data": json.dumps(payment_data),
        "batch": "b1",
    } | overrides


def make_booking(booking_number: int = 10001, **overrides: Any) -> Record:
    return {
        "row_date": "2025-03-01",
        "booking_id": f"BK-{booking_number}",
        "user_id": "U1",
        "destination": "BBB",
        "f_n": "QV1",
        "d_d": DAY,
        "passenger_count": "2",
        "price": "100.00",
        "booking_date": "2025-03-01T10:00:00",
        "batch": "b1",
    } | overrides


def make_rate(
    rate_date: str = "2025-03-01", usd: float | None = 0.25, eur: float | None = 0.2
) -> Record:
    return {"date_used": rate_date, "ils_to_usd": usd, "ils_to_eur": eur}


def make_scheduled_flight(**overrides: Any) -> Record:
    return {
        "flightnumber": "QV1",
        "departuredate": DAY,
        "departuretime": "12:00",
        "departure": "AAA",
        "destination": "BBB",
        "airline": "Quill Air",
    } | overrides


def make_flight_report(**overrides: Any) -> Record:
    return {
        "row_date": DAY,
        "flight_number": "QV1",
        "departure": DAY,
        "total_seats": "100",
        "fuel_consumption": "2000",
        "fuel_price_per_liter": "4.5",
        "crew_members": "5",
    } | overrides


def make_check_in(booking_number: Any = "10001", **overrides: Any) -> Record:
    return {
        "check_in_date": DAY,
        "check_in_time": "9:30",
        "id": booking_number,
        "flight_number": "QV1",
        "departure_date": DAY,
    } | overrides


def update(
    status: str | None = "On Time", clock: str = "08:00", **overrides: Any
) -> Record:
    return {
        "flight_number": "QV1",
        "departure_date": DAY,
        "status": status,
        "new_departure_date": f"{DAY}T12:00",
        "update_time": f"{DAY}T{clock}",
    } | overrides


def make_message(
    offset: int, content: Record | bytes | None, **overrides: Any
) -> Record:
    """Build a broker message from a `make_check_in` record, an `update` record or raw bytes."""
    source, payload = CHECK_IN, content
    if isinstance(content, dict):
        source = UPDATES if "status" in content else CHECK_IN
        fields = {source.stored_name(name): value for name, value in content.items()}
        payload = json.dumps(fields).encode()
    return {
        "topic": source.topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": at(f"{DAY} 10:00"),
        "msg_key": "QV1",
        "payload": payload,
    } | overrides


def make_landing_lines(
    feed: str, *lines: str, file_id: int = 1, batch: str | None = None
) -> list[Record]:
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "feed": feed,
            "batch": batch,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def evaluate_column_function(
    function: Expression, values: Iterable, data_type: str = "string"
) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    values = list(values)
    results = (
        make_df(f"value {data_type}", zip(values))
        .select(function(F.col("value")))
        .collect()
    )
    return {value: result for value, (result,) in zip(values, results)}


def assert_column_results(
    function: Expression, cases: Mapping, data_type: str = "string"
) -> None:
    results = evaluate_column_function(function, cases, data_type)
    mismatches = {
        value: result for value, result in results.items() if result != cases[value]
    }
    assert not mismatches, f"unexpected results: {mismatches}"


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_sql(query: str, bronze: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the raw tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(bronze, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, bronze: str) -> None:
    columns, rows = run_sql(query, bronze)
    assert actual_df.columns == columns, f"{actual_df.columns} instead of {columns}"
    assert rows, "the input gives the query nothing to do"
    actual = to_multiset(actual_df)
    expected = to_multiset(rows)
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"


def get_final_plan(df: DataFrame, capsys) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
