"""Definitions of the seven raw feeds: their columns, file formats and directories."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The partition column that identifies a delivery batch.
BATCH = "batch"
# The broker topics for check-ins and flight status updates.
CHECK_IN_TOPIC = "flight-checkin-topic"
UPDATES_TOPIC = "flight-updates-topic"

# CSV options for the catalog: RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # For writers: an unquoted leading U+FEFF would be mistaken for a byte order mark.
    "quoteAll": "true",
}
# Topic ingestion adds one subdirectory per flush.
_TOPIC_OPTIONS = {"recursiveFileLookup": "true"}


@dataclass(frozen=True)
class Source:
    """The definition of a raw feed.

    Columns are strings unless listed in `numeric`. `spellings` maps canonical column names to
    their upstream names. `stray_header` gives the column value that identifies an unexpected
    header row in a headerless feed.
    """

    name: str
    folder: str
    file_format: str
    columns: tuple[str, ...]
    numeric: tuple[str, ...] = ()
    spellings: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    stray_header: Mapping[str, str] = field(default_factory=dict)
    topic: str | None = None

    @property
    def batched(self) -> bool:
        """Whether the feed is partitioned by delivery batch."""
        return BATCH in self.columns

    @property
    def has_header(self) -> bool:
        """Whether the feed's files start with a header row."""
        return self.options.get("header") == "true"

    def stored_name(self, column: str) -> str:
        """Return the column's name in the raw files; topics use spaces instead of underscores."""
        return (
            column.replace("_", " ")
            if self.topic
            else self.spellings.get(column, column)
        )

    def schema(self, *, as_stored: bool = False) -> StructType:
        """Return the declared schema with canonical column names, or raw names if `as_stored`."""
        return StructType(
            [
                StructField(
                    self.stored_name(column) if as_stored else column,
                    DoubleType() if column in self.numeric else StringType(),
                )
                for column in self.columns
            ]
        )


PAYMENTS = Source(
    name="raw_payments",
    folder="payment",
    file_format="json",
    columns=("payment_id", "payment_date", "payment_data", BATCH),
)
COIN_CHANGE = Source(
    name="raw_coin_change",
    folder="coin-change",
    file_format="json",
    columns=("date_used", "ils_to_usd", "ils_to_eur"),
    numeric=("ils_to_usd", "ils_to_eur"),
    spellings={"ils_to_usd": "ILS_to_USD", "ils_to_eur": "ILS_to_EUR"},
)
CHECK_IN = Source(
    name="raw_check_in",
    folder=CHECK_IN_TOPIC,
    file_format="parquet",
    columns=("check_in_date", "check_in_time", "id", "flight_number", "departure_date"),
    options=_TOPIC_OPTIONS,
    topic=CHECK_IN_TOPIC,
)
UPDATES = Source(
    name="raw_updates",
    folder=UPDATES_TOPIC,
    file_format="parquet",
    columns=(
        "flight_number",
        "departure_date",
        "status",
        "new_departure_date",
        "update_time",
    ),
    options=_TOPIC_OPTIONS,
    topic=UPDATES_TOPIC,
)
FLIGHT_BOOKING = Source(
    name="raw_flight_booking",
    folder="booking",
    file_format="csv",
    columns=(
        "row_date",
        "booking_id",
        "user_id",
        "destination",
        "f_n",
        "d_d",
        "passenger_count",
        "price",
        "booking_date",
        BATCH,
    ),
    options=_CSV_OPTIONS,
    stray_header={"d_d": "D_D"},
)
FLIGHT_SCHEDULE = Source(
    name="raw_flight_schedule",
    folder="flight-schedule",
    file_format="parquet",
    columns=(
        "flightnumber",
        "departuredate",
        "departuretime",
        "departure",
        "destination",
        "airline",
    ),
)
FLIGHTS = Source(
    name="raw_flights",
    folder="flights",
    file_format="csv",
    columns=(
        "row_date",
        "flight_number",
        "departure",
        "total_seats",
        "fuel_consumption",
        "fuel_price_per_liter",
        "crew_members",
    ),
    options={**_CSV_OPTIONS, "header": "true"},
)

FILE_SOURCES = (PAYMENTS, COIN_CHANGE, FLIGHT_BOOKING, FLIGHT_SCHEDULE, FLIGHTS)
TOPIC_SOURCES = (CHECK_IN, UPDATES)
# The feeds delivered as text files, keyed by upstream feed name.
TEXT_FEEDS = {
    "payment": PAYMENTS,
    "coin_change": COIN_CHANGE,
    "booking": FLIGHT_BOOKING,
    "flights": FLIGHTS,
}
SOURCES = {source.name: source for source in FILE_SOURCES + TOPIC_SOURCES}
