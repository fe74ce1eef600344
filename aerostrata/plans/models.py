"""Warehouse model definitions: each table's dependencies and write mode."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from aerostrata.operators.screening import CleaningRules
from aerostrata.plans import gold, silver
from aerostrata.sources import declared
from aerostrata.sources.declared import Source


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class SilverModel:
    """An append-only table loaded with cleaned rows from new source files.

    `finish` receives the cleaned rows, followed by one DataFrame per parent with the listed
    columns, the first of which is the join key. Set `distinct` to deduplicate the table. Unless
    `reshapes` is set, the final transformation only adds columns to each row.
    """

    name: str
    source: Source
    rules: Callable[[], CleaningRules]
    finish: Callable[..., DataFrame] = _identity
    parents: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    distinct: bool = False
    reshapes: bool = False

    write_mode = "append"

    def finished(
        self, cleaned_df: DataFrame, read_table: gold.TableReader
    ) -> DataFrame:
        """Apply the final transformation and optional deduplication to cleaned source rows."""
        df = self.finish(
            cleaned_df,
            *(read_table(name, *columns) for name, columns in self.parents.items())
        )
        return df.distinct() if self.distinct else df


@dataclass(frozen=True)
class Watermark:
    """Limits a refresh to `parent` rows whose `time` is later than the stored maximum.

    `columns` lists the columns that the model reads from that parent.
    """

    parent: str
    time: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ChangedKeyFilter:
    """Limits a refresh to the keys affected by rows appended to the given silver `tables`.

    `touched` computes those keys from a `gold.TableReader` for the appended rows and the model's
    stored rows.
    """

    tables: tuple[str, ...]
    touched: Callable[[gold.TableReader, DataFrame], DataFrame]


@dataclass(frozen=True)
class DerivedModel:
    """A table derived from other tables: upserted on `key`, or overwritten if there is no key.

    `compute` takes a `gold.TableReader` for the parents and the columns to return. The first parent
    determines the set of keys, and a parent row that has the key may only contribute to the output
    row for that key. `flags` are boolean columns that are not stored; a refresh reports the number
    of rows where each is true.
    """

    name: str
    parents: tuple[str, ...]
    compute: Callable[[gold.TableReader, Sequence[str]], DataFrame]
    columns: tuple[str, ...] = ("*",)
    key: str | None = None
    watermark: Watermark | None = None
    changes: ChangedKeyFilter | None = None
    flags: tuple[str, ...] = ()

    @property
    def write_mode(self) -> str:
        """The write mode used to refresh the table."""
        return "merge" if self.key else "replace"


def _full_refresh_model(
    name: str, *parents: str, combine: Callable[..., DataFrame] = _identity
) -> DerivedModel:
    """Create a full-refresh model that applies `combine` to its parents (default: copy one)."""

    def compute(read_table: gold.TableReader, columns: Sequence[str]) -> DataFrame:
        return combine(*map(read_table, parents)).select(*columns)

    return DerivedModel(name, parents, compute)


Model = SilverModel | DerivedModel
_BOOKING_INPUTS = (
    "silver_flight_booking",
    "silver_payments",
    "silver_check_in",
    "silver_coin_change",
)

# Tables depend only on earlier stages, so those within a stage can be built concurrently.
STAGES: tuple[tuple[Model, ...], ...] = (
    (
        SilverModel("silver_payments", declared.PAYMENTS, silver.payment_rules),
        SilverModel(
            "silver_coin_change",
            declared.COIN_CHANGE,
            silver.rate_rules,
            silver.rates_by_currency,
            reshapes=True,
        ),
        SilverModel("silver_check_in", declared.CHECK_IN, silver.check_in_rules),
        SilverModel("silver_updates", declared.UPDATES, silver.update_rules),
        SilverModel(
            "silver_flight_schedule",
            declared.FLIGHT_SCHEDULE,
            silver.schedule_rules,
            distinct=True,
            reshapes=True,
        ),
    ),
    (
        SilverModel(
            "silver_flight_booking",
            declared.FLIGHT_BOOKING,
            silver.booking_rules,
            silver.with_currency,
            parents={"silver_payments": ("booking_id", "currency")},
        ),
    ),
    (
        SilverModel(
            "silver_flights",
            declared.FLIGHTS,
            silver.flight_rules,
            silver.with_booked_seats,
            parents={"silver_flight_booking": ("flight_id", "passenger_count")},
        ),
        _full_refresh_model(
            "silver_schedule_backfill",
            "silver_flight_schedule",
            "silver_flight_booking",
            combine=silver.with_booked_destinations,
        ),
        _full_refresh_model("gold_updates", "silver_updates"),
        _full_refresh_model("gold_payments", "silver_payments"),
        _full_refresh_model("gold_coin_change", "silver_coin_change"),
    ),
    (
        DerivedModel(
            "gold_flights",
            (
                "silver_flight_schedule",
                "silver_flights",
                "silver_flight_booking",
                "gold_updates",
            ),
            gold.flight_table,
            gold.FLIGHT_COLUMNS,
            key="flight_id",
            changes=ChangedKeyFilter(gold.FLIGHT_INPUT_TABLES, gold.touched_flights),
        ),
    ),
    (
        DerivedModel(
            "gold_booking",
            (*_BOOKING_INPUTS, "gold_flights"),
            gold.booking_fact,
            gold.BOOKING_COLUMNS,
            key="booking_id",
            watermark=Watermark(
                "silver_flight_booking",
                "booking_date",
                ("booking_id", *gold.BOOKING_VERSION_COLUMNS),
            ),
            changes=ChangedKeyFilter(
                (*_BOOKING_INPUTS, "silver_flight_schedule"), gold.touched_bookings
            ),
            flags=("price_without_rate",),
        ),
    ),
)

MODELS = {model.name: model for stage in STAGES for model in stage}
SILVER_MODELS = tuple(
    model for model in MODELS.values() if isinstance(model, SilverModel)
)
GOLD_TABLES = tuple(name for name in MODELS if name.startswith("gold_"))
# The backfilled schedule has no downstream tables and is built only on request.
STANDARD_BUILD = tuple(name for name in MODELS if name != "silver_schedule_backfill")
