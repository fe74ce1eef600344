"""Validate raw rows and split them into accepted and quarantined rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = Mapping[str, Column]

# Struct holding the full raw row and its error details; null for rows without errors.
EVIDENCE_COLUMN = "_evidence"
_INVALID_COLUMN = "_faulty"


def all_not_null(*names: str) -> Column:
    """True where none of the named columns is null."""
    return reduce(and_, (F.isnotnull(f"`{name}`") for name in names))


def any_not_null(*names: str) -> Column:
    """True where at least one of the named columns is not null."""
    return reduce(or_, (F.isnotnull(f"`{name}`") for name in names))


def is_unparseable(raw_column: str, parsed_column: str) -> Column:
    """True where a non-null raw value was parsed to null."""
    return F.isnotnull(raw_column) & F.isnull(parsed_column)


def with_parsed(df: DataFrame, *steps: Columns) -> DataFrame:
    """Apply parsing steps in order and add the last step's columns, evaluating each once per row.

    Steps may reference columns from earlier steps. The first step may also shadow input columns
    for later steps; the output keeps their original values.

    Predicate pushdown inlines projected expressions into filters, which would parse the same
    text again for every condition. A filter cannot be pushed below the generator that produces
    its column, so a single-row generator serves as an optimization barrier.
    """
    shadowed = {name: f"_given_{name}" for name in df.columns if name in steps[0]}
    backups = {backup_name: F.col(name) for name, backup_name in shadowed.items()}
    initial = df.withColumns({**steps[0], **backups})
    parsed = reduce(lambda acc, step: acc.withColumns(dict(step)), steps[1:], initial)
    original_columns = (
        F.col(shadowed[c]).alias(c) if c in shadowed else c for c in df.columns
    )
    return parsed.select(*original_columns, F.inline(F.array(F.struct(*steps[-1]))))


@dataclass(frozen=True)
class ValidationResult:
    """The usable rows of a feed with their cleaned values and validation status."""

    _judged: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The cleaned columns of the rows that passed validation."""
        return self._judged.filter(f"NOT {_INVALID_COLUMN}").drop(
            _INVALID_COLUMN, EVIDENCE_COLUMN
        )

    @property
    def evidence(self) -> DataFrame:
        """The `EVIDENCE_COLUMN` struct of every quarantined row."""
        return self._judged.select(EVIDENCE_COLUMN).filter(F.isnotnull(EVIDENCE_COLUMN))

    @property
    def quarantined(self) -> DataFrame:
        """The quarantined rows with all raw columns, the source, the reason and invalid values."""
        return self.evidence.select(f"{EVIDENCE_COLUMN}.*")

    @property
    def marked(self) -> DataFrame:
        """All rows with their cleaned columns and `EVIDENCE_COLUMN`.

        This allows writing accepted and quarantined rows in one pass.
        """
        return self._judged.drop(_INVALID_COLUMN)

    @property
    def verdicts(self) -> DataFrame:
        """A boolean `quarantined` flag for each usable row."""
        return self._judged.select(F.col(_INVALID_COLUMN).alias("quarantined"))


@dataclass(frozen=True)
class CleaningRules:
    """Row-level cleaning rules for one feed, for both batch and streaming input.

    `parsed` holds the `with_parsed` steps, whose results the other expressions may reference.
    Rows that are not `usable` are dropped. `faults` maps a raw column to the condition that
    quarantines its row. `flaws` does the same for non-fatal errors that lose only the value: the
    row is accepted and a copy is quarantined. Conditions must never evaluate to null.
    """

    source_name: str
    usable: Column
    parsed: Sequence[Columns]
    faults: Columns
    cleaned: Columns
    flaws: Columns = field(default_factory=dict)

    def screen(
        self, raw: DataFrame, passthrough: Sequence[str] = ()
    ) -> ValidationResult:
        """Validate raw rows, appending the raw `passthrough` columns after the cleaned columns."""
        error_record = F.when(
            self._is_set_aside, F.struct(*raw.columns, *self._complaint)
        )
        usable = with_parsed(raw, *self.parsed).filter(self.usable)
        return ValidationResult(
            usable.select(
                *self._outputs, *passthrough, error_record.alias(EVIDENCE_COLUMN)
            )
        )

    @cached_property
    def _outputs(self) -> list[Column]:
        outputs = {**self.cleaned, _INVALID_COLUMN: reduce(or_, self.faults.values())}
        return [expr.alias(name) for name, expr in outputs.items()]

    @cached_property
    def _is_set_aside(self) -> Column:
        return reduce(or_, [*self.faults.values(), *self.flaws.values()])

    @cached_property
    def _complaint(self) -> list[Column]:
        bad_columns = [
            F.when(failed, name)
            for name, failed in {**self.faults, **self.flaws}.items()
        ]
        bad_values = [
            F.when(failed, _bad_value_struct(name))
            for name, failed in self.faults.items()
        ]
        return [
            F.lit(self.source_name).alias("source_name"),
            F.concat(F.lit("unreadable "), F.concat_ws(", ", *bad_columns)).alias(
                "reason"
            ),
            F.array_except(F.array(*bad_values), F.array(F.lit(None))).alias("faults"),
        ]


def _bad_value_struct(name: str) -> Column:
    return F.struct(F.lit(name).alias("column_name"), F.col(name).alias("bad_value"))
