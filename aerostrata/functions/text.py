"""String trimming and normalization of labels and codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n\f\v"
UNKNOWN = "UNKNOWN"


def trimmed(text: Column) -> Column:
    """Strip ASCII whitespace from both ends; Spark's built-in `trim` strips spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; null input returns null."""
    # Whitespace sorts before "!", so the comparison short-circuits the trim for most values.
    return (text < "!") & (trimmed(text) == "")


def normalize_label(text: Column) -> Column:
    """Trim and uppercase the text so that variants of the same label compare equal."""
    return F.upper(trimmed(text))


def label_or_unknown(text: Column) -> Column:
    """Apply `normalize_label`, replacing null with 'UNKNOWN'."""
    return F.coalesce(normalize_label(text), F.lit(UNKNOWN))


def is_known(name: Column) -> Column:
    """Check that a label is not null, empty or 'UNKNOWN'."""
    return name.isNotNull() & ~name.isin("", UNKNOWN)


def alphanumeric_code(text: Column) -> Column:
    """Keep only ASCII letters and digits, uppercased: ' qv-123' becomes 'QV123'."""
    return F.upper(F.regexp_replace(text, r"\P{Alnum}+", ""))
