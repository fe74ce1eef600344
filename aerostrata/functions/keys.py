"""Join keys derived from string identifiers in the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostrata.functions.text import alphanumeric_code, trimmed


def flight_key(flight_number: Column, day_text: Column) -> Column:
    """Build the key for a flight on a date: the hex MD5 of a string like 'QV123_2025-03-04'.

    Case and punctuation in the flight number are ignored. The date is only trimmed, so keys
    match across feeds only if they use the same date format.
    """
    return F.md5(
        F.concat(alphanumeric_code(flight_number), F.lit("_"), trimmed(day_text))
    )


def embedded_number(text: Column) -> Column:
    """Concatenate all ASCII digits in the text into a bigint: '#00-17' becomes 17."""
    return F.regexp_replace(text, r"\D+", "").try_cast("bigint")


def plain_number(text: Column) -> Column:
    """Parse a bigint from text with only digits and surrounding whitespace: ' 007' becomes 7."""
    return F.when(text.rlike(r"^\s*\d+\s*\z"), text.try_cast("bigint"))


def trailing_number(text: Column) -> Column:
    """Extract a suffix of 5 to 18 digits as a bigint: 'PAY-JZGU-13858' becomes 13858."""
    return F.regexp_extract(text, r"(?<!\d)\d{5,18}\z", 0).try_cast("bigint")


def tail_number(text: Column) -> Column:
    """Parse the last five characters as an int if all are digits; earlier digits are dropped."""
    return F.regexp_extract(text, r"\d{5}\z", 0).try_cast("int")
