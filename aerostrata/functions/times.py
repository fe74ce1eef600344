"""Parsing and arithmetic for dates, times and durations.

The feeds contain local times without a zone, so all timestamps are `timestamp_ntz` and nothing
here depends on the session time zone. A regex validates the format and Spark's cast validates the
calendar date; the cast alone would also accept time zones, bare years and trailing characters.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostrata.functions.text import trimmed

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
# Earlier than any timestamp parsed from a feed, because the parsers reject year 0.
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0000-01-01'"

# Date and time formats used by the feeds.
_YEAR_FIRST_DATE = r"(?!0000)\d{4}-\d\d?-\d\d?"
_SLASH_DATE = r"^(\d\d?)/(\d\d?)/(\d{4})\z"
_TIME_OF_DAY = r"\d\d?:\d\d(:\d\d(\.\d{1,6})?)?"
_CLOCK_24 = r"^([01]?\d|2[0-3]):[0-5]\d\z"
_CLOCK_12 = r"^(0?[1-9]|1[0-2]):[0-5]\d [AP]M\z"

# Formats of a booking's departure date.
_BOOKING_DATE_YEAR_FIRST = r"^\d{4}([-/])\d\d\1\d\d\z"
_BOOKING_DATE_DAY_FIRST = r"^(\d\d)-(\d\d)-(\d{4})\z"


def _parse_timestamp_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def timestamp_text(text: Column) -> Column:
    """Parse 'yyyy-M-d', optionally followed by 'T' or a space and 'H:mm[:ss[.ffffff]]'."""
    return _parse_timestamp_if_matches(
        text, rf"^\s*{_YEAR_FIRST_DATE}([T ]{_TIME_OF_DAY})?\s*\z"
    )


def day_text(text: Column) -> Column:
    """Parse a date-only 'yyyy-M-d' string as a midnight timestamp."""
    return _parse_timestamp_if_matches(text, rf"^\s*{_YEAR_FIRST_DATE}\s*\z")


def schedule_day(text: Column) -> Column:
    """Parse 'd/M/yyyy' or 'yyyy-M-d' as a midnight timestamp, ignoring anything after a space."""
    date_str = F.substring_index(trimmed(text), " ", 1)
    year_first = F.when(~text.contains("/"), date_str).when(
        date_str.rlike(_SLASH_DATE), F.regexp_replace(date_str, _SLASH_DATE, "$3-$2-$1")
    )
    return _parse_timestamp_if_matches(year_first, rf"^{_YEAR_FIRST_DATE}\z")


def repaired_day(text: Column) -> Column:
    """Normalize 'yyyy-MM-dd', 'yyyy/MM/dd' or 'dd-MM-yyyy' to a 'yyyy-MM-dd' string, else null.

    The result is only used in flight keys, so it is not validated as a calendar date.
    """
    date_str = trimmed(text)
    return F.when(
        date_str.rlike(_BOOKING_DATE_YEAR_FIRST),
        F.replace(date_str, F.lit("/"), F.lit("-")),
    ).when(
        date_str.rlike(_BOOKING_DATE_DAY_FIRST),
        F.regexp_replace(date_str, _BOOKING_DATE_DAY_FIRST, "$3-$2-$1"),
    )


def normalize_date_prefix(text: Column) -> Column:
    """Normalize a leading 'dd/MM/yyyy' or 'yyyy/MM/dd' to 'yyyy-MM-dd', keeping the rest."""
    year_first = F.regexp_replace(text, r"^\s*(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    return F.regexp_replace(year_first, r"^\s*(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3")


def time_of_day(text: Column, *, twelve_hour: bool = False) -> Column:
    """Parse 'H:mm' as an interval since midnight; `twelve_hour` also accepts 'h:mm AM/PM'."""
    time_str = trimmed(text)
    raw_hour = F.substring_index(time_str, ":", 1).try_cast("int")
    minute = F.substring_index(time_str, ":", -1).substr(1, 2).try_cast("int")
    hour = F.when(time_str.rlike(_CLOCK_24), raw_hour)
    if twelve_hour:
        is_pm = time_str.endswith("PM").cast("int")
        hour = hour.when(time_str.rlike(_CLOCK_12), raw_hour % 12 + is_pm * 12)
    return F.make_dt_interval(hours=hour, mins=minute)


def format_iso_date(time: Column) -> Column:
    """Format a timestamp's date as 'yyyy-MM-dd'."""
    return time.cast("date").cast("string")


def start_of_day(time: Column) -> Column:
    """Truncate a timestamp to midnight."""
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour; `date_trunc` would convert via the session time zone."""
    return start_of_day(time) + F.make_dt_interval(hours=F.hour(time))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(time.cast("date"), "month")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from start to end, truncated toward zero."""
    return F.call_function("div", end - start, F.lit(unit))


def time_bucket(time: Column, unit: timedelta) -> Column:
    """Return the index of the bucket of width `unit` that contains the timestamp."""
    return elapsed(F.expr(MIN_TIMESTAMP), time, unit)
