"""Parsing and arithmetic for counts, prices and exchange rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The currency into which all prices are converted.
HOME_CURRENCY = "ILS"
RATE_TYPE = "decimal(10,5)"
MONEY_TYPE = "decimal(18,2)"


def whole_number(text: Column) -> Column:
    """Parse optionally signed digits as an int; '2.0', 'two' and overflows return null."""
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*\z"), text.try_cast("int"))


def decimal_number(text: Column, scale: int) -> Column:
    """Parse plain notation as decimal(10, scale), rounded half away from zero; null if invalid."""
    is_plain_decimal = text.rlike(r"^\s*[+-]?\d+(\.\d+)?\s*\z")
    return F.when(is_plain_decimal, text.try_cast(f"decimal(10,{scale})"))


def inverted_rate(rate: Column) -> Column:
    """Convert a rate from foreign units per ILS to ILS per foreign unit.

    Zero stays zero. Returns null for NaN or a rate so small that its inverse overflows.
    """
    return (
        F.when(rate == 0, 0.0)
        .otherwise(F.try_divide(F.lit(1.0), rate))
        .try_cast(RATE_TYPE)
    )


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply the amount by the rate, rounding half away from zero to two decimals."""
    return (amount * rate).cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without rounding, returning null when the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_quotient(total: Column, divisor: Column) -> Column:
    """Return `total / divisor` rounded once, half away from zero, to two decimals.

    Spark's `avg` and decimal division round to six decimals first, which can cause double
    rounding errors; integer division on hundredths avoids them.
    """
    hundredths = (F.abs(total.cast("decimal(30,2)")) * 100).cast("decimal(32,0)")
    abs_quotient = F.call_function("div", hundredths * 2 + divisor, divisor * 2)
    signed_quotient = F.when(total < 0, -abs_quotient).otherwise(abs_quotient)
    return F.when(divisor > 0, signed_quotient.cast("decimal(20,0)") / 100).cast(
        MONEY_TYPE
    )
