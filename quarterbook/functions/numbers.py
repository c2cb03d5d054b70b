"""Parse, divide and format monetary amounts using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    try_divide,
    try_mod,
    when,
    zeroifnull,
)

from quarterbook.functions.text import ColumnOrName, as_column, null_if_empty, trimmed
from quarterbook.schemas import AMOUNT, TOTAL

# An optional sign, digits with at most one decimal comma or point, and an optional exponent.
# Only short numbers are cast directly: rounding 1e-99999999 would stall a task for minutes.
_MANTISSA = r"[+-]?(?:[0-9]{1,99}+(?:[.,][0-9]{0,99}+)?|[.,][0-9]{1,99}+)"
_SHORT_NUMBER = rf"(?U)^\s*+({_MANTISSA}(?:[eE][+-]?[0-9]{{1,2}})?)\s*+\z"
# This many integer digits overflow any decimal type with a scale of 2.
_OVERFLOW_DIGITS = 37
# Matches a number of any length. Capture groups: sign, integer part without leading zeros, leading
# fractional zeros (only if the integer part is zero or absent), remaining fraction, and exponent.
_NUMBER_PARTS = (
    r"(?U)^\s*+([+-]?)(?=[.,]?[0-9])0*+(?>([0-9]++)[.,]?+|[.,]?+(0*+))([0-9]*+)"
    r"(?:[eE]([+-]?[0-9]++))?\s*+\z"
)
# An amount with dots as thousands separators, such as 1.234,56.
_THOUSANDS_SEPARATED = r"^-?[0-9]{1,3}(?:\.[0-9]{3}){1,4},[0-9]{2}\z"


def _truncate_number_text(text: Column, digits: int) -> Column:
    """Truncate a numeric string's mantissa and clamp its exponent; null if it is not numeric.

    Truncation keeps at least ``digits`` significant digits. Each subexpression is referenced only
    once, because codegen emits separate code for every reference and the JVM does not JIT-compile
    oversized methods.
    """
    int_part, zeros, exponent = (
        regexp_extract(text, _NUMBER_PARTS, group) for group in (2, 3, 5)
    )
    magnitude = (
        length(int_part) - length(zeros) + zeroifnull(exponent.try_cast("double"))
    )
    clamped = greatest(
        least(magnitude, lit(_OVERFLOW_DIGITS)), lit(-_OVERFLOW_DIGITS)
    ).cast("int")
    mantissa = substring(
        regexp_replace(text, _NUMBER_PARTS, "$1.$2$4"), 1, digits + len("-.")
    )
    return when(
        text.rlike(_NUMBER_PARTS), concat(mantissa, lit("0e"), clamped.cast("string"))
    )


def parse_amount(text: ColumnOrName, decimal_type: str = AMOUNT) -> Column:
    """Parse an amount, rounding half-up to cents; null on invalid input or overflow.

    Accepts a decimal comma or point, but no thousands separator, which would make ``1.234``
    ambiguous. The mantissa and exponent may be of any length.
    """
    number = null_if_empty(regexp_extract(text, _SHORT_NUMBER, 1))
    return coalesce(
        replace(number, lit(","), lit(".")).try_cast(decimal_type),
        _truncate_number_text(as_column(text), digits=40).try_cast(decimal_type),
    )


def parse_grouped_amount(text: ColumnOrName) -> Column:
    """Parse an amount with thousands separators, such as ``1.234,56``; null for other formats."""
    amount_text = null_if_empty(regexp_extract(trimmed(text), _THOUSANDS_SEPARATED, 0))
    return translate(amount_text, ",.", ".").cast(AMOUNT)


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a number as an integer, truncating toward zero; null on invalid input or overflow.

    Long fractions are truncated as strings, since any numeric cast would round 4.999... up first.
    """
    text = as_column(text)
    number = (
        _truncate_number_text(text, digits=12)
        .try_cast("decimal(38,20)")
        .try_cast("int")
    )
    return when(text.rlike(r"^[0-9]{1,9}\z"), text.try_cast("int")).otherwise(number)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round to two decimal places, half away from zero; null if the divisor is 0.

    Spark rounds the quotient of high-precision decimals to six places, so double rounding would
    turn 0.0049999 into 0.01. Subtracting the remainder from the dividend first truncates the
    quotient to three places, which makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    remainder = try_mod(dividend, divisor * lit(Decimal("0.001")))
    return F.round(try_divide(dividend - remainder, divisor), 2).cast(TOTAL)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` to two decimal places; null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percent change from ``before`` to two decimal places; null if ``before`` is 0."""
    return percentage(as_column(after) - as_column(before), before)


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` as a double; null if ``divisor`` is 0."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide two positive integers and round up, without converting to floating point."""
    return call_function(
        "div", as_column(dividend).cast("bigint") + divisor - 1, lit(divisor)
    )


def format_brl(amount: ColumnOrName) -> Column:
    """Format an amount as BRL, e.g. ``-R$ 1.234,50`` with a non-breaking space; ``-`` if null."""
    rounded = F.round(amount, 2)
    formatted = translate(format_number(F.abs(rounded), 2), ",.", ".,")
    sign = when(rounded < 0, "-").otherwise("")
    return coalesce(concat(sign, lit("R$\xa0"), formatted), lit("-"))
