"""Normalization, check digits and formatting for the CNPJ, Brazil's 14-digit company tax ID.

Spreadsheets drop leading zeros and manual entry adds punctuation, so each stage first strips
non-digit characters. The stages differ in how they handle values of the wrong length:

==========  ==================  =================
policy      under 14 digits     over 14 digits
==========  ==================  =================
padded      left-padded with 0  unchanged
fitted      left-padded with 0  truncated to 14
strict      null                truncated to 14
==========  ==================  =================

All three policies return null for input with no digits.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import chain, cycle, pairwise
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    when,
)

from quarterbook.functions.text import (
    ColumnOrName,
    as_column,
    extract_digits,
    empty_if_null,
    null_if_empty,
)

CNPJ_LENGTH = 14
PLACEHOLDER_CNPJ = "0" * CNPJ_LENGTH

# Modulo-11 weights, applied cyclically starting from the rightmost digit.
_WEIGHTS = (2, 3, 4, 5, 6, 7, 8, 9)


def padded_cnpj(text: ColumnOrName) -> Column:
    """Left-pad the digits with zeros to 14, keeping extra digits so validation can detect them."""
    digits = null_if_empty(extract_digits(text))
    return lpad(digits, greatest(length(digits), lit(CNPJ_LENGTH)), "0")


def fitted_cnpj(text: ColumnOrName) -> Column:
    """Return the first 14 digits, left-padded with zeros."""
    return lpad(null_if_empty(extract_digits(text)), CNPJ_LENGTH, "0")


def strict_cnpj(text: ColumnOrName) -> Column:
    """Return the first 14 digits, or null if there are fewer."""
    return null_if_empty(regexp_extract(extract_digits(text), "^[0-9]{14}", 0))


def _weighted_sum(quotients: list[Column], weights: Iterable[int]) -> Column:
    """Compute the weighted sum of a number's digits from its quotients by 1, 10, 100 and so on.

    Each digit equals its quotient minus ten times the next quotient, so the sum is a linear
    combination of the quotients. This is many times faster than splitting a string into characters.
    """
    factors = (
        weight - 10 * prev_weight
        for prev_weight, weight in pairwise(chain([0], weights))
    )
    return reduce(
        add, (quotient * factor for quotient, factor in zip(quotients, factors))
    )


def _check_digit(weighted_sum: Column) -> Column:
    """Compute ``11 - weighted_sum % 11``, mapping the results 10 and 11 to 0."""
    return pmod(-weighted_sum, 11) % 10


def cnpj_number(cnpj: ColumnOrName) -> Column:
    """Cast a CNPJ to bigint; null unless it is exactly 14 digits with no other characters."""
    cnpj = as_column(cnpj)
    return when(cnpj.rlike(r"^[0-9]{14}\z"), cnpj.cast("bigint"))


def check_digits(number: ColumnOrName) -> Column:
    """Compute the two expected check digits of a :func:`cnpj_number` as an integer in 0..99.

    ``number`` is evaluated once per digit, so precompute it as a column on large tables.
    """
    quotients = [
        call_function("div", number, lit(10**exp)) for exp in range(2, CNPJ_LENGTH)
    ]
    first_digit = _check_digit(_weighted_sum(quotients, cycle(_WEIGHTS)))
    weights = cycle(_WEIGHTS)
    second_digit = _check_digit(
        first_digit * next(weights) + _weighted_sum(quotients, weights)
    )
    return first_digit * 10 + second_digit


def format_cnpj(text: ColumnOrName) -> Column:
    """Format the first 14 digits as ``NN.NNN.NNN/NNNN-NN``; if fewer, return just the digits."""
    return regexp_replace(
        extract_digits(empty_if_null(text)),
        "^(.{2})(.{3})(.{3})(.{4})(.{2}).*",
        "$1.$2.$3/$4-$5",
    )
