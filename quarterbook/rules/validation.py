"""The stricter validation rules that an expense must pass to be included in the summary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    lpad,
    struct,
    when,
)

from quarterbook.functions.cnpj import check_digits, cnpj_number, padded_cnpj
from quarterbook.functions.numbers import parse_amount
from quarterbook.functions.text import ColumnOrName, is_blank
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.schemas import require_columns

ERROR_FLAGS = ("bad_cnpj", "bad_amount", "blank_name")


def with_cnpj_check(df: DataFrame, cnpj: ColumnOrName = "cnpj") -> DataFrame:
    """Add a non-null ``valid_cnpj`` flag and the ``expected_digits`` it is checked against.

    A CNPJ is valid if it is exactly 14 unformatted digits, ending in the first 12's check digits.
    """
    parsed = with_columns_evaluated_once(df, _number=cnpj_number(cnpj))
    expected = col("expected_digits")
    result_columns = {
        "valid_cnpj": coalesce(col("_number") % 100 == expected, lit(False)),
        "expected_digits": lpad(expected, 2, "0"),
    }
    with_digits = with_columns_evaluated_once(
        parsed, expected_digits=check_digits("_number")
    )
    return with_digits.withColumns(result_columns).drop("_number")


def flag_errors(expenses: DataFrame) -> DataFrame:
    """Add the non-null :data:`ERROR_FLAGS` and ``is_valid`` columns to typed expenses."""
    flagged = with_columns_evaluated_once(
        with_cnpj_check(expenses),
        bad_cnpj=~col("valid_cnpj"),
        bad_amount=coalesce(col("valor_despesas") <= 0, lit(True)),
        blank_name=is_blank("razao_social"),
    )
    return flagged.select(
        *expenses.columns, *ERROR_FLAGS, (~greatest(*ERROR_FLAGS)).alias("is_valid")
    )


def validate(raw_expenses: DataFrame) -> DataFrame:
    """Parse the CNPJ and amount, keep the original strings in ``raw``, and flag errors."""
    require_columns(
        raw_expenses, ("cnpj", "razao_social", "valor_despesas"), "the expense input"
    )
    parsed = raw_expenses.withColumns(
        {
            "raw": struct("cnpj", "valor_despesas"),
            "cnpj": padded_cnpj("cnpj"),
            "valor_despesas": parse_amount("valor_despesas"),
        }
    )
    return flag_errors(parsed)


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the validation columns."""
    return validated.filter("is_valid").drop("raw", "is_valid", *ERROR_FLAGS)


def invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values, listing all failed checks in ``reasons``."""
    reasons = array_compact(array(*(when(col(flag), flag) for flag in ERROR_FLAGS)))
    raw_columns = {name: col("raw")[name] for name in ("cnpj", "valor_despesas")}
    return (
        validated.filter(~col("is_valid"))
        .withColumns({**raw_columns, "reasons": reasons})
        .drop("raw", "is_valid", *ERROR_FLAGS)
    )
