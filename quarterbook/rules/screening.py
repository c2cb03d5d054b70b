"""Clean and validate raw rows before loading, recording a rejection reason for invalid rows.

A validated table has the cleaned columns, their original ``raw`` values, and a ``reason`` that is
null for valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, struct, when

from quarterbook.functions.cnpj import strict_cnpj
from quarterbook.functions.numbers import parse_amount, parse_whole_number
from quarterbook.functions.text import cleaned
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.schemas import AMOUNT, FIRST_YEAR, LAST_YEAR, COLUMN_WIDTHS


def first_failure(**checks: Column) -> Column:
    """Return the name of the first check that is false or null, or null if all checks pass."""
    return coalesce(
        *(when(check, None).otherwise(name) for name, check in checks.items())
    )


def _apply_checks(
    df: DataFrame,
    checked_cols: dict[str, Column],
    other_cols: dict[str, Column],
    **checks: Column
) -> DataFrame:
    """Clean the columns and run ``checks``, adding ``raw`` and ``reason``.

    The checks read ``checked_cols``. ``other_cols`` are only computed if used downstream.
    """
    with_raw = df.withColumn("raw", struct(*checked_cols, *other_cols))
    reason = first_failure(**checks)
    return with_columns_evaluated_once(with_raw, **checked_cols).withColumns(
        {**other_cols, "reason": reason}
    )


def truncate_to_width(*names: str) -> dict[str, Column]:
    """Return the text columns trimmed, truncated to their stored widths, and null if blank."""
    return {name: cleaned(name, COLUMN_WIDTHS[name]) for name in names}


def validate_operators(registry: DataFrame) -> DataFrame:
    """Require a 14-digit tax id (check digits ignored) and a registration within its max width."""
    return _apply_checks(
        registry,
        {"cnpj": strict_cnpj("cnpj"), "registro_ans": cleaned("registro_ans")},
        truncate_to_width("razao_social", "modalidade", "uf"),
        bad_cnpj=col("cnpj").isNotNull(),
        bad_registration=length("registro_ans") <= COLUMN_WIDTHS["registro_ans"],
    )


def screen_expenses(imports: DataFrame) -> DataFrame:
    """Require a 14-digit tax id (check digits ignored), a valid quarter and a non-negative amount."""
    return _apply_checks(
        imports,
        {
            "cnpj": strict_cnpj("cnpj"),
            "trimestre": parse_whole_number("trimestre"),
            "ano": parse_whole_number("ano"),
            "valor_despesas": parse_amount("valor_despesas"),
        },
        truncate_to_width("razao_social"),
        bad_cnpj=col("cnpj").isNotNull(),
        bad_period=col("trimestre").between(1, 4)
        & col("ano").between(FIRST_YEAR, LAST_YEAR),
        bad_amount=col("valor_despesas") >= 0,
    )


def screen_summary(imports: DataFrame, total_type: str = AMOUNT) -> DataFrame:
    """Require a name and a non-negative total. The mean and standard deviation are optional."""
    optional_cols = ("media_por_trimestre", "desvio_padrao_despesas")
    return _apply_checks(
        imports,
        truncate_to_width("razao_social")
        | {"valor_total": parse_amount("valor_total", total_type)},
        truncate_to_width("uf") | {name: parse_amount(name) for name in optional_cols},
        blank_name=col("razao_social").isNotNull(),
        bad_amount=col("valor_total") >= 0,
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the cleaned rows that passed validation."""
    return validated.filter(col("reason").isNull()).drop("raw", "reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and rejection ``reason``."""
    passthrough_cols = validated.drop(
        "raw", "reason", *validated.schema["raw"].dataType.names
    ).columns
    return validated.filter(col("reason").isNotNull()).select(
        *passthrough_cols, "raw.*", "reason"
    )
