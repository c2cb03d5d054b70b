"""Table constraints, which Parquet doesn't enforce, validated in a single aggregation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from quarterbook.errors import ConstraintError
from quarterbook.schemas import COLUMN_WIDTHS


@dataclass(frozen=True)
class Constraint:
    """A rule for one column. ``violations`` builds the aggregate that counts violating rows."""

    column: str
    rule: str
    violations: Callable[[Column], Column]


def required(column: str) -> Constraint:
    """Build a NOT NULL constraint. Nulls don't violate any other constraint."""
    return Constraint(column, "required", lambda value: count_if(value.isNull()))


def unique(column: str) -> Constraint:
    """Build a uniqueness constraint. Each occurrence of a value after the first is a violation."""
    return Constraint(
        column, "unique", lambda value: F.count(value) - count_distinct(value)
    )


def fits_width(column: str) -> Constraint:
    """Build a maximum length constraint from the column's entry in ``COLUMN_WIDTHS``."""
    return Constraint(
        column, "width", lambda value: count_if(length(value) > COLUMN_WIDTHS[column])
    )


def in_range(
    column: str,
    min_value: int,
    max_value: int | None = None,
    parse: Callable[[Column], Column] | None = None,
) -> Constraint:
    """Build an inclusive range constraint.

    For string columns, ``parse`` converts values to numbers. Unparseable values are violations.
    """

    def count_out_of_range(value: Column) -> Column:
        number = parse(value) if parse else value
        is_in_range = (
            number >= min_value
            if max_value is None
            else number.between(min_value, max_value)
        )
        return F.count(value) - count_if(is_in_range)

    return Constraint(column, "range", count_out_of_range)


def count_violations(rows: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return one row per constraint with its ``column_name``, ``rule`` and ``violations`` count."""
    counts = [
        struct(
            lit(constraint.column).alias("column_name"),
            lit(constraint.rule).alias("rule"),
            constraint.violations(col(constraint.column)).alias("violations"),
        )
        for constraint in constraints
    ]
    return rows.agg(array(*counts).alias("counts")).select(inline("counts"))


def enforce(rows: DataFrame, constraints: Sequence[Constraint], table: str) -> None:
    """Validate the rows, raising a :class:`ConstraintError` that lists any violated constraints."""
    if not constraints:
        return
    violation_messages = [
        f"{result.column_name} {result.rule} ({result.violations} rows)"
        for result in count_violations(rows, constraints).collect()
        if result.violations
    ]
    if violation_messages:
        raise ConstraintError(
            f"rows for {table} break its constraints: {', '.join(violation_messages)}"
        )


def require_new_keys(rows: DataFrame, stored: DataFrame, key: str, table: str) -> None:
    """Raise :class:`ConstraintError` if any ``key`` in ``rows`` already exists in ``stored``."""
    duplicate_keys = stored.select(key).join(rows.select(key), key)
    count, example_key = duplicate_keys.agg(F.count("*"), F.min(key)).first()
    if count:
        raise ConstraintError(
            f"rows for {table} break its constraints: {key} unique "
            f"({count} rows are stored already, such as {example_key})"
        )
