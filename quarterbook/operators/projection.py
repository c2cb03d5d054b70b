"""Projection of columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which multiplies the cost of parsing. The generator blocks this predicate pushdown.
    """
    other_cols = (name for name in df.columns if name not in columns)
    return df.withColumns(columns).select(*other_cols, inline(array(struct(*columns))))
