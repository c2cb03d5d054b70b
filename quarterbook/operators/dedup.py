"""Deduplication by key with an explicit ordering, since DataFrames have no inherent row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by


def keep_first(rows: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the minimum ``order`` for each key. Tied rows must be exact duplicates.

    Partial aggregation means each task emits one row per key, however often the key occurs.
    """
    agg_exprs = [
        min_by(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)
