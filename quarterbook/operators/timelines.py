"""Cumulative aggregates over each key's preceding rows, with support for skewed keys.

A window sorts all rows of a key in one task, which is the cheapest plan while keys have few rows.
Skewed keys are range-partitioned instead, and each range is seeded with the aggregates of the
preceding ranges. Both plans give the same result, provided it doesn't depend on the order of ties.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quarterbook.operators.ordering import Order
from quarterbook.operators.sizing import partition_count
from quarterbook.storage.workspace import checkpoint_rows

# Maximum number of rows per key to sort in a single task.
SHORT_TIMELINE = 1_000_000


class LastValue(NamedTuple):
    """The last non-null ``term`` among the preceding rows."""

    term: Column

    def over(self, window: WindowSpec) -> Column:
        return last(self.term, ignorenulls=True).over(window)

    def of_range(self, position: Column) -> Column:
        return max_by(self.term, when(self.term.isNotNull(), position))

    def merge(self, carry: Column, local: Column) -> Column:
        return coalesce(local, carry)


class RunningSum(NamedTuple):
    """The sum of ``term`` over the preceding rows; null if none of them has a value."""

    term: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.term).over(window)

    def of_range(self, position: Column) -> Column:
        return F.sum(self.term)

    def merge(self, carry: Column, local: Column) -> Column:
        return coalesce(carry + local, carry, local)


LookBack = Callable[..., DataFrame]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def look_back_whole(
    rows: DataFrame, key: str, order: Order, **folds: LastValue | RunningSum
) -> DataFrame:
    """Add each aggregate over the preceding rows of the same ``key``. Each key runs in one task."""
    window = _preceding_rows_window(Window.partitionBy(key).orderBy(*order))
    return rows.withColumns({name: agg.over(window) for name, agg in folds.items()})


def look_back_in_ranges(
    rows: DataFrame, key: str, order: Order, **folds: LastValue | RunningSum
) -> DataFrame:
    """Like :func:`look_back_whole`, but range-partitioned to balance tasks under key skew."""
    # The hash is a tiebreaker that lets a range boundary fall between tied rows.
    sort_cols = [key, *order, xxhash64(*rows.columns)]
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    partitioned_df = checkpoint_rows(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )
    partial_aggs_df = partitioned_df.groupBy(col(key).alias("_key"), "_range").agg(
        *(agg.of_range(col("_row")).alias(name) for name, agg in folds.items())
    )
    range_window = Window.partitionBy("_key").orderBy("_range")
    prefix_aggs = (
        agg._replace(term=col(name))
        .over(_preceding_rows_window(range_window))
        .alias(name)
        for name, agg in folds.items()
    )
    is_continuation = (row_number().over(range_window) > 1).alias("_continues")
    carry_df = partial_aggs_df.select(
        "_range", "_key", struct(*prefix_aggs).alias("_carried"), is_continuation
    )
    # Only one key can span each range boundary, so the broadcast has fewer rows than ranges.
    joined_df = partitioned_df.join(
        broadcast(carry_df.filter("_continues")), "_range", "left"
    )
    carry = when(col(key).eqNullSafe(col("_key")), col("_carried"))
    local_window = _preceding_rows_window(
        Window.partitionBy("_range", key).orderBy("_row")
    )
    result_cols = {
        name: agg.merge(carry[name], agg.over(local_window))
        for name, agg in folds.items()
    }
    repartitioned_df = joined_df.repartitionById(
        partition_count(partitioned_df), "_range"
    )
    return repartitioned_df.withColumns(result_cols).drop("_row", *carry_df.columns)


def choose_look_back_strategy(rows: DataFrame, *keys: str) -> LookBack:
    """Choose a strategy based on whether any of ``keys`` is skewed in a materialized table."""
    skewed_key_dfs = (
        rows.groupBy(key).count().filter(col("count") > SHORT_TIMELINE) for key in keys
    )
    return (
        look_back_whole
        if all(df.isEmpty() for df in skewed_key_dfs)
        else look_back_in_ranges
    )
