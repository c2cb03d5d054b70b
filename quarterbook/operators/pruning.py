"""Pushdown predicates built from a table of keys, so Parquet scans can skip files and pages.

A join can't skip data, since it only sees rows after they have been read.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    octet_length,
)

from quarterbook.operators.joins import join_dimension
from quarterbook.operators.sizing import broadcast_threshold
from quarterbook.storage.workspace import checkpoint_rows

# Above this many keys, only their min/max range is pushed down.
MAX_PUSHDOWN_KEYS = 256


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree; a long chain would overflow the planner's stack."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


class KeySummary(NamedTuple):
    """The min, max and estimated size of a column's distinct keys, plus the keys if few enough."""

    column: str
    low: object
    high: object
    size_bytes: int
    listed: list | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "KeySummary":
        """Summarize a column's non-null keys, collecting at most :data:`MAX_PUSHDOWN_KEYS` + 1."""
        width_expr = F.max(octet_length(col(column).cast("string")))
        stats = df.agg(
            F.min(column), F.max(column), width_expr, approx_count_distinct(column)
        )
        low, high, max_width, approx_count = stats.first()
        if low is None:
            return cls(column, None, None, 0, [])
        summary = cls(column, low, high, approx_count * (max_width + 8))
        if approx_count > 2 * MAX_PUSHDOWN_KEYS:
            return summary
        key_rows = (
            df.select(column).dropna().distinct().limit(MAX_PUSHDOWN_KEYS + 1).collect()
        )
        return (
            summary
            if len(key_rows) > MAX_PUSHDOWN_KEYS
            else summary._replace(listed=[row[0] for row in key_rows])
        )

    def may_lie_in(self, low: object, high: object) -> bool:
        """Return whether ``[low, high]`` might contain a key. A null range never does."""
        if low is None or self.low is None:
            return False
        if self.listed is None:
            return self.low <= high and low <= self.high
        return any(low <= key <= high for key in self.listed)

    def admits(self) -> Column:
        """Build a predicate that matches every key, with as few false positives as possible."""
        key = col(self.column)
        if self.listed is None:
            return key.between(self.low, self.high)
        if not self.listed:
            return lit(False)
        # Parquet prunes on an IN list's min and max only, but checks each equality separately.
        # The IN list filters individual rows with a hash lookup.
        return key.isin(self.listed) & _any_of([key == value for value in self.listed])

    def select(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join ``df`` to ``keys``, which must be a distinct subset of the summarized keys."""
        pruned = df.filter(self.admits())
        if self.size_bytes <= broadcast_threshold(df):
            return pruned.join(broadcast(keys), self.column, "left_semi")
        return join_dimension(pruned, checkpoint_rows(keys), [self.column], "left_semi")
