"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from quarterbook.operators.sizing import fits_broadcast, shuffle_partitions

# Broadcasting up to this size is worthwhile when it avoids shuffling all document text.
_BROADCAST_THRESHOLD_BYTES = 32 << 20


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def row_key() -> Column:
    """Build a document key that tolerates duplicate or null ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any existing column of that name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in field_names}).drop(
        temp_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table for a join with document text, if it is small enough."""
    return broadcast(df) if fits_broadcast(df, _BROADCAST_THRESHOLD_BYTES) else df


def sample_rows(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Deterministically sample up to ``size`` rows with distinct ``keys``, for any partitioning.

    Keeps the rows with the lowest hashes. Only a slightly larger candidate set is shuffled.
    """
    n_distinct = df.agg(approx_count_distinct(xxhash64(*keys))).first()[0]
    fraction = (1.5 * size + 100) / max(n_distinct, 1)
    key_hash = xxhash64(lit("sample"), *keys)
    candidates = df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
    deduplicated = candidates.groupBy(key_hash.alias("lot")).agg(
        F.min(struct("*")).alias("row")
    )
    return deduplicated.orderBy("lot").limit(size).select("row.*")


def with_position(
    df: DataFrame, group_col: str, keys: Sequence[Column], name: str
) -> DataFrame:
    """Add a zero-based row number within each non-null group, ordered by a hash of ``keys``.

    Groups are bucketed by the hash's leading bits, and each bucket is offset by the row count of
    the preceding buckets, so no task sorts a whole group. ``df`` is read twice.
    """
    bucket_col = temp_column_name()
    offset_col = temp_column_name()
    key_hash = xxhash64(lit("position"), *keys)
    bucketed = df.withColumn(
        bucket_col, shiftright(key_hash, 64 - shuffle_partitions(df).bit_length())
    )
    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    bucket_sizes = bucketed.groupBy(group_col, bucket_col).count()
    offsets = bucket_sizes.select(
        group_col, bucket_col, (running_total - col("count")).alias(offset_col)
    )
    local_position = (
        row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *keys)
        )
        - 1
    )
    numbered = bucketed.join(offsets, [group_col, bucket_col]).withColumn(
        name, col(offset_col) + local_position
    )
    return numbered.drop(bucket_col, offset_col)
