"""Top-k, row numbering and running sums, without sorting an entire group in one task.

Every ``order`` must be a total ordering; otherwise tied rows could be reordered on a task retry.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from quarterbook.operators.sizing import partition_count
from quarterbook.storage.workspace import checkpoint_rows

Order = Sequence[Column | str]

# monotonically_increasing_id stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def descending_order(value_col: str, *tiebreakers: str) -> Order:
    """Return sort keys for ``value_col`` descending, then ``tiebreakers`` ascending, nulls last."""
    return [desc(value_col), *map(asc_nulls_last, tiebreakers)]


def collect_ranked_list(entry: Column, value_col: str, *tiebreakers: str) -> Column:
    """Collect a small group's non-null entries into an array sorted by :func:`descending_order`."""
    keys = (key for name in tiebreakers for key in (isnull(name), col(name)))
    sortable = when(
        entry.isNotNull(), struct(-col(value_col), *keys, entry.alias("entry"))
    )
    return sort_array(collect_list(sortable))["entry"]


def top_k_as_list(
    df: DataFrame, k: int, value_col: str, *tiebreakers: str
) -> DataFrame:
    """Return one row with the top ``k`` rows as the array ``top``. Tasks emit at most ``k`` each."""
    top_df = df.orderBy(*descending_order(value_col, *tiebreakers)).limit(k)
    return top_df.agg(
        collect_ranked_list(struct(*df.columns), value_col, *tiebreakers).alias("top")
    )


def top_k(df: DataFrame, k: int, value_col: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``position``."""
    exploded = top_k_as_list(df, k, value_col, *tiebreakers).select(
        posexplode("top").alias("offset", "row")
    )
    return exploded.select((col("offset") + 1).alias("position"), "row.*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], k: int, value_col: str, *tiebreakers: str
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so large groups are reduced map-side.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *descending_order(value_col, *tiebreakers)
    )
    return df.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )


def with_row_number(
    df: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... in the given order, without gaps."""
    return number_and_count_rows(df, order, output_col, after)[0]


def transform_with_row_number(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    order: Order,
    output_col: str,
) -> DataFrame:
    """Like :func:`with_row_number` on ``transform(df)``, but run the transform only once per row.

    Sorting reads its input twice, so the rows are range-partitioned first. The transform may modify
    or filter individual rows, but must not shuffle them or change the ``order`` columns.
    """
    return _number_range_partitions(
        transform(df.repartitionByRange(*order)), order, output_col, after=0
    )[0]


def number_and_count_rows(
    df: DataFrame, order: Order, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the rows numbered as in :func:`with_row_number`, along with the row count."""
    return _number_range_partitions(
        df.repartitionByRange(*order), order, output_col, after
    )


def _number_range_partitions(
    df: DataFrame, order: Order, output_col: str, after: int
) -> tuple[DataFrame, int]:
    """Assign consecutive row numbers to a DataFrame that is range-partitioned by ``order``.

    The checkpoint fixes the partition bounds, which Spark would otherwise resample on every use.
    """
    partitioned = checkpoint_rows(
        df.sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn("_row", monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK))
    )
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    preceding_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_counts, initial=after + 1)
    )
    numbered = partitioned.withColumn(
        output_col, F.expr(f"array({offsets})[_range] + _row")
    )
    return numbered.drop("_range", "_row"), sum(row_counts.values())


def with_running_sums(
    df: DataFrame, order: Order, group_cols: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Add a running sum of each expression, grouped by ``group_cols``, which must be non-null.

    The running sum of ``lit(1)`` is the row number. Rows are split into range partitions of similar
    size, so a large group spans many. Sums are computed within each partition, then offset by the
    group's total from preceding partitions.
    """
    partitioned = checkpoint_rows(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    segment_keys = [*group_cols, "_range"]
    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(*segment_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *segment_keys,
            struct(*(F.sum(name).over(preceding).alias(name) for name in exprs)).alias(
                "_carried"
            ),
            row_number().over(range_window).alias("_piece"),
        )
        .filter(col("_piece") > 1)
    )
    local_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = (
        (
            F.sum(expr).over(local_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, expr in exprs.items()
    )
    # At most one group crosses each boundary, so there are fewer offset rows than partitions.
    with_offsets = partitioned.join(broadcast(offsets), segment_keys, "left")
    # The window's default hash partitioning would assign several ranges to some tasks.
    repartitioned = with_offsets.repartitionById(partition_count(partitioned), "_range")
    return repartitioned.select(*df.columns, *running_sums)
