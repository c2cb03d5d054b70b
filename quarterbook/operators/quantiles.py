"""Exact medians of groups that are too large to sort or to hold in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, percentile_approx, when

from quarterbook.operators.ordering import with_running_sums

_PERCENTILE_ACCURACY = 1_000
# percentile_approx has a relative rank error of at most 1/accuracy; allow five times that.
_MEDIAN_BRACKET = (0.5 - 5 / _PERCENTILE_ACCURACY, 0.5 + 5 / _PERCENTILE_ACCURACY)


def lower_medians(
    df: DataFrame, period_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the lower median (rank ``ceil(n / 2)``) of ``value_col`` per period as ``output_col``.

    Approximate percentiles bound the median. A second pass counts the rows below the lower bound as
    one group and each distinct value within the bounds, so only about 1% of the values are sorted.
    The bounds are broadcast, so ``period_cols`` must be low-cardinality calendar columns.
    """
    period_cols = list(period_cols)
    bounds_df = df.groupBy(*period_cols).agg(
        percentile_approx(
            col(value_col).cast("double"), _MEDIAN_BRACKET, _PERCENTILE_ACCURACY
        ).alias("_bracket"),
        count(value_col).alias("_size"),
    )
    as_double = col(value_col).cast("double")
    bounds = col("_bracket")
    counts = (
        df.join(broadcast(bounds_df), period_cols)
        .filter(as_double <= bounds[1])
        .groupBy(
            *period_cols,
            "_size",
            when(as_double >= bounds[0], col(value_col)).alias(output_col),
        )
        .count()
    )
    return (
        with_running_sums(
            counts, [col(output_col).asc_nulls_first()], period_cols, _rank=col("count")
        )
        .filter(col("_rank") * 2 >= col("_size"))
        .groupBy(*period_cols)
        .agg(F.min(output_col).alias(output_col))
    )
