"""Exact-size stratified sampling that is independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, sqrt, xxhash64

from quarterbook.functions.numbers import ceil_div
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import with_running_sums
from quarterbook.storage.workspace import materialized

# The probability that a stratum has too few candidates for its sample is below exp(-_CONFIDENCE).
_CONFIDENCE = 50


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, downsample_factor: int, seed: int
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` rows from each stratum of ``n`` rows.

    Adds ``stratum_rows`` and ``weight`` columns. Rows with the lowest hashes of their unique ``key``
    are selected. Only a candidate set slightly larger than the sample is sorted, using the threshold
    from Meng, "Scalable Simple Random Sampling and Stratified Sampling" (ICML 2013).
    """
    stratum_sizes = df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    sample_size = ceil_div("stratum_rows", downsample_factor)
    oversample_size = (
        sample_size + _CONFIDENCE + sqrt(_CONFIDENCE * (_CONFIDENCE + 2 * sample_size))
    )
    candidates = (
        join_dimension(df, materialized(stratum_sizes), strata, "inner")
        .withColumn("_lot", xxhash64(lit(seed), key))
        .filter(col("_lot") / 2.0**64 + 0.5 <= oversample_size / col("stratum_rows"))
    )
    return (
        with_running_sums(candidates, ["_lot", key], strata, _drawn=lit(1))
        .filter(col("_drawn") <= sample_size)
        .select(
            *df.columns,
            "stratum_rows",
            (col("stratum_rows") / sample_size).alias("weight")
        )
    )
