"""Skew-tolerant equi-joins and as-of joins between facts and the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from quarterbook.operators.sizing import (
    repartition_by_keys,
    fits_broadcast,
    shuffle_partitions,
)
from quarterbook.operators.timelines import LastValue, choose_look_back_strategy
from quarterbook.storage.workspace import materialized

HOT_KEY_SHARE = 0.005
_SAMPLE_FRACTION = 0.02


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``; ``how`` is inner, left, left_semi or left_anti.

    The dimension is broadcast if it is small enough. Otherwise the facts are sampled to find hot
    keys (at most 200) with a frequency above :data:`HOT_KEY_SHARE`. Those keys are salted, and only
    their dimension rows are replicated per salt. Salting also forces a separate shuffle of the
    dimension, which adaptive query execution (AQE) needs to split any remaining skew. The salt
    hashes all fact columns, so select the required ones first. ``num_partitions`` sets the
    parallelism of a non-broadcast join.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), keys, how)

    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    # The sample only determines which keys are salted; it doesn't affect the join result.
    key_sample = facts.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    is_hot = key_hash.isin(key_sample.freqItems(["key"], HOT_KEY_SHARE).first()[0])

    num_salts = shuffle_partitions(facts)
    # The partition id spreads out even identical rows and, like their values, is stable on retry.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), num_salts)
    salted = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    salted, replicated = (
        repartition_by_keys(df, num_partitions, *keys, "_salt")
        for df in (salted, replicated)
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each event the ``value`` of its key's latest version at or before its ``time``.

    The value is null if no version matches, and null times never match. ``versions`` must be unique
    by key and time. Both sides are unioned into one timeline per key, which avoids joining each
    event to every version. Long timelines are split across tasks.
    """
    timeline = materialized(
        versions.filter(col(time).isNotNull())
        .select(key, time, struct(value).alias("_version"))
        .unionByName(events, allowMissingColumns=True)
    )
    is_event = col("_version").isNull()
    look_back = choose_look_back_strategy(timeline, key)
    order = [asc_nulls_first(time), is_event]
    filled = look_back(timeline, key, order, _current=LastValue(col("_version")))
    return filled.filter(is_event).select(
        *events.columns, col("_current")[value].alias(value)
    )
