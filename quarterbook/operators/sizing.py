"""Size-based query planning helpers. They affect the execution plan, never the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json, xxhash64

TASK_ROWS = 500_000


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions in the DataFrame's session."""
    return _get_sql_conf(df).numShufflePartitions()


def split_bytes(df: DataFrame, total_bytes: int) -> int:
    """Return the target bytes per task: one file split, or less to keep all cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(_get_sql_conf(df).filesMaxPartitionBytes(), -(-total_bytes // cores))


def task_count(df: DataFrame, total: int, share: int) -> int:
    """Return the task count for ``total`` units at up to ``share`` each, at least one per core."""
    return max(-(-total // share), df.sparkSession.sparkContext.defaultParallelism)


def tasks_for_rows(df: DataFrame, weight: int = 1) -> int | None:
    """Return the task count for up to :data:`TASK_ROWS` rows each, or None if one task is enough.

    Spark sizes tasks by compressed bytes, which greatly underestimates the memory that narrow rows
    use in a sort or hash table. Each row counts ``weight`` times.
    """
    weighted_count = df.count() * weight
    return (
        task_count(df, weighted_count, TASK_ROWS)
        if weighted_count > TASK_ROWS
        else None
    )


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's broadcast threshold, which is negative if broadcasts are disabled."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold()


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions of a checkpointed DataFrame, with a minimum of 1."""
    return max(df.rdd.getNumPartitions(), 1)


def _in_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size as eight bytes per field plus all variable-length data."""
    row_bytes = lit(8 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += coalesce(octet_length(to_json(name)), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Return whether ``df`` fits in ``limit`` bytes, by default the session's broadcast threshold.

    The optimizer only knows compressed file sizes, so the in-memory size is also checked when its
    estimate fits. Always False if broadcasts are disabled in the session.
    """
    threshold = broadcast_threshold(df)
    limit = threshold if limit is None or threshold < 0 else limit
    return estimated_bytes(df) <= limit and _in_memory_bytes(df) <= limit


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores for expensive per-row work, if the scan would leave most idle.

    The shuffle isn't worthwhile if the input has at least one full file split per four cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) * 4 >= cores * _get_sql_conf(df).filesMaxPartitionBytes():
        return df
    # Hash the key, or Spark could reuse an earlier shuffle whose partitions it has since coalesced.
    return df.repartition(cores, xxhash64(key))


def repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` into ``num_partitions``. If None, leave partitioning to Spark."""
    return df if num_partitions is None else df.repartition(num_partitions, *keys)
