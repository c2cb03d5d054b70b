"""Sharding by jump consistent hashing, implemented with built-in Spark functions.

See Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard
depends only on its key and the shard count. Growing from ``n`` to ``n + 1`` shards moves about
``1 / (n + 1)`` of the rows, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from quarterbook.llm.frames import let, with_position
from quarterbook.llm.inputs import read_corpus
from quarterbook.storage.workspace import materialized

# The algorithm's linear congruential generator (LCG) is ``state * _MULTIPLIER + 1`` modulo 2**64.
_MULTIPLIER = 2862933555777941757
# A key jumps ln(n_shards) times on average. Even with 2**31 shards, none of the 2**64 keys is
# expected to reach this limit.
_MAX_JUMPS = 128


def _next_state(state: Column) -> Column:
    """Advance the LCG one step, multiplying in 22-bit limbs because overflow raises an error."""
    shifts, mask = (0, 22, 44), (1 << 22) - 1
    limbs = [shiftrightunsigned(state, shift).bitwiseAND(mask) for shift in shifts]
    multiplier_limbs = [_MULTIPLIER >> shift & mask for shift in shifts]
    result, carry = lit(0).cast("bigint"), lit(1)
    for i, shift in enumerate(shifts):
        total = sum((limbs[j] * multiplier_limbs[i - j] for j in range(i + 1)), carry)
        result = result.bitwiseOR(shiftleft(total.bitwiseAND(mask), shift))
        carry = shiftright(total, 22)
    return result


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard between 0 and ``n_shards - 1``."""
    if not 1 <= n_shards < 1 << 31:
        raise ValueError("shards must be at least 1 and below 2**31")

    def build_acc(state: Column, shard: Column, target: Column) -> Column:
        fields = {"state": state, "shard": shard, "target": target}
        return struct(
            *(value.cast("bigint").alias(name) for name, value in fields.items())
        )

    def jump(acc: Column, _: Column) -> Column:
        def step(state: Column) -> Column:
            scale = 2.0**31 / (shiftrightunsigned(state, 33) + 1)
            return build_acc(state, acc["target"], floor((acc["target"] + 1) * scale))

        return when(
            acc["target"] < n_shards, let(_next_state(acc["state"]), step)
        ).otherwise(acc)

    jumps = sequence(lit(1), lit(min(n_shards, _MAX_JUMPS)))
    return aggregate(jumps, build_acc(key, lit(0), lit(0)), jump)["shard"].cast("int")


def shard_of_document(n_shards: int) -> Column:
    """Map ``doc_id`` to a shard, independent of its integer type. All null IDs share one shard."""
    return jump_hash(xxhash64(col("doc_id").cast("bigint")), n_shards)


def assign_shards(
    docs: DataFrame, n_shards: int, content_col: str = "text"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its shuffled index in the shard (contiguous from 0).

    Rows with the same ID share a shard but get distinct slots. The nullable ``content_col`` breaks
    ties so that slots are deterministic; rows with equal ID and content are ordered arbitrarily.
    Text of any length and other columns pass through unless an output column has the same name.
    Empty input yields an empty result.
    """
    sharded = docs.withColumn("shard", shard_of_document(n_shards))
    return with_position(
        sharded, "shard", [col("doc_id"), xxhash64(content_col)], "slot"
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Write the documents and their slots to a new folder as Parquet, partitioned by shard."""
    sharded = assign_shards(docs, n_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def run_shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 8
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if the shard count grew by one.

    ``size`` is the text's UTF-8 byte length plus one separator byte. Null text is treated as empty.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(materialized(manifest), shards, "text_crc32").select(
        *manifest.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_of_document(shards + 1).alias("grown_shard"),
    )
