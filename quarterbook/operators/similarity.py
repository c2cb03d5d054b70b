"""An exact Jaccard self-join of token sets.

Based on prefix filtering (Xiao et al., WWW 2008): with tokens sorted by ascending frequency, two
similar sets must share a token within a short prefix, because the threshold limits their unshared
tokens. Each set is therefore assigned to one *bucket* per prefix token and compared only within
those buckets. The same argument holds for the second shared token, and so on, so oversized buckets
can be split without losing a pair.

Each split multiplies the entries, so only buckets too large for one task are split with a shuffle.
All others are shuffled once, then split further within their task.
"""

from fractions import Fraction
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quarterbook.functions.numbers import ceil_div
from quarterbook.operators import bucket_pairs
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.sizing import spread, task_count
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

# Maximum entries per bucket for a single task. Each entry takes a few hundred bytes.
MAX_BUCKET_SIZE = 1 << 17
_ENTRIES_PER_TASK = 1 << 19

# 512 bits are enough to distinguish sets with several hundred tokens.
_BITMAP_WORDS = tuple(f"bits_{i}" for i in range(8))
_MEMBER_COLUMNS = ("id", "size", *_BITMAP_WORDS)

# Serialize the module with the job, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(bucket_pairs)


def _encode_token_sets(items: DataFrame, item_col: str, tokens: Column) -> DataFrame:
    """Give each item an ``id``, encoded ``tokens`` (rarest first), a ``size`` and a bitmap."""
    occurrences = spread(items, item_col).select(
        item_col, explode(tokens).alias("token")
    )
    vocabulary = materialized(
        occurrences.groupBy("token")
        .count()
        .withColumn("code", monotonically_increasing_id())
    )
    bit_index = pmod(F.hash("token"), 64 * len(_BITMAP_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmap = (
        bit_xor(when(shiftright(bit_index, 6) == i, bit_mask).otherwise(0)).alias(word)
        for i, word in enumerate(_BITMAP_WORDS)
    )
    sorted_codes = sort_array(collect_list(struct("count", "code")))["code"]
    return materialized(
        join_dimension(occurrences, vocabulary, ["token"], "inner")
        .groupBy(item_col)
        .agg(
            sorted_codes.alias("tokens"), count("*").cast("int").alias("size"), *bitmap
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _extend_prefixes(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Emit an entry for every token that could be the next one shared with a similar set.

    An entry's bucket represents a prefix of ``shared`` tokens, the last of which is at ``position``.
    ``ahead`` holds the lookahead tokens that a task uses to split the bucket further.
    """
    size = col("size")
    max_misses = size - ceil_div(size * threshold.numerator, threshold.denominator)
    fanout = (max_misses - (col("position") - col("shared")) + 1).cast("int")
    slice_length = fanout + bucket_pairs.SPLITS
    # Pad every set with the same negative codes, so sets that run out of tokens share a bucket.
    padding = sequence(lit(-1).cast("bigint"), -slice_length.cast("bigint"))
    suffix = concat(F.slice("tokens", col("position") + 1, slice_length), padding)
    next_tokens = F.slice("rest", 1, least(fanout, F.size("rest") - slice_length + 1))
    lookahead = F.slice("rest", col("skipped") + 2, slice_length - col("skipped") - 1)
    with_suffix = entries.withColumn("rest", suffix)
    return with_suffix.select(
        "*", posexplode(next_tokens).alias("skipped", "token")
    ).select(
        *_MEMBER_COLUMNS,
        col("bucket").alias("parent"),
        xxhash64("bucket", "token").alias("bucket"),
        (col("shared") + 1).alias("shared"),
        (col("position") + col("skipped") + 1).alias("position"),
        lookahead.alias("ahead"),
    )


def _build_buckets(
    sets: DataFrame, threshold: Fraction, max_bucket_size: int
) -> DataFrame:
    """Return the final bucket entries, with ``members`` set to the size of oversized buckets.

    An oversized bucket is split as long as that at least halves its comparisons. Any that remain
    oversized contain sets that really are similar.
    """
    initial_cols = {
        "bucket": lit(0).cast("bigint"),
        "shared": lit(0),
        "position": lit(0),
    }
    entries = _extend_prefixes(sets.withColumns(initial_cols), threshold)
    final_dfs = []
    size = col("members").cast("double")
    while True:
        bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("members"))
        bucket_sizes = materialized(bucket_sizes.filter(size > max_bucket_size))
        if bucket_sizes.isEmpty():
            remaining = entries.drop("parent").withColumn(
                "members", lit(None).cast("bigint")
            )
            return reduce(DataFrame.unionByName, final_dfs, remaining)

        with_sizes = join_dimension(
            entries.drop("parent"), bucket_sizes, ["bucket"], "left"
        )
        oversized = with_sizes.filter(size > max_bucket_size).join(
            sets.select("id", "tokens"), "id"
        )
        children = materialized(_extend_prefixes(oversized, threshold))
        buckets_to_split = materialized(
            children.groupBy("parent", "bucket")
            .count()
            .groupBy(col("parent").alias("bucket"))
            .agg(F.sum(F.pow("count", 2)).alias("comparisons"))
            .join(bucket_sizes, "bucket")
            .filter(col("comparisons") * 2 <= size * size)
            .select("bucket")
        )
        final_dfs.append(
            join_dimension(with_sizes, buckets_to_split, ["bucket"], "left_anti")
        )
        entries = join_dimension(
            children, buckets_to_split.toDF("parent"), ["parent"], "left_semi"
        )


def _candidate_pairs(
    entries: DataFrame, threshold: Fraction, max_bucket_size: int
) -> DataFrame:
    """Return the id pairs that share a bucket and pass the positional and bitmap filters.

    Buckets that are still oversized are split into tiles, with one shuffle key per pair of tiles,
    so no task holds more than about twice ``max_bucket_size`` entries for one key.
    """
    num_tiles = ceil_div(coalesce("members", lit(1)), max_bucket_size)
    tiled = entries.withColumn("tile", pmod(xxhash64("id"), num_tiles))
    keyed = tiled.withColumn("other", explode(sequence(lit(0), num_tiles - 1))).select(
        xxhash64("bucket", least("tile", "other"), greatest("tile", "other")).alias(
            "key"
        ),
        *("tile", "other", "id", "size", "ahead"),
        (col("position") - col("shared")).alias("misses"),
        array(*_BITMAP_WORDS).alias("bits"),
    )
    partitioned = keyed.repartition(
        task_count(keyed, keyed.count(), _ENTRIES_PER_TASK), "key"
    )
    search = partial(bucket_pairs.candidate_pairs, threshold=threshold)
    pairs = partitioned.sortWithinPartitions("key").mapInArrow(
        search, "id_a bigint, id_b bigint"
    )
    return pairs.filter(col("id_a") != col("id_b")).distinct()


def find_similar_pairs(
    items: DataFrame,
    tokens: Column,
    min_similarity: float,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all item pairs whose token sets have Jaccard similarity >= ``min_similarity``.

    ``items`` has one column of distinct values, and ``tokens`` gives each item's distinct tokens.
    The result has the lesser item as ``first``, the other as ``second``, and their ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not {min_similarity}"
        )
    threshold = Fraction(str(min_similarity))
    (item_col,) = items.columns
    sets = _encode_token_sets(items, item_col, tokens)
    candidates = materialize_with_cleanup(
        lambda: _candidate_pairs(
            _build_buckets(sets, threshold, max_bucket_size), threshold, max_bucket_size
        )
    )

    item_tokens = sets.select("id", item_col, "tokens")
    overlap = F.size(array_intersect("tokens_a", "tokens_b"))
    similarity = overlap / (F.size("tokens_a") + F.size("tokens_b") - overlap)
    return (
        candidates.join(item_tokens.toDF("id_a", "item_a", "tokens_a"), "id_a")
        .join(item_tokens.toDF("id_b", "item_b", "tokens_b"), "id_b")
        .select(
            least("item_a", "item_b").alias("first"),
            greatest("item_a", "item_b").alias("second"),
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )
