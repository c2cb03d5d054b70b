"""Detect documents that contain benchmark items, even if the items' passages are reordered.

A seed is an n-gram of ``min_match`` tokens. Every tile (matched span) starts with a seed shared by
the document and the item, so a join on seeds gives an upper bound on the item's coverage. Only
pairs that could reach the threshold are tiled, and only around the item's seeds. Tokens are
lowercased runs of letters and digits.

A seed shared by many distinct items is boilerplate (``stock``), such as an instruction before every
question. Item-specific (``own``) tokens are those outside all boilerplate seeds. Items with the
same boilerplate seeds at the same positions share a *template*, joined once for all of them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from quarterbook.llm.batches import (
    Words,
    to_list_array,
    as_numpy,
    iter_segments,
    map_arrow_partitions,
    text_batch_udf,
)
from quarterbook.llm.frames import row_key, broadcast_if_small, temp_column_name
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.tiling import TextSeedIndex
from quarterbook.operators.joins import join_dimension
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

MIN_MATCH = 4
MIN_COVERAGE = 0.5
# The prefilter bitmap is fixed at 2**27 bits (16 MiB). Larger benchmarks only add false positives.
_PREFILTER_BITS = 27
# A seed is boilerplate if it occurs in more than this many distinct items.
COMMON_SEED_THRESHOLD = 32

_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, length: int>>"


def _tokens(texts: pa.Array) -> Words:
    words = Words.of(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    subtokens = Words.of(normalized)
    codes = words.expand(pa.ListArray.from_arrays(subtokens.bounds, subtokens.codes))
    return Words(subtokens.vocabulary, as_numpy(codes.values), as_numpy(codes.offsets))


def _count_covered_tokens(starts: Column | str, min_match: int) -> Column:
    """Count the token positions covered by the seeds that begin at ``starts``."""
    spans = transform(starts, lambda start: sequence(start, start + min_match - 1))
    return size(array_distinct(flatten(spans)))


def _extract_item_seeds(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return each distinct ``item`` with its ``n_tokens`` and its ``own`` and ``stock`` seeds."""

    def hash_seeds(texts: pa.Array) -> pa.Array:
        tokens = _tokens(texts)
        starts, hashes = tokens.windows(min_match)
        return to_list_array(hashes.view(np.int64), tokens.owners[starts], len(texts))

    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"), "item_id", "text"
    )
    hashed = items.distinct().withColumn(
        "seeds", text_batch_udf(hash_seeds, "array<bigint>")("text")
    )
    hashed = materialized(hashed.withColumn("wording", xxhash64("seeds")))
    seed_positions = hashed.select(
        "item", "wording", posexplode("seeds").alias("start", "seed")
    )
    seed_freqs = materialized(
        seed_positions.groupBy("seed").agg(count_distinct("wording").alias("spread"))
    )
    is_boilerplate = col("spread") > COMMON_SEED_THRESHOLD
    entry = struct("seed", "start")
    item_seeds = (
        join_dimension(seed_positions, seed_freqs, ["seed"], "inner")
        .groupBy("item")
        .agg(
            (count("*") + min_match - 1).alias("n_tokens"),
            collect_list(when(~is_boilerplate, entry)).alias("own"),
            sort_array(collect_list(when(is_boilerplate, entry))).alias("stock"),
        )
    )
    item_seeds = item_seeds.withColumn("stock_starts", col("stock.start"))
    return hashed.select("item", "item_id", "text").join(item_seeds, "item")


def _prefilter_seeds(docs: DataFrame, index: DataFrame, min_match: int) -> DataFrame:
    """Return each document's seeds, using a bitmap to drop most of those that match no item."""
    bit = shiftrightunsigned("seed", 64 - _PREFILTER_BITS)
    mask = bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), (bit % 64).cast("int"))
    )
    cells = (
        index.groupBy(shiftright(bit, 6).alias("cell"))
        .agg(mask.alias("mask"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (_PREFILTER_BITS - 6), np.uint64)
    bitmap[as_numpy(cells["cell"])] = as_numpy(cells["mask"]).view(np.uint64)
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def extract_candidate_seeds(texts: pa.Array) -> pa.Array:
        tokens = _tokens(texts)
        starts, hashes = tokens.windows(min_match)
        bits = hashes >> (64 - _PREFILTER_BITS)
        is_hit = (bitmap_bc.value[bits >> 6] >> (bits & 63) & 1).astype(bool)
        return to_list_array(
            hashes[is_hit].view(np.int64), tokens.owners[starts[is_hit]], len(texts)
        )

    seeds = text_batch_udf(extract_candidate_seeds, "array<bigint>")("text")
    hashed = docs.select(row_key().alias("row_key"), seeds.alias("seeds"))
    return hashed.select("row_key", explode(array_distinct("seeds")).alias("seed"))


def _tile_documents(
    batches: Iterator[pa.RecordBatch],
    min_match: int,
    min_coverage: float,
    kind: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Tile documents against their candidate ``items`` and yield leaks, tokenizing texts once."""
    for docs in iter_segments(batches):
        items, doc_indices = docs["items"].flatten(), as_numpy(
            docs["items"].value_parent_indices()
        )
        item_tokens, doc_tokens = (
            tokens.by_text(tokens.hashes)
            for tokens in map(_tokens, (items.field("text"), docs["text"]))
        )
        seed_indexes = [TextSeedIndex(doc, min_match) for doc in doc_tokens]
        leak_indices = []
        coverages = []
        tilings = []
        boilerplate_flags = []
        for item_idx, boilerplate_starts in enumerate(
            items.field("stock_starts").to_pylist()
        ):
            item = item_tokens[item_idx]
            tiles = seed_indexes[doc_indices[item_idx]].tiles(item, boilerplate_starts)
            is_specific = np.ones(len(item), bool)
            is_covered = np.zeros(len(item), bool)
            for start in boilerplate_starts:
                is_specific[start : start + min_match] = False
            for start, _, length in tiles:
                is_covered[start : start + length] = True
            if len(specific_hits := is_covered[is_specific]) < min_match:
                is_specific_match = len(tiles) == 1 and is_covered.all()
            else:
                is_specific_match = (
                    specific_hits.sum() >= min_match
                    and specific_hits.mean() >= min(min_coverage, 0.5)
                )
            if is_covered.mean() >= min_coverage:
                leak_indices.append(item_idx)
                coverages.append(is_covered.mean())
                tilings.append(tiles)
                boilerplate_flags.append(not is_specific_match)
        if leak_indices:
            yield pa.record_batch(
                {
                    "row_key": docs["row_key"].take(doc_indices[leak_indices]),
                    "item_id": items.field("item_id").take(leak_indices),
                    "coverage": coverages,
                    "tiles": pa.array(tilings, kind),
                    "rests_on_stock": boilerplate_flags,
                }
            )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (``row_key``, ``item``) pairs whose shared seeds could reach ``min_coverage``.

    A pair that shares an item-specific seed is assumed to match all of the item's boilerplate.
    Other pairs are found through templates: a document is joined to a template's items only if it
    matches enough of the template to reach the threshold for the shortest item.
    """

    def meets_coverage(starts: Column | str) -> Column:
        return (
            _count_covered_tokens(starts, min_match) / col("n_tokens") >= min_coverage
        )

    def join_on_key(pairs: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
        dimension = lookup.select("key", "n_tokens", *columns)
        return join_dimension(
            pairs.select("row_key", "key", "starts"), dimension, ["key"], "inner"
        )

    keyed_items = items.withColumn("key", col("item"))
    template_items = items.where(meets_coverage("stock_starts")).withColumn(
        "key", xxhash64("stock")
    )
    min_tokens = F.min("n_tokens").alias("n_tokens")
    templates = materialized(template_items.groupBy("key", "stock").agg(min_tokens))
    index = materialized(
        keyed_items.select("key", inline("own")).union(
            templates.select("key", inline("stock"))
        )
    )
    seed_matches = join_dimension(
        materialized(_prefilter_seeds(docs, index, min_match)), index, ["seed"], "inner"
    )
    pairs = seed_matches.groupBy("row_key", "key").agg(
        collect_set("start").alias("starts")
    )

    direct_pairs = join_on_key(pairs, keyed_items, "item", "stock_starts")
    direct_pairs = direct_pairs.where(
        meets_coverage(concat("starts", "stock_starts"))
    ).select("row_key", "item")
    if templates.isEmpty():
        return direct_pairs
    template_matches = join_on_key(pairs, templates).where(meets_coverage("starts"))
    template_pairs = join_on_key(template_matches, template_items, "item").where(
        meets_coverage("starts")
    )
    return direct_pairs.union(template_pairs.select("row_key", "item")).distinct()


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    items = materialized(_extract_item_seeds(benchmark, min_match))
    pairs = materialized(_find_candidate_pairs(docs, items, min_match, min_coverage))
    candidates = join_dimension(
        pairs, items.drop("n_tokens", "own", "stock"), ["item"], "inner"
    )
    item_list = collect_list(struct("item_id", "text", "stock_starts")).alias("items")
    items_by_doc = broadcast_if_small(
        materialized(candidates.groupBy("row_key").agg(item_list))
    )

    docs_with_items = docs.select(row_key().alias("row_key"), "text").join(
        items_by_doc, "row_key"
    )
    dtypes = dict(candidates.dtypes)
    base_schema = (
        f"row_key {dtypes['row_key']}, item_id {dtypes['item_id']}, coverage double"
    )
    tiles_type = to_arrow_type(DataType.fromDDL(_TILES_SCHEMA))
    tile_fn = partial(
        _tile_documents, min_match=min_match, min_coverage=min_coverage, kind=tiles_type
    )
    leaks = map_arrow_partitions(
        docs_with_items,
        tile_fn,
        f"{base_schema}, tiles {_TILES_SCHEMA}, rests_on_stock boolean",
    )
    return leaks.distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find document-item pairs where tiles cover at least ``min_coverage`` of the item's tokens.

    Boilerplate counts toward coverage, since many questions may be about the same passage. Callers
    whose boilerplate is harmless can filter out leaks flagged ``rests_on_stock``. The flag is false
    if the tiles cover at least ``min_match`` item-specific tokens and a fraction of at least
    ``min(min_coverage, 0.5)`` of them, or if an item with fewer than ``min_match`` such tokens
    matches in full as a single tile.

    Returns the document's ``row_key``, the ``item_id``, the ``coverage`` and the ``tiles``, whose
    positions are token offsets. Duplicate rows in either table count once, and null ids are treated
    as ordinary ids. Texts that are null or shorter than ``min_match`` tokens never match, and long
    texts are not truncated. Other columns are ignored. If either table is empty, so is the result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    return materialize_with_cleanup(
        lambda: _compute_leaks(docs, benchmark, min_match, min_coverage)
    )


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items`` matched, and the ``item_id`` with the highest ``coverage``.

    All rows are returned. Clean rows get a null item id and coverage 0; ties go to the lowest item
    id. Other columns pass through, unless an added column of the same name overwrites them.
    """
    key_col = temp_column_name()
    summary_col = temp_column_name()
    top_item = min_by("item_id", struct(-col("coverage"), "item_id"))
    summary = struct(
        count("*").alias("n"), top_item.alias("id"), F.max("coverage").alias("most")
    )
    doc_summaries = leaks.groupBy(col("row_key").alias(key_col)).agg(
        summary.alias(summary_col)
    )
    joined = docs.withColumn(key_col, row_key()).join(
        broadcast_if_small(materialized(doc_summaries)), key_col, "left"
    )
    flags = {
        "contaminated": col(summary_col).isNotNull(),
        "n_items": zeroifnull(col(summary_col)["n"]),
        "item_id": col(summary_col)["id"],
        "coverage": zeroifnull(col(summary_col)["most"]),
    }
    return joined.withColumns(flags).drop(key_col, summary_col)


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows without a leak, with columns unchanged. An empty benchmark keeps all rows."""
    key_col = temp_column_name()
    contaminated_keys = broadcast_if_small(
        materialized(leaks.select(col("row_key").alias(key_col)))
    )
    return docs.join(contaminated_keys, row_key() == col(key_col), "left_anti")


def run_find_contamination(
    spark: SparkSession,
    data_dir: str,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Report whether each document is contaminated, with its best-matching item and coverage."""
    docs = read_corpus(spark, data_dir)
    leaks = find_leaks(
        docs, read_corpus(spark, data_dir, "benchmark"), min_match, min_coverage
    )
    flagged = flag_contaminated(docs, leaks)
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")
