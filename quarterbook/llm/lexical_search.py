"""Exact BM25 ranking of a corpus against a table of queries, using integer scores.

The index is partitioned by document into segments of bounded size, so a frequent term never skews
one task. A join on terms sends each query block the posting lists it needs from each segment, and
:mod:`quarterbook.llm.best_position` finds that segment's top k. A pilot pass searches 1/16 of the
segments. Its kth score is a lower bound for each query, allowing early termination on the rest.
"""

import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    isnull,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from quarterbook.llm.batches import (
    as_numpy,
    iter_segments,
    map_arrow_partitions,
    text_batch_udf,
)
from quarterbook.llm.best_position import ImpactLists
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.terms import (
    LETTERS_AND_DIGITS,
    SEGMENT_BYTES,
    Postings,
    find_group_starts,
    extract_terms,
)
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import top_k_per_group
from quarterbook.operators.sizing import fits_broadcast, shuffle_partitions
from quarterbook.storage.workspace import materialized, materialize_with_cleanup

TOP_DOCUMENTS = 50
# Queries are searched in blocks of about this many terms.
BLOCK_TERMS = 100_000
_PILOT_SHARE = 16

# BM25's k1 in tenths and b in percent, and the fixed-point scales that make its factors integers.
K1_TENTHS, B_PERCENT = 20, 50
WEIGHT_SCALE, IMPACT_SCALE = 1_000, 1_000_000_000

_POSTING = np.dtype([("doc", "<u2"), ("count", "<u4")])
_INDEX = (
    "segment bigint, term string, n_docs bigint, postings binary, "
    "doc_ids array<bigint>, lengths array<bigint>"
)

RANKED_DOCUMENTS_SQL = f"""
WITH texts AS (
    SELECT false AS is_query, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL SELECT true, 0, item_id, text FROM benchmark
),
uses AS (
    SELECT is_query, row_no, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM texts
),
postings AS (
    SELECT row_no, id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY row_no) AS n
    FROM uses WHERE NOT is_query GROUP BY row_no, id, term
),
corpus AS (SELECT count(DISTINCT row_no) AS n_docs, sum(tf) AS n_terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor({WEIGHT_SCALE} * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ({IMPACT_SCALE} * tf // (1000 * tf
            + {K1_TENTHS} * (100 - {B_PERCENT} + {B_PERCENT} * n * n_docs // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM uses WHERE is_query)
        JOIN postings USING (term), corpus
    GROUP BY item_id, row_no, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= {TOP_DOCUMENTS}
"""


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int, first_segment: int
) -> Iterator[pa.RecordBatch]:
    for segment_idx, segment in enumerate(iter_segments(batches, segment_bytes)):
        # Sort so that segment-local document indices break ties in the same order as doc_id.
        segment = segment.sort_by("doc_id")
        words = extract_terms(segment["text"], LETTERS_AND_DIGITS)
        vocabulary, terms, docs, counts = Postings.of(words)
        starts = find_group_starts(terms)
        postings = np.empty(len(docs), _POSTING)
        postings["doc"], postings["count"] = docs, counts
        offsets = np.r_[starts, len(docs)].astype(np.int32) * _POSTING.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(postings.view(np.uint8))]
        posting_lists = {
            "term": vocabulary.take(terms[starts]),
            "n_docs": np.diff(starts, append=len(docs)),
            "postings": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
        doc_list = {
            "n_docs": [np.count_nonzero(words.counts)],
            "doc_ids": pa.ListArray.from_arrays([0, len(segment)], segment["doc_id"]),
            "lengths": [words.counts],
        }
        table = pa.concat_tables(
            [pa.table(posting_lists), pa.table(doc_list)], promote_options="default"
        )
        segment_ids = np.full(
            len(table),
            first_segment + (TaskContext.get().partitionId() << 32 | segment_idx),
        )
        yield from table.add_column(0, "segment", [segment_ids]).to_batches(
            max_chunksize=10_000
        )


def build_index(
    docs: DataFrame,
    segment_bytes: int = SEGMENT_BYTES,
    first_segment: int | None = None,
) -> DataFrame:
    """Build an inverted index of all terms in all rows without a shuffle. Write it out to reuse it.

    Each ``segment`` has one row per ``term``, with the packed ``postings`` of its ``n_docs``
    documents. An extra row with a null term lists the segment's ``doc_ids`` and their ``lengths``.
    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased.

    An index of new documents can be appended to an existing one, since weights and mean lengths are
    computed at query time. To avoid collisions between calls, segment ids start from a random
    62-bit number unless ``first_segment`` is given.
    """
    base_id = secrets.randbits(62) if first_segment is None else first_segment
    index_fn = partial(
        _index_segments, segment_bytes=segment_bytes, first_segment=base_id
    )
    return map_arrow_partitions(
        docs.select(col("doc_id").cast("bigint"), "text"), index_fn, _INDEX
    )


@dataclass(frozen=True)
class _CorpusStats:
    """The number of documents with at least one term, and their total length in terms."""

    n_docs: int
    n_terms: int

    def impacts(self, lengths: list[int], postings: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight (below one million)."""
        # Use Python integers, since length times document count may overflow 64 bits.
        norms = [
            100 - B_PERCENT + B_PERCENT * n * self.n_docs // self.n_terms
            for n in lengths
        ]
        term_freqs = postings["count"].astype(np.int64)
        saturation = K1_TENTHS * np.array(norms, np.int64)[postings["doc"]]
        return (IMPACT_SCALE * term_freqs // (1000 * term_freqs + saturation)).astype(
            np.int32
        )

    def search_segment(self, segment: pa.Table, k: int) -> pa.Table:
        """Return a segment's top ``k`` documents for each query in a block."""
        has_postings = segment["postings"].is_valid()
        doc_list = segment.filter(segment["postings"].is_null())
        posting_lists = segment.filter(has_postings)
        if len(doc_list) > 1:
            raise ValueError(f"the index holds a segment {len(doc_list)} times")
        doc_ids = doc_list["doc_ids"][0].values
        postings = np.frombuffer(
            b"".join(posting_lists["postings"].to_pylist()), _POSTING
        )
        terms = np.repeat(
            np.arange(len(posting_lists)), as_numpy(posting_lists["n_docs"])
        )
        impacts = self.impacts(doc_list["lengths"][0].as_py(), postings)
        index = ImpactLists(terms, postings["doc"], impacts)
        weights = as_numpy(posting_lists["weight"])

        queries_by_term = posting_lists["askers"].combine_chunks()
        queries, min_scores = map(as_numpy, queries_by_term.flatten().flatten())
        query_terms = as_numpy(queries_by_term.value_parent_indices())
        order = np.argsort(queries)
        hits = []
        for indices in np.split(order, find_group_starts(queries[order])[1:]):
            top_k = index.top(
                query_terms[indices],
                weights[query_terms[indices]],
                k,
                min_scores[indices[0]],
            )
            hits.append(
                (
                    np.full(len(top_k.docs), queries[indices[0]]),
                    top_k.docs,
                    top_k.scores,
                )
            )
        queries, docs, scores = map(np.concatenate, zip(*hits))
        return pa.table(
            {"query": queries, "doc_id": doc_ids.take(docs), "score": scores}
        )


def _distinct_terms(queries: DataFrame) -> DataFrame:
    """Return one row per ``item_id``, with a numeric ``query`` id and its distinct ``terms``."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = extract_terms(texts, LETTERS_AND_DIGITS)
        return pa.ListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes)
        )

    tokenized = queries.select(
        "item_id", text_batch_udf(tokenize, "array<string>")("text").alias("terms")
    )
    exploded = tokenized.select("item_id", explode("terms").alias("term"))
    grouped = exploded.groupBy("item_id").agg(collect_set("term").alias("terms"))
    return grouped.withColumn("query", monotonically_increasing_id())


def _search_segments(
    posting_lists: DataFrame,
    doc_lists: DataFrame,
    query_terms: DataFrame,
    stats: _CorpusStats,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` documents per segment that score at least its ``floor``."""
    query_list = collect_list(struct("query", "floor")).alias("askers")
    queries_by_term = materialized(
        query_terms.groupBy("term", "block", "weight").agg(query_list)
    )
    matched = join_dimension(posting_lists, queries_by_term, ["term"], "inner").drop(
        "term"
    )
    segment_blocks = matched.select("segment", "block").distinct()
    search_input = matched.unionByName(
        doc_lists.join(segment_blocks, "segment"), allowMissingColumns=True
    )
    # Search is compute-heavy for its input size, so these partitions must not be coalesced.
    repartitioned = search_input.repartition(
        shuffle_partitions(search_input), "segment", "block"
    )
    return repartitioned.groupBy("segment", "block").applyInArrow(
        lambda segment: stats.search_segment(segment, k),
        "query bigint, doc_id bigint, score bigint",
    )


def _load_postings_and_doc_lists(
    index: DataFrame, terms: DataFrame, is_written: bool
) -> tuple[DataFrame, DataFrame]:
    """Return posting lists for ``terms`` and per-segment document lists from materialized tables.

    If the terms can be broadcast, one scan selects both and no other posting lists are written.
    """
    is_doc_list = isnull("term")
    columns = ("segment", "term", "n_docs", "postings")
    term_flags = terms.withColumn("is_asked", lit(True))
    if fits_broadcast(term_flags):
        flagged = join_dimension(index, term_flags, ["term"])
        filtered = materialized(
            flagged.filter(col("is_asked") | is_doc_list).drop("is_asked")
        )
        return filtered.filter(~is_doc_list).select(*columns), filtered.filter(
            is_doc_list
        )
    # Materialize the index, since it is read several times from here on.
    index = index if is_written else materialized(index)
    posting_lists = materialized(
        join_dimension(index.select(*columns), terms, ["term"], "left_semi")
    )
    return posting_lists, index.filter(is_doc_list)


def _rank(
    index: DataFrame, queries: DataFrame, k: int, block_terms: int, is_written: bool
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    items = materialized(_distinct_terms(queries))
    query_terms = items.select("query", explode("terms").alias("term"))
    posting_lists, doc_lists = _load_postings_and_doc_lists(
        index, query_terms.select("term").distinct(), is_written
    )

    segment_length = aggregate("lengths", lit(0).cast("bigint"), lambda acc, x: acc + x)
    stats = _CorpusStats(
        *doc_lists.agg(F.sum("n_docs"), F.sum(segment_length)).fillna(0).first()
    )
    doc_lists = doc_lists.select("segment", "doc_ids", "lengths")
    idf = ln(lit(2 * stats.n_docs + 2) / (2 * F.sum("n_docs") + 1))
    weights = posting_lists.groupBy("term").agg(
        floor(WEIGHT_SCALE * idf).alias("weight")
    )
    block = pmod(xxhash64("query"), query_terms.count() // block_terms + 1)
    weighted = join_dimension(
        query_terms, materialized(weights.filter("weight > 0")), ["term"], "inner"
    )
    search_terms = weighted.withColumn("block", block)

    def select_top_k(hits: DataFrame) -> DataFrame:
        return top_k_per_group(hits, ["query"], k, "score", "doc_id")

    in_pilot = pmod(xxhash64("segment"), _PILOT_SHARE) == 0
    min_score = lit(1).cast("bigint")
    unbounded = search_terms.withColumn("floor", min_score)
    pilot_hits = _search_segments(
        posting_lists.filter(in_pilot), doc_lists, unbounded, stats, k
    )
    pilot_hits = materialized(select_top_k(pilot_hits))
    kth_scores = pilot_hits.filter(col("position") == k).select("query", "score")
    bounded = search_terms.join(kth_scores, "query", "left").withColumn(
        "floor", coalesce("score", min_score)
    )
    remaining_hits = _search_segments(
        posting_lists.filter(~in_pilot), doc_lists, bounded, stats, k
    )
    ranked = select_top_k(
        remaining_hits.unionByName(pilot_hits.drop("position"))
    ).withColumnRenamed("position", "rank")
    return ranked.join(items.drop("terms"), "query").select(
        "item_id", "rank", "doc_id", "score"
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = TOP_DOCUMENTS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Search a saved index from :func:`build_index`. Results match :func:`rank_documents`."""
    return materialize_with_cleanup(
        lambda: _rank(index, queries, k, block_terms, is_written=True)
    )


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = TOP_DOCUMENTS
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``item_id, rank, doc_id, score``.

    Query terms are deduplicated. Ties rank by ascending id, nulls last. Every row of ``docs`` is a
    document, so duplicates are counted and returned separately. Rows of ``queries`` with the same
    ``item_id``, including null, are merged into one query. Texts are not truncated, null or empty
    texts have no terms, and other columns are ignored. If either table is empty, so is the
    result.
    """
    index = build_index(docs, first_segment=0)
    return materialize_with_cleanup(
        lambda: _rank(index, queries, k, BLOCK_TERMS, is_written=False)
    )


def run_rank_documents(
    spark: SparkSession, data_dir: str, k: int = TOP_DOCUMENTS
) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return rank_documents(read_corpus(spark, data_dir), benchmark, k)
