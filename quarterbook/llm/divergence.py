"""Audit how term distributions differ between the sources of a language, and on which terms.

Strings are materialized late. Counts are shuffled, joined and compared by each term's 64-bit hash
(``digest``). A separate aggregation keeps the minimum and maximum term per digest to detect hash
collisions, and only colliding terms are disambiguated by their text. Term strings are joined back
only for terms that can appear in the report.

A share is a term's add-one smoothed frequency in parts per billion, rounded to a positive integer.
The distance of share p from share q is floor((p - q)^2 / q), a chi-squared term.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    stack,
    when,
    xxhash64,
)

from quarterbook.llm.batches import as_numpy, iter_segments, map_arrow_partitions
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.terms import (
    LETTERS,
    SEGMENT_BYTES,
    Postings,
    find_group_starts,
    extract_terms,
)
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import descending_order, top_k_per_group
from quarterbook.schemas import require_columns
from quarterbook.storage.workspace import (
    discard,
    materialized,
    materialize_with_cleanup,
)

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TERM_KEYS = ["lang", "digest", "split"]
_TERM_COUNTS_SCHEMA = "lang string, term string, uses array<struct<source: string, count: bigint, docs: bigint>>"

SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term, 1 + {SCALE}::HUGEINT * (count(*) + 1)
        // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= {MIN_DOCUMENTS}
),
sources AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, q, count(doc) AS n, 1 + {SCALE}::HUGEINT * (count(doc) + 1)
        // sum(count(doc) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang)
    WHERE a.source <> b.source
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""


def _count_segment_terms(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, language and term, with per-source counts in ``uses``."""
    for segment in iter_segments(batches, segment_bytes):
        segment = segment.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        vocabulary, terms, docs, counts = Postings.of(
            extract_terms(segment["text"], LETTERS)
        )
        langs, sources = (
            as_numpy(segment[name].dictionary_encode().indices) for name in _GROUP_KEYS
        )
        row_starts = find_group_starts(terms, langs[docs])
        source_starts = find_group_starts(terms, langs[docs], sources[docs])
        fields = {
            "source": segment["source"].take(docs[source_starts]),
            "count": np.add.reduceat(counts, source_starts),
            "docs": np.diff(source_starts, append=len(docs)),
        }
        offsets = np.r_[np.searchsorted(source_starts, row_starts), len(source_starts)]
        source_counts = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        columns = [
            segment["lang"].take(docs[row_starts]),
            vocabulary.take(terms[row_starts]),
            source_counts,
        ]
        yield from pa.table(columns, ["lang", "term", "uses"]).to_batches(
            max_chunksize=10_000
        )


def _resolve_hash_collisions(term_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``split`` to disambiguate colliding terms, and also return a key-to-``term`` lookup."""
    digest_keys = ["lang", "digest"]
    has_collision = (F.min("term") != F.max("term")).alias("collides")
    term_lookup = materialized(
        term_counts.groupBy(*digest_keys).agg(
            F.min("term").alias("term"), has_collision
        )
    )
    non_colliding = term_lookup.filter(~col("collides")).select(
        *digest_keys, "term", lit(0).alias("split")
    )
    collisions = term_lookup.filter("collides").select(*digest_keys)
    if collisions.isEmpty():
        return term_counts.withColumn("split", lit(0)), non_colliding
    colliding_terms = join_dimension(
        term_counts.select(*digest_keys, "term"), collisions, digest_keys, "left_semi"
    ).distinct()
    split_id = row_number().over(Window.partitionBy(*digest_keys).orderBy("term"))
    splits = materialized(colliding_terms.withColumn("split", split_id))
    return join_dimension(term_counts, splits, [*digest_keys, "term"]).fillna(
        0, "split"
    ), non_colliding.unionByName(splits)


def _count_frequent_terms(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return per-source ``count`` and total ``lang_count`` for terms meeting ``min_documents``."""
    sums = (F.sum(name).alias(name) for name in ("count", "docs"))
    counts = (
        term_counts.select(*_TERM_KEYS, inline("uses"))
        .groupBy(*_TERM_KEYS, "source")
        .agg(*sums)
    )
    term_window = Window.partitionBy("digest", "split", "lang").orderBy("source")
    unbounded_window = term_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "docs": F.sum("docs").over(unbounded_window),
        "lang_count": F.sum("count").over(unbounded_window),
        "is_first": row_number().over(term_window) == 1,
    }
    return counts.withColumns(totals).filter(col("docs") >= min_documents).drop("docs")


def share(count: Column, total: Column) -> Column:
    """Return ``1 + floor(SCALE * (count + 1) / total)`` exactly, avoiding 64-bit overflow."""
    bigint_quotient = call_function("div", (count + 1) * SCALE, total)
    decimal_quotient = call_function(
        "div", (count + 1).cast("decimal(20,0)") * SCALE, total
    )
    return (
        when(count < (1 << 63) // SCALE, bigint_quotient).otherwise(decimal_quotient)
        + 1
    )


def _distance(p: str, q: str) -> Column:
    diff = col(p) - col(q)
    return call_function("div", diff * diff, col(q))


def _compute_group_stats(groups: DataFrame, histogram: DataFrame) -> DataFrame:
    """Assign each ``group`` an id and compute the denominators for its shares.

    ``unused`` is the smoothed share of each of the ``n_unused`` retained terms the group lacks.
    """
    group_totals = histogram.groupBy(*_GROUP_KEYS).agg(
        F.sum(col("count") * col("n_terms")).alias("uses"),
        F.sum("n_terms").alias("n_terms"),
        F.sum("n_first").alias("n_first"),
    )
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("n_first").over(lang_window)
    smoothed_total = greatest(col("uses") + vocab_size, lit(1))
    stats = (
        groups.join(group_totals, _GROUP_KEYS, "left")
        .fillna(0)
        .select(
            *_GROUP_KEYS,
            smoothed_total.alias("mass"),
            (F.sum("uses").over(lang_window) + vocab_size).alias("lang_mass"),
            share(lit(0), smoothed_total).alias("unused"),
            (vocab_size - col("n_terms")).alias("n_unused"),
        )
    )
    return stats.withColumn("group", monotonically_increasing_id())


def _compare_sources(
    shares: DataFrame, histogram: DataFrame, groups: DataFrame
) -> DataFrame:
    """Sum the distance for each ordered pair of sources without cross joining terms and sources.

    Terms with equal counts are equally distant from a source that lacks them, so a baseline is
    computed from the histograms, assuming no pair has terms in common. It is then corrected for the
    common terms. The corrections are aggregated map-side.
    """
    observed = join_dimension(histogram, groups, _GROUP_KEYS, "inner").select(
        "lang",
        "group",
        "unused",
        share(col("count"), col("mass")).alias("p"),
        "n_terms",
    )
    share_histogram = observed.union(
        groups.select("lang", "group", "unused", "unused", "n_unused")
    )
    other_groups = groups.select("lang", "group", "unused").toDF(
        "lang", "other", "other_unused"
    )
    baseline = (
        join_dimension(share_histogram, other_groups, ["lang"], "inner")
        .filter("group <> other")
        .select(
            "group",
            "other",
            col("n_terms") * _distance("p", "other_unused"),
            col("n_terms")
            * (_distance("other_unused", "p") - _distance("other_unused", "unused")),
        )
    )

    def compute_correction(p: str, unused: str, q: str, other_unused: str) -> Column:
        assumed = _distance(p, other_unused) - _distance(unused, other_unused)
        return _distance(p, q) - _distance(unused, q) - assumed

    left = shares.select(*_TERM_KEYS, "group", "p", "unused")
    right = left.toDF(*_TERM_KEYS, "other", "q", "other_unused")
    corrections = (
        left.join(right, ["digest", "split", "lang"])
        .filter("group < other")
        .select(
            "group",
            "other",
            compute_correction("p", "unused", "q", "other_unused"),
            compute_correction("q", "other_unused", "p", "unused"),
        )
    )
    bidirectional = baseline.union(corrections).toDF("group", "other", "there", "back")
    sums = bidirectional.groupBy("group", "other").agg(
        *(F.sum(n).alias(n) for n in ("there", "back"))
    )
    directed = sums.select(
        stack(lit(2), "group", "other", "there", "other", "group", "back")
    )
    by_pair = directed.toDF("group", "other", "value").groupBy("group", "other")
    distances = (
        by_pair.agg(F.sum("value").alias("value"))
        .join(groups.select("group", "source").toDF("other", "item"), "other")
        .join(groups.select("group", *_GROUP_KEYS), "group")
    )
    rank_window = Window.partitionBy("group").orderBy(
        *descending_order("value", "item")
    )
    return distances.select(
        *_GROUP_KEYS, lit("pair"), "item", "value", row_number().over(rank_window)
    )


def _top_overrepresented_terms(
    shares: DataFrame, term_lookup: DataFrame, top_terms: int
) -> DataFrame:
    """Return each group's top terms, joining strings only for terms at or above the cutoff."""
    above_lang_share = shares.withColumn(
        "q", share(col("lang_count"), col("lang_mass"))
    ).filter("p > q")
    scored = above_lang_share.select(
        *_TERM_KEYS, "source", _distance("p", "q").alias("value")
    )
    top_scores = top_k_per_group(
        scored.select(*_GROUP_KEYS, "value"), _GROUP_KEYS, top_terms, "value"
    )
    cutoffs = materialized(
        top_scores.groupBy(*_GROUP_KEYS).agg(F.min("value").alias("bar"))
    )
    candidates = materialized(
        join_dimension(scored, cutoffs, _GROUP_KEYS, "inner").filter("value >= bar")
    )
    candidate_terms = join_dimension(term_lookup, candidates, _TERM_KEYS, "inner")
    ranked = top_k_per_group(candidate_terms, _GROUP_KEYS, top_terms, "value", "term")
    return ranked.select(*_GROUP_KEYS, lit("term"), "term", "value", "position")


def audit_divergence(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    digest_bits: int = 64,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Compare each ``source`` with the others in its ``lang``, and with that language as a whole.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A term is retained if
    it occurs in at least ``min_documents`` documents of the language. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. For part ``pair``, the item is another source and
    the value is their distance over all retained terms. For part ``term``, the item is one of the
    source's ``top_terms`` most overrepresented terms relative to its language. Ties rank by item.

    A null text, language or source is treated as an empty string, and sources without terms are
    still compared. Texts are not truncated. Every row is a document, including duplicates; ids and
    other columns are ignored. Empty input gives an empty result. ``digest_bits`` and
    ``segment_bytes`` affect only performance, never the result.
    """
    require_columns(docs, ["text", *_GROUP_KEYS])
    if not 1 <= digest_bits <= 64:
        raise ValueError("digest_bits must be from 1 to 64")
    group_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP_KEYS
    )
    texts = docs.select("text", *group_cols)

    def build_report() -> DataFrame:
        count_fn = partial(_count_segment_terms, segment_bytes=segment_bytes)
        digest = shiftrightunsigned(xxhash64("term"), 64 - digest_bits)
        term_counts = materialized(
            map_arrow_partitions(texts, count_fn, _TERM_COUNTS_SCHEMA)
        )
        keyed_counts, term_lookup = _resolve_hash_collisions(
            term_counts.withColumn("digest", digest)
        )
        frequent_terms = materialized(
            _count_frequent_terms(keyed_counts, min_documents)
        )
        discard(term_counts)

        count_aggs = F.count("*").alias("n_terms"), count_if("is_first").alias(
            "n_first"
        )
        histogram = materialized(
            frequent_terms.groupBy(*_GROUP_KEYS, "count").agg(*count_aggs)
        )
        groups = materialized(
            _compute_group_stats(texts.select(*_GROUP_KEYS).distinct(), histogram)
        )
        source_share = share(col("count"), col("mass"))
        shares = join_dimension(
            frequent_terms, groups, _GROUP_KEYS, "inner"
        ).withColumn("p", source_share)
        pairs = _compare_sources(shares, histogram, groups)
        report = pairs.union(_top_overrepresented_terms(shares, term_lookup, top_terms))
        return report.toDF(*_GROUP_KEYS, "part", "item", "value", "rank")

    return materialize_with_cleanup(build_report)


def run_audit_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """For each source, rank the other sources by divergence and list its overrepresented terms."""
    return audit_divergence(read_corpus(spark, data_dir), min_documents, top_terms)
