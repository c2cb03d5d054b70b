"""Tests for ranked lexical search, compared with brute-force scoring of every document."""

import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from quarterbook.llm import lexical_search
from quarterbook.llm.best_position import ImpactLists
from tests.helpers import assert_same_rows, executed_plans, query_duckdb
from tests.llm.corpus import documents, make_adversarial_corpus, prose


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force(rows, items, k):
    docs = [
        (row.doc_id, term_counts, term_counts.total())
        for row in rows
        if (term_counts := terms(row.text))
    ]
    total_length = sum(doc[2] for doc in docs)
    doc_freqs = Counter(t for doc in docs for t in doc[1])
    idf = {
        t: int(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }
    terms_by_query = defaultdict(set)
    result = Counter()
    for item_id, text in items:
        terms_by_query[item_id] |= terms(text).keys()
    for item_id, query_terms in terms_by_query.items():
        scored = []
        for doc_id, tf, length in docs:
            norm = 50 + 50 * length * len(docs) // total_length
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 20 * norm))
                for t in query_terms & {*tf}
            )
            scored.append((-sum(term_scores), doc_id is None, doc_id or 0, doc_id))
        top_k = sorted((hit for hit in scored if hit[0]), key=lambda hit: hit[:3])[:k]
        result.update((item_id, n + 1, hit[3], -hit[0]) for n, hit in enumerate(top_k))
    return result


def make_queries(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def make_impact_lists(matrix):
    term_ids, docs = np.nonzero(matrix)
    return ImpactLists(term_ids, docs, matrix[term_ids, docs])


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_sample_ranking_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, lexical_search.RANKED_DOCUMENTS_SQL)
    assert expected
    assert_same_rows(lexical_search.run_rank_documents(spark, sample_dir), expected)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.sampled_from([2, 4, 1_000]),
    st.integers(1, 9),
)
def test_segment_search_matches_exhaustive_scoring(seed, k, impact_levels, min_score):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 7), rng.integers(1, 300)
    matrix = rng.integers(1, impact_levels, shape) * (
        rng.random(shape) < rng.random((shape[0], 1))
    )
    matrix[:, -1] += 1
    index = make_impact_lists(matrix)
    for _ in range(3):
        query_terms = np.unique(rng.integers(0, shape[0], 4))
        weights = rng.integers(1, 4, len(query_terms))
        scores = weights @ matrix[query_terms]
        expected = sorted(
            np.flatnonzero(scores >= min_score), key=lambda doc: -scores[doc]
        )[:k]
        result = index.top(query_terms, weights, k, min_score)
        assert result.docs.tolist() == expected and result.scores.tolist() == list(
            scores[expected]
        )


def test_best_position_threshold_terminates_earlier_than_last_read_threshold():
    # Four reads of each list reveal its first eight positions. The fourth impacts sum to 194,
    # above the top score of 193, so a last-read threshold would not stop the search yet.
    high_impacts = np.arange(100, 92, -1)
    low_impacts = np.ones(1_000, np.int64)
    matrix = np.array(
        [np.r_[high_impacts, low_impacts], np.r_[high_impacts[::-1], low_impacts]]
    )
    result = make_impact_lists(matrix).top(np.arange(2), np.ones(2, np.int64), 3)
    assert (result.docs.tolist(), result.scores.tolist()) == ([0, 1, 2], [193] * 3)
    assert result.n_scored == 8


def test_search_continues_when_threshold_equals_kth_score():
    result = make_impact_lists(np.ones((1, 5_000), np.int64)).top(
        np.arange(1), np.ones(1, np.int64), 2
    )
    assert (result.docs.tolist(), result.n_scored) == ([0, 1], 5_000)


@pytest.mark.parametrize("asked", [range(3), range(40, 60), range(0, 60, 3)])
def test_common_rare_and_mixed_terms_match_exhaustive_scoring(asked):
    rng = np.random.default_rng(1)
    asked = np.array(asked)
    has_term = rng.random((60, 3_000)) < 1 / np.arange(1, 61)[:, None]
    matrix = (rng.integers(1, 10**6, has_term.shape) * has_term).astype(np.int32)
    weights = rng.integers(1, 30_000, len(asked))
    scores = weights @ matrix[asked]
    result = make_impact_lists(matrix).top(asked, weights, 20)
    assert result.docs.tolist() == np.argsort(-scores, kind="stable")[:20].tolist()
    assert result.scores.tolist() == scores[result.docs].tolist()
    assert result.n_scored < np.count_nonzero(scores)


def test_scoring_memory_does_not_scale_with_unqueried_terms():
    small_index, large_index = (
        make_impact_lists(np.ones((n_terms, 2_000), np.int64)) for n_terms in (1, 300)
    )
    query = np.arange(1), np.ones(1, np.int64), 2
    assert large_index.top(*query).n_scored == 2_000
    assert measure_peak_memory(large_index.top, *query) < 2 * measure_peak_memory(
        small_index.top, *query
    )


def test_borderline_common_terms_use_bounded_memory_per_posting():
    term_ids, docs = np.nonzero((np.arange(400)[:, None] + np.arange(4_000)) % 8 == 0)
    impacts = np.ones(len(docs), np.int32)
    assert measure_peak_memory(ImpactLists, term_ids, docs, impacts) < 50 * len(docs)


@pytest.mark.usefixtures("large_table_plans")
def test_edge_cases_and_duplicates_match_brute_force_across_segments_and_blocks(
    spark, output
):
    rows = [(n, prose(n % 90 if n % 3 else 7, 30 + n % 2 * 40)) for n in range(400)]
    docs = make_adversarial_corpus(
        spark, [*rows, (500, "Route_66 É a1"), (501, "route 66 é")]
    )
    items = [(n, prose(n, 15)) for n in range(10)]
    items += [
        (20, None),
        (21, ""),
        (22, "absent"),
        (23, "ROUTE,66 é é"),
        (23, "one"),
        (24, "É"),
    ]
    items += [(None, prose(9009, 20)), (25, prose(9006, 20)), (26, prose(1, 20_000))]
    lexical_search.build_index(docs, segment_bytes=3_000).write.parquet(output.path)
    index = spark.read.parquet(output.path)
    assert index.select("segment").distinct().count() > 32
    queries = make_queries(spark, items).selectExpr(
        "*", "1 AS query", "2 AS term", "3 AS `a.b`"
    )
    result = lexical_search.search_index(index, queries, k=5, block_terms=1_000)
    assert Counter(map(tuple, result.collect())) == brute_force(
        docs.collect(), items, 5
    )


def test_appended_index_matches_full_corpus_ranking(spark, output):
    rows = [(n, prose(n % 25, 30)) for n in range(80)]
    batches = documents(spark, rows[:40]), documents(spark, rows[40:])
    for docs in batches:
        lexical_search.build_index(docs).write.parquet(output.path, mode="append")
    items = [(n, prose(n, 15)) for n in range(5)]
    index = spark.read.parquet(output.path)
    queries = make_queries(spark, items)
    result = lexical_search.search_index(index, queries, k=7)
    expected = brute_force(
        [row for docs in batches for row in docs.collect()], items, 7
    )
    assert Counter(map(tuple, result.collect())) == expected

    with pytest.raises(PythonException, match="holds a segment 2 times"):
        lexical_search.search_index(index.union(index), queries)


@pytest.mark.parametrize("is_large", [False, True])
def test_indexes_edge_cases_once_and_writes_all_postings_only_for_large_query_tables(
    spark, request, monkeypatch, is_large
):
    if is_large:
        request.getfixturevalue("large_table_plans")
    written_terms = set()
    original_materialized = lexical_search.materialized

    def materialize_and_record_terms(df):
        table = original_materialized(df)
        if "postings" in table.columns:
            written_terms.update(
                row.term for row in table.select("term").distinct().collect()
            )
        return table

    monkeypatch.setattr(lexical_search, "materialized", materialize_and_record_terms)
    docs = make_adversarial_corpus(
        spark, [(1, "asked unasked"), (2, "unasked"), (3, "asked asked one")]
    )
    items = [
        (1, "asked one"),
        (1, "absent"),
        (2, None),
        (3, ""),
        (None, prose(9006, 20)),
    ]
    with executed_plans(spark) as plans:
        result = lexical_search.rank_documents(docs, make_queries(spark, items), k=5)
    assert Counter(map(tuple, result.collect())) == brute_force(
        docs.collect(), items, 5
    )
    assert sum("MapInArrow" in plan for plan in plans) == 1
    assert "asked" in written_terms and ("unasked" in written_terms) == is_large


def test_finds_documents_beyond_segment_id_limit(spark):
    docs = spark.range(0, 70_000, 1, 1).selectExpr("id AS doc_id", "'w' || id AS text")
    result = lexical_search.rank_documents(
        docs, make_queries(spark, [(1, "w65535 w65536 w69999")])
    )
    assert sorted(row.doc_id for row in result.collect()) == [65_535, 65_536, 69_999]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a"), (2, None)], [])]
)
def test_empty_input_returns_empty_result(spark, rows, items):
    result = lexical_search.rank_documents(
        documents(spark, rows), make_queries(spark, items)
    )
    assert (
        result.columns == ["item_id", "rank", "doc_id", "score"]
        and result.collect() == []
    )
