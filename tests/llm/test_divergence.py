"""Test the source divergence audit against SQL and a brute-force term-by-source matrix."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from quarterbook.llm import divergence
from tests.helpers import assert_same_rows, executed_plans, query_duckdb
from tests.llm.corpus import documents, make_adversarial_corpus, prose


def terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, top_terms):
    def compute_shares(texts):
        counts = Counter(term for text in texts for term in text)
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}, counts

    result = []
    docs = [(row.lang or "", row.source or "", terms(row.text)) for row in rows]
    for lang in {doc[0] for doc in docs}:
        lang_docs = [doc[1:] for doc in docs if doc[0] == lang]
        doc_freqs = Counter(term for _, text in lang_docs for term in set(text))
        vocab = [term for term, n in doc_freqs.items() if n >= 3]
        q, _ = compute_shares(text for _, text in lang_docs)
        by_source = {
            name: compute_shares(t for s, t in lang_docs if s == name)
            for name in {s for s, _ in lang_docs}
        }
        for source, (p, counts) in by_source.items():
            pairs = {
                other: sum((p[term] - r[term]) ** 2 // r[term] for term in vocab)
                for other, (r, _) in by_source.items()
                if other != source
            }
            overused = {
                t: (p[t] - q[t]) ** 2 // q[t]
                for t in vocab
                if counts[t] and p[t] > q[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", overused, top_terms),
            ):
                items = sorted(scores, key=lambda item: (-scores[item], item.encode()))[
                    :limit
                ]
                result += [
                    (lang, source, part, i, scores[i], n + 1)
                    for n, i in enumerate(items)
                ]
    return sorted(result)


@pytest.fixture
def corpus(spark):
    """Build a skewed corpus in which one source has a third of the rows.

    It also includes a source with no terms and a language whose terms are all filtered out.
    """
    rng = random.Random(1)
    rows = [
        (n, prose(n % 70, rng.randrange(60)), f"site{max(n % 6, 1)}")
        for n in range(150)
    ]
    rows += [
        (200 + n, "Zebra_zebra9É é İ \uffff \N{TOOTH} a[b", "odd") for n in (1, 3, 5, 7)
    ]
    rows += [(301, "12 34", "digits"), (1_000, "one", "x"), (2_000, "two", "y")]
    lang = when(col("doc_id").isin(1_000, 2_000), "rare").when(
        col("doc_id") % 2 == 0, "en"
    )
    return make_adversarial_corpus(spark, rows).withColumns(
        {"lang": lang, "term": lit(1), "digest": lit(1)}
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, divergence.SOURCE_DIVERGENCE_SQL)
    assert {row["part"] for row in expected} == {"pair", "term"}
    assert_same_rows(divergence.run_audit_divergence(spark, sample_dir), expected)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("digest_bits", [64, 11])
def test_matches_brute_force_with_edge_cases_ties_and_hash_collisions(
    corpus, digest_bits
):
    audit_df = divergence.audit_divergence(
        corpus, 3, 7, digest_bits, segment_bytes=2_000
    )
    expected = brute_force(corpus.collect(), 7)
    assert ("rare", "x", "pair", "y", 0, 1) in expected
    assert sorted(map(tuple, audit_df.collect())) == expected


def test_shuffles_by_digest_instead_of_term_text(spark, corpus):
    with executed_plans(spark) as plans:
        divergence.audit_divergence(corpus)
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", "".join(plans))
    assert any("digest#" in key for key in shuffle_keys) and not any(
        "term#" in key for key in shuffle_keys
    )
    assert not re.findall("Cartesian|NestedLoop", "".join(plans))


def test_shares_are_exact_for_counts_in_the_trillions(spark):
    counts = [0, 9_223_372_035, 9_223_372_036, 7 * 10**13 + 1]
    total = 9 * 10**13 + 7
    counts_df = spark.createDataFrame(zip(counts), "count bigint")
    shares_df = counts_df.select("count", divergence.share(col("count"), lit(total)))
    assert dict(shares_df.collect()) == {
        n: 1 + 10**9 * (n + 1) // total for n in counts
    }


def test_empty_input_returns_empty_result(spark):
    docs_df = documents(spark, []).withColumn("lang", lit("en"))
    assert divergence.audit_divergence(docs_df).collect() == []
