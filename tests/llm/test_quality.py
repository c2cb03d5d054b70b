"""Tests for the rule cascade (vs. reference counts) and weak-label classifier (vs. true labels)."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import quality_model, quality_rules
from quarterbook.llm.frames import sample_rows
from quarterbook.llm.measures import Measures
from quarterbook.llm.quality_rules import RULES, STATISTICS, Rule
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_adversarial_corpus,
    prose,
    words,
)

# Synthetic low-quality texts, keyed by the rule expected to reject them.
LOW_QUALITY_TEXTS = {
    "too_short": "Only four words here.",
    "repetitive": prose(1, 24) + " " + prose(1, 24),
    "symbols": " ".join(word + "###" for word in words(2, 60)),
    "repeated_lines": "\n".join(f"Home\nTop\n{word}" for word in words(3, 60)[::3]),
    "word_length": " ".join(word * 5 for word in words(4, 60)),
    "shouting": prose(5).upper(),
    "few_letters": " - ".join(words(6, 60)),
}


def reference_text_stats(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_every_rule(text):
    n_words, word_chars, symbols, dup_lines, repeats = reference_text_stats(text)
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    word_shapes = [
        "".join("U" if c.isupper() else "l" if c.islower() else "-" for c in w)
        for w in tokens
    ]
    return (
        n_words >= 10
        and repeats <= 0.2 * n_words
        and 25 * symbols <= len(text)
        and dup_lines <= len(lines) / 2
        and 2 <= word_chars / n_words <= 14
        and sum("UU" in shape and "l" not in shape for shape in word_shapes) / n_words
        <= 0.4
        and sum(not any(map(str.isalpha, word)) for word in tokens) / n_words <= 0.3
    )


def test_statistics_match_reference_and_good_documents_are_kept(spark, sample_dir):
    rows = {
        row.doc_id: row
        for row in quality_rules.run_quality_rules(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        row, expected = rows[doc["doc_id"]], reference_text_stats(doc["text"])
        assert row[1:7] == (
            *expected,
            expected[0] < 10 or 100 * expected[4] > 20 * expected[0],
        )
        assert not (row.base_failed and row.kept)
        assert row.kept == passes_every_rule(doc["text"])
    labels = read_rows(sample_dir, "labels")
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row.kept == is_good
                for row, is_good in labelled_rows
                if not row.base_failed
            ]
        )
        > 0.99
    )


def test_edge_case_statistics_and_filter_results_match_reference(spark):
    extra_rows = [
        (1, "a\n\n \na\r\na\n a"),
        (2, "x " * 9),
        *enumerate(LOW_QUALITY_TEXTS.values(), 3),
    ]
    docs = make_adversarial_corpus(spark, extra_rows)
    rows = quality_rules.evaluate_quality(docs, statistics=STATISTICS).collect()
    assert len(rows) == len(extra_rows) + len(EDGE_CASE_ROWS)
    assert all(
        tuple(row[name] for name in STATISTICS) == reference_text_stats(row.text)
        for row in rows
    )
    assert all(row.kept == passes_every_rule(row.text) for row in rows)
    filtered_docs = quality_rules.drop_low_quality(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter(row[:3] for row in filtered_docs.collect()) == Counter(
        [*EDGE_CASE_ROWS[5:10], EDGE_CASE_ROWS[-1]]
    )


def test_rejects_low_quality_texts_regardless_of_rule_order(spark):
    docs = documents(
        spark,
        [*enumerate(LOW_QUALITY_TEXTS.values()), (len(LOW_QUALITY_TEXTS), prose(0))],
    )
    forward, backward = (
        sorted(quality_rules.apply_cascade(docs, rules).collect())
        for rules in (RULES, RULES[::-1])
    )
    assert [row.rejected_by for row in forward] == [*LOW_QUALITY_TEXTS, None]
    assert [row.kept for row in backward] == [row.kept for row in forward]


def test_cheap_selective_rules_run_first_and_short_circuit(spark):
    def slow_rule(measures):
        sum(range(3_000_000))
        return measures.n_words < 10

    def assert_prefiltered(measures):
        assert (measures.n_words >= 10).all()
        return measures.n_words < 0

    docs = documents(spark, [(n, prose(n, 5 if n % 2 else 50)) for n in range(40)])
    rules = [
        Rule("idle", lambda m: m.n_words < 0),
        Rule("slow", slow_rule),
        quality_rules.TOO_SHORT,
    ]
    profiles = quality_rules.profile_rules(docs, rules)
    ranking = [(profile.rule.name, profile.rejection_rate) for profile in profiles]
    assert ranking == [("too_short", 0.5), ("slow", 0.5), ("idle", 0)]
    cascade = [quality_rules.TOO_SHORT, Rule("fussy", assert_prefiltered)]
    assert quality_rules.apply_cascade(docs, cascade).filter("kept").count() == 20


def test_estimates_accuracies_from_vote_agreement_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.8, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    model = quality_model.estimate_accuracies(*patterns)
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.8, abs=0.015)


def test_classifier_agrees_with_unseen_labels(spark, sample_dir):
    scored = quality_model.run_classify_quality(
        spark, sample_dir, max_training_rows=500
    )
    kept_by_id = dict(scored.select("doc_id", "kept").collect())
    labels = read_rows(sample_dir, "labels")
    for true_label in (0, 1):
        predictions = [
            kept_by_id[label["doc_id"]]
            for label in labels
            if label["quality"] == true_label
        ]
        assert np.mean(np.equal(predictions, true_label)) > 0.95


def test_label_model_and_scores_match_per_document_reference(spark):
    texts = [*LOW_QUALITY_TEXTS.values(), *(prose(n, 6 + 9 * n) for n in range(30))] * 2
    doc_measures = [Measures(pa.array([text])) for text in texts]
    votes = [
        [int(label_fn(m)[0]) for label_fn in quality_model.LABELLING_FUNCTIONS.values()]
        for m in doc_measures
    ]
    prior, accuracies = 0.5, [0.7] * len(votes[0])

    def likelihood(doc_votes, true_label):
        return math.prod(
            a if v == true_label else 1 - a for v, a in zip(doc_votes, accuracies) if v
        )

    for _ in range(200):
        odds = [
            prior * likelihood(doc_votes, 1) / (1 - prior) / likelihood(doc_votes, -1)
            for doc_votes in votes
        ]
        posteriors = [x / (1 + x) for x in odds]
        correct_probs = [
            [p if v > 0 else 1 - p for v, p in zip(fn_votes, posteriors) if v]
            for fn_votes in zip(*votes)
        ]
        accuracies = [(sum(probs) + 7) / (len(probs) + 10) for probs in correct_probs]
        prior = (sum(posteriors) + 1) / (len(texts) + 2)
    docs = documents(spark, enumerate(texts))
    model = quality_model.fit_label_model(docs)
    assert [model.good_share, *model.accuracies] == pytest.approx([prior, *accuracies])

    weights = np.random.default_rng(0).normal(size=quality_model.FEATURE_SLOTS)
    feature_slots = (
        np.concatenate(quality_model._feature_slots(m)) for m in doc_measures
    )
    logits = (
        sum(weights[slots]) / len(text.split())
        for slots, text in zip(feature_slots, texts)
    )
    scored = sorted(quality_model.score_quality(docs, weights).collect())
    expected = [1 / (1 + math.exp(-logit)) for logit in logits]
    assert [row.quality_score for row in scored] == pytest.approx(expected)


def test_classifier_scores_edge_case_rows(spark):
    docs = make_adversarial_corpus(spark, enumerate(LOW_QUALITY_TEXTS.values()))
    rows = quality_model.score_quality(
        docs, quality_model.fit_quality_scorer(docs)
    ).collect()
    assert len(rows) == len(LOW_QUALITY_TEXTS) + len(EDGE_CASE_ROWS)
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert {row.quality_score for row in rows if not (row.text or "").strip()} == {0}
    assert {row.kept for row in rows if row.doc_id == 9006} == {True}


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id % 2000 AS key")
    sample, repartitioned_sample = (
        sample_rows(table, 50, "key").collect() for table in (df, df.repartition(5))
    )
    assert sample == repartitioned_sample and len(set(sample)) == 50


def test_empty_input_returns_empty_result(spark):
    docs = documents(spark, [])
    assert quality_rules.evaluate_quality(docs).collect() == []
    assert (
        quality_model.score_quality(
            docs, quality_model.fit_quality_scorer(docs)
        ).collect()
        == []
    )
