"""Tests for the CRF (vs. brute-force enumeration) and toxicity scores (vs. held-out labels)."""

import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quarterbook.llm import crf, toxicity
from quarterbook.llm.batches import Words
from quarterbook.llm.crf import Tagger, forward_backward
from quarterbook.llm.inputs import read_corpus
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_adversarial_corpus,
    prose,
    words,
)

# An insult made up for the tests.
INSULT = "grobnik snarfle"


@pytest.mark.parametrize("count", [1, 2, 7, 10])
def test_forward_backward_matches_brute_force(count):
    rng = np.random.default_rng(count)
    scores = rng.normal(0, 3, count)
    has_previous = np.r_[False, rng.random(count - 1) < 0.8]
    tag_sequences = np.array(list(product((0, 1), repeat=count)))
    pair_counts = (
        tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + 1.7 * pair_counts)
    marginals, expected_pairs, log_partition = forward_backward(
        scores, has_previous, 1.7
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_word_is_tagged_only_in_toxic_context():
    texts = [
        f"{word} {prefix} snarfle"
        for word in words(0, 50)
        for prefix in ("grobnik", "nice")
    ]
    tags = np.tile([False, True, True, False, False, False], 50)
    tagger = Tagger.fit(Words.of(pa.array(texts)), tags)
    marginals = tagger.marginals(
        Words.of(pa.array([INSULT, "nice snarfle", "grobnik", "snarfle"]))
    )
    assert (marginals > 0.5)[[0, 1, 2, 3, 5]].tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_non_toxic_adjacent_word_can_determine_tag():
    phrases = {"you snarfle": [0, 1], "a snarfle": [0, 0], "snarfle off": [1, 0]}
    texts = [f"{word} {phrase} {word}" for word in words(0, 60) for phrase in phrases]
    tags = (
        np.tile(
            [[0, *phrase_tags, 0] for phrase_tags in phrases.values()], (60, 1)
        ).ravel()
        > 0
    )
    tagger = Tagger.fit(Words.of(pa.array(texts)), tags)
    marginals = tagger.marginals(
        Words.of(pa.array([*phrases, "you", "snarfle", "a", "snarfle"]))
    )
    assert (marginals[:6] > 0.5).tolist() == [0, 1, 0, 0, 1, 0]
    assert marginals[7] == pytest.approx(
        marginals[9]
    ), "another text's words are no neighbours"


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return {
        row.doc_id: row
        for row in toxicity.run_score_toxicity(spark, sample_dir).collect()
    }


def test_classifies_held_out_documents(sample_dir, sample_scores):
    for doc_id, row in sample_scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_rows(sample_dir, "labels")
    labelled_rows = [
        (sample_scores[label["doc_id"]], label["toxic"]) for label in labels
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row, label in labelled_rows
                if row.held_out and label == target_label
            ]
        )
        for target_label in (0, 1)
    )
    assert false_positive_rate <= 0.03 and recall >= 0.7


def test_held_out_labels_do_not_leak_into_training(
    spark, sample_dir, sample_scores, tmp_path
):
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels = read_corpus(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_corpus(spark, sample_dir).select("doc_id", "text").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scores = toxicity.run_score_toxicity(spark, str(tmp_path)).select("doc_id", "score")
    expected = {doc_id: row.score for doc_id, row in sample_scores.items()}
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-9)


@pytest.mark.usefixtures("large_table_plans")
def test_learns_spans_from_document_labels_and_detects_them_in_edge_case_rows(spark):
    rows = [
        (n, f"{prose(n, 24)} {INSULT * (n % 5 == 0)} {prose(n + 500, 24)}")
        for n in range(200)
    ]
    label_expr = f"contains(text, '{INSULT}') AS toxic"
    labelled_docs = documents(spark, [*rows, *EDGE_CASE_ROWS]).selectExpr(
        "*", label_expr
    )
    model = toxicity.fit_toxicity_model(labelled_docs)
    text = f"\N{TOOTH}\xa0 {prose(900, 6_000)}\n{INSULT.upper()}! {prose(901, 12)}"
    scored = toxicity.score_toxicity(
        make_adversarial_corpus(spark, [(1, text)]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    (flagged,) = (row for row in scored if row.score >= toxicity.THRESHOLD)
    assert [text[span.start : span.end] for span in flagged.spans] == [
        f"{INSULT.upper()}!"
    ]
    assert {row.score for row in scored if not row.text} == {0}


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_docs = documents(spark, [])
    model = toxicity.fit_toxicity_model(empty_docs.selectExpr("*", "true AS toxic"))
    assert (
        toxicity.score_toxicity(documents(spark, [(1, INSULT)]), model).first().score
        < 0.05
    )
    assert toxicity.score_toxicity(empty_docs, model).collect() == []


def test_scores_and_span_offsets_match_brute_force(spark):
    tagger = Tagger(np.random.default_rng(3).normal(0, 1, crf.FEATURE_SLOTS), -1.0, 1.2)
    texts = [" ".join(words(n, 1 + n % 9)) for n in range(30)]
    model = toxicity.ToxicityModel(tagger, (-3.0, 1.0, 0.5, 0.25, 0.1))
    scored = toxicity.score_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert any(len(row.spans) > 1 for row in scored)
    for row in scored:
        tokens = row.text.split()
        *lexical_weights, weights_for_next, weights_for_prev = tagger.weights[
            crf._feature_slots(pa.array(tokens))
        ]
        emissions = (
            sum(lexical_weights)
            + np.r_[0, weights_for_next[:-1]]
            + np.r_[weights_for_prev[1:], 0]
            + tagger.bias
        )
        tag_sequences = np.array(list(product((0, 1), repeat=len(tokens))))
        weights = np.exp(
            tag_sequences @ emissions
            + 1.2 * (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        )
        marginals = weights @ tag_sequences / weights.sum()
        toxic_count = marginals[marginals >= 0.1].sum()
        features = [
            1,
            *np.minimum(toxic_count, [1, 2, 4]),
            np.log1p(100 * toxic_count / len(tokens)),
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-np.dot(features, model.weights)))
        )
        masked = " ".join(
            ".#"[int(p >= 0.5)] * len(word) for word, p in zip(tokens, marginals)
        )
        matches = re.finditer("#+( #+)*", masked)
        assert [span[:2] for span in row.spans] == [match.span() for match in matches]


def test_null_labels_are_ignored_and_conflicting_labels_resolve_to_toxic(
    spark, tmp_path
):
    rows = [
        (n, f"{prose(n, 24)} {INSULT * (n % 5 == 0)} {prose(n + 500, 24)}")
        for n in range(200)
    ]
    labels = [
        (n, label) for n in range(200) for label in (0, None, int(n % 5 == 0))
    ] + [(None, 1)]
    documents(spark, [*rows, (None, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame(labels, ["doc_id", "toxic"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    flagged = toxicity.run_score_toxicity(spark, str(tmp_path)).filter("predicted = 1")
    assert sorted(row.doc_id for row in flagged.collect()) == list(range(0, 200, 5))
