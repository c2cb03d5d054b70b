"""A weakly supervised quality classifier trained on heuristic votes instead of manual labels.

1. Each labelling function votes on each document: good, bad or abstain.
2. Expectation-maximisation estimates each function's accuracy from vote agreement (Dawid and
   Skene, 1979). It needs only the corpus-wide count of each vote pattern.
3. The posteriors are soft labels for a logistic regression on hashed words and word shapes, which
   can also score documents where the labelling functions abstain or disagree.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quarterbook.llm.batches import (
    to_list_array,
    as_numpy,
    hash_texts,
    text_batch_udf,
    mix64,
)
from quarterbook.llm.fitting import FEATURE_SLOTS, minimize, sigmoid
from quarterbook.llm.frames import sample_rows
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.measures import SYMBOLS, Measures

# A labelling function returns 1 (good), -1 (bad) or 0 (abstain) for each text in a batch.
LabellingFunction = Callable[[Measures], np.ndarray]

# The accuracy prior is 7 correct votes out of 10, which breaks the symmetry between the classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 7, 10
# Patterns for the binary features that make up a word's shape.
_WORD_SHAPE_PATTERNS = (
    r"\p{Ll}",
    r"^\p{Lu}",
    r"\pN",
    r"[.?]$",
    r"[,;:]$",
    r"!",
    r"[^\pL\pN.,;:?!]",
)


def _vote(is_bad: np.ndarray, is_good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(is_bad, -1, is_good).astype(np.int8)


def _label_by_sentence_breaks(m: Measures) -> np.ndarray:
    ends_sentence = m.words_like(r"\p{Ll}[.?!]$")
    is_capitalized = m.words_like(r"^\p{Lu}")
    ratio = m.share(m.words.previous(ends_sentence) & is_capitalized)
    return _vote((m.n_words >= 50) & (ratio < 0.015), (ratio >= 0.03) & (ratio <= 0.3))


def _label_by_plain_words(m: Measures) -> np.ndarray:
    not_repeat = m.words.previous(m.words.codes + 1) != m.words.codes + 1
    plain_ratio = m.share(m.words_like(r"^\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$") & not_repeat)
    return _vote(plain_ratio < 0.65, (m.n_words >= 10) & (plain_ratio > 0.85))


def _label_by_function_words(m: Measures) -> np.ndarray:
    is_short = m.words_like(r"^\p{Ll}{1,3}$")
    function_word_ratio = m.share(is_short & ~m.words.previous(is_short))
    return _vote(function_word_ratio < 0.06, function_word_ratio > 0.12)


def _label_by_repetition(m: Measures) -> np.ndarray:
    codes = m.words.codes + 1
    repeat_ratio = m.share(m.words.previous(m.words.previous(codes)) == codes)
    return _vote(repeat_ratio > 0.2)


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "sentences": _label_by_sentence_breaks,
    "plain_words": _label_by_plain_words,
    "function_words": _label_by_function_words,
    "variety": _label_by_repetition,
    "length": lambda m: _vote(m.n_words < 10, m.n_words >= 200),
    "repetition": lambda m: _vote(m.n_repeat_words > 0.3 * m.n_words),
    "markup": lambda m: _vote(m.share(m.words_like(f"[{SYMBOLS}]|!!")) > 0.1),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior for the good class and each labelling function's accuracy when not abstaining."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        prior_logit = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_logit + votes @ np.log(self.accuracies / (1 - self.accuracies))
        )


def _votes_column(labellers: Mapping[str, LabellingFunction]) -> Column:
    def compute_votes(texts: pa.Array) -> list[np.ndarray]:
        measures = Measures(texts)
        return list(
            np.column_stack([labeller(measures) for labeller in labellers.values()])
        )

    return text_batch_udf(compute_votes, "array<tinyint>")("text").alias("votes")


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return as_numpy(pc.list_flatten(table["votes"])).reshape(-1, n_labellers)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, n_iter: int = 200
) -> LabelModel:
    """Fit the label model by EM, given the patterns in ``votes`` and their ``counts``."""
    model = LabelModel(0.5, np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES))
    for _ in range(n_iter):
        n_good = counts * model.posterior(votes)
        n_correct = n_good @ (votes > 0) + (counts - n_good) @ (votes < 0)
        accuracies = (n_correct + _PRIOR_RIGHT) / (counts @ (votes != 0) + _PRIOR_VOTES)
        model = LabelModel((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
    return model


def fit_label_model(
    docs: DataFrame, labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS
) -> LabelModel:
    """Estimate accuracies from all documents, collecting at most ``3 ** len(labellers)`` rows."""
    patterns = docs.select(_votes_column(labellers)).groupBy("votes").count().toArrow()
    return estimate_accuracies(
        _vote_matrix(patterns, len(labellers)), as_numpy(patterns["count"])
    )


def _feature_slots(measures: Measures) -> list[np.ndarray]:
    """Hash three features per word: lowercase form, shape bigram and document length bucket."""
    words = measures.words
    word_hashes = hash_texts(pc.utf8_lower(words.vocabulary))[words.codes]
    prev_hashes = words.previous(word_hashes)
    shape_flags = [
        *map(measures.words_like, _WORD_SHAPE_PATTERNS),
        prev_hashes == word_hashes,
        words.previous(prev_hashes) == word_hashes,
    ]
    shapes = sum(flag.astype(np.uint16) << bit for bit, flag in enumerate(shape_flags))
    shape_bigrams = shapes.astype(np.uint64) << 16 | words.previous(shapes)
    length_buckets = (2 * np.log2(words.counts + 1)).astype(np.uint64) << 32
    hashes = (word_hashes, mix64(shape_bigrams), mix64(length_buckets)[words.owners])
    return [(values % FEATURE_SLOTS).astype(np.int32) for values in hashes]


def _sparse_features(texts: pa.Array) -> dict[str, pa.Array]:
    """Return a sparse feature vector per text, with counts normalized by its word count."""
    measures = Measures(texts)
    keys = [
        measures.words.owners * FEATURE_SLOTS + slots
        for slots in _feature_slots(measures)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, slots = np.divmod(keys, FEATURE_SLOTS)
    values = (counts / measures.n_words[rows]).astype(np.float32)
    return {
        "slots": to_list_array(slots, rows, len(texts)),
        "values": to_list_array(values, rows, len(texts)),
    }


def fit_quality_scorer(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_rows: int = 4_000,
) -> np.ndarray:
    """Train the classifier on soft labels and return one weight per feature slot.

    The label model is fitted on all documents. The weights are fitted on at most
    ``max_training_rows`` of them, sampled by ID. If no document contains words, all weights are 0.
    """
    label_model = fit_label_model(docs, labellers)
    sample = sample_rows(docs.select("doc_id", "text"), max_training_rows, "doc_id")
    features = text_batch_udf(
        _sparse_features, "slots array<int>, values array<float>"
    )("text")
    featurized = sample.select(_votes_column(labellers), features.alias("features"))
    table = featurized.select("votes", "features.*").toArrow().combine_chunks()

    targets = label_model.posterior(_vote_matrix(table, len(labellers)))
    rows = as_numpy(pc.list_parent_indices(table["slots"]))
    values = as_numpy(pc.list_flatten(table["values"]))
    used_slots, columns = np.unique(
        as_numpy(pc.list_flatten(table["slots"])), return_inverse=True
    )

    def cross_entropy(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns] * values, len(targets))
        errors = sigmoid(logits) - targets
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return loss, np.bincount(columns, errors[rows] * values, len(used_slots))

    weights = np.zeros(FEATURE_SLOTS, np.float32)
    weights[used_slots] = minimize(cross_entropy, len(used_slots), ridge=0.02)
    return weights


def score_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``kept`` flag for scores at or above ``threshold``.

    The score depends only on the row's text, so duplicate rows and null IDs are scored normally.
    Text that is null or has no words scores 0, and long text is never truncated. Other columns pass
    through unless an output column has the same name. Empty input yields an empty result.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score_batch(texts: pa.Array) -> np.ndarray:
        measures = Measures(texts)
        word_scores = sum(
            broadcast_weights.value[slots] for slots in _feature_slots(measures)
        )
        return np.where(measures.n_words > 0, sigmoid(measures.share(word_scores)), 0.0)

    scored = docs.withColumn(
        "quality_score", text_batch_udf(score_batch, "double")("text")
    )
    return scored.withColumn("kept", col("quality_score") >= threshold)


def run_classify_quality(
    spark: SparkSession, data_dir: str, max_training_rows: int = 4_000
) -> DataFrame:
    """Train a weakly supervised quality classifier and score every document."""
    docs = read_corpus(spark, data_dir)
    weights = fit_quality_scorer(docs, max_training_rows=max_training_rows)
    return score_quality(docs, weights).select("doc_id", "quality_score", "kept")
