"""Score documents for toxicity and locate toxic spans.

A conditional random field (CRF) is trained on word-level labels. When only document-level labels
are available, :func:`label_words` derives word labels from cues: words or stems that occur in many
distinct contexts in toxic documents and rarely in clean ones. A document's marginals sum to its
expected toxic word count, which a small logistic model converts to a score.
"""

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    count_if,
    crc32,
    explode,
    get,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from quarterbook.functions.arrays import chunk_array
from quarterbook.llm.batches import Words, as_numpy, text_batch_udf
from quarterbook.llm.crf import STEM_LENGTHS, Tagger
from quarterbook.llm.fitting import minimize, sigmoid
from quarterbook.llm.frames import sample_rows, broadcast_if_small, with_struct_fields
from quarterbook.llm.inputs import read_corpus
from quarterbook.operators.joins import join_dimension
from quarterbook.storage.workspace import materialized, temporary_tables

THRESHOLD = 0.3
PASSAGE_WORDS = 24
MAX_PASSAGES = 8_000
# Minimum fraction of a cue's occurrences that are in toxic documents, and maximum p-value for
# that fraction.
_CUE_PRECISION, _CUE_CHANCE = 0.6, 1e-6
# Ignore smaller marginals; otherwise thousands of harmless words would add up to a toxic one.
_MIN_MARGINAL = 0.1
# Prior weights for _document_features: one word with a marginal of 1 gives a score of 0.5.
_DEFAULT_CALIBRATION_WEIGHTS = (-4.0, 2.0, 2.0, 0.0, 0.0)
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def _normalize_words(texts: pa.Array) -> Words:
    """Split into lowercase words and trim surrounding punctuation, unless nothing would remain."""
    words = Words.of(texts)
    stripped = pc.replace_substring_regex(
        words.vocabulary, r"^[^\pL\pN]+|[^\pL\pM\pN]+$", ""
    )
    stripped = pc.if_else(pc.equal(stripped, ""), words.vocabulary, stripped)
    normalized = pc.utf8_lower(stripped).dictionary_encode()
    return Words(
        normalized.dictionary, as_numpy(normalized.indices)[words.codes], words.bounds
    )


def _to_word_lists(texts: pa.Array) -> pa.Array:
    words = _normalize_words(texts)
    return pa.ListArray.from_arrays(words.bounds, words.vocabulary.take(words.codes))


def _find_toxic_words(examples: DataFrame) -> DataFrame:
    """Return each distinct ``word`` that matches a cue. Duplicate toxic passages count once."""
    occurrences = examples.select(
        "toxic", "words", posexplode("words").alias("place", "word")
    )
    context_hash = xxhash64(
        *(get("words", col("place") + offset) for offset in (-1, 1))
    )
    counts = materialized(
        occurrences.groupBy("word").agg(
            count_distinct(when(col("toxic"), context_hash)).alias("toxic"),
            count_if(~col("toxic")).alias("clean"),
        )
    )
    toxic_total, clean_total = (
        counts.agg(F.sum("toxic"), F.sum("clean")).fillna(0).first()
    )
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)

    stems = (
        concat(lit(f"{size} "), substring("word", 1, size)) for size in STEM_LENGTHS
    )
    candidates = counts.withColumn("cue", explode(array("word", *stems)))
    toxic, clean = F.sum("toxic"), F.sum("clean")
    rate = toxic / (toxic + clean)
    # Chernoff bound on the binomial tail. Spark returns null for log(0).
    neg_log_p = toxic * log(rate / base_rate) + zeroifnull(
        clean * log((1 - rate) / (1 - base_rate))
    )
    is_cue = (rate >= _CUE_PRECISION) & (neg_log_p >= -math.log(_CUE_CHANCE))
    cues = materialized(
        candidates.groupBy("cue").agg(is_cue.alias("is_cue")).filter("is_cue")
    )
    return (
        join_dimension(candidates, cues, ["cue"], "left_semi").select("word").distinct()
    )


def label_words(labelled: DataFrame) -> DataFrame:
    """Derive passages of ``words`` and ``tags`` from documents with ``text`` and boolean ``toxic``.

    Only words in toxic documents are tagged. Rows with a null label or no words are ignored.
    """
    words = text_batch_udf(_to_word_lists, "array<string>")("text").alias("words")
    examples = materialized(
        labelled.filter(col("toxic").isNotNull()).select("toxic", words)
    )
    lexicon = materialized(_find_toxic_words(examples)).withColumn("tag", lit(True))

    passages = examples.select(
        "toxic", explode(chunk_array("words", PASSAGE_WORDS)).alias("words")
    )
    negative_tags = array_repeat(lit(False), F.size("words"))
    clean = passages.filter(~col("toxic")).select("words", negative_tags.alias("tags"))
    toxic = passages.filter("toxic").select(xxhash64("words").alias("passage"), "words")
    occurrences = toxic.select("passage", posexplode("words").alias("place", "word"))
    tagged_word = struct("place", "word", col("tag").isNotNull().alias("tag"))
    ordered_words = sort_array(collect_set(tagged_word))
    tagged = (
        join_dimension(occurrences, lexicon, ["word"])
        .groupBy("passage")
        .agg(ordered_words.alias("uses"))
    )
    return clean.union(tagged.select("uses.word", "uses.tag"))


def fit_tagger(tagged: DataFrame, max_passages: int = MAX_PASSAGES) -> Tagger:
    """Fit the CRF on rows of lowercase ``words`` and their boolean ``tags``.

    At most ``max_passages`` distinct rows are collected, up to half of them with a positive tag.
    """
    tagged = materialized(
        tagged.select("words", "tags").filter(F.size("words") == F.size("tags"))
    )
    has_tag = coalesce(array_contains("tags", True), lit(False))
    positive, negative = (
        sample_rows(tagged.filter(cond), max_passages // 2, "words")
        for cond in (has_tag, ~has_tag)
    )
    table = positive.union(negative).toArrow()
    tags = as_numpy(pc.list_flatten(table["tags"]).fill_null(False)).astype(bool)
    return Tagger.fit(Words.of_lists(table["words"].combine_chunks()), tags)


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build one row of calibration features per text.

    Features are an intercept, the expected toxic word count capped at 1, 2 and 4, and the log
    density of toxic words.
    """
    expected_count = words.totals(np.where(marginals >= _MIN_MARGINAL, marginals, 0))
    log_density = np.log1p(100 * expected_count / np.maximum(words.counts, 1))
    capped_counts = (np.minimum(expected_count, cap) for cap in (1, 2, 4))
    return np.column_stack([np.ones(len(expected_count)), *capped_counts, log_density])


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the calibration weights that map its marginals to document log odds."""

    tagger: Tagger
    weights: tuple[float, ...] = _DEFAULT_CALIBRATION_WEIGHTS


def calibrate(tagger: Tagger, labelled: DataFrame) -> ToxicityModel:
    """Fit the logistic calibration weights on documents with ``text`` and ``toxic``.

    Only a histogram of the rounded features, at most a few thousand bins, is collected.
    """
    broadcast_tagger = labelled.sparkSession.sparkContext.broadcast(tagger)

    def compute_rounded_features(texts: pa.Array) -> list[np.ndarray]:
        words = _normalize_words(texts)
        return list(
            _document_features(words, broadcast_tagger.value.marginals(words)).round(1)
        )

    bin_key = text_batch_udf(compute_rounded_features, "array<double>")("text").alias(
        "cell"
    )
    bins = (
        labelled.select("toxic", bin_key)
        .dropna()
        .groupBy("toxic", "cell")
        .count()
        .toArrow()
    )
    features = as_numpy(pc.list_flatten(bins["cell"])).reshape(
        -1, len(_DEFAULT_CALIBRATION_WEIGHTS)
    )
    labels = as_numpy(bins["toxic"])
    counts = as_numpy(bins["count"])

    def cross_entropy(weight_delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ (_DEFAULT_CALIBRATION_WEIGHTS + weight_delta)
        loss = counts @ (np.logaddexp(0, logits) - labels * logits)
        return loss, (counts * (sigmoid(logits) - labels)) @ features

    weight_delta = minimize(cross_entropy, len(_DEFAULT_CALIBRATION_WEIGHTS), ridge=1.0)
    return ToxicityModel(tagger, tuple(_DEFAULT_CALIBRATION_WEIGHTS + weight_delta))


def fit_toxicity_model(
    labelled: DataFrame, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Label words, fit the tagger and calibrate it, given ``text`` and a boolean ``toxic``."""
    with temporary_tables():
        labelled = materialized(labelled.select("text", "toxic"))
        return calibrate(fit_tagger(label_words(labelled), max_passages), labelled)


def _extract_spans(
    text: pa.Scalar, marginals: np.ndarray
) -> list[tuple[int, int, float]]:
    runs = np.flatnonzero(
        np.diff(marginals >= 0.5, prepend=False, append=False)
    ).reshape(-1, 2)
    if not len(runs):
        return []
    offsets = [word.span() for word in _WORD_PATTERN.finditer(text.as_py())]
    return [
        (offsets[i][0], offsets[j - 1][1], marginals[i:j].max().round(10))
        for i, j in runs
    ]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and an array of toxic ``spans``.

    A span is a run of words that each have a toxic probability of at least 0.5. It has a ``start``
    and an exclusive ``end`` in code points, and the maximum ``probability`` of its words.

    Scores depend only on the text, so duplicate rows and null ids are scored normally. Texts that
    are null or have no words score 0, and long texts are not truncated. Other columns are preserved
    unless an output column has the same name. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, object]:
        words = _normalize_words(texts)
        marginals = broadcast_model.value.tagger.marginals(words)
        scores = sigmoid(
            _document_features(words, marginals) @ broadcast_model.value.weights
        ) * (words.counts > 0)
        spans = list(map(_extract_spans, texts, words.by_text(marginals)))
        # Round because floating-point error depends on a text's position in its batch.
        return {"score": scores.round(10), "spans": spans}

    schema = (
        "score double, spans array<struct<start: int, end: int, probability: double>>"
    )
    return with_struct_fields(docs, text_batch_udf(score_batch, schema)("text"))


def run_score_toxicity(
    spark: SparkSession, data_dir: str, max_training_rows: int = 6_000
) -> DataFrame:
    """Score every document for toxicity and list its toxic spans.

    A quarter of the ids are ``held_out``, and their labels are never used. Training samples at most
    ``max_training_rows`` of the other labelled ids. An id with conflicting labels counts as toxic.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    hash_bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    is_held_out = hash_bucket.eqNullSafe(2)
    valid_labels = read_corpus(spark, data_dir, "labels").dropna(
        subset=["doc_id", "toxic"]
    )
    is_toxic = bool_or(col("toxic").cast("boolean")).alias("toxic")
    labels = valid_labels.filter(~is_held_out).groupBy("doc_id").agg(is_toxic)
    sampled = broadcast_if_small(
        materialized(sample_rows(labels, max_training_rows, "doc_id"))
    )
    model = fit_toxicity_model(docs.join(sampled, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "spans",
    )
