"""Rule-based quality filtering as a short-circuit cascade.

Evaluation stops at the first rejection, so each rule sees only documents that passed the earlier
rules. Rules are profiled on a sample and ordered by rejections per CPU second, which minimizes cost
for independent rules. The order never changes which documents are kept.
"""

import copy
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, posexplode, struct

from quarterbook.llm.batches import as_numpy, text_batch_udf
from quarterbook.llm.frames import with_struct_fields
from quarterbook.llm.inputs import read_corpus
from quarterbook.llm.measures import Measures

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a rejection mask for a batch of texts."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's rejection rate and CPU time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    seconds: float

    @property
    def rejections_per_second(self) -> float:
        """Rejections per CPU second; rules with higher values run earlier in the cascade."""
        return self.rejection_rate / self.seconds if self.seconds else 0.0


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 10)
REPETITIVE = Rule("repetitive", lambda m: 100 * m.n_repeat_words > 20 * m.n_words)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "symbols", lambda m: 100 * m.n_symbols > 4 * as_numpy(pc.utf8_length(m.texts))
    ),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule(
        "word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 14 * m.n_words),
    ),
    Rule(
        "shouting", lambda m: m.share(m.words_like(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$")) > 0.4
    ),
    Rule("few_letters", lambda m: m.share(m.words_like(r"^\PL+$")) > 0.3),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2_000,
    statistics: Sequence[str] = (),
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_size`` documents, returning the most efficient first.

    Rules are timed independently, excluding word splitting and ``statistics``, which are computed
    regardless of rule order. Ties keep their input order, and all rules tie on empty input.
    """

    def profile_batch(texts: pa.Array) -> list[list[tuple[float, float]]]:
        trials, cached_measures = [], Measures(texts)
        for name in ("words", *statistics):
            getattr(cached_measures, name)
        for rule in rules:
            start_time = time.process_time()
            rejected = rule.rejects(copy.copy(cached_measures))
            seconds = (time.process_time() - start_time) / len(texts)
            trials.append([(float(is_rejected), seconds) for is_rejected in rejected])
        return [[trial[row] for trial in trials] for row in range(len(texts))]

    sample = docs.select("text").sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    trial = text_batch_udf(
        profile_batch, "array<struct<rejected: double, seconds: double>>"
    )("text")
    trials = sample.select(trial.alias("trials")).select(posexplode("trials"))
    means = trials.groupBy("pos").agg(avg("col.rejected"), avg("col.seconds")).collect()
    metrics = {rule_idx: values for rule_idx, *values in means}
    profiles = (
        RuleProfile(rule, *metrics.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    )
    return sorted(profiles, key=lambda profile: -profile.rejections_per_second)


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], statistics: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule to reject the document.

    The requested ``statistics`` from :class:`Measures` are added to all rows, even rejected ones.
    """

    def evaluate_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        measures = Measures(texts)
        result = {name: getattr(measures, name) for name in statistics}
        rejected_by = np.full(len(texts), None, object)
        remaining_rows = np.arange(len(texts))
        for rule in rules:
            if len(remaining_rows) and (rejected := rule.rejects(measures)).any():
                rejected_by[remaining_rows[rejected]] = rule.name
                remaining_rows, measures = remaining_rows[~rejected], measures.only(
                    ~rejected
                )
        return {
            **result,
            "rejected_by": rejected_by,
            "kept": np.equal(rejected_by, None),
        }

    columns = [
        *(f"{name} bigint" for name in statistics),
        "rejected_by string",
        "kept boolean",
    ]
    return with_struct_fields(
        docs, text_batch_udf(evaluate_batch, ", ".join(columns))("text")
    )


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, statistics: Sequence[str] = ()
) -> DataFrame:
    """Order the rules by profiling a sample, then run :func:`apply_cascade` without a shuffle.

    The result depends only on the row's text, so duplicate rows and null IDs are evaluated
    normally. Null text is treated as empty and is rejected by the default rules. Rule order depends
    on timings, so ``rejected_by`` can vary between runs for documents that fail several rules. Long
    text is never truncated. Other columns pass through unless an output column has the same name.
    Empty input yields an empty result.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(docs, rules, statistics=statistics)
    ]
    return apply_cascade(docs, ordered_rules, statistics)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", struct("*").alias("document")), rules
    )
    return evaluated.filter("kept").select("document.*")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    evaluated = evaluate_quality(read_corpus(spark, data_dir), statistics=STATISTICS)
    # These two rules only do arithmetic on statistics, so they also work on DataFrame columns.
    base_failed = TOO_SHORT.rejects(evaluated) | REPETITIVE.rejects(evaluated)
    return evaluated.select(
        "doc_id", *STATISTICS, base_failed.alias("base_failed"), "kept"
    )
