"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

A tag sequence's score is the sum of the tagged words' emission scores, plus the transition weight
``cohesion`` for each adjacent pair of tagged words. With two tags, other transition weights are
redundant. A word's emission score is a bias plus the weights of its hashed features: the word
itself, its stems, and the previous and next words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.batches import Words, as_numpy, hash_texts, mix64
from quarterbook.llm.fitting import FEATURE_SLOTS, minimize

STEM_LENGTHS = (3, 4, 5, 6, 7)
_SCORE_LIMIT = 50


def _compose_transitions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply 2 x 2 matrices stacked along the last axis, normalizing to avoid overflow."""
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    return product / product.sum(axis=(0, 1))


def _prefix_odds(transitions: np.ndarray) -> np.ndarray:
    """Compute the forward odds of the tag before each transition, starting from untagged.

    Uses a vectorized prefix scan: each recursion composes adjacent transitions to halve the chain.
    """
    count = transitions.shape[-1]
    odds = np.zeros(count)
    if count > 1:
        evens = transitions[..., ::2]
        composed = np.ones(evens.shape)
        composed[..., : count // 2] = _compose_transitions(
            evens[..., : count // 2], transitions[..., 1::2]
        )
        odds[::2] = _prefix_odds(composed)
        next_states = evens[0] + odds[::2] * evens[1]
        odds[1::2] = (next_states[1] / next_states[0])[: count // 2]
    return odds


def _forward(emission_odds: np.ndarray, pair_factors: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which earlier words scale each word's tag odds."""
    ones = np.ones(len(emission_odds))
    prev_odds = _prefix_odds(
        np.array([[ones, emission_odds], [ones, emission_odds * pair_factors]])
    )
    return (1 + pair_factors * prev_odds) / (1 + prev_odds)


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, cohesion: float
) -> tuple[np.ndarray, float, float]:
    """Return word marginals, the expected number of tagged pairs, and the log partition function.

    Multiple texts can be concatenated: ``has_previous`` is false at the first word of each.
    """
    emission_odds = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))
    pair_factors = np.where(
        has_previous, np.exp(np.clip(cohesion, -_SCORE_LIMIT, _SCORE_LIMIT)), 1.0
    )
    forward_odds = emission_odds * _forward(emission_odds, pair_factors)
    odds = (
        forward_odds
        * _forward(emission_odds[::-1], np.roll(pair_factors, -1)[::-1])[::-1]
    )
    marginals = odds / (1 + odds)
    prev_odds = pair_factors[1:] * forward_odds[:-1]
    expected_pairs = np.sum(
        marginals[1:] * prev_odds / (1 + prev_odds), where=has_previous[1:]
    )
    return marginals, expected_pairs, np.log1p(forward_odds).sum()


def _feature_slots(vocabulary: pa.Array) -> np.ndarray:
    """Return hashed feature indices, with one row per feature and one column per vocabulary word.

    The last two rows are context features, applied to the word's neighbours.
    """
    hashes = [hash_texts(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        hashes.append(
            mix64(hash_texts(stems.dictionary) + length)[as_numpy(stems.indices)]
        )
    hashes += [mix64(hashes[0] + salt) for salt in (1, 2)]
    return (np.array(hashes) % FEATURE_SLOTS).astype(np.int32)


def _continues(words: Words) -> np.ndarray:
    return words.previous(np.ones(len(words.codes), bool))


def _neighbour_values(
    words: Words, to_lag: np.ndarray, to_lead: np.ndarray
) -> list[np.ndarray]:
    """Return ``to_lag`` at the previous word and ``to_lead`` at the next; zero at text edges."""
    return [words.previous(to_lag), np.roll(to_lead * _continues(words), -1)]


def _word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum the feature weights for each word. ``weights`` has the :func:`_feature_slots` layout."""
    context_scores = sum(_neighbour_values(words, *weights[-2:, words.codes]))
    return weights[:-2].sum(axis=0, dtype=float)[words.codes] + context_scores


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF model."""

    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its full text."""
        scores = (
            _word_scores(words, self.weights[_feature_slots(words.vocabulary)])
            + self.bias
        )
        return forward_backward(scores, _continues(words), self.cohesion)[0]

    @classmethod
    def fit(cls, words: Words, tags: np.ndarray, ridge: float = 0.1) -> "Tagger":
        """Fit by maximizing the likelihood of ``tags``. With no positive tags, none is predicted."""
        weights = np.zeros(FEATURE_SLOTS, np.float32)
        if not tags.any():
            return cls(weights, -_SCORE_LIMIT, 0.0)
        slots = _feature_slots(words.vocabulary)
        used_slots, param_indices = np.unique(slots.ravel(), return_inverse=True)
        has_previous = _continues(words)
        observed_pairs = np.sum(tags & words.previous(tags))

        def negative_log_likelihood(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias, cohesion = params[-2:]
            scores = (
                _word_scores(words, params[param_indices].reshape(slots.shape)) + bias
            )
            scores = np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT)
            marginals, expected_pairs, log_partition = forward_backward(
                scores, has_previous, cohesion
            )
            errors = marginals - tags
            word_errors, prev_errors, next_errors = (
                np.bincount(words.codes, word_values, len(words.vocabulary))
                for word_values in (errors, *_neighbour_values(words, errors, errors))
            )
            feature_grad = np.r_[
                np.tile(word_errors, len(slots) - 2), next_errors, prev_errors
            ]
            weight_grad = np.bincount(param_indices, feature_grad, len(used_slots))
            loss = log_partition - scores[tags].sum() - cohesion * observed_pairs
            return (
                loss,
                np.r_[weight_grad, errors.sum(), expected_pairs - observed_pairs],
            )

        fitted_params = minimize(negative_log_likelihood, len(used_slots) + 2, ridge)
        weights[used_slots] = fitted_params[:-2]
        return cls(weights, *fitted_params[-2:])
