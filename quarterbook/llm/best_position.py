"""Top-k retrieval over one index segment, using the Best Position Algorithm with direct access.

See Akbarinia, Pacitti and Valduriez, "Best Position Algorithms for Top-k Queries" (VLDB 2007).
Scoring a document marks it as seen in every posting list of the query. A list's best position is
the end of its contiguous prefix of seen positions, which may be far past the last position read.
Direct access resumes from there, so no position is read twice, and the impacts just after the best
positions give an upper bound on the score of any unseen document.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Direct accesses per posting list in the first step. The step size then grows by 50% each time.
_FIRST_STEP = 4
# Common terms occur in at least 1 in N documents, which bounds the dense table's cells per posting.
_COMMON_TERM_DIVISOR = 8


class TopKResult(NamedTuple):
    """The top documents in rank order, their scores, and the number of documents scored."""

    docs: np.ndarray
    scores: np.ndarray
    n_scored: int


def _concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    offsets = (stops - sizes.cumsum()).repeat(sizes)
    return offsets + np.arange(len(offsets))


def _sort_by_impact_desc(
    terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(terms * (int(impacts.max()) + 1) - impacts)
    return docs[order], impacts[order]


class ImpactLists:
    """Posting lists sorted by descending impact, plus a dense impact table for common terms.

    Expects one posting per (term, document) pair. Both ids are zero-based; term ids have no gaps.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self._docs, self._impacts = _sort_by_impact_desc(terms, docs, impacts)
        doc_freqs = np.bincount(terms)
        self._n_docs = int(docs.max()) + 1
        self._list_bounds = np.r_[0, np.cumsum(doc_freqs)]
        is_common = doc_freqs * _COMMON_TERM_DIVISOR >= self._n_docs
        # Rare terms all map to row 0, which is never read, so their postings need no filtering.
        self._row_of = np.cumsum(is_common, dtype=np.int32) * is_common
        self._common = np.zeros((self._row_of.max() + 1, self._n_docs), impacts.dtype)
        self._common[self._row_of[terms], docs] = impacts

    def _scorer(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a random-access function that computes full document scores for one query.

        Common terms are looked up per document. Rare terms' short posting lists are summed once.
        """
        is_common = self._row_of[terms] > 0
        rows = self._row_of[terms[is_common], None]
        row_weights = weights[is_common]
        starts = self._list_bounds[terms[~is_common]]
        stops = self._list_bounds[terms[~is_common] + 1]
        positions = _concat_ranges(starts, stops)
        rare_scores = np.zeros(self._n_docs, np.int64)
        weighted_impacts = (
            weights[~is_common].repeat(stops - starts) * self._impacts[positions]
        )
        np.add.at(rare_scores, self._docs[positions], weighted_impacts)

        def score(docs: np.ndarray) -> np.ndarray:
            # Unlike a matrix product, einsum avoids a 64-bit copy of the impacts.
            return rare_scores[docs] + np.einsum(
                "t,td->d", row_weights, self._common[rows, docs]
            )

        return score

    def _skip_seen(
        self, heads: np.ndarray, ends: np.ndarray, unseen: np.ndarray
    ) -> np.ndarray:
        """Advance each list's head to its first unseen position, just after its best position."""
        heads, active, lookahead = heads.copy(), np.arange(len(heads)), 16
        while len(active):
            window = heads[active, None] + np.arange(lookahead)
            is_stop = unseen.take(self._docs.take(window, mode="clip")) | (
                window >= ends[active, None]
            )
            done = is_stop.any(axis=1)
            heads[active] += np.where(done, is_stop.argmax(axis=1), lookahead)
            active, lookahead = active[~done], lookahead * 4
        return heads

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> TopKResult:
        """Return the top ``k`` documents scoring at least ``min_score``, breaking ties by id.

        A score is the sum of weight times impact, and weights must be positive. The search stops
        early only when the upper bound is strictly below the kth score, because an unseen document
        with an equal score could still win the tie-break.
        """
        score = self._scorer(terms, weights)
        unseen = np.ones(self._n_docs, bool)
        heads = self._list_bounds[terms]
        ends = self._list_bounds[terms + 1]
        docs = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        step, n_scored = _FIRST_STEP, 0
        while len(heads) and weights @ self._impacts[heads] >= min_score:
            stops = np.minimum(heads + step, ends)
            accessed = np.zeros(self._n_docs, bool)
            accessed[self._docs[_concat_ranges(heads, stops)]] = True
            new_docs = np.flatnonzero(accessed & unseen)
            unseen[new_docs] = False
            docs = np.concatenate([docs, new_docs])
            scores = np.concatenate([scores, score(new_docs)])
            eligible = np.flatnonzero(scores >= min_score)
            top_indices = eligible[np.lexsort((docs[eligible], -scores[eligible]))[:k]]
            docs = docs[top_indices]
            scores = scores[top_indices]
            if len(docs) == k:
                min_score = scores[-1]
            heads = self._skip_seen(stops, ends, unseen)
            active = heads < ends
            heads = heads[active]
            ends = ends[active]
            weights = weights[active]
            step = step + step // 2
            n_scored = n_scored + len(new_docs)
        return TopKResult(docs, scores, n_scored)
