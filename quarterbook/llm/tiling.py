"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from quarterbook.llm.batches import rolling_hashes


class Tile(NamedTuple):
    """A match of ``length`` tokens between an item and a text, with its start offset in each."""

    item_start: int
    text_start: int
    length: int


def _unmarked_windows(
    tokens: np.ndarray, free: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the start offsets and hashes of the windows that contain no marked tokens."""
    hashes = rolling_hashes(tokens, width)
    marked_cumsum = np.r_[0, np.cumsum(~free)]
    starts = np.flatnonzero(marked_cumsum[width:] == marked_cumsum[: len(hashes)])
    return starts, hashes[starts]


def _maximal_matches(
    item: np.ndarray,
    text: np.ndarray,
    item_free: np.ndarray,
    text_free: np.ndarray,
    width: int,
) -> Iterator[Tile]:
    """Yield unmarked matches of at least ``width`` tokens that can't be extended at either end."""
    item_starts, item_hashes = _unmarked_windows(item, item_free, width)
    if not len(item_starts):
        return
    starts_by_hash = defaultdict(list)
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        starts_by_hash[window_hash].append(start)
    text_starts, text_hashes = _unmarked_windows(text, text_free, width)
    hits = np.isin(text_hashes, item_hashes)
    for j, window_hash in zip(text_starts[hits].tolist(), text_hashes[hits].tolist()):
        for i in starts_by_hash[window_hash]:
            if (
                i
                and j
                and item_free[i - 1]
                and text_free[j - 1]
                and item[i - 1] == text[j - 1]
            ):
                continue
            max_length = min(len(item) - i, len(text) - j)
            item_idx = slice(i, i + max_length)
            text_idx = slice(j, j + max_length)
            matched = (
                (item[item_idx] == text[text_idx])
                & item_free[item_idx]
                & text_free[text_idx]
            )
            length = max_length if matched.all() else int(matched.argmin())
            if length >= width:
                yield Tile(i, j, length)


def greedy_tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Tile an item's token hashes against a text's by repeatedly taking the longest unmarked match.

    Tiles never overlap and may appear in any order in the text. Ties in length are broken by the
    lowest item offset, then the lowest text offset.
    """
    item_free = np.ones(len(item), bool)
    text_free = np.ones(len(text), bool)
    tiles = []
    width = max(min(len(item), len(text)), min_match)
    while True:
        matches = sorted(_maximal_matches(item, text, item_free, text_free, width))
        if not matches and width == min_match:
            return tiles
        if not matches:
            width = max(width // 2, min_match)
        max_length = max((match.length for match in matches), default=0)
        for i, j, length in matches:
            item_idx = slice(i, i + length)
            text_idx = slice(j, j + length)
            if (
                length == max_length
                and item_free[item_idx].all()
                and text_free[text_idx].all()
            ):
                item_free[item_idx] = text_free[text_idx] = False
                tiles.append(Tile(i, j, length))


def _merge_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent ranges and return them as (start, stop) rows."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > stops[:-1]
    return np.column_stack([starts[is_new_range], stops[np.roll(is_new_range, -1)]])


class TextSeedIndex:
    """An index of a text's seeds (hashes of ``min_match`` tokens) for tiling many items.

    The cost per item is not determined by the length of the text.
    """

    def __init__(self, tokens: np.ndarray, min_match: int):
        self._tokens, self._min_match = tokens, min_match
        seeds = rolling_hashes(tokens, min_match)
        self._places = seeds.argsort()
        self._seeds = seeds[self._places]
        self._stock: dict[bytes, np.ndarray] = {}

    def _starts_of(self, seeds: np.ndarray) -> np.ndarray:
        bounds = (
            self._seeds.searchsorted(np.unique(seeds), side)
            for side in ("left", "right")
        )
        return np.concatenate(
            [self._places[:0], *(self._places[lo:hi] for lo, hi in zip(*bounds))]
        )

    def _stock_stretches(self, seeds: np.ndarray, copies: int) -> np.ndarray:
        """Return the spans covered by ``seeds``, keeping the first ``copies`` of identical ones."""
        if (cache_key := np.unique(seeds).tobytes()) not in self._stock:
            starts = self._starts_of(seeds)
            span_counts = Counter()
            ranked_spans = []
            for start, stop in _merge_ranges(starts, starts + self._min_match).tolist():
                span_bytes = self._tokens[start:stop].tobytes()
                ranked_spans.append((span_counts[span_bytes], start, stop))
                span_counts[span_bytes] += 1
            self._stock[cache_key] = (
                np.array(sorted(ranked_spans), np.int64).reshape(-1, 3).T.copy()
            )
        ranked_spans = self._stock[cache_key]
        return ranked_spans[1:, : np.searchsorted(ranked_spans[0], copies)].T

    def tiles(self, item: np.ndarray, common_starts: Sequence[int] = ()) -> list[Tile]:
        """Return the same tiles as :func:`greedy_tiles`, searching only candidate text spans.

        A tile containing an item-specific seed lies within ``len(item)`` tokens of that seed. A
        tile made up only of the common seeds at ``common_starts`` uses the earliest unmarked
        occurrence of its tokens, and the item can mark at most ``len(item)`` such occurrences.
        """
        seeds = rolling_hashes(item, self._min_match)
        common_starts = list(common_starts)
        specific_hits = self._starts_of(np.delete(seeds, common_starts))
        windows = np.clip(
            specific_hits[:, None] + [-len(item), len(item)], 0, len(self._tokens)
        )
        ranges = np.concatenate(
            [windows, self._stock_stretches(seeds[common_starts], len(item))]
        )
        # End each span with a sentinel token that appears in no item.
        positions = [np.r_[start:stop, -1] for start, stop in _merge_ranges(*ranges.T)]
        positions = np.concatenate([[-1], *positions])
        excerpt = np.zeros(len(positions), np.uint64)
        excerpt[positions >= 0] = self._tokens[positions[positions >= 0]]
        tiles = greedy_tiles(item, excerpt, self._min_match)
        return [
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        ]
