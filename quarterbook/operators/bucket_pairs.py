"""Executor side of the Jaccard self-join: generate candidate pairs within shuffled buckets.

Buckets are split recursively on the next shared token while that reduces the cost. Sub-buckets far
outnumber the sets, so they are only built inside the task, in bounded chunks.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Maximum split depth within a task. Entries carry only the tokens needed to reach this depth.
SPLITS = 6

_CHUNK_ENTRIES, _STEP = 1 << 15, 1 << 18
# Approximate cost of creating and sorting one entry, measured in comparisons.
_ENTRY_COST = 12


class _Entries(NamedTuple):
    """Parallel arrays of bucket id, source row index, next-token offset and skipped-token count."""

    bucket: np.ndarray
    row: np.ndarray
    ahead: np.ndarray
    misses: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Entries":
        return _Entries(*(column[indexer] for column in self))


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts + lengths - lengths.cumsum(), lengths
    )


def _chunk_bounds(weights: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` of chunks weighing at most ``_STEP``, excluding their last item."""
    starts = np.flatnonzero(np.diff((weights.cumsum() - weights) // _STEP, prepend=-1))
    return pairwise([*starts, len(weights)])


class _PairFinder:
    """Finds candidate pairs in an Arrow table of complete buckets."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self.top, self.bottom = threshold.as_integer_ratio()
        self.id, self.tile, self.other, self.size, keys, misses = (
            table[name].to_numpy().astype(np.int64)
            for name in ("id", "tile", "other", "size", "key", "misses")
        )
        bits, lookahead = (table[name].combine_chunks() for name in ("bits", "ahead"))
        self.bits = bits.flatten().to_numpy().view(np.uint64).reshape(len(table), -1)
        self.folded = np.bitwise_xor.reduce(self.bits, axis=1)
        self.tokens = lookahead.flatten().dictionary_encode().indices.to_numpy()
        slack = self.size * (self.bottom - self.top)
        self.affordable, self.most_unshared = slack // self.bottom, slack // self.top
        self.affordable_if_smaller = slack // (self.bottom + self.top)
        offsets = lookahead.offsets.to_numpy()
        self.entries = _Entries(
            keys, np.arange(len(table)), offsets[:-1] - offsets[0], misses
        )

    def pairs(self) -> Iterator[pa.RecordBatch]:
        bucket_ids = np.unique(self.entries.bucket, return_inverse=True)[1]
        return self._search(
            *self._arranged(self.entries._replace(bucket=bucket_ids)), SPLITS
        )

    def _arranged(self, entries: _Entries) -> tuple[_Entries, np.ndarray]:
        """Sort entries by bucket and count the subsequent entries each must be compared with.

        The smaller set of a pair has a stricter limit on misses. Entries within that limit sort
        first, and the rest don't need to be compared with each other.
        """
        sort_keys = entries.bucket * 2 + (
            entries.misses > self.affordable_if_smaller[entries.row]
        )
        order = sort_keys.argsort()
        entries = entries.take(order)
        ends = np.flatnonzero(np.diff(entries.bucket, append=-1)) + 1
        num_following = (
            np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(order)) - 1
        )
        return entries, np.where(sort_keys[order] & 1, 0, num_following)

    def _search(
        self, entries: _Entries, pair_counts: np.ndarray, splits_left: int
    ) -> Iterator[pa.RecordBatch]:
        if not pair_counts.any():
            return
        starts = np.flatnonzero(np.diff(entries.bucket, prepend=-1))
        sizes = np.diff(starts, append=len(pair_counts))
        fanout = self.affordable[entries.row] - entries.misses + 1
        cost, num_children = (
            np.add.reduceat(values, starts) for values in (pair_counts, fanout)
        )
        split_candidates = np.flatnonzero(
            (cost > _ENTRY_COST * num_children) & (splits_left > 0)
        )
        is_split = np.zeros(len(starts), bool)
        stride = len(self.tokens)
        for start, stop in _chunk_bounds(num_children[split_candidates]):
            chunk = split_candidates[start:stop]
            indices = _concat_ranges(starts[chunk], sizes[chunk])
            parents = entries.take(np.repeat(indices, fanout[indices]))
            pos = _concat_ranges(entries.ahead[indices], fanout[indices])
            buckets = (
                np.repeat(np.arange(len(chunk)), num_children[chunk]) * stride
                + self.tokens[pos]
            )
            children, child_pair_counts = self._arranged(
                _Entries(
                    buckets, parents.row, pos + 1, parents.misses + pos - parents.ahead
                )
            )
            parent_indices = children.bucket // stride
            is_split[chunk] = (
                np.bincount(parent_indices, child_pair_counts) < cost[chunk]
            )
            mask = is_split[chunk][parent_indices]
            yield from self._search(
                children.take(mask), child_pair_counts[mask], splits_left - 1
            )
        yield from self._compare(
            entries, np.where(np.repeat(is_split, sizes), 0, pair_counts)
        )

    def _compare(
        self, entries: _Entries, pair_counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Filter pairs by bitmap and position. Each differing bit implies an unshared token."""
        folded = self.folded[entries.row]
        limits = self.most_unshared[entries.row]
        active = np.flatnonzero(pair_counts)
        for start, stop in _chunk_bounds(pair_counts[active]):
            indices = active[start:stop]
            left = np.repeat(indices, pair_counts[indices])
            right = _concat_ranges(indices + 1, pair_counts[indices])
            candidates = np.flatnonzero(
                np.bitwise_count(folded[left] ^ folded[right]) <= limits[left]
            )
            first = entries.take(left[candidates])
            second = entries.take(right[candidates])
            a, b = first.row, second.row
            total_size = self.size[a] + self.size[b]
            min_overlap = -(-total_size * self.top // (self.top + self.bottom))
            hamming = np.bitwise_count(self.bits[a] ^ self.bits[b]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = np.minimum(
                self.size[a] - first.misses, self.size[b] - second.misses
            )
            mask = (hamming <= total_size - 2 * min_overlap) & (
                max_overlap >= min_overlap
            )
            mask &= self.tile[a] == self.other[b]
            if mask.any():
                ids = self.id[a[mask]], self.id[b[mask]]
                yield pa.record_batch(
                    {"id_a": np.minimum(*ids), "id_b": np.maximum(*ids)}
                )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into small tables, keeping each key's rows together."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        keys = batch["key"].to_numpy()
        last_key_start = int(keys.searchsorted(keys[-1]))
        if num_rows >= _CHUNK_ENTRIES and buffer[-1]["key"][-1].as_py() != keys[-1]:
            yield pa.Table.from_batches([*buffer, batch[:last_key_start]])
            buffer = []
            num_rows = 0
            batch = batch[last_key_start:]
        buffer.append(batch)
        num_rows += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate id pairs, possibly with duplicates, from entries sorted by ``key``."""
    for table in _rebatch_by_key(batches):
        yield from _PairFinder(table, threshold).pairs()
