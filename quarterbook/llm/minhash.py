"""Shingle sets, b-bit MinHash signatures, and exact and estimated Jaccard similarity.

See Li and König, "b-Bit Minwise Hashing" (WWW 2010). Texts are split on ASCII whitespace, and only
A-Z is lowercased. A shingle set holds the 64-bit hashes of a text's five-word shingles. A shorter
text yields a single shingle of all its words, and a text with no words yields an empty set.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from quarterbook.llm.batches import (
    Words,
    as_numpy,
    text_batch_udf,
    rolling_hashes,
    mix64,
)

SHINGLE_WORDS = 5
# The LSH false negative rate (a pair sharing no band) is about 1e-6 at a similarity of 0.85 and
# 2e-4 at 0.8.
BANDS, BAND_ROWS = 36, 7
MINIMA, KEPT_BITS = 256, 2

_MINHASHES_PER_LONG = 64 // KEPT_BITS
_COLLISION_PROBABILITY = 0.5**KEPT_BITS
_SEEDS = mix64(np.arange(1, MINIMA + 1, dtype=np.uint64))
_MULTIPLIERS = (_SEEDS | 1).astype(np.uint32)
# Shingles per block, sized so that their values under all hash functions fit in the CPU cache.
_BLOCK_SIZE = 512


def _shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    encoded = texts.dictionary_encode()
    words = Words.of(pc.ascii_lower(encoded.dictionary))
    sets = []
    for hashes in words.by_text(words.hashes):
        shingles = np.sort(
            rolling_hashes(hashes, max(min(SHINGLE_WORDS, len(hashes)), 1))
        )
        sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return [sets[index] for index in as_numpy(encoded.indices)]


def _compute_minhashes(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> 32 | 1).astype(np.uint32)
    minhashes = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _BLOCK_SIZE):
        hashed = values[start : start + _BLOCK_SIZE, None] * _MULTIPLIERS
        minhashes = np.minimum(minhashes, hashed.min(axis=0))
    return minhashes


def _sketch(texts: pa.Array) -> dict[str, list]:
    sets = _shingle_sets(texts)
    minhashes = mix64(
        np.array([_compute_minhashes(shingles) for shingles in sets], np.uint64)
        + _SEEDS
    )
    bands = minhashes[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).sum(axis=2)
    low_bits = (minhashes % (1 << KEPT_BITS)).reshape(
        len(sets), -1, _MINHASHES_PER_LONG
    )
    packed = (low_bits << np.arange(0, 64, KEPT_BITS, dtype=np.uint64)).sum(axis=2)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "set_hash": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "buckets": list(bands.view(np.int64)),
        "signature": list(packed.view(np.int64)),
    }


def sketch(text_col: str) -> Column:
    """Return a struct of ``n_shingles``, ``set_hash``, LSH ``buckets`` and ``signature``."""
    schema = "n_shingles bigint, set_hash binary, buckets array<bigint>, signature array<bigint>"
    return text_batch_udf(_sketch, schema)(text_col)


def shingle_set(text_col: str) -> Column:
    """Return the text's distinct shingle hashes as an array."""

    def compute_shingle_arrays(texts: pa.Array) -> list[np.ndarray]:
        return [shingles.view(np.int64) for shingles in _shingle_sets(texts)]

    return text_batch_udf(compute_shingle_arrays, "array<bigint>")(text_col)


def estimated_similarity(
    signature: Column | str, other_signature: Column | str
) -> Column:
    """Estimate Jaccard similarity from matching b-bit MinHashes, correcting for collisions."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, KEPT_BITS))

    def count_mismatches(left: Column, right: Column) -> Column:
        diff_bits = folded = left.bitwiseXOR(right)
        for shift in range(1, KEPT_BITS):
            folded = folded.bitwiseOR(shiftrightunsigned(diff_bits, shift))
        return bit_count(folded.bitwiseAND(low_bit_mask))

    mismatches = aggregate(
        zip_with(signature, other_signature, count_mismatches),
        lit(0),
        lambda acc, x: acc + x,
    )
    return (1 - mismatches / MINIMA - _COLLISION_PROBABILITY) / (
        1 - _COLLISION_PROBABILITY
    )


def estimate_lower_bound(similarity: float, miss_probability: float = 1e-7) -> float:
    """Return a lower bound on the estimate for a pair with the given true ``similarity``.

    The estimate falls below this bound with probability at most ``miss_probability``.
    """
    p_mismatch = (1 - similarity) * (1 - _COLLISION_PROBABILITY)
    max_mismatches, p_tail = MINIMA + 1, 0.0
    while p_tail <= miss_probability:
        max_mismatches -= 1
        p_tail += (
            math.comb(MINIMA, max_mismatches)
            * p_mismatch**max_mismatches
            * (1 - p_mismatch) ** (MINIMA - max_mismatches)
        )
    return 1 - (max_mismatches + 0.5) / MINIMA / (1 - _COLLISION_PROBABILITY)


def are_similar(text_col: str, other_text_col: str, min_percent: int) -> Column:
    """Check whether the exact Jaccard similarity of two texts is at least ``min_percent``."""

    def compare(texts: pa.Array, other_texts: pa.Array) -> list[bool]:
        results = []
        for left, right in zip(_shingle_sets(texts), _shingle_sets(other_texts)):
            n_shared = len(np.intersect1d(left, right, assume_unique=True))
            n_union = len(left) + len(right) - n_shared
            results.append(n_shared > 0 and 100 * n_shared >= min_percent * n_union)
        return results

    return text_batch_udf(compare, "boolean")(text_col, other_text_col)
