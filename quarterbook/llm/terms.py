"""Term extraction and per-document term frequencies for a segment of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarterbook.llm.batches import SEGMENT_ROWS, Words

# ASCII characters allowed in terms. Non-ASCII characters are always treated as part of a term.
LETTERS = string.ascii_letters
LETTERS_AND_DIGITS = string.ascii_letters + string.digits

# A worker needs about ten times this much memory to count a segment's terms.
SEGMENT_BYTES = 16 << 20


def extract_terms(texts: pa.Array, alphabet: str) -> Words:
    """Split texts into maximal runs of ``alphabet`` and non-ASCII characters, lowercasing A-Z."""
    ascii_map = "".join(
        char.lower() if char in alphabet else " " for char in map(chr, range(128))
    )
    translation_table = ascii_map.encode() + bytes(range(128, 256))
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    buffers = [
        None,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(translation_table)),
    ]
    return Words.of(
        pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)
    )


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including the first."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)


class Postings(NamedTuple):
    """Inverted index postings, sorted by term and then by document.

    Term ``vocabulary[terms[i]]`` occurs ``counts[i]`` times in document ``docs[i]``.
    """

    vocabulary: pa.Array
    terms: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Postings":
        """Build the postings for one segment."""
        keys = words.codes.astype(np.int64) * SEGMENT_ROWS
        keys += np.repeat(np.arange(len(words.counts), dtype=np.int32), words.counts)
        keys.sort()
        starts = find_group_starts(keys)
        terms, docs = (
            part.astype(np.int32) for part in np.divmod(keys[starts], SEGMENT_ROWS)
        )
        return cls(words.vocabulary, terms, docs, np.diff(starts, append=len(keys)))
