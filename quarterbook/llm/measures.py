"""Text statistics used by quality rules and heuristic labellers."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.batches import Words, as_numpy, matches_pattern

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5


class Measures:
    """Lazily computed statistics for a batch of texts, with one value per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def only(self, mask: np.ndarray) -> "Measures":
        """Return statistics for the texts selected by ``mask``, reusing cached words and counts."""
        subset = Measures(self.texts.filter(mask))
        for name, cached in vars(self).items():
            if isinstance(cached, np.ndarray):
                setattr(subset, name, cached[mask])
            elif isinstance(cached, Words):
                setattr(subset, name, cached.only(mask))
        return subset

    @cached_property
    def words(self) -> Words:
        """The words of each text, split on ASCII whitespace."""
        return Words.of(self.texts)

    @property
    def n_words(self) -> np.ndarray:
        """The number of words."""
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in words."""
        return self.words.totals(
            as_numpy(pc.utf8_length(self.words.vocabulary))[self.words.codes]
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of characters that are one of :data:`SYMBOLS`."""
        symbols = SYMBOLS.encode()
        texts = as_numpy(self.texts.cast(pa.large_binary()))
        return np.array(
            [len(text) - len(text.translate(None, symbols)) for text in texts], int
        )

    @cached_property
    def _lines(self) -> list[list[bytes]]:
        texts = as_numpy(self.texts.cast(pa.large_binary()))
        return [[line for line in text.split(b"\n") if line.strip()] for text in texts]

    @cached_property
    def n_lines(self) -> np.ndarray:
        """The number of non-blank lines."""
        return np.array([len(lines) for lines in self._lines], int)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - np.array([len(set(lines)) for lines in self._lines], int)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by word 5-grams that repeat within the same text."""
        starts, hashes = self.words.windows(REPEAT_WINDOW)
        per_text_hashes = hashes + self.words.owners[starts].astype(np.uint64)
        duplicate_starts = starts[pd.Index(per_text_hashes).duplicated(keep=False)]
        covered = np.zeros(len(self.words.codes), bool)
        for offset in range(REPEAT_WINDOW):
            covered[duplicate_starts + offset] = True
        return self.words.totals(covered)

    def words_like(self, pattern: str) -> np.ndarray:
        """Return a boolean mask of the words that contain a match for an RE2 pattern."""
        return matches_pattern(self.words.vocabulary, pattern)[self.words.codes]

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Return the fraction of flagged words in each text, or 0 for a text with no words."""
        return self.words.totals(flags) / np.maximum(self.n_words, 1)
