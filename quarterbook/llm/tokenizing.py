"""Encode full texts as token ids using a ``tokenizers`` tokenizer file."""

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from quarterbook.llm.batches import Words, as_numpy, hash_texts, text_batch_udf

ID_BYTES = 4
_MAX_CACHED_WORDS = 1_000_000
_DIVIDER, _BLOCK_WORDS = "^", 256
# Detects whether a tokenizer encodes whitespace or merges tokens across it.
_WHITESPACE_PROBE_TEXT = " One, two\n\nthree\tit's  4 5 . end "


class _WordCache:
    """Token ids keyed by 64-bit word hash. Keeps the first words seen, which cover common ones."""

    def __init__(self, kind: pa.DataType):
        self._ids = pa.array([[]], kind)
        self._hashes = hash_texts(pa.array([""]))
        self._places = np.zeros(1, np.int32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask and the token ids of the hits."""
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = self._hashes.take(positions, mode="clip") == hashes
        return is_cached, self._ids.take(self._places[positions[is_cached]])

    def add(self, hashes: np.ndarray, ids: pa.Array) -> None:
        """Add new words unless the cache is full."""
        if len(self._ids) < _MAX_CACHED_WORDS:
            order = hashes.argsort()
            insert_at = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, insert_at, hashes[order])
            self._places = np.insert(self._places, insert_at, len(self._ids) + order)
            self._ids = pa.concat_arrays([self._ids, ids])


class _Encoder:
    """Per-worker encoder that caches common words if the tokenizer ignores whitespace."""

    def __init__(self, path: str):
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._kind = pa.list_(pa.from_numpy_dtype(id_type))
        self._memo = _WordCache(self._kind)
        self._divider = self._encode([_DIVIDER]).flatten().to_pylist()
        text_ids, word_ids = (
            self._encode(texts).flatten()
            for texts in ([_WHITESPACE_PROBE_TEXT], _WHITESPACE_PROBE_TEXT.split())
        )
        self._by_word = text_ids.equals(word_ids) and len(self._divider) == 1

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._kind)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one delimited string for speed, unless any contains the divider token."""
        ids = as_numpy(self._encode([f" {_DIVIDER} ".join(["", *words, ""])]).values)
        divider_positions = np.flatnonzero(ids == self._divider)
        if len(divider_positions) != len(words) + 1:
            return self._encode(words)
        offsets = divider_positions - np.arange(len(divider_positions))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, divider_positions))

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        hashes = hash_texts(vocabulary)
        is_cached, cached_ids = self._memo.find(hashes)
        misses = as_numpy(vocabulary.filter(~is_cached)).tolist()
        blocks = (
            misses[i : i + _BLOCK_WORDS]
            for i in range(0, len(misses) + 1, _BLOCK_WORDS)
        )
        new_ids = pa.concat_arrays(list(map(self._encode_together, blocks)))
        self._memo.add(hashes[~is_cached], new_ids)
        combined_ids = pa.concat_arrays([cached_ids, new_ids])
        rank = np.where(
            is_cached, np.cumsum(is_cached), is_cached.sum() + np.cumsum(~is_cached)
        )
        return combined_ids.take(rank - 1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._encode(texts.to_pylist())
        words = Words.of(texts)
        return words.expand(self._encode_words(words.vocabulary.cast(pa.string())))


@cache
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def encode_texts(texts: pa.Array, tokenizer_path: str) -> pa.Array:
    """Return each text's token ids, using the smallest integer type that fits the vocabulary.

    Null texts are treated as empty.
    """
    return _get_encoder(tokenizer_path)(texts.fill_null(""))


def token_ids(text: Column | str, tokenizer_path: str, end_id: int) -> Column:
    """Return the text's token ids followed by ``end_id``, packed as little-endian uint32 bytes.

    Null texts are treated as empty. Special token strings in the input are encoded as plain text.
    """

    def encode_batch(texts: pa.Array) -> list[bytes]:
        end_bytes = end_id.to_bytes(ID_BYTES, "little")
        encoded = _get_encoder(tokenizer_path)(texts)
        return [
            as_numpy(ids.values).astype("<u4").tobytes() + end_bytes for ids in encoded
        ]

    return text_batch_udf(encode_batch, "binary")(text)
