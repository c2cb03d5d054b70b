"""Apply Arrow and NumPy functions to text columns in batches of about 512 KiB."""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Spark defaults to 10,000 rows per Arrow batch, held in memory by both the JVM and Python.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2 << 20
_BATCH_BYTES = 512 << 10
SEGMENT_ROWS = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _configure_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage and make this package importable by local workers."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    environment = spark.sparkContext.environment
    # Sharing the system allocator lets Arrow and NumPy reuse each other's freed memory.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // batch_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_indices, len(texts)])
    )


def text_batch_udf(
    function: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow string arrays as a UDF with the DDL type ``return_type``.

    The function receives whole texts in small batches to bound memory usage, with nulls replaced
    by empty strings. It must return one value per text: a sequence, or a dict of them for a struct.
    """
    _configure_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def as_arrow(values: object, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, dict):
            fields = [as_arrow(values[field.name], field.type) for field in dtype]
            return pa.StructArray.from_arrays(fields, fields=list(dtype))
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = (
            [column[row_slice].fill_null("") for column in columns]
            for row_slice in _batch_slices(columns[0], _BATCH_BYTES)
        )
        return pa.concat_arrays(
            [as_arrow(function(*batch), arrow_type) for batch in batches]
        )

    # Marked nondeterministic only to stop Catalyst duplicating the call in downstream filters.
    return arrow_udf(apply_in_batches, spark_type).asNondeterministic()


def iter_segments(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, yielding a segment once its ``text`` column reaches ``target_bytes``.

    Each segment has at most :data:`SEGMENT_ROWS` rows, regardless of text length.
    """
    buffer = []
    bytes_left = target_bytes
    min_row_bytes = -(-target_bytes // SEGMENT_ROWS)
    for batch in batches:
        sizes = np.maximum(
            as_numpy(pc.binary_length(batch["text"]).fill_null(0)), min_row_bytes
        )
        offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(offsets, offsets[start] + bytes_left), len(batch)
            )
            buffer.append(batch[start:stop])
            bytes_left = bytes_left - (offsets[stop] - offsets[start])
            start = stop
            if bytes_left <= 0:
                segment = pa.concat_batches(buffer)
                buffer = []
                bytes_left = target_bytes
                yield segment
    if buffer:
        yield pa.concat_batches(buffer)


def map_arrow_partitions(
    df: DataFrame, function: Callable[..., Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with small Arrow batches and this package on the workers' path."""
    _configure_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array that has no nulls to a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def matches_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for an RE2 pattern."""
    return as_numpy(pc.match_substring_regex(texts, pattern))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is stable across machines."""
    encoded = as_numpy(texts.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of each window of ``width`` 64-bit values."""
    count = max(len(values) - width + 1, 0)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.full(len(values), _BASE, np.uint64).cumprod(), out=sums[1:])
    return (sums[width:] - sums[:count]) * np.full(
        count, _BASE_INVERSE, np.uint64
    ).cumprod()


def to_list_array(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    """Group values into one list per text. ``text_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. String operations run once per distinct word.

    Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace (U+0009 to U+000D and space)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts)).without_empty()

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> "Words":
        """Encode texts that are already tokenized."""
        encoded = word_lists.flatten().fill_null("").dictionary_encode()
        offsets = as_numpy(word_lists.offsets)
        return cls(encoded.dictionary, as_numpy(encoded.indices), offsets - offsets[0])

    def without_empty(self) -> "Words":
        """Drop words that are empty strings."""
        empty_indices = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        bounds = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return Words(self.vocabulary, np.delete(self.codes, empty_indices), bounds)

    def only(self, mask: np.ndarray) -> "Words":
        """Filter to the texts selected by a boolean mask."""
        bounds = np.r_[0, np.cumsum(self.counts[mask])]
        return Words(self.vocabulary, self.codes[np.repeat(mask, self.counts)], bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds).astype(np.int64)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        return hash_texts(self.vocabulary)[self.codes]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        sums = np.zeros(len(self.counts), np.result_type(word_values, np.int64))
        nonempty = self.counts > 0
        sums[nonempty] = np.add.reduceat(
            word_values, self.bounds[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def previous(self, word_values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one position, filling the start of each text with zero."""
        shifted = np.roll(word_values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def by_text(self, word_values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return [word_values[start:stop] for start, stop in pairwise(self.bounds)]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each n-gram of ``width`` words within a text."""
        hashes = rolling_hashes(self.hashes, width)
        starts = np.flatnonzero(self.owners[: len(hashes)] == self.owners[width - 1 :])
        return starts, hashes[starts]

    def expand(self, parts: pa.Array) -> pa.Array:
        """Replace each word with its vocabulary entry's ``parts``, returning one list per text."""
        expanded = parts.take(self.codes)
        return pa.ListArray.from_arrays(
            as_numpy(expanded.offsets)[self.bounds], expanded.values
        )
