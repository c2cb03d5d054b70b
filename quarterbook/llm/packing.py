"""Bin-pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

At most two chunks longer than a third of the capacity fit in a sequence, so these are paired first:
the longest with the longest that still fits. The remaining chunks are packed using best-fit
decreasing.

Chunks of equal length are interchangeable, so the plan is computed from the length histogram, whose
size is bounded by the capacity. Each chunk is then assigned by its rank among chunks of the same
length. The result is equivalent to packing the whole corpus at once, regardless of partitioning.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from quarterbook.llm.frames import column_named, let, temp_column_name, with_position
from quarterbook.llm.inputs import read_corpus, vocabulary_path
from quarterbook.llm.tokenizing import ID_BYTES, token_ids
from quarterbook.storage.workspace import materialized

CAPACITY = 4096
END_ID = 1


class Placement(NamedTuple):
    """Assigns ``pieces`` equal-length chunks to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _Planner:
    """Packs chunks into runs: groups of consecutive sequences with the same free space."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.unplaced = dict(histogram)
        self.placements: list[Placement] = []
        self.opened = 0
        self.runs: list[tuple[int, int, int]] = (
            []
        )  # (free space, first sequence, count), sorted

    def _open(self, n_seqs: int) -> int:
        self.opened += n_seqs
        return self.opened - n_seqs

    def _place(
        self, length: int, per_seq: int, space: int, first_seq: int, n_seqs: int
    ) -> int:
        """Assign ``per_seq`` chunks to each sequence in a run and return the space left in each."""
        n_chunks = per_seq * n_seqs
        self.unplaced[length] -= n_chunks
        rank = self.unplaced[length]
        offset = self.capacity - space
        self.placements.append(
            Placement(length, rank, n_chunks, first_seq, per_seq, offset)
        )
        return space - per_seq * length

    def match_large(self) -> None:
        lengths = sorted(
            length for length in self.unplaced if 3 * length > self.capacity
        )
        while lengths := [length for length in lengths if self.unplaced[length]]:
            longest = lengths[-1]
            candidates = lengths if self.unplaced[longest] > 1 else lengths[:-1]
            pair = [
                longest,
                *candidates[: bisect_right(candidates, self.capacity - longest)][-1:],
            ]
            n_seqs = min(self.unplaced[length] // pair.count(length) for length in pair)
            space = self.capacity
            first_seq = self._open(n_seqs)
            for length in pair:
                space = self._place(length, 1, space, first_seq, n_seqs)
            insort(self.runs, (space, first_seq, n_seqs))

    def best_fit(self, length: int) -> None:
        while n_chunks := self.unplaced[length]:
            best_idx = bisect_left(self.runs, (length,))
            if best_idx == len(self.runs):
                n_needed = -(-n_chunks // (self.capacity // length))
                self.runs.append((self.capacity, self._open(n_needed), n_needed))
            space, first, n_seqs = self.runs.pop(best_idx)
            # A sequence that receives a chunk remains the best fit until no more chunks fit.
            per_seq = min(space // length, n_chunks)
            filled = min(n_seqs, n_chunks // per_seq)
            insort(
                self.runs,
                (self._place(length, per_seq, space, first, filled), first, filled),
            )
            if filled < n_seqs:
                insort(self.runs, (space, first + filled, n_seqs - filled))


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all chunks from a histogram of their lengths.

    Each length creates only a few runs, and filling a run at least halves its free space, so there
    are O(capacity * log(capacity)) placements regardless of the number of chunks.
    """
    if not all(length and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"pieces must have between 1 and {capacity} tokens")
    planner = _Planner(histogram, capacity)
    planner.match_large()
    for length in sorted(histogram, reverse=True):
        planner.best_fit(length)
    return planner.placements


def split_into_chunks(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row and split it into chunks of ``capacity`` tokens plus any remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length``,
    ``ids`` (in :func:`token_ids` format) and the checksum ``ids_crc32``. Null or empty text encodes
    to a single ``end_id``, and long text is never truncated. Every row is treated as a document,
    even with a null or duplicate ID. Other columns are ignored, and empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = vocabulary_path(tokenizer_path, "word_bpe_49k.json")
    encoded = docs.select("doc_id", token_ids("text", path, end_id).alias("ids"))
    chunk_bytes = lit(capacity * ID_BYTES)

    def split_ids(ids: Column) -> Column:
        starts = sequence(lit(1), F.length(ids), chunk_bytes)
        return transform(starts, lambda start: substring(ids, start, chunk_bytes))

    chunks = posexplode(let(col("ids"), split_ids)).alias("piece", "ids")
    return encoded.select("doc_id", chunks).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("bigint").alias("length"),
        crc32("ids").alias("ids_crc32"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each chunk's ``sequence_id`` (contiguous from 0) and its ``offset`` in that sequence.

    Chunks of equal length are ordered by a hash of ``doc_id``, ``piece`` and ``ids_crc32``, so
    packing is deterministic. Duplicate rows are placed separately, and other columns pass through
    regardless of name. Empty input yields an empty result.
    """
    chunks = materialized(chunks)
    placements = plan_packing(
        dict(chunks.groupBy("length").count().collect()), capacity
    )
    rank_col = temp_column_name()
    plan_col = temp_column_name()
    dtype = pa.struct(dict.fromkeys(Placement._fields, pa.int64()))
    plan = chunks.sparkSession.createDataFrame(
        pa.table({plan_col: pa.array(placements, dtype)})
    )

    keys = [col("doc_id"), col("piece"), col("ids_crc32")]
    placement = col(plan_col)
    length = col("length")
    chunk_idx = col(rank_col) - placement["first_rank"]
    per_seq = placement["per_sequence"]
    join_cond = (length == placement["length"]) & chunk_idx.between(
        0, placement["pieces"] - 1
    )
    position_cols = {
        "sequence_id": placement["first_sequence"]
        + call_function("div", chunk_idx, per_seq),
        "offset": placement["offset"] + chunk_idx % per_seq * length,
    }
    columns = [*chunks.columns, *position_cols]
    joined = with_position(chunks, "length", keys, rank_col).join(
        broadcast(plan), join_cond
    )
    return joined.withColumns(position_cols).select(
        *map(column_named, dict.fromkeys(columns))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``ids``, ``doc_ids`` and ``lengths`` in chunk order."""
    chunk = struct("offset", "doc_id", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def run_pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return every document chunk with its training sequence ID and offset."""
    chunks = split_into_chunks(read_corpus(spark, data_dir), capacity, tokenizer_path)
    return pack_chunks(chunks.drop("ids"), capacity)
