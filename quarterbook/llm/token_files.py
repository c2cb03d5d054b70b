"""Read and write a tokenized corpus as Arrow stream files of fixed-length training sequences.

Token IDs are concatenated in ``doc_id`` order and split into fixed-length sequences. Each file ends
on a document boundary, and only its last sequence is padded::

    part-00000003-00000.arrows  batches of input_ids, attention_mask, doc_ids and doc_starts
    manifest/                   one row per file, with its global position and batch byte offsets

``input_ids`` and ``attention_mask`` are fixed-size lists and the files are uncompressed, which
allows zero-copy reads from memory-mapped files. ``doc_ids`` and ``doc_starts`` hold the IDs and
offsets of the documents that start in each sequence.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from quarterbook.llm.batches import as_numpy, iter_segments, map_arrow_partitions
from quarterbook.llm.inputs import read_corpus, vocabulary_path
from quarterbook.llm.tokenizing import encode_texts
from quarterbook.operators.ordering import with_running_sums
from quarterbook.operators.sizing import shuffle_partitions
from quarterbook.sinks.folders import publishing
from quarterbook.storage.files import Location
from quarterbook.storage.task_files import attempt_file, resolve_address, open_file
from quarterbook.storage.workspace import discard, materialized, output_folder

END_ID = 2
_MANIFEST_SCHEMA = (
    "file_name string, n_documents bigint, n_tokens bigint, n_sequences bigint, "
    "batch_sequences bigint, batch_offsets array<bigint>"
)
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids binary"
)


@dataclass(frozen=True)
class Layout:
    """Tokens per sequence, sequences per batch, and the token threshold for file rollover."""

    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 128 << 20

    def __post_init__(self):
        if min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1:
            raise ValueError(
                "sequences, batches and files must each hold at least one token"
            )


@dataclass(frozen=True)
class _Run:
    """A contiguous run of tokens, with the IDs and offsets of the documents that start in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    def __add__(self, other: "_Run") -> "_Run":
        return _Run(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate([self.starts, other.starts + len(self.ids)]),
        )

    def cut(self, offset: int) -> tuple["_Run", "_Run"]:
        n_docs = np.searchsorted(self.starts, offset)
        head = _Run(self.ids[:offset], self.doc_ids[:n_docs], self.starts[:n_docs])
        return head, _Run(
            self.ids[offset:], self.doc_ids[n_docs:], self.starts[n_docs:] - offset
        )

    def as_batch(self, sequence_length: int) -> pa.RecordBatch:
        ids = np.pad(self.ids, (0, -len(self.ids) % sequence_length))
        mask = np.arange(len(ids)) < len(self.ids)
        offsets = np.searchsorted(
            self.starts, np.arange(0, len(ids) + 1, sequence_length)
        )
        doc_starts = (self.starts % sequence_length).astype(np.int32)
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(ids, sequence_length),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    mask, sequence_length
                ),
                "doc_ids": pa.ListArray.from_arrays(offsets, self.doc_ids),
                "doc_starts": pa.ListArray.from_arrays(offsets, doc_starts),
            }
        )

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> "_Run":
        ids = batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        rows = as_numpy(pc.list_parent_indices(batch["doc_starts"]))
        starts = rows * batch["input_ids"].type.list_size + as_numpy(
            batch["doc_starts"].flatten()
        )
        return cls(as_numpy(ids), batch["doc_ids"].flatten(), starts)

    @classmethod
    def of_documents(
        cls, docs: pa.RecordBatch, tokenizer_path: str, end_id: int
    ) -> "_Run":
        encoded = encode_texts(docs["text"], tokenizer_path)
        ids = as_numpy(encoded.flatten())
        lengths = as_numpy(encoded.value_lengths())
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        starts = np.cumsum(lengths + 1) - (lengths + 1)
        return cls(np.insert(ids, np.cumsum(lengths), end_id), docs["doc_id"], starts)


def _iter_file_batches(
    runs: Iterator[_Run], layout: Layout
) -> Iterator[pa.RecordBatch]:
    """Yield one file's record batches, consuming runs of whole documents until the file is full."""
    buffer = None
    n_tokens = 0
    batch_tokens = layout.sequence_length * layout.batch_sequences
    for run in runs:
        buffer = buffer + run if buffer else run
        n_tokens = n_tokens + len(run.ids)
        while len(buffer.ids) > batch_tokens:
            head, buffer = buffer.cut(batch_tokens)
            yield head.as_batch(layout.sequence_length)
        if n_tokens >= layout.file_tokens:
            break
    yield buffer.as_batch(layout.sequence_length)


def _write_stream(stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> dict:
    """Write the batches as an Arrow IPC stream and return the file's metadata for the manifest."""
    first_batch = next(batches)
    offsets = [first_batch.schema.serialize().size]
    totals = np.zeros(3, np.int64)
    with pa.ipc.new_stream(stream, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            offsets.append(stream.tell())
            n_tokens = batch["attention_mask"].flatten().true_count
            totals += len(batch["doc_ids"].flatten()), n_tokens, len(batch)
    counts = dict(zip(("n_documents", "n_tokens", "n_sequences"), totals.tolist()))
    return {**counts, "batch_sequences": len(first_batch), "batch_offsets": offsets}


def write_token_files(
    docs: DataFrame,
    target: Location,
    layout: Layout = Layout(),
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, write the files to ``target`` and return the manifest.

    A single range shuffle sorts the texts, and each task encodes and writes its own files. The
    folder is published only once complete, and a rerun overwrites it.

    Null or empty text encodes to a single ``end_id``, and long text spans multiple sequences. Every
    row is treated as a document, including duplicates. Ties on ID are broken by a hash of the text,
    and null IDs sort last. Other columns are ignored, and empty input yields no token files.
    """
    path = vocabulary_path(tokenizer_path, "word_bpe_49k.json")
    order = asc_nulls_last("doc_id"), "text_hash"
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias(order[1])
    )
    ordered = (
        texts.repartitionByRange(*order).sortWithinPartitions(*order).drop("text_hash")
    )

    with publishing(target) as staging, target.parent.scratch_folder() as scratch:
        staging.make_folder()
        folder = staging.qualified()
        attempts_folder = scratch.qualified()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            runs = (
                _Run.of_documents(segment, path, end_id)
                for segment in iter_segments(batches)
            )
            for number, first in enumerate(runs):
                name = f"part-{TaskContext.get().partitionId():08d}-{number:05d}.arrows"
                with attempt_file(attempts_folder, f"{folder}/{name}") as stream:
                    stats = _write_stream(
                        stream, _iter_file_batches(chain([first], runs), layout)
                    )
                yield pa.RecordBatch.from_pylist([{"file_name": name, **stats}])

        files = materialized(
            map_arrow_partitions(ordered, write_partition, _MANIFEST_SCHEMA)
        )
        sizes = {"first_token": col("n_tokens"), "first_sequence": col("n_sequences")}
        totals = with_running_sums(files, ["file_name"], **sizes)
        manifest = totals.withColumns(
            {name: col(name) - size for name, size in sizes.items()}
        )
        manifest.write.parquet((staging / "manifest").path)
        discard(files)
    return read_manifest(target)


def read_manifest(folder: Location) -> DataFrame:
    """Read the manifest: one row per file, including its ``first_token`` and ``first_sequence``."""
    return folder.spark.read.parquet((folder / "manifest").path)


def _iter_document_runs(uri: str) -> Iterator[_Run]:
    """Yield a file's tokens in runs aligned to document boundaries."""
    with open_file(uri) as stream:
        buffer = None
        for run in map(_Run.of_batch, pa.ipc.open_stream(stream)):
            buffer = buffer + run if buffer else run
            if buffer.starts[-1]:
                complete_docs, buffer = buffer.cut(buffer.starts[-1])
                yield complete_docs
        yield buffer


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = file["first_token"]
        for run in _iter_document_runs(f"{folder}/{file['file_name']}"):
            ids, bounds = run.ids.astype("<u4"), np.r_[run.starts, len(run.ids)]
            doc_bytes = [ids[start:stop].tobytes() for start, stop in pairwise(bounds)]
            yield pa.record_batch(
                {
                    "doc_id": run.doc_ids,
                    "start": token_offset + run.starts,
                    "n_tokens": np.diff(bounds),
                    "ids_crc32": list(map(zlib.crc32, doc_bytes)),
                    "ids": (
                        doc_bytes if with_ids else pa.nulls(len(doc_bytes), pa.binary())
                    ),
                }
            )
            token_offset += len(ids)
        if token_offset != file["first_token"] + file["n_tokens"]:
            raise ValueError(
                f"{file['file_name']} doesn't hold the tokens that its manifest lists"
            )


def read_token_documents(folder: Location, with_ids: bool = True) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the global token offset, excluding padding. ``ids`` is encoded and checksummed as
    little-endian unsigned 32-bit integers. A truncated file fails the read.
    """
    files = read_manifest(folder).select("file_name", "first_token", "n_tokens")
    partitioned = files.repartitionByRange(shuffle_partitions(files), "file_name")
    read_partition = partial(_read_files, folder=folder.qualified(), with_ids=with_ids)
    documents = map_arrow_partitions(partitioned, read_partition, _DOCUMENTS_SCHEMA)
    return documents if with_ids else documents.drop("ids")


class TokenSequences:
    """A random-access sequence reader for data loaders. It does not require a Spark session.

    Local files are memory-mapped for zero-copy reads. For remote files, a lookup fetches one batch.
    """

    def __init__(self, folder: str):
        file_system, self._folder = resolve_address(folder)
        is_local = isinstance(file_system, LocalFileSystem)
        self._file_system = LocalFileSystem(use_mmap=True) if is_local else file_system
        manifest = pq.read_table(f"{self._folder}/manifest", filesystem=file_system)
        self._files = manifest.sort_by("file_name")
        self._firsts = np.r_[0, np.cumsum(as_numpy(self._files["n_sequences"]))]

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return a sequence's ``input_ids``, ``attention_mask``, ``doc_ids`` and ``doc_starts``."""
        if not 0 <= number < len(self):
            raise IndexError(f"there is no sequence {number}")
        file_idx = np.searchsorted(self._firsts, number, side="right") - 1
        file = {name: self._files[name][file_idx] for name in self._files.column_names}
        batch_idx, row = divmod(
            number - self._firsts[file_idx], file["batch_sequences"].as_py()
        )
        start, stop = (
            file["batch_offsets"].values[batch_idx : batch_idx + 2].to_pylist()
        )
        with self._file_system.open_input_file(
            f"{self._folder}/{file['file_name']}"
        ) as stream:
            schema = pa.ipc.read_schema(stream)
            stream.seek(start)
            batch = pa.ipc.read_record_batch(stream.read_buffer(stop - start), schema)
        return {name: batch[name][row].values for name in schema.names}


def run_write_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sequence_length: int = Layout.sequence_length,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus to ``tokens`` as Arrow files, then read back each document's metadata."""
    target = output_folder(spark, output_dir, "write_token_files") / "tokens"
    write_token_files(
        read_corpus(spark, data_dir), target, Layout(sequence_length), tokenizer_path
    )
    return read_token_documents(target, with_ids=False)
