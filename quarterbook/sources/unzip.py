"""Executor-side extraction of ZIP archives stored inline in table rows. Spark has no ZIP codec.

Members are streamed and emitted in blocks, so a task holds one compressed archive and a few blocks
in memory, regardless of member size.
"""

import codecs
import hashlib
import io
import lzma
import math
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import IO

import pyarrow as pa

from quarterbook.sources.range_reader import LARGEST_BLOCK_BYTES, LONGEST_HEADER_BYTES

TEXT_EXTENSIONS = (".csv", ".txt")

BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_path": pa.string(),
        "error": pa.string(),
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "is_utf8": pa.bool_(),
        "first_line": pa.binary(),
        "block_no": pa.int32(),
        "content": pa.binary(),
    }
)

_READ_BYTES = 1 << 20
_BATCH_BYTES = 16 << 20
# Cache members up to this total size during checksum verification to avoid decompressing them again.
_KEPT_BYTES = 16 << 20

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_QUOTED = rb'"(?:[^"]++|"")*+"'
# _FIELD applies while later bytes may still close an opening quote; _FINAL_FIELD once they can't.
_FIELD = rb'(?:%b|(?!"))[^SEP\n]*+' % _QUOTED
_FINAL_FIELD = rb"(?:%b)?+[^SEP\n]*+" % _QUOTED


class _RecordTooLongError(Exception):
    """A member contains a record that exceeds the size limit."""


def describe_corruption(error: Exception) -> str:
    """Format the error message for a corrupt archive."""
    return f"{type(error).__name__}: {error}"


def _verify(member: IO[bytes], digests: bool) -> tuple[dict, int]:
    """Read a member to EOF, which verifies its checksum, and return its metadata.

    Also returns the end offset of the last unescaped quote. No quoted field can close after it.
    """
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    size = 0
    is_utf8 = True
    last_quote_end = 0
    pending_quote = b""
    while True:
        chunk = member.read(_READ_BYTES)
        size += len(chunk)
        if digests:
            digest.update(chunk)
        try:
            if is_utf8:
                decoder.decode(chunk, final=not chunk)
        except UnicodeDecodeError:
            is_utf8 = False
        if not chunk:
            sha256 = digest.hexdigest() if digests else None
            metadata = {"size_bytes": size, "sha256": sha256, "is_utf8": is_utf8}
            return metadata, size if pending_quote else last_quote_end
        masked_chunk = (pending_quote + chunk).replace(b'""', b"__")
        pending_quote = b'"' if masked_chunk.endswith(b'"') else b""
        if (quote_index := masked_chunk.rfind(b'"', 0, -1)) >= 0:
            last_quote_end = size - len(masked_chunk) + quote_index + 1


def _find_last_record_end(text: bytes, separator: bytes, is_final: bool) -> int:
    if b'"' not in text:
        return text.rfind(b"\n") + 1
    field_pattern = _FINAL_FIELD if is_final else _FIELD
    records_pattern = rb"(?:%b(?:SEP%b)*+\n)*+" % (field_pattern, field_pattern)
    return re.match(records_pattern.replace(b"SEP", separator), text).end()


def _blocks(
    member: IO[bytes], block_bytes: int, last_quote_end: float = math.inf
) -> Iterator[dict]:
    """Split a member losslessly into blocks at record boundaries, never inside a quoted field."""
    header = member.readline()
    first_line = header.removesuffix(b"\n")
    separator = b";" if b";" in header else b","
    buffer = member.read(block_bytes)
    offset = len(header)
    while True:
        end = _find_last_record_end(
            buffer, separator, offset + len(buffer) >= last_quote_end
        )
        partial_size = len(buffer) - end
        if partial_size >= LARGEST_BLOCK_BYTES:
            raise _RecordTooLongError(f"a record exceeds {LARGEST_BLOCK_BYTES} bytes")
        # Double the read size until a record ends, so rescanning a long record takes linear time.
        chunk = member.read(
            min(max(block_bytes, partial_size), LARGEST_BLOCK_BYTES - partial_size)
        )
        if not chunk:
            yield {"first_line": first_line, "content": header + buffer}
            return
        if end:
            yield {"first_line": first_line, "content": header + buffer[:end]}
            header = b""
        buffer = buffer[end:] + chunk
        offset = offset + end


def _iter_chunks(member: IO[bytes], block_bytes: int) -> Iterator[dict]:
    """Split a member into chunks of up to ``block_bytes``. An empty member yields one empty chunk."""
    yield {"content": member.read(block_bytes)}
    while content := member.read(block_bytes):
        yield {"content": content}


def _unpack(
    zip_bytes: bytes | None, block_bytes: int, digests: bool, whole_records: bool = True
) -> Iterator[dict]:
    """Yield the blocks of an archive's text members, or one error row if any member is corrupt."""
    members = []
    cache = {}
    remaining_bytes = _KEPT_BYTES

    def open_member(info: zipfile.ZipInfo) -> IO[bytes]:
        return io.BytesIO(cache[info]) if info in cache else archive.open(info)

    def split_member(info: zipfile.ZipInfo, last_quote_end: int) -> Iterable[dict]:
        if not whole_records:
            return _iter_chunks(open_member(info), block_bytes)
        try:
            if (
                len(open_member(info).readline(LONGEST_HEADER_BYTES + 1))
                > LONGEST_HEADER_BYTES
            ):
                raise _RecordTooLongError(
                    f"the header exceeds {LONGEST_HEADER_BYTES} bytes"
                )
            if info.file_size >= LARGEST_BLOCK_BYTES:
                deque(_blocks(open_member(info), block_bytes, last_quote_end), maxlen=0)
        except _RecordTooLongError as error:
            return [{"error": str(error), "first_line": b"", "content": b""}]
        return _blocks(open_member(info), block_bytes, last_quote_end)

    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        for info in archive.infolist():
            is_text = info.filename.lower().endswith(TEXT_EXTENSIONS)
            if is_text and info.file_size <= remaining_bytes:
                cache[info], remaining_bytes = (
                    archive.read(info),
                    remaining_bytes - info.file_size,
                )
            with open_member(info) as member:
                metadata, last_quote_end = _verify(member, digests and is_text)
            if is_text:
                members.append(
                    (info, last_quote_end, {"member_name": info.filename, **metadata})
                )
    except DAMAGE as error:
        yield {"error": describe_corruption(error), "member_no": 0, "block_no": 0}
        return
    for member_no, (info, last_quote_end, metadata) in enumerate(members, start=1):
        for block_no, block in enumerate(split_member(info, last_quote_end)):
            yield {"member_no": member_no, "block_no": block_no, **metadata, **block}


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int,
    digests: bool = False,
    whole_records: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Convert batches of ``archive_id, archive_path, zip_bytes`` into batches of blocks."""
    for batch in batches:
        rows, buffered_bytes = [], 0
        for archive_id, archive_path, zip_bytes in zip(*batch.columns):
            archive_metadata = {
                "archive_id": archive_id.as_py(),
                "archive_path": archive_path.as_py(),
            }
            for block in _unpack(
                zip_bytes.as_py(), block_bytes, digests, whole_records
            ):
                rows.append(archive_metadata | block)
                buffered_bytes += len(block.get("content", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
