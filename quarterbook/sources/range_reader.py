"""Read text files by byte range on executors, holding at most one range or block in memory."""

import codecs
import hashlib
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa

from quarterbook.sources.quoting import ByteSegment
from quarterbook.storage.task_files import open_file

# A block must fit in one Spark value, even after decoding. Every block includes the header.
LARGEST_BLOCK_BYTES = 512 << 20
LONGEST_HEADER_BYTES = 16 << 20

# A split point advances past UTF-8 continuation bytes, and then past any quotes.
_UNCUTTABLE = re.compile(rb'[\x80-\xbf]{0,3}"*')
_HEADER_READ_BYTES = 64 << 10
_STREAM_BYTES = 4 << 20

FINDINGS = (
    "is_utf8 boolean, line_feeds bigint, has_marks boolean, resets boolean, ends_quoted boolean, "
    "readings array<struct<start: bigint, line_feeds: bigint, records: bigint>>"
)


def _is_utf8(content: bytes) -> bool:
    try:
        content.decode()
    except UnicodeDecodeError:
        return False
    return True


class RangeReader:
    """Per-task reader that keeps the current file open, since rows arrive grouped by file.

    If ``separator`` is omitted, it is inferred per file: ``;`` if the header has one, else ``,``.
    """

    def __init__(self, max_header_bytes: int, separator: str | None = None):
        self._longest_line = max_header_bytes
        self._separator = separator
        self._address = self._file = self._header = None

    def _open(self, address: str, size: int) -> pa.NativeFile:
        if address != self._address:
            self._address, self._file, self._header = (
                address,
                open_file(address, size),
                None,
            )
        return self._file

    def _describe_header(self, address: str, size: int) -> tuple[int, bytes]:
        """Return the header's end offset (end of file if it is too long) and the separator."""
        file = self._open(address, size)
        if self._header is None:
            end, has_semicolon = size, False
            for offset in range(0, min(size, self._longest_line), _HEADER_READ_BYTES):
                line, newline, _ = file.read_at(_HEADER_READ_BYTES, offset).partition(
                    b"\n"
                )
                has_semicolon |= b";" in line
                if newline:
                    end = offset + len(line)
                    break
            self._header = (
                end,
                (self._separator or (";" if has_semicolon else ",")).encode(),
            )
        return self._header

    def _piece(
        self, address: str, size: int, start: int, stop: int
    ) -> tuple[int, bytes, bytes]:
        """Align a range to safe split points; return its offset, content and two lookahead bytes.

        A character that spans a boundary belongs to the range where it begins, so a file is valid
        UTF-8 if and only if all of its chunks are.
        """
        file, margin = self._open(address, size), 64
        while True:
            content = file.read_at(min(stop + margin, size) - start, start)
            end = _UNCUTTABLE.match(content, stop - start).end() if stop else 0
            if end + 2 <= len(content) or stop + margin >= size:
                begin = _UNCUTTABLE.match(content).end() if start else 0
                return start + begin, content[begin:end], content[end : end + 2]
            margin *= 16

    def check_encoding(
        self, address: str, size: int, start: int, stop: int
    ) -> Iterator[dict]:
        """Yield ``is_utf8``, indicating whether the range is valid UTF-8."""
        yield {"is_utf8": _is_utf8(self._piece(address, size, start, stop)[1])}

    def read_piece(
        self, address: str, size: int, start: int, stop: int
    ) -> Iterator[dict]:
        """Yield the range's ``content``; for ``stop=0``, the first character and ``first_line``."""
        bounds = (max(start, 1), stop) if stop else (0, min(size, 1))
        chunk = {"content": self._piece(address, size, *bounds)[1]}
        if (
            not stop
            and (end := self._describe_header(address, size)[0]) <= self._longest_line
        ):
            chunk["first_line"] = self._file.read_at(end, 0)
        yield chunk

    def inspect(self, address: str, size: int, start: int, stop: int) -> Iterator[dict]:
        """Yield the range's quote state transition and a candidate parse for each state.

        ``readings[2 * starts_quoted + is_final]`` holds the ``start`` of the first line outside
        quotes, the ``line_feeds`` before it and the number of ``records`` that begin in the range.
        """
        header_end, separator = self._describe_header(address, size)
        offset, content, lookahead = self._piece(address, size, start, stop)
        body_start = max(offset, header_end)
        segment = ByteSegment(content[body_start - offset :], separator, lookahead)
        candidate_parses = []
        for starts_quoted, is_final in product((False, True), repeat=2):
            lines = segment.free_lines(starts_quoted, is_final)
            parse = {"records": len(segment.records_among(lines))}
            if len(lines):
                first = lines[0]
                parse |= {
                    "start": body_start + segment.line_starts[first],
                    "line_feeds": first + 1,
                }
            candidate_parses.append(parse)
        yield {
            "is_utf8": _is_utf8(content),
            "line_feeds": len(segment.line_starts),
            "has_marks": segment.has_marks,
            "resets": segment.resets,
            "ends_quoted": segment.ends_quoted,
            "readings": candidate_parses,
        }

    def read_block(
        self, address: str, size: int, start: int, stop: int, line_no: int | None = None
    ) -> Iterator[dict]:
        """Yield a block's ``content``, plus record line numbers if given its first ``line_no``."""
        header_end, separator = self._describe_header(address, size)
        content = self._file.read_at(stop - start, start)
        block = {
            "first_line": self._file.read_at(min(header_end, stop), 0),
            "content": content,
        }
        if line_no and start:
            segment = ByteSegment(b"\n" + content, separator)
            block["line_nos"] = line_no + segment.records_among(
                segment.free_lines(False, True)
            )
        yield block

    def digest_text(self, address: str, size: int, encoding: str) -> Iterator[dict]:
        """Yield the ``text_sha256`` of a file as UTF-8, streaming it as hashing is sequential."""
        file = self._open(address, size)
        digest = hashlib.sha256()
        for offset in range(0, size, _STREAM_BYTES):
            chunk = file.read_at(_STREAM_BYTES, offset)
            if encoding != "utf-8":
                chunk = chunk.decode(encoding).encode()
            digest.update(chunk if offset else chunk.removeprefix(codecs.BOM_UTF8))
        yield {"text_sha256": digest.hexdigest()}
