"""Executor-side reads of a ZIP file's central directory or a single member, directly from storage."""

import hashlib
import io
import struct
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from quarterbook.sources.unzip import DAMAGE, TEXT_EXTENSIONS, describe_corruption
from quarterbook.storage.task_files import attempt_file, open_file

# The central directory fields needed to read an entry.
_FIGURES = (
    "header_offset",
    "flag_bits",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
)
DIRECTORY = (
    "entry_no int, member_no int, member_name string, error string, "
    f"entry struct<orig_filename: string, {', '.join(f'{name}: bigint' for name in _FIGURES)}>"
)
MEMBER = (
    "error string, size_bytes bigint, sha256 string, file_bytes binary, address string"
)

# Local file header format: signature, flags, file name length and extra field length.
_LOCAL_HEADER = "<4s2xH18xHH"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_OR_PATCHED, _UTF8_NAME = 0x61, 0x800
_READ_BYTES = 1 << 20


class StorageError(Exception):
    """A file system failure. It doesn't indicate a corrupt archive, so it must fail the task."""


class _CorruptArchiveError(Exception):
    """The archive's contents are invalid."""


class _RangedFile(io.RawIOBase):
    """A seekable file that fetches only the requested byte ranges."""

    def __init__(self, address: str, size: int):
        self._file = open_file(address, size)
        self._size = size
        self._position = 0

    def tell(self) -> int:
        return self._position

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining_bytes = max(self._size - self._position, 0)
        size = remaining_bytes if size < 0 else min(size, remaining_bytes)
        try:
            content = self._file.read_at(size, self._position) if size else b""
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(content)
        return content


@contextmanager
def _open_archive(address: str, size: int) -> Iterator[_RangedFile]:
    with _RangedFile(address, size) as file:
        try:
            yield file
        except DAMAGE as error:
            raise _CorruptArchiveError(describe_corruption(error)) from error


def read_directory(address: str, size: int) -> Iterator[dict]:
    """Yield an archive's entries, or one error row. ``member_no`` numbers text members from 1."""
    try:
        with _open_archive(address, size) as file:
            entries, end = zipfile.ZipFile(file).infolist(), size
            for info in sorted(entries, key=lambda info: -info.header_offset):
                if (
                    not 0 <= info.header_offset <= end - info.compress_size
                    or info.file_size >> 56
                ):
                    raise zipfile.BadZipFile(
                        f"{info.filename!r} doesn't fit in its place"
                    )
                end = info.header_offset
    except _CorruptArchiveError as error:
        yield {"entry_no": 0, "error": str(error)}
        return
    text_member_count = 0
    for entry_no, info in enumerate(entries, start=1):
        is_text = info.filename.lower().endswith(TEXT_EXTENSIONS)
        text_member_count += is_text
        yield {
            "entry_no": entry_no,
            "member_no": text_member_count if is_text else None,
            "member_name": info.filename,
            "entry": {
                name: getattr(info, name) for name in ("orig_filename", *_FIGURES)
            },
        }


def _inflate(address: str, size: int, member_name: str, entry: dict) -> Iterator[bytes]:
    """Stream a member's decompressed bytes without reading the central directory.

    The final read verifies the checksum.
    """
    info = zipfile.ZipInfo(member_name)
    for name, value in entry.items():
        setattr(info, name, value)
    with _open_archive(address, size) as file:
        file.seek(info.header_offset)
        header = file.read(struct.calcsize(_LOCAL_HEADER))
        signature, flags, name_size, extra_size = struct.unpack(_LOCAL_HEADER, header)
        name = file.read(name_size).decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if signature != _LOCAL_SIGNATURE or name != info.orig_filename:
            raise zipfile.BadZipFile(
                f"the directory and the header of {member_name!r} differ"
            )
        if info.flag_bits & _ENCRYPTED_OR_PATCHED:
            raise zipfile.BadZipFile(f"{member_name!r} is encrypted or a patch")
        file.seek(extra_size, io.SEEK_CUR)
        member = zipfile.ZipExtFile(file, "r", info)
        while chunk := member.read(_READ_BYTES):
            yield chunk


def extract_member(
    address: str,
    size: int,
    member_name: str,
    entry: dict,
    target: str | None,
    attempts: str,
    largest_held: int,
) -> Iterator[dict]:
    """Decompress a member in one pass: inline if it is small, otherwise to the file ``target``.

    Without a target, the member is only verified. A corrupt member yields an error row and
    produces no output file.
    """
    digest = hashlib.sha256()
    result = {"size_bytes": 0}

    def iter_chunks() -> Iterator[bytes]:
        for chunk in _inflate(address, size, member_name, entry):
            digest.update(chunk)
            result["size_bytes"] += len(chunk)
            yield chunk if target else b""

    try:
        if target and entry["file_size"] > largest_held:
            with attempt_file(attempts, target) as stream:
                stream.writelines(iter_chunks())
            result["address"] = target
        else:
            result["file_bytes"] = b"".join(iter_chunks())
    except _CorruptArchiveError as error:
        yield {"error": str(error)}
    else:
        yield {**result, "sha256": digest.hexdigest()}
