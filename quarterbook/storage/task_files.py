"""PyArrow-based file access for Python tasks, which have no Hadoop client."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_address(address: str) -> tuple[FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to a file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):(//[^/]*)?)?(.*)", address
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), os.path.abspath(path)
    # PyArrow supports the s3 scheme, but not Hadoop's s3a or s3n.
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{authority or ''}{quote(path)}"
    )


def open_file(address: str, size: int | None = None) -> pa.NativeFile:
    """Open a file for random access, raising if it no longer has its listed ``size``."""
    file_system, path = resolve_address(address)
    file = file_system.open_input_file(path)
    if size not in (None, file.size()):
        raise OSError(f"{address} has changed since it was listed with {size} bytes")
    return file


def create_file(address: str) -> pa.NativeFile:
    """Open a new file for writing, without inferring compression from its extension."""
    file_system, path = resolve_address(address)
    return file_system.open_output_stream(path, compression=None)


def move_file(address: str, target: str) -> None:
    """Rename a file, unless an earlier task attempt already has."""
    (file_system, path), (_, target_path) = resolve_address(address), resolve_address(
        target
    )
    source_info, target_info = file_system.get_file_info([path, target_path])
    if source_info.is_file or not target_info.is_file:
        file_system.move(path, target_path)


@contextmanager
def attempt_file(attempts: str, address: str) -> Iterator[pa.NativeFile]:
    """Write a temporary file in the ``attempts`` folder and move it to ``address`` on success."""
    temp_path = f"{attempts}/{uuid.uuid4().hex}.partial"
    with create_file(temp_path) as stream:
        yield stream
    move_file(temp_path, address)
