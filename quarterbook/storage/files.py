"""Metadata operations on any file system that Spark can read, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def unique_name() -> str:
    """Generate a file name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Location:
    """A file or folder identified by a path or URI. ``location / name`` returns a child location."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(self.spark, self.qualified().rpartition("/")[0])

    @cached_property
    def _hadoop(self):
        """The Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        file_system, path = self._hadoop
        return file_system.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI, for non-Hadoop clients."""
        file_system, path = self._hadoop
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._hadoop
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        escaped_path = "".join(
            "\\" + char if char in "\\*?[]{}" else char for char in self.path
        )
        file_system, path = Location(self.spark, f"{escaped_path}/{pattern}")._hadoop
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def fingerprint(self) -> str:
        """Compute a fingerprint from the path, length and modification time of every data file."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_hash = xxhash64("path", "length", "modificationTime")
        file_count, combined_hash = (
            reader.load(self.path).agg(count("*"), bit_xor(file_hash)).first()
        )
        return f"{self.qualified()}:{file_count}:{combined_hash}"

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._hadoop
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file. Fails if it exists."""
        file_system, path = self._hadoop
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the folder and its parents if they don't exist."""
        file_system, path = self._hadoop
        file_system.mkdirs(path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``. Raises :class:`FileExistsError` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        file_system, path = self._hadoop
        target_path = target._hadoop[1]
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    @contextmanager
    def scratch_folder(self) -> Iterator["Location"]:
        """Create a temporary subfolder and delete it on exit."""
        scratch = ScratchFolder(self, "_scratch")
        scratch.make_folder()
        try:
            yield scratch
        finally:
            scratch.remove()


class ScratchFolder(Location):
    """A uniquely named temporary folder that the current run owns and can safely delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{unique_name()}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._hadoop
        file_system.delete(path, True)
