"""File tables. Small files are stored inline; large ones are external, referenced by ``address``.

Inlining avoids a separate read for each of millions of small files, and addresses avoid loading a
large file as a single value. A table without an ``address`` column stores all its files inline.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, octet_length, when

from quarterbook.errors import MissingInputError
from quarterbook.operators.sizing import estimated_bytes
from quarterbook.operators.tasks import partition_by_task, flat_map, assign_tasks
from quarterbook.storage import task_files
from quarterbook.storage.files import Location
from quarterbook.storage.task_files import create_file, resolve_address, open_file
from quarterbook.storage.workspace import materialized, working_folder

LARGEST_HELD_BYTES = 4 << 20
# Upstream tables may store larger files inline. Files up to this size are parsed by a single task.
LARGEST_UNSPLIT_BYTES = 16 << 20
# Location columns, present alongside the content in tables that can reference external files.
WHEREABOUTS = ("address", "size_bytes")

_LISTING = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "address": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

cloudpickle.register_pickle_by_value(task_files)


def list_files(
    location: Location, name_pattern: str = "", skip_empty: bool = False
) -> DataFrame:
    """List a single file, or search a folder recursively for names matching ``name_pattern``.

    Returns ``file_id`` (1-based, in name order), ``file_name`` (relative to the folder),
    ``address``, ``size_bytes`` and ``modified_at``. Like Spark's readers, folder listings skip
    names that start with ``_`` or ``.``. With ``skip_empty``, they also skip empty files.
    """
    address = location.qualified()
    file_system, path = resolve_address(address)
    root = file_system.get_file_info(path)
    if root.type == FileType.NotFound:
        raise MissingInputError(f"there is no file or folder {location}")
    if root.is_file:
        files = [(root.base_name, address, root.size, root.mtime)]
    else:
        infos = file_system.get_file_info(FileSelector(path, recursive=True))
        candidates = (
            (info.path.removeprefix(f"{path}/"), info) for info in infos if info.is_file
        )
        files = sorted(
            (name, f"{address}/{name}", info.size, info.mtime)
            for name, info in candidates
            if re.search(name_pattern, name) and not re.search("(^|/)[_.]", name)
            if info.size or not skip_empty
        )
    rows = [
        dict(zip(_LISTING.names, (file_id, *file)))
        for file_id, file in enumerate(files, 1)
    ]
    return location.spark.createDataFrame(pa.Table.from_pylist(rows, _LISTING))


def inline_small_files(
    files: DataFrame, column: str, largest_held: int = LARGEST_HELD_BYTES
) -> DataFrame:
    """Read listed files of up to ``largest_held`` bytes into ``column``, clearing the address."""

    def read_if_small(address: str, size: int) -> Iterator[dict]:
        if size > largest_held:
            yield {"address": address}
            return
        with open_file(address, size) as file:
            yield {column: file.read()}

    size = when(col("size_bytes") <= largest_held, col("size_bytes")).otherwise(0)
    balanced = partition_by_task(
        assign_tasks(files, ["file_id"], size), ["file_id"]
    ).drop("task")
    return flat_map(
        balanced, read_if_small, WHEREABOUTS, f"{column} binary, address string"
    )


def spill_large_files(files: DataFrame, column: str, compression: int = 1) -> DataFrame:
    """Spill large values of ``column`` to working files so each can be read by multiple tasks.

    Finding them costs an extra scan, which is skipped if the whole table is too small to contain
    one, even at the given ``compression`` ratio.
    """
    if estimated_bytes(files) * compression <= LARGEST_UNSPLIT_BYTES:
        return files
    folder = working_folder(files.sparkSession, "files")
    folder.make_folder()
    root = folder.qualified()
    is_large = octet_length(column) > LARGEST_UNSPLIT_BYTES

    def write(content: bytes) -> Iterator[dict]:
        with create_file(address := f"{root}/{uuid.uuid4().hex}") as stream:
            stream.write(content)
        yield {"address": address, "size_bytes": len(content)}

    output_schema = f"{column} binary, address string, size_bytes bigint"
    spilled = materialized(
        flat_map(files.filter(is_large), write, [column], output_schema)
    )
    if spilled.isEmpty():
        return files
    remaining = files.filter(~is_large | isnull(column))
    return remaining.unionByName(spilled, allowMissingColumns=True)


def split_inline_and_external(files: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split files into ``(inline, external)``; ``external`` is None if no file has an address."""
    if "address" not in files.columns:
        return files, None
    external = files.filter(isnotnull("address"))
    return files.filter(isnull("address")), None if external.isEmpty() else external


def file_size(files: DataFrame, column: str) -> Column:
    """Return each inline or external file's size; null if it has neither bytes nor an address."""
    inline_size = octet_length(column).cast("bigint")
    return (
        coalesce(inline_size, "size_bytes")
        if "address" in files.columns
        else inline_size
    )
