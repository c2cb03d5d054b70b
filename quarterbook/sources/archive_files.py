"""Extract ZIP files of any size directly from storage, distributing their members across tasks.

One ranged read per archive fetches its central directory. Entries are then assigned to tasks by
uncompressed size, so a large member gets its own task while small ones share one. An archive is
valid only if all members pass their checksums, which is known only after all are decompressed.
"""

from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, isnull, lit, min_by, when

from quarterbook.operators.joins import join_dimension
from quarterbook.operators.sizing import spread
from quarterbook.operators.tasks import partition_by_task, flat_map, assign_tasks
from quarterbook.sources import unzip, zip_members
from quarterbook.sources.folders import LARGEST_HELD_BYTES, WHEREABOUTS
from quarterbook.storage import task_files
from quarterbook.storage.files import Location
from quarterbook.storage.workspace import discard, materialized

_ARCHIVE_COLUMNS = ("archive_id", "archive_path")
_ENTRY_SORT_COLUMNS = ("archive_id", "entry_no")

# Pickle the task modules by value so executors don't need this package installed.
for module in (unzip, zip_members, task_files):
    cloudpickle.register_pickle_by_value(module)


class ExtractionResult(NamedTuple):
    """The ``members`` of valid archives, and the ``corrupt`` archives with their first error."""

    members: DataFrame
    corrupt: DataFrame


def list_entries(archives: DataFrame) -> DataFrame:
    """Read the central directory of the archive at each ``address``, returning one row per entry.

    An archive with an unreadable directory produces a single row with the ``error`` instead.
    """
    distributed = spread(archives.select(*_ARCHIVE_COLUMNS, *WHEREABOUTS), "archive_id")
    return flat_map(
        distributed, zip_members.read_directory, WHEREABOUTS, zip_members.DIRECTORY
    )


def is_file() -> Column:
    """Return whether an entry is a file rather than a directory."""
    return ~col("member_name").endswith("/") | (col("entry.file_size") > 0)


def extract_members(
    archives: DataFrame,
    folder: Location,
    predicate: Column,
    largest_held: int = LARGEST_HELD_BYTES,
) -> ExtractionResult:
    """Verify all archive entries and extract those that match ``predicate``.

    Each member has its archive's id and path, ``entry_no``, ``member_name``, ``size_bytes``,
    ``sha256`` and, for text files, ``member_no``. Small members are inlined in ``file_bytes``.
    Large ones are written to ``folder`` and referenced by ``address``. These files are named by
    number to prevent path traversal through member names. The folder may also contain orphaned
    files from corrupt archives.
    """
    folder.make_folder()
    entries = materialized(list_entries(archives))
    target = concat(lit(f"{folder.qualified()}/"), concat_ws("-", *_ENTRY_SORT_COLUMNS))
    pending = entries.filter(isnull("error")).withColumn(
        "target", when(predicate, target)
    )
    partitioned = partition_by_task(
        assign_tasks(pending, _ENTRY_SORT_COLUMNS, col("entry.file_size")),
        _ENTRY_SORT_COLUMNS,
    )
    extract = partial(
        zip_members.extract_member,
        attempts=folder.qualified(),
        largest_held=largest_held,
    )
    input_columns = [*WHEREABOUTS, "member_name", "entry", "target"]
    decompressed = flat_map(partitioned, extract, input_columns, zip_members.MEMBER)
    checked = materialized(decompressed.drop("entry", "task"))

    first_error = min_by("error", "entry_no").alias("error")
    errors = entries.unionByName(checked, allowMissingColumns=True).dropna(
        subset="error"
    )
    corrupt = materialized(errors.groupBy(*_ARCHIVE_COLUMNS).agg(first_error))
    discard(entries)
    selected = checked.dropna(subset="target").drop("target", "error")
    members = join_dimension(
        selected, corrupt.select("archive_id"), ["archive_id"], "left_anti"
    )
    return ExtractionResult(members, corrupt)
