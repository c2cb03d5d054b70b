"""List the text files in a delivery, which may be uncompressed, zipped or a mix of both.

Hand-off files are often sent as ZIP archives, and this project's jobs export them that way too.
Members are extracted in parallel to working files, which can then be read by byte range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit, shiftleft

from quarterbook.errors import MissingInputError
from quarterbook.sources.archive_files import extract_members
from quarterbook.sources.folders import WHEREABOUTS, list_files
from quarterbook.storage.files import Location
from quarterbook.storage.workspace import working_folder

# Matches metadata added by archivers, such as __MACOSX/._export.csv, but not ./export.csv.
_HIDDEN_MEMBER = r"(^|/)(_|\.[^./])"


def _extract_text_members(archives: DataFrame) -> DataFrame:
    """Extract text members to working files. Raises if an archive yields none."""
    folder = working_folder(archives.sparkSession, "members")
    member_filter = isnotnull("member_no") & ~col("member_name").rlike(_HIDDEN_MEMBER)
    members, corrupt = extract_members(archives, folder, member_filter, largest_held=0)
    failed = archives.join(
        members.select("archive_id").distinct(), "archive_id", "left_anti"
    )
    with_errors = failed.join(corrupt.drop("archive_path"), "archive_id", "left")
    reason = coalesce("error", lit("it holds no .csv or .txt file"))
    if message := with_errors.agg(
        F.min(concat_ws(": ", "archive_path", reason))
    ).first()[0]:
        raise MissingInputError(message)
    return members


def list_delivery_files(location: Location) -> DataFrame:
    """List a single file or a folder's files, replacing each ``.zip`` with its text members.

    Returns ``file_id``, ``file_name``, ``address`` and ``size_bytes``. Members are named
    ``<archive>/<member>``. IDs are ordered by file name, then by position within the archive.
    Empty and hidden files and members are skipped.

    A delivery forms a single table, so every part is required: an archive that is corrupt or has
    no text members raises :class:`MissingInputError` with its name.
    """
    files = list_files(location, skip_empty=True).select(
        "file_id", "file_name", *WHEREABOUTS
    )
    is_archive = col("file_name").rlike(r"(?i)\.zip\z")
    archives = files.filter(is_archive).toDF("archive_id", "archive_path", *WHEREABOUTS)
    if archives.isEmpty():
        return files
    members = _extract_text_members(archives).select(
        shiftleft("archive_id", 32) + col("entry_no"),
        concat_ws("/", "archive_path", "member_name"),
        *WHEREABOUTS,
    )
    uncompressed = files.filter(~is_archive).withColumn(
        "file_id", shiftleft("file_id", 32)
    )
    return uncompressed.union(members.filter(col("size_bytes") > 0))
