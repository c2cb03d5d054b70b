"""Landing jobs that convert raw downloaded files into the pipeline's input tables."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    shiftleft,
    substring_index,
    when,
)

from quarterbook.errors import MissingInputError
from quarterbook.functions.periods import parse_archive_quarter_or_zero
from quarterbook.operators.tasks import flat_map
from quarterbook.sinks.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    publish_parquet,
    publishing,
    publishing_together,
    set_aside,
)
from quarterbook.sources.archive_files import extract_members, is_file
from quarterbook.sources.archives import read_ledger_lines
from quarterbook.sources.byte_ranges import RANGE_BYTES
from quarterbook.sources.csv_files import CsvFiles
from quarterbook.sources.deliveries import list_delivery_files
from quarterbook.sources.folders import (
    LARGEST_HELD_BYTES,
    WHEREABOUTS,
    inline_small_files,
    list_files,
)
from quarterbook.sources.handoff import EXPENSES_CSV, SUMMARY_CSV
from quarterbook.sources.registry_files import REGISTRY_CSV
from quarterbook.sources.tables import read_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.task_files import move_file
from quarterbook.storage.workspace import output_folder, temporary_tables

_ZIP_NAME_PATTERN = r"(?i)\.zip\Z"


def land_archives(
    folder: Location, largest_held: int = LARGEST_HELD_BYTES
) -> DataFrame:
    """Read a directory tree of ``<year>/<quarter>T<year>.zip`` files as ``filing_archives``."""
    files = list_files(folder, _ZIP_NAME_PATTERN).withColumn(
        "archive_path", col("address")
    )
    metadata_cols = (
        "file_id AS archive_id",
        "archive_path",
        "modified_at AS fetched_at",
    )
    inlined_df = inline_small_files(files, "zip_bytes", largest_held)
    return inlined_df.selectExpr(*metadata_cols, "zip_bytes", *WHEREABOUTS)


def land_unpacked(
    folder: Location, largest_held: int = LARGEST_HELD_BYTES
) -> DataFrame:
    """Read archives already extracted to ``<year>/<quarter>T<year>/`` as ``landed_files``.

    A file outside such a directory uses its parent directory as its archive path.
    """
    quarter_pattern = r"(?is)^(.*/[1-4]T[0-9]{4})(?:\.zip)?/(.+)"
    has_quarter = col("address").rlike(quarter_pattern)
    pattern = when(has_quarter, quarter_pattern).otherwise("(?s)^(.*)/(.+)")
    archive_path = regexp_replace(
        "address", pattern, when(has_quarter, "$1.zip").otherwise("$1")
    )
    file_name = regexp_replace("address", pattern, "$2")
    files = list_files(folder).select(
        "file_id",
        archive_path.alias("archive_path"),
        file_name.alias("file_name"),
        *WHEREABOUTS,
    )
    return inline_small_files(files, "file_bytes", largest_held)


def run_land_files(
    spark: SparkSession,
    data_dir: str,
    archives: str | None = None,
    unpacked: str | None = None,
    registry: str | None = None,
    expenses: str | None = None,
    summary: str | None = None,
    largest_held: int = LARGEST_HELD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write filings, a registry file and hand-off CSV files to ``data_dir`` as tables.

    Files may be of any size. Filings of up to ``largest_held`` bytes are inlined in their table.
    Larger ones are referenced by path and read in place, so they must not be moved. CSV files may
    be zipped. They are read in splits of ``range_bytes``, and ``<table>_per_file`` stores the
    record count per file. If any file is unusable, no table is modified.
    """
    filing_sources = {
        "filing_archives": (archives, land_archives),
        "landed_files": (unpacked, land_unpacked),
    }
    csv_sources = {
        "registry_rows": (registry, REGISTRY_CSV),
        "expense_imports": (expenses, EXPENSES_CSV.columns),
        "summary_imports": (summary, SUMMARY_CSV.columns),
    }
    if not any((archives, unpacked, registry, expenses, summary)):
        raise MissingInputError("name at least one kind of file to land")
    folder, counts = Location(spark, data_dir), {}
    with temporary_tables(), publishing_together(folder) as staging_dir:
        for name, (path, reader) in filing_sources.items():
            if path:
                df, table_dir = (
                    reader(Location(spark, path), largest_held),
                    staging_dir / f"{name}.parquet",
                )
                counts[name] = publish_parquet(
                    df, table_dir, **LARGE_ROW_PARQUET_OPTIONS
                ).count()
        for name, (path, columns) in csv_sources.items():
            if path:
                file_listing = list_delivery_files(Location(spark, path))
                files = CsvFiles(file_listing, columns, range_bytes=range_bytes)
                counts[name] = publish_parquet(
                    files.records(), staging_dir / f"{name}.parquet"
                ).count()
                publish_parquet(files.counts(), staging_dir / f"{name}_per_file")
    report_metrics(folder, "land_files", **counts)
    return spark.createDataFrame(counts.items(), "table_name string, row_count bigint")


def _publish_members(
    members: DataFrame, staging_target: Location, target: Location
) -> None:
    """Stage extracted members as the table for ``target``, moving large members to ``_large``."""

    def build_large_file_path(table_dir: Location) -> Column:
        file_name = substring_index("address", "/", -1)
        return concat(lit(f"{table_dir.qualified()}/_large/"), file_name)

    def move_member(address: str, moved: str) -> Iterator[dict]:
        move_file(address, moved)
        yield {"address": moved}

    with publishing(staging_target) as staging_dir:
        members.select(
            (shiftleft("archive_id", 32) + col("entry_no")).alias("file_id"),
            "archive_path",
            col("member_name").alias("file_name"),
            "file_bytes",
            build_large_file_path(target).alias("address"),
            *("size_bytes", "sha256"),
        ).write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(staging_dir.path)
        (staging_dir / "_large").make_folder()
        large_members = members.select(
            "address", build_large_file_path(staging_dir).alias("moved")
        ).dropna()
        flat_map(
            large_members, move_member, large_members.columns, "address string"
        ).count()


def run_extract_archives(
    spark: SparkSession,
    data_dir: str,
    archives: str | None = None,
    largest_held: int = LARGEST_HELD_BYTES,
) -> DataFrame:
    """Extract a directory's ZIP files, of any size, to ``landed_files``, and list the members.

    Every member is preserved byte for byte, regardless of content. Members of up to
    ``largest_held`` bytes are inlined; larger ones are stored as files in the table directory. An
    archive that is truncated or fails a checksum yields no members and is listed in
    ``corrupt_archives``.
    """
    if not archives:
        raise MissingInputError("name the folder of archives to extract")
    folder = Location(spark, data_dir)
    table_dir = folder / "landed_files.parquet"
    files = list_files(Location(spark, archives), _ZIP_NAME_PATTERN)
    archives_df = files.selectExpr(
        "file_id AS archive_id", "address AS archive_path", *WHEREABOUTS
    )
    with temporary_tables(), publishing_together(folder) as staging_dir:
        with folder.scratch_folder() as scratch_dir:
            members, corrupt_df = extract_members(
                archives_df, scratch_dir, is_file(), largest_held
            )
            _publish_members(members, staging_dir / table_dir.name, table_dir)
        corrupt_count = set_aside(corrupt_df, staging_dir / "corrupt_archives")
    published_df = spark.read.parquet(table_dir.path)
    report_metrics(
        folder,
        "extract_archives",
        members=published_df.count(),
        corrupt_archives=corrupt_count,
    )
    return published_df.withColumns(
        parse_archive_quarter_or_zero("archive_path")
    ).selectExpr(
        "archive_path",
        "ano",
        "trimestre",
        "file_name AS member_name",
        "size_bytes",
        "sha256",
    )


def run_extract_ledger_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every line of the archives' ledger files to the ``ledger_lines`` table used by audits.

    ``skipped_files`` lists the corrupt archives and the unreadable ledger members.
    """
    output = output_folder(spark, output_dir, "extract_ledger_lines")
    with temporary_tables():
        lines, skipped_df = read_ledger_lines(
            read_table(spark, data_dir, "filing_archives")
        )
        skipped_count = set_aside(skipped_df, output / "skipped_files")
        report_metrics(output, "extract_ledger_lines", skipped_files=skipped_count)
        return publish_parquet(lines, output / "ledger_lines.parquet")
