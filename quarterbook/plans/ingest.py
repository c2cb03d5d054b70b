"""Ingestion jobs that discover, extract and parse filings. Each can be run and inspected alone."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from quarterbook.rules.quarters import DEFAULT_QUARTER_COUNT
from quarterbook.schemas import CLAIMS_ACCOUNT
from quarterbook.sinks.folders import (
    LARGE_ROW_PARQUET_OPTIONS,
    publish_parquet,
    set_aside,
)
from quarterbook.sources import archives, filings, listings, registry_files
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import (
    materialize_with_cleanup,
    output_folder,
    temporary_tables,
)


def run_extract_index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the links from every directory listing as absolute URLs."""
    return listings.extract_links(read_table(spark, data_dir, "index_pages"))


def run_discover_latest_quarters(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTER_COUNT
) -> DataFrame:
    """Find the latest quarters' archives in the directory listings; fail if there are none."""
    return listings.discover_latest_quarters(
        read_table(spark, data_dir, "index_pages"), quarters
    )


def run_missing_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the archives listed on the site that have not been downloaded yet."""
    return listings.missing_archives(
        read_table(spark, data_dir, "index_pages"),
        read_table(spark, data_dir, "filing_archives"),
    )


def run_quarter_manifest(
    spark: SparkSession, data_dir: str, quarters: int = DEFAULT_QUARTER_COUNT
) -> DataFrame:
    """List each downloaded archive's quarter, and whether consolidation would select it."""
    return archives.build_quarter_manifest(
        read_table(spark, data_dir, "filing_archives"), quarters
    )


def run_unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archives to ``members``, and list each text member or corrupt archive.

    Each member is written as one or more blocks; concatenating them in ``block_no`` order restores
    its exact bytes. ``corrupt_archives`` records the error for each archive that failed to extract.
    """
    output = output_folder(spark, output_dir, "unpack_archives")
    archives_df = read_table(spark, data_dir, "filing_archives")
    with temporary_tables():
        blocks = archives.unpack_byte_blocks(archives_df)
        members = publish_parquet(
            blocks, output / "members", **LARGE_ROW_PARQUET_OPTIONS
        ).filter("block_no = 0")
    is_corrupt = col("error").isNotNull()
    corrupt_df = members.filter(is_corrupt).select(
        "archive_id", "archive_path", "error"
    )
    corrupt_count = set_aside(corrupt_df, output / "corrupt_archives")
    report_metrics(output, "unpack_archives", corrupt_archives=corrupt_count)
    status = when(is_corrupt, "corrupt").otherwise("ok").alias("status")
    return members.select(
        "archive_id", "member_no", status, "member_name", "size_bytes", "sha256"
    )


def run_decode_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the landed text files to ``texts`` as UTF-8, and return metadata for each file."""
    output = output_folder(spark, output_dir, "decode_files")
    decoded_df = filings.decode_files(read_table(spark, data_dir, "landed_files"))
    return filings.describe_texts(
        publish_parquet(decoded_df, output / "texts", **LARGE_ROW_PARQUET_OPTIONS)
    )


def run_find_expense_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the files in each archive that are likely to contain claims expenses."""
    return filings.find_expense_files(read_table(spark, data_dir, "landed_files"))


def run_detect_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each text file's layout, its required column positions, and whether it is usable."""
    layouts = filings.detect_file_layouts(read_table(spark, data_dir, "landed_files"))
    return layouts.select(
        "file_id", "layout", "separator", *filings.POSITION_COLUMNS, "usable"
    )


def _report_and_drop_unusable(
    reader: Callable[[DataFrame], DataFrame],
    files: DataFrame,
    output_dir: str | None,
    job: str,
) -> DataFrame:
    """Report the unusable files and return the records, parsing each file only once."""
    output = output_folder(files.sparkSession, output_dir, job)
    entries = materialize_with_cleanup(lambda: reader(files))
    unusable_df = entries.filter(isnotnull("unusable")).select("unusable.*")
    report_metrics(
        output,
        job,
        unusable_files=set_aside(unusable_df, output / "unusable_files" / job),
    )
    return entries.filter(isnull("unusable")).drop("unusable")


def run_read_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
) -> DataFrame:
    """Read one account's records from the ledger files, and report files with missing columns."""
    files = read_table(spark, data_dir, "landed_files")
    reader = partial(filings.read_ledger_files, account=account)
    return _report_and_drop_unusable(reader, files, output_dir, "read_ledger_files")


def run_read_generic_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read expenses from generic-layout files, and report files with missing columns."""
    files = read_table(spark, data_dir, "landed_files")
    return _report_and_drop_unusable(
        filings.read_generic_files, files, output_dir, "read_generic_files"
    )


def run_read_registry_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the registry extracts into a common schema, and report files with missing columns."""
    reader = registry_files.read_registry_files
    files = read_table(spark, data_dir, "registry_files")
    return _report_and_drop_unusable(reader, files, output_dir, "read_registry_files")
