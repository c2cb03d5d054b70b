"""Stage one: build the expense file from the latest filings, one row per operator and quarter."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from quarterbook.errors import MissingInputError
from quarterbook.operators.concurrency import run_concurrently
from quarterbook.rules.consolidation import (
    consolidate_claims,
    consolidate_records,
    sort_for_expense_file,
)
from quarterbook.rules.ledger import claims_lines
from quarterbook.rules.quarters import DEFAULT_QUARTER_COUNT, filter_latest_filings
from quarterbook.rules.registry import build_identity_lookup
from quarterbook.schemas import CLAIMS_ACCOUNT
from quarterbook.sinks.folders import (
    publish_csv,
    publishing_together,
    read_published_csv,
    set_aside,
)
from quarterbook.sinks.zipped import publish_zipped_csv
from quarterbook.sources.archives import read_archives, skipped_files
from quarterbook.sources.handoff import EXPENSES_CSV
from quarterbook.sources.tables import read_table, read_table_or_empty
from quarterbook.storage.files import Location
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import (
    checkpoint_rows,
    output_folder,
    temporary_tables,
)


def _require_registry(registry: DataFrame) -> None:
    if registry.isEmpty():
        raise MissingInputError(
            "there is no registry to identify the filers of ledger records"
        )


def _read_published_expenses(output: Location) -> DataFrame:
    return read_published_csv(output, EXPENSES_CSV).fillna("", "razao_social")


def consolidate_ledger(
    ledger: DataFrame,
    registry: DataFrame,
    output: Location,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Write ``expenses_csv`` from ledger lines, then read it back and return it."""
    _require_registry(registry)
    claims = claims_lines(filter_latest_filings(ledger, quarters), account)
    expenses = checkpoint_rows(
        consolidate_claims(claims, build_identity_lookup(registry))
    )
    if expenses.isEmpty() and claims.isEmpty():
        raise MissingInputError(
            f"the newest quarters have no line of account {account} above 0"
        )
    publish_csv(sort_for_expense_file(expenses), output, EXPENSES_CSV)
    return _read_published_expenses(output)


def consolidate_archives(
    archives: DataFrame,
    registry: DataFrame,
    output: Location,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Write ``expenses_csv`` and ``expenses_zip`` from ZIP archives, then read back the CSV.

    Archives for older quarters are never extracted. ``skipped_files`` lists the corrupt archives
    and the unusable members.
    """
    with temporary_tables():
        entries = checkpoint_rows(
            read_archives(filter_latest_filings(archives, quarters), account)
        )
    entry_counts = Counter(
        dict(entries.groupBy(coalesce("problem", "layout")).count().collect())
    )
    if entry_counts["ledger"]:
        _require_registry(registry)
    elif not entry_counts["generic"]:
        raise MissingInputError(
            f"the newest quarters have no expense record ({entry_counts['corrupt']} corrupt archives, "
            f"{entry_counts['unusable']} unusable files)"
        )

    records = entries.filter(col("problem").isNull())
    expenses = sort_for_expense_file(
        checkpoint_rows(consolidate_records(records, build_identity_lookup(registry)))
    )
    with publishing_together(output) as staging_dir:
        run_concurrently(
            output.spark,
            lambda: publish_csv(expenses, staging_dir, EXPENSES_CSV),
            lambda: publish_zipped_csv(expenses, staging_dir, EXPENSES_CSV),
            lambda: set_aside(skipped_files(entries), staging_dir / "skipped_files"),
        )
    report_metrics(
        output,
        "consolidate_archives",
        ledger_records=entry_counts["ledger"],
        generic_records=entry_counts["generic"],
        corrupt_archives=entry_counts["corrupt"],
        unusable_files=entry_counts["unusable"],
    )
    return _read_published_expenses(output)


def run_consolidate_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Consolidate the latest quarters' ledger lines into the expense file."""
    return consolidate_ledger(
        read_table(spark, data_dir, "ledger_lines"),
        read_table(spark, data_dir, "registry_rows"),
        output_folder(spark, output_dir, "consolidate_ledger"),
        account,
        quarters,
    )


def run_consolidate_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Consolidate the latest quarters' ZIP archives into the expense file, as CSV and as ZIP."""
    return consolidate_archives(
        read_table(spark, data_dir, "filing_archives"),
        read_table_or_empty(spark, data_dir, "registry_rows"),
        output_folder(spark, output_dir, "consolidate_archives"),
        account,
        quarters,
    )
