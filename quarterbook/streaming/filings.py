"""Streaming jobs for filings: archive ingestion, ledger consolidation and arrival monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
)

from quarterbook.functions.periods import is_quarter_archive_path, quarter_end, utc_date
from quarterbook.functions.text import registration_key
from quarterbook.operators.dedup import keep_first
from quarterbook.rules.consolidation import OPERATOR_QUARTER_KEY, consolidate_claims
from quarterbook.rules.ledger import claims_lines
from quarterbook.rules.quarters import with_quarter_from_path
from quarterbook.rules.registry import build_identity_lookup
from quarterbook.rules.screening import first_failure
from quarterbook.schemas import CLAIMS_ACCOUNT, EXPENSES, QUARTER_KEY, TOTAL
from quarterbook.sources.archives import read_archives
from quarterbook.sources.tables import read_table, stream_table
from quarterbook.storage.files import Location
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.workspace import (
    checkpoint_rows,
    materialized,
    output_folder,
    temporary_tables,
)
from quarterbook.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    MergeOnReadTable,
    make_sum_merge,
    append_once,
    merge_once,
    process_available,
    touched_rows,
)

_ARCHIVE = {"archive_id": "bigint", "archive_path": "string"}
_DAY = {"received_day": "date", "ano": "int", "trimestre": "int"}

ARCHIVE_LOG = TableSpec(
    "archive_log", {**_ARCHIVE, "status": "string", "error": "string"}
)
EXPENSE_RECORDS = TableSpec(
    "expense_records",
    {
        **_ARCHIVE,
        "member_name": "string",
        "layout": "string",
        "reg_ans": "string",
        **EXPENSES,
    },
    QUARTER_KEY,
)
CONSOLIDATED = TableSpec(
    "consolidated", {**EXPENSES, "line_id": "bigint"}, QUARTER_KEY, ("cnpj",)
)
DAILY_ARRIVALS = TableSpec(
    "daily_arrivals",
    {**_DAY, "line_count": "bigint", "filer_count": "bigint"},
    QUARTER_KEY,
)
DAILY_FILERS = TableSpec(
    "daily_filers", {**_DAY, "reg_ans": "string"}, ("received_day",)
)


def consolidated_expenses(output: Location) -> MergeOnReadTable:
    """Return the consolidated expenses table that the ledger stream maintains in ``output``."""
    deduplicate = partial(keep_first, keys=OPERATOR_QUARTER_KEY, order="line_id")
    return MergeOnReadTable(Table(output, CONSOLIDATED), deduplicate)


def run_stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each new archive's records to ``expense_records`` and return totals per archive.

    ``archive_log`` records every archive processed and flags misnamed and corrupt ones.
    """
    output = output_folder(spark, output_dir, "stream_archive_ingest")
    records_table = Table(output, EXPENSE_RECORDS)
    log_table = Table(output, ARCHIVE_LOG)
    reason = first_failure(
        no_quarter=is_quarter_archive_path("archive_path"), corrupt=isnull("error")
    )
    status = coalesce(reason, lit("loaded"))

    def ingest_batch(archives_df: DataFrame, batch: MicroBatch) -> None:
        with temporary_tables():
            entries_df = checkpoint_rows(
                read_archives(with_quarter_from_path(archives_df), account)
            )
        append_once(records_table, entries_df.filter(isnull("problem")), batch)
        errors_df = entries_df.filter(col("problem") == "corrupt").select(
            "archive_id", "error"
        )
        log_df = archives_df.select(*_ARCHIVE).join(errors_df, "archive_id", "left")
        append_once(log_table, log_df.withColumn("status", status), batch)

    stream_df = stream_table(spark, data_dir, "filing_archives", files_per_batch)
    process_available(stream_df, output, "stream_archive_ingest", ingest_batch)

    totals_df = (
        records_table.read()
        .groupBy("archive_id")
        .agg(
            count("*").alias("record_count"),
            F.sum("valor_despesas").alias("valor_total"),
        )
    )
    return (
        log_table.read()
        .join(totals_df, "archive_id", "left")
        .fillna(0, ["record_count", "valor_total"])
        .select("archive_id", "status", "record_count", col("valor_total").cast(TOTAL))
    )


def run_stream_consolidate_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming ledger lines into ``consolidated``.

    Each operator and quarter keeps the row with the lowest ``line_id``, however late it arrives.
    """
    output = output_folder(spark, output_dir, "stream_consolidate_ledger")
    table = consolidated_expenses(output)
    lookup_df = materialized(
        build_identity_lookup(read_table(spark, data_dir, "registry_rows"))
    )

    def consolidate_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.add_once(consolidate_claims(batch_df, lookup_df), batch)

    ledger_df = stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    claims_df = claims_lines(ledger_df, account).select(
        "line_id", "reg_ans", *QUARTER_KEY, "valor_despesas"
    )
    process_available(claims_df, output, "stream_consolidate_ledger", consolidate_batch)
    return table.read().select(
        *OPERATOR_QUARTER_KEY, "razao_social", "valor_despesas", "line_id"
    )


def run_stream_filing_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count lines and filers per day and quarter in ``daily_arrivals``, and report filing delays.

    ``daily_filers`` tracks the filers already counted each day, which keeps the distinct count
    exact. Each batch reads only the partitions for its own days.
    """
    output = output_folder(spark, output_dir, "stream_filing_arrivals")
    arrivals_table = Table(output, DAILY_ARRIVALS)
    filers_table = Table(output, DAILY_FILERS)
    filer_day_key = list(DAILY_FILERS.schema)

    def update_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        per_filer_df = checkpoint_rows(batch_df.groupBy(*filer_day_key).count())
        counted_df = touched_rows(filers_table, per_filer_df).withColumn(
            "was_counted", lit(True)
        )
        flagged_df = per_filer_df.join(counted_df, filer_day_key, "left")
        is_new = isnotnull("reg_ans") & isnull("was_counted")
        increments_df = flagged_df.groupBy(*_DAY).agg(
            F.sum("count").alias("line_count"), count_if(is_new).alias("filer_count")
        )
        # Commit counts first, so a replay after a failure between writes sees the same new filers.
        merge_once(
            arrivals_table,
            increments_df,
            make_sum_merge("line_count", "filer_count"),
            batch,
        )
        append_once(
            filers_table,
            flagged_df.filter(is_new).hint("rebalance", "received_day"),
            batch,
        )

    ledger_df = stream_table(spark, data_dir, "ledger_lines", files_per_batch)
    lines_df = with_quarter_from_path(ledger_df.dropna(subset="received_at")).select(
        utc_date("received_at").alias("received_day"),
        *QUARTER_KEY,
        registration_key("reg_ans").alias("reg_ans"),
    )
    process_available(lines_df, output, "stream_filing_arrivals", update_counts)
    return arrivals_table.read().withColumn(
        "days_after_close", datediff("received_day", quarter_end())
    )
