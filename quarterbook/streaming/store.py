"""Streaming jobs for the warehouse: expense loads, registry upserts and summary updates."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, struct, unix_micros, when

from quarterbook.operators.dedup import keep_first
from quarterbook.rules.registry import with_profile
from quarterbook.rules.screening import (
    filter_accepted,
    rejected,
    screen_expenses,
    validate_operators,
)
from quarterbook.rules.summary import (
    MOMENTS,
    merge_moments,
    compute_moments,
    with_mean_and_deviation,
)
from quarterbook.rules.validation import flag_errors
from quarterbook.schemas import OPERATORS, QUARTER_KEY
from quarterbook.sinks.folders import set_aside
from quarterbook.sources.tables import INPUT_TABLES, read_table, stream_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.warehouse import EXPENSES_TABLE
from quarterbook.storage.workspace import output_folder
from quarterbook.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    MergeOnReadTable,
    append_once,
    process_available,
)

LOADED_EXPENSES = replace(EXPENSES_TABLE, name="loaded_expenses")
QUARANTINE = TableSpec(
    "quarantine", {**INPUT_TABLES["expense_imports"], "reason": "string"}
)
CURRENT_OPERATORS = TableSpec("current_operators", INPUT_TABLES["registry_editions"])
UNUSABLE_EDITIONS = TableSpec(
    "unusable_editions", {**INPUT_TABLES["registry_editions"], "reason": "string"}
)
CURRENT_SUMMARY = TableSpec("current_summary", MOMENTS)


def run_stream_load_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Route each incoming expense row to ``loaded_expenses`` or ``quarantine``, exactly once.

    A loaded row's ``id`` is its ``row_id``, so it doesn't depend on arrival order.
    """
    output = output_folder(spark, output_dir, "stream_load_expenses")
    loaded_table = Table(output, LOADED_EXPENSES)
    quarantine_table = Table(output, QUARANTINE)

    def load_batch(imports_df: DataFrame, batch: MicroBatch) -> None:
        validated_df = screen_expenses(imports_df)
        append_once(
            loaded_table,
            filter_accepted(validated_df).withColumnRenamed("row_id", "id"),
            batch,
        )
        append_once(quarantine_table, rejected(validated_df), batch)

    stream_df = stream_table(spark, data_dir, "expense_imports", files_per_batch)
    process_available(stream_df, output, "stream_load_expenses", load_batch)

    stored_df = loaded_table.read().select(
        col("id").alias("row_id"),
        lit("stored").alias("outcome"),
        "cnpj",
        *(col(name).cast("int") for name in QUARTER_KEY),
        "valor_despesas",
    )
    rejected_df = quarantine_table.read().select(
        "row_id", col("reason").alias("outcome")
    )
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)


def _get_latest_editions(rows: DataFrame) -> DataFrame:
    """Return the latest row per CNPJ. Rows seeded from stored operators are undated and rank last."""
    newest_first = struct(
        isnull("published_at"), -unix_micros("published_at"), "row_id"
    )
    return keep_first(rows, ["cnpj"], newest_first)


def current_operators(output: Location) -> MergeOnReadTable:
    """Return the operators table that the registry stream maintains in ``output``."""
    return MergeOnReadTable(Table(output, CURRENT_OPERATORS), _get_latest_editions)


def unusable_editions(output: Location) -> MergeOnReadTable:
    """Return the deduplicated table of rows rejected by the registry stream."""
    return MergeOnReadTable(Table(output, UNUSABLE_EDITIONS), DataFrame.distinct)


def current_summary(output: Location) -> MergeOnReadTable:
    """Return the summary stream's table of statistical moments by name and state in ``output``."""
    return MergeOnReadTable(Table(output, CURRENT_SUMMARY), merge_moments)


def run_stream_registry_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert registry editions into ``current_operators``, handling late and duplicate deliveries.

    The table is seeded from the stored operators. Rejected rows go to ``unusable_editions``.
    ``shared_registrations`` lists registration numbers associated with more than one CNPJ.
    """
    output = output_folder(spark, output_dir, "stream_registry_upsert")
    operators_table = current_operators(output)
    rejected_table = unusable_editions(output)
    if not operators_table.table.exists():
        null_cols = {"row_id": lit(None), "published_at": lit(None)}
        operators_table.replace(
            read_table(spark, data_dir, "stored_operators").withColumns(null_cols)
        )

    def upsert_batch(editions_df: DataFrame, batch: MicroBatch) -> None:
        reason = when(isnull("published_at"), "undated").otherwise(col("reason"))
        validated_df = validate_operators(editions_df).withColumn("reason", reason)
        operators_table.add_once(
            _get_latest_editions(filter_accepted(validated_df)), batch
        )
        rejected_table.add_once(rejected(validated_df).distinct(), batch)

    stream_df = stream_table(spark, data_dir, "registry_editions", files_per_batch)
    process_available(stream_df, output, "stream_registry_upsert", upsert_batch)

    operators_df = operators_table.read()
    counts_df = operators_df.groupBy("registro_ans").agg(count("*").alias("cnpj_count"))
    shared_count = set_aside(
        counts_df.filter(col("cnpj_count") > 1), output / "shared_registrations"
    )
    report_metrics(output, "stream_registry_upsert", shared_registrations=shared_count)
    return operators_df.select(*OPERATORS, "published_at")


def run_stream_expense_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``current_summary`` incrementally from new expenses, without rereading earlier ones."""
    output = output_folder(spark, output_dir, "stream_expense_summary")
    summary_table = current_summary(output)
    operators_df = read_table(spark, data_dir, "stored_operators")

    def update_summary(batch_df: DataFrame, batch: MicroBatch) -> None:
        summary_table.add_once(
            compute_moments(with_profile(batch_df, operators_df, "uf")), batch
        )

    expenses_df = flag_errors(
        stream_table(spark, data_dir, "stored_expenses", files_per_batch)
    )
    valid_df = expenses_df.filter("is_valid").select(
        "cnpj", "razao_social", "valor_despesas"
    )
    process_available(valid_df, output, "stream_expense_summary", update_summary)
    return with_mean_and_deviation(summary_table.read()).drop("squared_deviations")
