"""Stage two: validate the expense file, enrich it with states, and aggregate by name and state."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from quarterbook.operators.concurrency import run_concurrently
from quarterbook.rules.registry import enrich
from quarterbook.rules.summary import sort_by_total_desc, summarize
from quarterbook.rules.validation import ERROR_FLAGS, invalid_rows, valid_rows, validate
from quarterbook.sinks.folders import (
    publish_csv,
    publish_parquet,
    publishing_together,
    read_published_csv,
)
from quarterbook.sources.handoff import SUMMARY_CSV
from quarterbook.sources.tables import read_table, read_table_or_empty
from quarterbook.storage.files import Location
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import materialized, output_folder


def _validate_and_count(imports: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the validated rows, materialized for reuse, and the validation metrics."""
    observation = Observation()
    observed = validate(imports).observe(
        observation,
        count("*").alias("rows_read"),
        count_if("is_valid").alias("rows_valid"),
        count_if(~col("is_valid")).alias("rows_rejected"),
        count_if("bad_cnpj").alias("rows_rejected_for_cnpj"),
    )
    raw_if_invalid = when(~col("is_valid"), col("raw"))
    return materialized(observed.withColumn("raw", raw_if_invalid)), observation.get


def summarize_expenses(
    imports: DataFrame, registry: DataFrame, output: Location
) -> DataFrame:
    """Write ``summary_csv`` and ``invalid_expenses``, and return the summary read from the CSV."""
    validated, metrics = _validate_and_count(imports)
    valid = valid_rows(validated).select("cnpj", "razao_social", "valor_despesas")
    summary = summarize(enrich(valid, registry))
    with publishing_together(output) as staging_dir:
        run_concurrently(
            output.spark,
            lambda: publish_csv(sort_by_total_desc(summary), staging_dir, SUMMARY_CSV),
            lambda: publish_parquet(
                invalid_rows(validated), staging_dir / "invalid_expenses"
            ),
        )
    report_metrics(output, "summarize_expenses", **metrics)
    return read_published_csv(output, SUMMARY_CSV).fillna("", "uf")


def run_summarize_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize valid expenses by name and state; all states are empty if there is no registry."""
    return summarize_expenses(
        read_table(spark, data_dir, "expense_imports"),
        read_table_or_empty(spark, data_dir, "registry_rows"),
        output_folder(spark, output_dir, "summarize_expenses"),
    )


def run_validate_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``valid_expenses`` and ``invalid_expenses``, and return each row's validation flags."""
    output = output_folder(spark, output_dir, "validate_expenses")
    validated, metrics = _validate_and_count(
        read_table(spark, data_dir, "expense_imports")
    )
    with publishing_together(output) as staging_dir:
        run_concurrently(
            spark,
            lambda: publish_parquet(
                valid_rows(validated), staging_dir / "valid_expenses"
            ),
            lambda: publish_parquet(
                invalid_rows(validated), staging_dir / "invalid_expenses"
            ),
        )
    report_metrics(output, "validate_expenses", **metrics)
    return validated.select(
        "row_id", "cnpj", "valor_despesas", *ERROR_FLAGS, "is_valid"
    )


def run_enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add registration, category and state from the registry to every row of the expense file."""
    imports = read_table(spark, data_dir, "expense_imports")
    registry = read_table_or_empty(spark, data_dir, "registry_rows")
    return enrich(imports.select("row_id", "cnpj", "razao_social"), registry)
