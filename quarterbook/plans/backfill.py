"""Backfill every filed quarter into the warehouse in resumable batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from quarterbook.plans.load import replace_quarters, seed_if_missing
from quarterbook.rules.consolidation import consolidate_claims
from quarterbook.rules.ledger import claims_lines
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.registry import build_identity_lookup
from quarterbook.rules.screening import truncate_to_width
from quarterbook.rules.totals import group_by_quarter
from quarterbook.schemas import (
    CLAIMS_ACCOUNT,
    EXPENSES,
    FIRST_YEAR,
    LAST_YEAR,
    QUARTER_KEY,
)
from quarterbook.sources.tables import input_signature, read_table
from quarterbook.storage.journal import StageTracker, report_metrics
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import output_folder

_CONSOLIDATED = TableSpec(
    "backfill_expenses", {**EXPENSES, "line_id": "bigint"}, QUARTER_KEY
)


def _consolidate_all_quarters(
    spark: SparkSession, data_dir: str, account: str
) -> DataFrame:
    ledger = read_table(spark, data_dir, "ledger_lines")
    claims = claims_lines(ledger, account).filter(
        col("ano").between(FIRST_YEAR, LAST_YEAR)
    )
    expenses = consolidate_claims(
        claims, build_identity_lookup(read_table(spark, data_dir, "registry_rows"))
    )
    return expenses.withColumns(truncate_to_width("razao_social"))


def run_backfill_quarters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters_per_step: int = 8,
) -> DataFrame:
    """Overwrite each quarter that has expenses in the ledger, and return totals for all quarters.

    The ledger is read once, then published in batches of ``quarters_per_step`` quarters. Each
    batch is committed together with the list of completed quarters, which a restart skips.
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "backfill_quarters"))
    signature = input_signature(
        spark, data_dir, "ledger_lines", "registry_rows", account=account
    )
    stages = StageTracker(warehouse.root, "backfill_quarters", signature)
    table = seed_if_missing(warehouse.expenses, data_dir)
    staging_table = Table(warehouse.root, _CONSOLIDATED)
    stages.run(
        "consolidate",
        lambda: staging_table.replace(
            _consolidate_all_quarters(spark, data_dir, account)
        ),
    )

    expenses = staging_table.read()
    metadata = table.marks()
    completed = (
        metadata["backfilled"] if metadata.get("backfill") == stages.attempt else []
    )
    pending = [
        period for period in distinct_periods(expenses) if period not in completed
    ]
    for start in range(0, len(pending), quarters_per_step):
        batch = pending[start : start + quarters_per_step]
        completed = [*completed, *batch]
        batch_df = expenses.filter(in_periods(batch))
        replace_quarters(
            table, batch_df, ["line_id"], backfill=stages.attempt, backfilled=completed
        )
    report_metrics(
        warehouse.root, "backfill_quarters", published=pending, finished=completed
    )

    return (
        group_by_quarter(table.read())
        .agg(
            count("*").alias("row_count"), F.sum("valor_despesas").alias("valor_total")
        )
        .withColumn("backfilled", in_periods(completed))
    )
