"""All stages in one run, from filings to a report.

The stages meet only in what they publish. Run again with the same ``output_dir``, inputs and
parameters, a job skips the stages that have finished.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from quarterbook.plans.consolidate import consolidate_archives, consolidate_ledger
from quarterbook.plans.load import store_accepted, store_operators
from quarterbook.plans.summarize import summarize_expenses
from quarterbook.reports.growth import top_growth
from quarterbook.reports.states import expense_statistics, top_states
from quarterbook.rules.quarters import DEFAULT_QUARTER_COUNT
from quarterbook.rules.screening import rejected, screen_expenses, screen_summary
from quarterbook.schemas import (
    AMOUNT,
    CLAIMS_ACCOUNT,
    QUARTER_KEY,
    SUMMARY,
    TOTAL,
    conform_to_schema,
)
from quarterbook.sinks.folders import publishing_together, read_published_csv, set_aside
from quarterbook.sources.handoff import EXPENSES_CSV, SUMMARY_CSV, HandoffFormat
from quarterbook.sources.tables import input_signature, read_table
from quarterbook.storage.journal import StageTracker
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import output_folder

_CONSOLIDATORS: dict[str, Callable[..., DataFrame]] = {
    "ledger_lines": consolidate_ledger,
    "filing_archives": consolidate_archives,
}


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    filings_table: str,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
    expenses_only: bool = False,
) -> Warehouse:
    """Run the unfinished stages on ``ledger_lines`` or ``filing_archives``."""
    filings = read_table(spark, data_dir, filings_table)
    registry = read_table(spark, data_dir, "registry_rows")
    output = output_folder(spark, output_dir, "end_to_end")
    warehouse = Warehouse(output)
    signature = input_signature(
        spark,
        data_dir,
        filings_table,
        "registry_rows",
        account=account,
        quarters=quarters,
    )
    stages = StageTracker(output, "end_to_end", signature)

    def handed_over(handoff: HandoffFormat) -> DataFrame:
        """An earlier stage's file, checked against its schema, as the text that the rules take."""
        rows = read_published_csv(output, handoff)
        return conform_to_schema(rows, dict.fromkeys(handoff.schema, "string"))

    def consolidate() -> None:
        _CONSOLIDATORS[filings_table](filings, registry, output, account, quarters)

    def summarize() -> None:
        summarize_expenses(handed_over(EXPENSES_CSV), registry, output)

    def load_operators() -> None:
        store_operators(warehouse, registry)

    def load_expenses() -> None:
        screened = screen_expenses(handed_over(EXPENSES_CSV))
        with publishing_together(output) as drafts:
            set_aside(rejected(screened), drafts / "rejected_expenses")
            store_accepted(warehouse.expenses, screened, [*QUARTER_KEY, "cnpj"])

    def load_summary() -> None:
        # A sum of valid amounts may be larger than any single amount.
        screened = screen_summary(handed_over(SUMMARY_CSV), TOTAL)
        with publishing_together(output) as drafts:
            set_aside(rejected(screened), drafts / "rejected_summary")
            store_accepted(warehouse.summary, screened, [desc("valor_total"), *SUMMARY])

    every_stage = (consolidate, summarize, load_operators, load_expenses, load_summary)
    for stage in (consolidate, load_expenses) if expenses_only else every_stage:
        stages.run(stage.__name__, stage)
    return warehouse


def run_filings_to_top_growth(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Consolidate the newest ledger lines, store them, and report the fastest-growing operators."""
    warehouse = build_warehouse(
        spark,
        data_dir,
        output_dir,
        "ledger_lines",
        account,
        quarters,
        expenses_only=True,
    )
    # With one expense per operator and quarter, each sum is a single amount.
    amounts = {
        name: col(name).cast(AMOUNT) for name in ("valor_primeiro", "valor_ultimo")
    }
    return top_growth(warehouse.expenses.read()).withColumns(amounts)


def run_filings_to_top_states(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Take the newest ledger lines through every stage, and report the states that spend most."""
    warehouse = build_warehouse(
        spark, data_dir, output_dir, "ledger_lines", account, quarters
    )
    return top_states(warehouse.summary.read())


def run_archives_to_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Take the newest ZIP archives through every stage, and report the statistics."""
    warehouse = build_warehouse(
        spark, data_dir, output_dir, "filing_archives", account, quarters
    )
    return expense_statistics(warehouse.summary.read())
