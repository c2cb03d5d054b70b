"""Stage three: clean the registry and the hand-off files, and load them into the warehouse.

``output_dir`` is the warehouse root. If a job modifies a table that doesn't exist in the warehouse
yet, it first seeds that table from ``data_dir``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from quarterbook.operators.concurrency import run_concurrently
from quarterbook.operators.ordering import (
    Order,
    with_row_number,
    transform_with_row_number,
)
from quarterbook.rules import registry as registry_rules
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.screening import (
    filter_accepted,
    rejected,
    screen_expenses,
    validate_operators,
    screen_summary,
)
from quarterbook.schemas import AMOUNT, TOTAL
from quarterbook.sinks.folders import publish_parquet, set_aside
from quarterbook.sources.tables import read_table, read_table_or_empty
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.table import LoadMetrics, Table
from quarterbook.storage.warehouse import Warehouse
from quarterbook.storage.workspace import checkpoint_rows, output_folder

FILE_ORDER = ("row_id",)


def seed_if_missing(table: Table, data_dir: str) -> Table:
    """Return the table, seeding it from the same-named table in ``data_dir`` if it is missing."""
    if not table.exists():
        table.replace(read_table(table.spark, data_dir, table.spec.name))
    return table


def _max_id(df: DataFrame) -> int:
    return df.agg(coalesce(F.max("id"), lit(0))).first()[0]


def replace_quarters(
    table: Table, expenses: DataFrame, order: Order, **marks: object
) -> int:
    """Overwrite the quarter partitions present in ``expenses``; return the number of rows written.

    New ids continue from the maximum id of the retained rows, so reloading is idempotent.
    """
    retained_df = table.read().filter(~in_periods(distinct_periods(expenses)))
    numbered_df = with_row_number(expenses, order, "id", after=_max_id(retained_df))
    return table.replace_partitions(numbered_df, **marks)


def _number_accepted_rows(
    source: DataFrame, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return transform_with_row_number(
        source, lambda df: filter_accepted(validate(df)), FILE_ORDER, "id"
    )


def store_operators(warehouse: Warehouse, registry: DataFrame) -> int:
    """Overwrite the operators table with a registry file's valid rows; return the row count."""
    return warehouse.operators.replace(registry_rules.storable_operators(registry))


def store_accepted(table: Table, validated_df: DataFrame, order: Order) -> int:
    """Overwrite the table with the accepted rows, numbered by ``order``; return the row count."""
    # Sorting scans its input twice, so checkpoint to parse the text only once.
    return table.replace(
        with_row_number(checkpoint_rows(filter_accepted(validated_df)), order, "id")
    )


def _load_counts(name: str, source: DataFrame, metrics: LoadMetrics) -> DataFrame:
    """Summarize a load without rescanning data: the source count comes from Parquet footers."""
    rows_stored = lit(metrics.row_count).cast("bigint")
    return source.agg(
        lit(name).alias("table_name"),
        count("*").alias("rows_read"),
        rows_stored.alias("rows_stored"),
        (count("*") - rows_stored).alias("rows_rejected"),
        lit(metrics.total).cast(TOTAL).alias("amount_total"),
    )


def run_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild all three tables from the registry and the hand-off files, and return row counts.

    All three are validated and staged before any is published, so bad input changes none of them.
    A missing input leaves its table empty. The tables are registered as ``operators``,
    ``expenses`` and ``summary`` in the given catalog database, which defaults to the current one.
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "load_warehouse"))
    registry = read_table_or_empty(spark, data_dir, "registry_rows")
    expenses = read_table_or_empty(spark, data_dir, "expense_imports")
    summary = read_table_or_empty(spark, data_dir, "summary_imports")
    operators_load, expenses_load, summary_load = run_concurrently(
        spark,
        lambda: warehouse.operators.stage_replacement(
            registry_rules.storable_operators(registry)
        ),
        lambda: warehouse.expenses.stage_replacement(
            _number_accepted_rows(expenses, screen_expenses)
        ),
        lambda: warehouse.summary.stage_replacement(
            _number_accepted_rows(summary, screen_summary)
        ),
    )
    report_metrics(
        warehouse.root,
        "load_warehouse",
        operators=operators_load.publish(),
        expenses=expenses_load.publish(),
        summary=summary_load.publish(),
    )
    warehouse.register(database)
    counts = (
        _load_counts("operators", registry, operators_load.figures),
        _load_counts("expenses", expenses, expenses_load.figures),
        _load_counts("summary", summary, summary_load.figures),
    )
    return reduce(DataFrame.unionByName, counts)


def run_load_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the expense file by overwriting whole quarters; save rejects to ``rejected_expenses``."""
    warehouse = Warehouse(output_folder(spark, output_dir, "load_expenses"))
    validated_df = screen_expenses(read_table(spark, data_dir, "expense_imports"))
    table = seed_if_missing(warehouse.expenses, data_dir)
    report_metrics(
        warehouse.root,
        "load_expenses",
        rows_loaded=replace_quarters(table, filter_accepted(validated_df), FILE_ORDER),
        rows_rejected=set_aside(
            rejected(validated_df), warehouse.root / "rejected_expenses"
        ),
    )
    return table.read().drop("id")


def run_append_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically append the expense file's valid rows, continuing from the table's maximum id."""
    warehouse = Warehouse(output_folder(spark, output_dir, "append_expenses"))
    accepted_df = filter_accepted(
        screen_expenses(read_table(spark, data_dir, "expense_imports"))
    )
    table = seed_if_missing(warehouse.expenses, data_dir)
    numbered_df = with_row_number(
        accepted_df, FILE_ORDER, "id", after=_max_id(table.read())
    )
    report_metrics(
        warehouse.root, "append_expenses", rows_appended=table.append(numbered_df)
    )
    return table.read()


def run_load_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the summary file and load it into the typed summary table with sequential ids."""
    warehouse = Warehouse(output_folder(spark, output_dir, "load_summary"))
    summary = read_table(spark, data_dir, "summary_imports")
    rows_loaded = warehouse.summary.replace(
        _number_accepted_rows(summary, screen_summary)
    )
    report_metrics(warehouse.root, "load_summary", rows_loaded=rows_loaded)
    # The column is wide enough for sums, but a total read from a file fits the AMOUNT type.
    return warehouse.summary.read().withColumn(
        "valor_total", col("valor_total").cast(AMOUNT)
    )


def run_upsert_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry file into the operators table by tax id, without deleting any rows.

    Rejected rows go to ``refused_operators``: they are malformed, duplicate an earlier row's key
    (``repeat``), or have a registration number that belongs to another stored tax id (``taken``).
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "upsert_registry"))
    table = warehouse.operators
    existing_df = (
        table.read()
        if table.exists()
        else read_table(spark, data_dir, "stored_operators")
    )
    registry = read_table(spark, data_dir, "registry_rows")
    incoming_df = checkpoint_rows(
        registry_rules.with_registration_holder(
            registry_rules.storable_operators(registry), existing_df
        )
    )
    has_conflict = col("held_by").isNotNull()
    operator_count = table.replace(
        registry_rules.upsert_operators(existing_df, incoming_df.filter(~has_conflict))
    )

    outcomes = validate_operators(registry).join(
        incoming_df.select("row_id", "held_by", lit(True).alias("is_first")),
        "row_id",
        "left",
    )
    reason = coalesce(
        "reason", when(has_conflict, "taken").when(isnull("is_first"), "repeat")
    )
    rejected_df = rejected(outcomes.withColumn("reason", reason).drop("is_first"))
    report_metrics(
        warehouse.root,
        "upsert_registry",
        operators=operator_count,
        rows_refused=set_aside(rejected_df, warehouse.root / "refused_operators"),
    )
    return table.read()


def run_registry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``registry_history``, an SCD Type 2 table of operator versions lost on overwrite."""
    output = output_folder(spark, output_dir, "registry_history")
    history = registry_rules.registry_history(
        read_table(spark, data_dir, "registry_editions")
    )
    return publish_parquet(history, output / "registry_history")
