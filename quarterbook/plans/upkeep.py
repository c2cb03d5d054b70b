"""Warehouse maintenance: deduplicate expenses, replay registry loads and bucket tables.

``output_dir`` is the warehouse root. Missing tables are seeded from the data directory.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from quarterbook.operators.joins import join_dimension
from quarterbook.plans.load import seed_if_missing
from quarterbook.rules.consolidation import OPERATOR_QUARTER_KEY
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.registry_loads import apply_loads, compute_load_outcomes
from quarterbook.rules.totals import operator_totals
from quarterbook.schemas import OPERATORS, STORED_EXPENSES, TOTAL
from quarterbook.sources.tables import INPUT_TABLES, read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.warehouse import OPERATORS_TABLE, Warehouse
from quarterbook.storage.workspace import (
    discard,
    materialized,
    output_folder,
    temporary_tables,
)

log = logging.getLogger(__name__)

# Target bucket size; each bucket is read by a single task.
ROWS_PER_BUCKET = 10_000_000
_MOST_BUCKETS = 1 << 16

REMOVED_EXPENSES = TableSpec(
    "removed_expenses",
    {**STORED_EXPENSES, "kept_id": "bigint", "version": "int"},
    ("version",),
)
OPERATORS_BEFORE_REPLAY = replace(OPERATORS_TABLE, name="operators_before_replay")
EDITION_OUTCOMES = TableSpec(
    "edition_outcomes",
    {
        **INPUT_TABLES["registry_editions"],
        **dict.fromkeys(("outcome", "reason", "held_by"), "string"),
        "raw": f"struct<{', '.join(f'{name}: string' for name in OPERATORS)}>",
    },
)


def find_duplicate_expenses(expenses: DataFrame) -> DataFrame:
    """Return each duplicated (operator, quarter) key with the ``kept_id`` of the row to retain.

    As in consolidation, this is the first row with a positive amount, or the first if all are 0.
    """
    first_positive_id = F.min(when(col("valor_despesas") > 0, col("id")))
    groups = expenses.groupBy(*OPERATOR_QUARTER_KEY).agg(
        coalesce(first_positive_id, F.min("id")).alias("kept_id"),
        count("*").alias("rows"),
    )
    return groups.filter(col("rows") > 1).drop("rows")


def run_repair_expense_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored expenses by operator and quarter.

    Returns each retained row with the count and total amount of its removed duplicates.

    Duplicates are archived in full to ``removed_expenses``, with the retained row's id and the
    source table ``version``. The archive is written before the table is modified, and a retry after
    an interruption overwrites its partition. Only quarters containing duplicates are rewritten.
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "repair_expense_store"))
    table = seed_if_missing(warehouse.expenses, data_dir)
    archive = Table(warehouse.root, REMOVED_EXPENSES)
    version = table.version()
    duplicate_keys = materialized(find_duplicate_expenses(table.read()))
    quarters = distinct_periods(duplicate_keys)
    rows_removed = 0
    if quarters:
        joined = join_dimension(
            table.read().filter(in_periods(quarters)),
            duplicate_keys,
            OPERATOR_QUARTER_KEY,
        )
        is_retained = col("id") == coalesce("kept_id", "id")
        duplicates = joined.filter(~is_retained).withColumn("version", lit(version))
        rows_removed = archive.replace_partitions(duplicates)
        table.replace_partitions(joined.filter(is_retained))
    discard(duplicate_keys)
    report_metrics(
        warehouse.root,
        "repair_expense_store",
        rows_removed=rows_removed,
        quarters=quarters,
    )

    by_kept_id = archive.read(version=[version]).groupBy(col("kept_id").alias("id"))
    totals = by_kept_id.agg(
        count("*").alias("rows"), F.sum("valor_despesas").alias("total")
    )
    return (
        table.read()
        .join(totals, "id", "left")
        .select(
            *STORED_EXPENSES,
            zeroifnull("rows").alias("removed_rows"),
            zeroifnull("total").cast(TOTAL).alias("removed_total"),
        )
    )


def run_replay_registry_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all registry editions to the stored operators, oldest first, and return row outcomes.

    ``edition_outcomes`` records every row with its raw values and outcome. All loads are committed
    as a single table version, and the prior state is snapshotted to ``operators_before_replay``.
    Unless another job has written to the table since, a rerun starts from that snapshot, so the
    replay is idempotent and still picks up new or late-arriving rows.
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "replay_registry_loads"))
    table = warehouse.operators
    outcomes = Table(warehouse.root, EDITION_OUTCOMES)
    snapshot = Table(warehouse.root, OPERATORS_BEFORE_REPLAY)
    editions = read_table(spark, data_dir, "registry_editions")
    if table.marks().get("replayed_as") != table.version():
        stored = (
            table.read()
            if table.exists()
            else read_table(spark, data_dir, table.spec.name)
        )
        snapshot.replace(stored)

    with temporary_tables():
        outcomes.replace(compute_load_outcomes(snapshot.read(), editions))
    updated_operators = apply_loads(snapshot.read(), outcomes.read())
    operator_count = table.replace(updated_operators, replayed_as=table.version() + 1)
    counts = dict(outcomes.read().groupBy("outcome").count().collect())
    report_metrics(
        warehouse.root, "replay_registry_loads", operators=operator_count, **counts
    )
    return outcomes.read().select("row_id", "cnpj", "outcome", "held_by")


def run_bucket_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, buckets: int = 0
) -> DataFrame:
    """Bucket operators and expenses by tax id, and return operator totals from the bucketed tables.

    Per-operator aggregations and joins between the two tables then avoid a shuffle, in both reports
    and SQL, and later loads preserve the bucketing. If ``buckets`` is 0, the bucket count is
    derived from the table size. If the data is so skewed that a single tax id exceeds the bucket
    size, bucketing is disabled for both tables; run :func:`run_repair_expense_store` first.
    """
    warehouse = Warehouse(output_folder(spark, output_dir, "bucket_store"))
    operators, expenses = (
        seed_if_missing(t, data_dir) for t in (warehouse.operators, warehouse.expenses)
    )
    key_counts = expenses.read().groupBy("cnpj").count()
    total_rows, max_key_rows = (
        key_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    target_buckets = max(
        spark.sparkContext.defaultParallelism, total_rows // ROWS_PER_BUCKET
    )
    buckets = buckets or min(1 << (target_buckets - 1).bit_length(), _MOST_BUCKETS)
    if max_key_rows > max(ROWS_PER_BUCKET, total_rows / buckets):
        log.warning(
            "one tax id has %d of %d expenses, too many for a bucket",
            max_key_rows,
            total_rows,
        )
        buckets = 0
    for table in (operators, expenses):
        if table.buckets() != buckets:
            table.rebucket(buckets)
    report_metrics(
        warehouse.root, "bucket_store", buckets=buckets, largest_operator=max_key_rows
    )
    registered = operators.read().select("cnpj", "registro_ans", "uf")
    return operator_totals(expenses.read()).join(registered, "cnpj", "left")
