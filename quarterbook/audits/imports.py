"""Dry-run audits of the constraint violations and changes that loading raw files would cause."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from quarterbook.functions.numbers import parse_amount, parse_whole_number
from quarterbook.functions.text import cleaned
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.rules.consolidation import OPERATOR_QUARTER_KEY
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.screening import filter_accepted, screen_expenses
from quarterbook.rules.totals import group_by_quarter
from quarterbook.schemas import AMOUNT, TOTAL
from quarterbook.sinks.folders import publish_parquet
from quarterbook.sources.tables import read_table
from quarterbook.storage.constraints import count_violations
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.table import TableSpec
from quarterbook.storage.warehouse import EXPENSES_TABLE, OPERATORS_TABLE, SUMMARY_TABLE
from quarterbook.storage.workspace import output_folder

# Target warehouse table for each raw input.
TARGET_TABLES = {
    "registry_rows": OPERATORS_TABLE,
    "expense_imports": EXPENSES_TABLE,
    "summary_imports": SUMMARY_TABLE,
}
_PARSERS = {AMOUNT: parse_amount, TOTAL: parse_amount, "smallint": parse_whole_number}
# Replaces unparseable numbers; it falls outside every range that the warehouse allows.
_UNPARSEABLE_SENTINEL = -1


def _find_raw_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count constraint violations for the columns in ``raw``, after only trimming and parsing."""
    constraints = [rule for rule in spec.constraints if rule.column in raw.columns]
    column_exprs = {}
    for name in dict.fromkeys(constraint.column for constraint in constraints):
        column_exprs[name] = cleaned(name)
        if parse := _PARSERS.get(spec.schema[name]):
            column_exprs[name] = coalesce(
                parse(name), when(cleaned(name).isNotNull(), _UNPARSEABLE_SENTINEL)
            )
    return count_violations(
        with_columns_evaluated_once(raw, **column_exprs), constraints
    )


def check_constraints(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each raw input that would violate each constraint of its target table."""
    violation_counts = (
        _find_raw_violations(raw, TARGET_TABLES[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, raw in inputs.items()
    )
    return reduce(DataFrame.unionByName, violation_counts)


def restated_expenses(stored: DataFrame, imports: DataFrame) -> DataFrame:
    """Return the quarterly totals that the load would add, remove or restate in stored quarters."""
    incoming = filter_accepted(screen_expenses(imports))
    common_periods = distinct_periods(
        stored.filter(in_periods(distinct_periods(incoming)))
    )
    old = stored.select(*OPERATOR_QUARTER_KEY, col("valor_despesas").alias("old"))
    new = incoming.select(*OPERATOR_QUARTER_KEY, col("valor_despesas").alias("new"))
    combined = old.unionByName(new, allowMissingColumns=True).filter(
        in_periods(common_periods)
    )

    before = col("stored_total")
    after = col("incoming_total")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("restated")
    )
    difference = coalesce(after, lit(0)) - coalesce(before, lit(0))
    return (
        group_by_quarter(combined, "cnpj")
        .agg(F.sum("old").alias("stored_total"), F.sum("new").alias("incoming_total"))
        .filter(~before.eqNullSafe(after))
        .select(*OPERATOR_QUARTER_KEY, change.alias("change"), before, after)
        .withColumn("difference", difference.cast(TOTAL))
    )


def run_check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw inputs' ``violations`` and report which inputs could be loaded unchanged."""
    output = output_folder(spark, output_dir, "check_constraints")
    inputs = {name: read_table(spark, data_dir, name) for name in TARGET_TABLES}
    violations = publish_parquet(check_constraints(inputs), output / "violations")
    invalid_tables = {row.table_name for row in violations.collect() if row.violations}
    storable = {name: name not in invalid_tables for name in inputs}
    report_metrics(output, "check_constraints", storable=storable)
    return violations


def run_restated_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per operator, the stored amounts that the expense file would add, remove or change."""
    stored = read_table(spark, data_dir, "stored_expenses")
    return restated_expenses(stored, read_table(spark, data_dir, "expense_imports"))
