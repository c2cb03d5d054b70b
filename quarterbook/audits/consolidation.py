"""Consolidation audits that report which ledger lines are dropped and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from quarterbook.functions.numbers import parse_amount
from quarterbook.functions.periods import (
    is_quarter_archive_path,
    period_key,
    parse_archive_quarter,
)
from quarterbook.functions.text import empty_if_null, registration_key
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.rules.ledger import FILING_KEY, claims_lines, is_account
from quarterbook.rules.quarters import DEFAULT_QUARTER_COUNT, periods_from_paths
from quarterbook.rules.registry import build_identity_lookup
from quarterbook.rules.screening import first_failure
from quarterbook.schemas import CLAIMS_ACCOUNT, TOTAL
from quarterbook.sources.tables import read_table


def _classify_ledger_lines(ledger: DataFrame, account: str, quarters: int) -> DataFrame:
    """Add the parsed ``amount`` and, for lines that fail a row-level rule, the ``outcome``."""
    min_period = min(periods_from_paths(ledger)[-quarters:], default=0)
    parsed = with_columns_evaluated_once(ledger, amount=parse_amount("vl_saldo_final"))
    return with_columns_evaluated_once(
        parsed.withColumns(parse_archive_quarter("archive_path")),
        outcome=first_failure(
            no_quarter=is_quarter_archive_path("archive_path"),
            old_quarter=period_key() >= min_period,
            other_account=is_account(account),
            unreadable=col("amount").isNotNull(),
            not_positive=col("amount") > 0,
        ),
    )


def _outcome_struct(outcome: Column, line_count: Column, total: Column) -> Column:
    return struct(
        outcome.alias("outcome"), line_count.alias("lines"), total.alias("total")
    )


def consolidation_funnel(
    ledger: DataFrame,
    registry: DataFrame,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Count lines and sum closing balances per ``outcome``: the first failed rule, or ``kept``.

    Lines that fail a row-level rule are aggregated map-side. Only one row per filing reaches the
    registry join and duplicate detection.
    """
    classified = _classify_ledger_lines(ledger, account, quarters)
    is_candidate = col("outcome").isNull()
    first_line = (
        F.min("line_id").alias("line_id"),
        min_by("amount", "line_id").alias("amount"),
    )
    per_filing = classified.groupBy(
        "outcome",
        when(is_candidate, registration_key("reg_ans")).alias("reg_ans"),
        when(is_candidate, period_key()).alias("period"),
    ).agg(count("*").alias("lines"), F.sum("amount").alias("total"), *first_line)
    per_operator = (
        per_filing.join(build_identity_lookup(registry), "reg_ans", "left")
        .withColumn(
            "outcome", coalesce("outcome", when(isnull("cnpj"), "unidentified"))
        )
        .groupBy("outcome", "cnpj", "period")
        .agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"), *first_line)
    )

    line_count = col("lines")
    total = col("total")
    amount = col("amount")
    kept = _outcome_struct(lit("kept"), lit(1), amount)
    duplicates = _outcome_struct(lit("duplicate"), line_count - 1, total - amount)
    dropped = _outcome_struct(col("outcome"), line_count, total)
    outcomes = when(is_candidate, array(kept, duplicates)).otherwise(array(dropped))
    return (
        per_operator.select(inline(outcomes))
        .filter(line_count > 0)
        .groupBy("outcome")
        .agg(
            F.sum(line_count).alias("line_count"),
            coalesce(F.sum(total), lit(0)).cast(TOTAL).alias("valor_total"),
        )
    )


def unmatched_registrations(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum claims per unidentified filer, with the reason: ``blank``, ``unknown`` or ``no_cnpj``."""
    per_filer = (
        claims_lines(ledger)
        .groupBy(empty_if_null("reg_ans").alias("reg_ans"))
        .agg(
            count("*").alias("line_count"),
            count_distinct(period_key()).alias("quarter_count"),
            F.sum("valor_despesas").alias("valor_total"),
        )
    )
    identity_lookup = build_identity_lookup(registry).withColumn(
        "is_registered", lit(True)
    )
    reason = first_failure(
        blank=col("reg_ans") != "",
        unknown=col("is_registered"),
        no_cnpj=col("cnpj").isNotNull(),
    )
    return (
        per_filer.join(identity_lookup, "reg_ans", "left")
        .filter(isnull("cnpj"))
        .select(
            "reg_ans",
            reason.alias("reason"),
            "line_count",
            "quarter_count",
            "valor_total",
        )
    )


def duplicate_filings(ledger: DataFrame) -> DataFrame:
    """Report the kept line and the discarded totals for each filing with multiple claims lines."""
    amount = col("valor_despesas")
    kept_amount = min_by(amount, "line_id")
    return (
        claims_lines(ledger)
        .dropna(subset="reg_ans")
        .groupBy(*FILING_KEY)
        .agg(
            F.min("line_id").alias("kept_line_id"),
            kept_amount.alias("kept_amount"),
            (count("*") - 1).alias("discarded_lines"),
            (F.sum(amount) - kept_amount).cast(TOTAL).alias("discarded_total"),
            (F.min(amount) < F.max(amount)).alias("conflicting"),
        )
        .filter(col("discarded_lines") > 0)
    )


def run_consolidation_funnel(
    spark: SparkSession,
    data_dir: str,
    account: str = CLAIMS_ACCOUNT,
    quarters: int = DEFAULT_QUARTER_COUNT,
) -> DataFrame:
    """Count the ledger lines that consolidation keeps and those that each rule drops."""
    ledger = read_table(spark, data_dir, "ledger_lines")
    registry = read_table(spark, data_dir, "registry_rows")
    return consolidation_funnel(ledger, registry, account, quarters)


def run_unmatched_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the claims that consolidation drops because the registry can't identify the filer."""
    ledger = read_table(spark, data_dir, "ledger_lines")
    return unmatched_registrations(ledger, read_table(spark, data_dir, "registry_rows"))


def run_duplicate_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filers that submitted multiple claims lines for the same quarter."""
    return duplicate_filings(read_table(spark, data_dir, "ledger_lines"))
