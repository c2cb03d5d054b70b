"""Data quality audits of stored expenses: name conflicts, gaps, outliers and report coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lead,
    lit,
    row_number,
    when,
)

from quarterbook.functions.periods import period_key, period_key_from_index
from quarterbook.functions.text import is_blank
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.sampling import stratified_sample
from quarterbook.rules.registry import with_profile
from quarterbook.rules.screening import first_failure
from quarterbook.rules.totals import (
    group_by_quarter,
    latest_quarter_index,
    operator_window,
    quarter_totals,
)
from quarterbook.rules.validation import with_cnpj_check
from quarterbook.schemas import EXPENSE_AMOUNTS, QUARTER_KEY, TOTAL, conform_to_schema
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows

OUTLIER_FACTOR = 3


def name_conflicts(expenses: DataFrame) -> DataFrame:
    """List the names of CNPJs with multiple names; ``is_listed`` flags the one shown in listings."""
    name_stats = checkpoint_rows(
        expenses.dropna(subset="razao_social")
        .groupBy("cnpj", "razao_social")
        .agg(
            F.min(period_key()).alias("first_period"),
            F.max(period_key()).alias("last_period"),
            count("*").alias("row_count"),
            F.sum("valor_despesas").alias("valor_total"),
        )
    )
    conflicts = (
        name_stats.groupBy("cnpj")
        .agg(count("*").alias("name_count"), F.max("razao_social").alias("listed_name"))
        .filter(col("name_count") > 1)
    )
    is_listed = (col("razao_social") == col("listed_name")).alias("is_listed")
    conflicting_names = join_dimension(name_stats, conflicts, ["cnpj"], "inner")
    return conflicting_names.select(*name_stats.columns, "name_count", is_listed)


def filing_gaps(expenses: DataFrame) -> DataFrame:
    """Find missing quarter ranges from each operator's first filing to the table's last quarter."""
    latest_index = latest_quarter_index(expenses)
    next_filed_index = lead("index", default=latest_index + 1).over(operator_window())
    gap_start = col("index") + 1
    gap_end = col("last")
    return (
        quarter_totals(expenses)
        .withColumn("last", next_filed_index - 1)
        .filter(gap_end >= gap_start)
        .select(
            "cnpj",
            period_key_from_index(gap_start).alias("from_period"),
            period_key_from_index(gap_end).alias("to_period"),
            (gap_end - gap_start + 1).alias("quarter_count"),
            (gap_end == latest_index).alias("still_open"),
        )
    )


def expense_outliers(
    expenses: DataFrame, factor: int = OUTLIER_FACTOR, min_quarters: int = 4
) -> DataFrame:
    """Find quarter totals more than ``factor`` times above or below the operator's lower median."""
    total = col("valor_total")
    median = col("median_total")
    rank_window = Window.partitionBy("cnpj").orderBy(total)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_upper_half = col("place") * 2 >= col("quarters")
    direction = when(total > median * factor, "high").when(
        total * factor < median, "low"
    )
    return (
        quarter_totals(expenses)
        .withColumn("place", row_number().over(rank_window))
        .withColumn("quarters", count("*").over(full_window))
        .filter(col("quarters") >= min_quarters)
        .withColumn("median_total", F.min(when(in_upper_half, total)).over(full_window))
        .select("cnpj", *QUARTER_KEY, total, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def report_coverage(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Aggregate expenses by quarter and first reason for exclusion from state reports, if any."""
    failure_reason = first_failure(
        zero_amount=col("valor_despesas") > 0, blank_name=~is_blank("razao_social")
    )
    totals = group_by_quarter(
        expenses.withColumn("fault", failure_reason), "cnpj", "fault"
    ).agg(count("*").alias("rows"), F.sum("valor_despesas").alias("total"))
    status = coalesce(
        first_failure(bad_cnpj=col("valid_cnpj")),
        "fault",
        first_failure(unregistered=isnotnull("registro_ans"), no_state=col("uf") != ""),
        lit("covered"),
    )
    return (
        with_cnpj_check(totals)
        .join(operators, "cnpj", "left")
        .groupBy(*QUARTER_KEY, status.alias("status"))
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("cnpj").alias("operator_count"),
            F.sum("total").cast(TOTAL).alias("valor_total"),
        )
    )


def draw_audit_sample(
    expenses: DataFrame, operators: DataFrame, one_in: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample stratified by quarter and state, with sampling weights."""
    enriched = with_profile(
        conform_to_schema(expenses, EXPENSE_AMOUNTS), operators, "uf"
    )
    population = checkpoint_rows(
        enriched.select("id", "cnpj", *QUARTER_KEY, "uf", "valor_despesas")
    )
    return stratified_sample(population, [*QUARTER_KEY, "uf"], "id", one_in, seed)


def run_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List CNPJs stored under multiple names, whose totals are split in reports grouped by name."""
    return name_conflicts(read_table(spark, data_dir, "stored_expenses"))


def run_filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each operator's quarterly expenses and flag operators that stopped filing."""
    return filing_gaps(read_table(spark, data_dir, "stored_expenses"))


def run_expense_outliers(
    spark: SparkSession, data_dir: str, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Flag quarter totals far from their operator's median as likely filing errors."""
    return expense_outliers(read_table(spark, data_dir, "stored_expenses"), factor)


def run_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile operator totals with state totals by quarter and exclusion reason."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return report_coverage(expenses, read_table(spark, data_dir, "stored_operators"))


def run_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a reproducible audit sample of stored expenses, stratified by state and quarter."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return draw_audit_sample(
        expenses, read_table(spark, data_dir, "stored_operators"), one_in, seed
    )
