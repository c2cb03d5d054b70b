"""Expense reports by state and category: totals, top operators and market concentration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lit,
    min_by,
    struct,
    when,
)

from quarterbook.functions.numbers import rounded_ratio, safe_divide
from quarterbook.operators.ordering import (
    collect_ranked_list,
    top_k,
    top_k_per_group,
    top_k_as_list,
)
from quarterbook.rules.screening import filter_accepted, screen_summary
from quarterbook.rules.totals import quarter_totals, with_known_state
from quarterbook.schemas import QUARTER_KEY, TOTAL
from quarterbook.sinks.folders import publish_json
from quarterbook.sources.tables import find_table, read_table
from quarterbook.storage.workspace import output_folder


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the summary import or, in a warehouse, the stored summary."""
    imports = find_table(spark, data_dir, "summary_imports")
    if imports is None:
        return read_table(spark, data_dir, "stored_summary")
    return filter_accepted(screen_summary(imports))


def _state_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("uf").agg(
        F.sum("valor_total").cast(TOTAL).alias("total"), count("*").alias("rows")
    )


def _mean(total_col: str, summary: DataFrame) -> Column:
    """Divide ``total_col`` by ``rows``. The mean always fits the summary's ``valor_total`` type."""
    return rounded_ratio(total_col, "rows").cast(summary.schema["valor_total"].dataType)


def top_states(summary: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total expenses, with their mean per summary row."""
    states = _state_totals(summary.filter(col("uf") != "")).select(
        "uf",
        col("total").alias("despesa_total"),
        _mean("total", summary).alias("media_por_operadora"),
    )
    return top_k(states, k, "despesa_total", "uf")


def expense_statistics(summary: DataFrame) -> DataFrame:
    """Return one row with the overall total and mean, the top five operators and state totals.

    The overall figures include rows without a state.
    """
    operators = summary.select("razao_social", "uf", "valor_total")
    top_operators = top_k_as_list(operators, 5, "valor_total", "razao_social", "uf")
    state_total = when(col("uf") != "", struct("uf", "total"))
    overall = _state_totals(summary).agg(
        coalesce(F.sum("total"), lit(0)).cast(TOTAL).alias("total_despesas"),
        coalesce(F.sum("rows"), lit(1)).alias("rows"),
        collect_ranked_list(state_total, "total", "uf").alias("states"),
    )
    return overall.select(
        "total_despesas",
        _mean("total_despesas", summary).alias("media_despesas"),
        top_operators.scalar().alias("top_5_operadoras"),
        col("states").alias("despesas_por_uf"),
    )


def state_category_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Sum yearly expenses by state and category, by each alone, and overall; ``*`` marks subtotals.

    The input to the grouping sets has one row per operator and year, so the row count equals the
    distinct operator count.
    """
    yearly_totals = (
        expenses.groupBy("cnpj", col("ano").cast("int").alias("ano"))
        .agg(F.sum("valor_despesas").alias("total"))
        .join(operators.select("cnpj", "uf", "modalidade"), "cnpj", "left")
        .fillna("", ["uf", "modalidade"])
    )
    levels = {
        "state_category": ("ano", "uf", "modalidade"),
        "state": ("ano", "uf"),
        "category": ("ano", "modalidade"),
        "all": ("ano",),
    }
    # grouping_id sets one bit per omitted column, so it indexes the levels in the order above.
    totals = yearly_totals.groupingSets(
        list(levels.values()), "ano", "uf", "modalidade"
    ).agg(
        get(lit(list(levels)), grouping_id().cast("int")).alias("level"),
        count("*").alias("operator_count"),
        F.sum("total").cast(TOTAL).alias("valor_total"),
    )
    return totals.fillna("*", ["uf", "modalidade"]).select(
        "ano",
        "level",
        "uf",
        "modalidade",
        "operator_count",
        "valor_total",
        rounded_ratio("valor_total", "operator_count").alias("media_por_operadora"),
    )


def market_concentration(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Compute the market leader, top-five share and Herfindahl index per state and quarter."""
    market_key = ["uf", *QUARTER_KEY]
    totals = with_known_state(
        quarter_totals(expenses).filter(col("valor_total") > 0), operators
    )
    total_as_double = col("valor_total").cast("double")
    market_totals = totals.groupBy(*market_key).agg(
        count("*").alias("operator_count"),
        F.sum("valor_total").cast(TOTAL).alias("valor_total"),
        F.sum(total_as_double * total_as_double).alias("squares"),
    )
    leaders = (
        top_k_per_group(totals, market_key, 5, "valor_total", "cnpj")
        .groupBy(*market_key)
        .agg(
            F.sum("valor_total").alias("top5"),
            min_by("cnpj", "position").alias("leader_cnpj"),
        )
    )
    return market_totals.join(leaders, market_key).select(
        *market_key,
        "operator_count",
        "valor_total",
        safe_divide("top5", "valor_total").alias("top5_share"),
        safe_divide("squares", total_as_double * total_as_double).alias(
            "concentration"
        ),
        "leader_cnpj",
    )


def run_top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report the states with the highest expenses in the summary."""
    return top_states(read_summary(spark, data_dir), k)


def run_expense_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the statistics report to ``statistics`` as one JSON document, and return it."""
    output = output_folder(spark, output_dir, "expense_statistics")
    return publish_json(
        expense_statistics(read_summary(spark, data_dir)), output / "statistics"
    )


def run_state_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly expenses and operator counts by state and category, with all subtotals."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return state_category_totals(
        expenses, read_table(spark, data_dir, "stored_operators")
    )


def run_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how concentrated each state's expenses are in each quarter."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return market_concentration(
        expenses, read_table(spark, data_dir, "stored_operators")
    )
