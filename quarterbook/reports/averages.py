"""Quarterly expense statistics and operators with above-average expenses.

"Above the mean" is evaluated as ``amount * count > total`` to avoid rounding errors near the mean.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, count_if, when

from quarterbook.functions.numbers import rounded_ratio
from quarterbook.functions.periods import period_key
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.quantiles import lower_medians
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.totals import group_by_quarter, operator_window, quarter_totals
from quarterbook.schemas import AMOUNT, QUARTER_KEY
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows, materialized


def _quarter_sums(expenses: DataFrame, *extra_aggs: Column) -> DataFrame:
    return group_by_quarter(expenses).agg(
        count("*").alias("row_count"),
        F.sum("valor_despesas").alias("valor_total"),
        *extra_aggs,
    )


def count_above_average(expenses: DataFrame, at_least: int = 2) -> DataFrame:
    """Count the (tax id, name) pairs with ``at_least`` or more rows above their quarter's mean."""
    # Broadcast the aggregates, which have only one row per calendar quarter.
    above_mean = expenses.join(
        broadcast(_quarter_sums(expenses)), list(QUARTER_KEY)
    ).filter(col("valor_despesas") * col("row_count") > col("valor_total"))
    qualifying_count = count_if(col("count") >= at_least)
    return (
        above_mean.groupBy("cnpj", "razao_social")
        .count()
        .agg(qualifying_count.alias("operadoras_acima_media_em_2_ou_3_trimestres"))
    )


def period_statistics(expenses: DataFrame) -> DataFrame:
    """Compute row and operator counts, total, mean and exact lower median amount per quarter."""
    sums = _quarter_sums(expenses, count_distinct("cnpj").alias("operator_count"))
    medians = lower_medians(expenses, QUARTER_KEY, "valor_despesas", "median_amount")
    periods = distinct_periods(expenses)
    return sums.join(medians, list(QUARTER_KEY)).select(
        *QUARTER_KEY,
        period_key().alias("period_key"),
        "row_count",
        "operator_count",
        "valor_total",
        rounded_ratio("valor_total", "row_count").cast(AMOUNT).alias("mean_amount"),
        "median_amount",
        in_periods(periods[:1] + periods[-1:]).alias("is_endpoint"),
    )


def above_peer_average(
    expenses: DataFrame, operators: DataFrame, at_least: int = 2
) -> DataFrame:
    """Return the operators above their category's mean in ``at_least`` or more quarters.

    Each row includes the operator's longest streak of consecutive above-mean quarters.
    """
    totals = checkpoint_rows(
        quarter_totals(expenses)
        .join(operators.select("cnpj", "modalidade"), "cnpj", "left")
        .fillna("", "modalidade")
    )
    peer_totals = totals.groupBy("modalidade", "index").agg(
        count("*").alias("peer_count"), F.sum("valor_total").alias("peer_total")
    )
    is_above = col("valor_total") * col("peer_count") > col("peer_total")
    # Gaps and islands: quarter index minus running above-mean count is constant within a streak.
    streak_id = when(
        is_above, col("index") - count_if(is_above).over(operator_window())
    )
    streak_length = when(col("streak").isNotNull(), col("count"))
    return (
        join_dimension(
            totals, materialized(peer_totals), ["modalidade", "index"], "inner"
        )
        .withColumn("streak", streak_id)
        .groupBy("cnpj", "modalidade", "streak")
        .count()
        .groupBy("cnpj", "modalidade")
        .agg(
            F.sum("count").cast("int").alias("quarters_filed"),
            F.sum(streak_length).cast("int").alias("quarters_above"),
            F.max(streak_length).cast("int").alias("longest_streak"),
        )
        .filter(col("quarters_above") >= at_least)
    )


def run_count_above_average(
    spark: SparkSession, data_dir: str, at_least: int = 2
) -> DataFrame:
    """Count the operators whose expense exceeded the quarterly mean ``at_least`` or more times."""
    return count_above_average(read_table(spark, data_dir, "stored_expenses"), at_least)


def run_period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the operator count, total, mean and exact median for each stored quarter."""
    return period_statistics(read_table(spark, data_dir, "stored_expenses"))


def run_above_peer_average(
    spark: SparkSession, data_dir: str, at_least: int = 2
) -> DataFrame:
    """List the operators that repeatedly spent more than the mean of their own category."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return above_peer_average(
        expenses, read_table(spark, data_dir, "stored_operators"), at_least
    )
