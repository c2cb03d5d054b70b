"""Time-series reports on operator expenses: growth, change, rolling statistics and trends."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stddev_samp, when

from quarterbook.functions.numbers import percent_change, rounded_ratio
from quarterbook.functions.periods import period_key
from quarterbook.operators.ordering import top_k, top_k_per_group
from quarterbook.rules.quarters import in_periods, distinct_periods
from quarterbook.rules.totals import (
    latest_quarter_index,
    operator_window,
    quarter_totals,
    with_known_state,
)
from quarterbook.schemas import QUARTER_KEY, TOTAL
from quarterbook.sources.tables import read_table

_GROWTH_COLUMNS = ("valor_primeiro", "valor_ultimo", "crescimento_pct")


def endpoint_growth(expenses: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's totals in the table's first and last quarters, and the percent growth.

    Only groups with both totals positive are returned. Intermediate quarters are not scanned.
    """
    periods = distinct_periods(expenses) or [0]
    first, last = periods[0], periods[-1]

    def period_total(period: int) -> Column:
        return F.sum(when(period_key() == period, col("valor_despesas")))

    return (
        expenses.filter(in_periods([first, last]))
        .groupBy(*keys)
        .agg(
            period_total(first).alias("valor_primeiro"),
            period_total(last).alias("valor_ultimo"),
        )
        .filter((col("valor_primeiro") > 0) & (col("valor_ultimo") > 0))
        .withColumn("crescimento_pct", percent_change("valor_primeiro", "valor_ultimo"))
    )


def top_growth(expenses: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` fastest-growing (tax id, name) pairs; renamed operators are excluded."""
    keys = ("cnpj", "razao_social")
    return top_k(endpoint_growth(expenses, *keys), k, "crescimento_pct", *keys)


def top_growth_by_state(
    expenses: DataFrame, operators: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` fastest-growing tax ids in each state, regardless of name changes."""
    growth = with_known_state(endpoint_growth(expenses, "cnpj"), operators)
    ranked = top_k_per_group(growth, ["uf"], k, "crescimento_pct", "cnpj")
    return ranked.select("uf", "position", "cnpj", *_GROWTH_COLUMNS)


def quarterly_change(expenses: DataFrame) -> DataFrame:
    """Compute each operator's quarter-over-quarter and year-over-year change.

    The change is null if the operator has no filing for the comparison quarter.
    """

    def lagged_total(lag: int) -> Column:
        return F.max("valor_total").over(operator_window().rangeBetween(-lag, -lag))

    return (
        quarter_totals(expenses)
        .withColumns(
            {"previous_total": lagged_total(1), "year_ago_total": lagged_total(4)}
        )
        .withColumn("quarter_pct", percent_change("previous_total", "valor_total"))
        .withColumn("year_pct", percent_change("year_ago_total", "valor_total"))
        .drop("index")
    )


def rolling_summary(expenses: DataFrame, quarters: int = 3) -> DataFrame:
    """Compute total, mean and sample standard deviation of filed quarters in a trailing window."""
    window = operator_window().rangeBetween(1 - quarters, 0)
    count = F.count("*").over(window)
    total = F.sum("valor_total").over(window).cast(TOTAL)
    stddev = coalesce(stddev_samp("valor_total").over(window), lit(0.0))
    rolling_stats = quarter_totals(expenses).withColumns(
        {"quarter_count": count.cast("int"), "valor_total": total, "deviation": stddev}
    )
    return rolling_stats.select(
        "cnpj",
        *QUARTER_KEY,
        "quarter_count",
        "valor_total",
        rounded_ratio("valor_total", "quarter_count").alias("media_por_trimestre"),
        col("deviation").alias("desvio_padrao_despesas"),
    )


def expense_trends(expenses: DataFrame, min_quarters: int = 3) -> DataFrame:
    """Compute each operator's least-squares ``slope`` per quarter and ``next_total`` forecast.

    The time origin is the quarter after the table's latest, so the forecast is the intercept.
    The sums are exact decimals, and only the two final quotients are rounded.
    """
    quarter_offset = (col("index") - (latest_quarter_index(expenses) + 1)).cast(
        "bigint"
    )
    sums = (
        quarter_totals(expenses)
        .groupBy("cnpj")
        .agg(
            F.count("*").alias("n"),
            F.sum(quarter_offset).alias("x"),
            F.sum(quarter_offset * quarter_offset).alias("xx"),
            F.sum("valor_total").alias("y"),
            F.sum(quarter_offset * col("valor_total")).alias("xy"),
        )
    )
    n, x, xx, y, xy = map(col, ("n", "x", "xx", "y", "xy"))
    determinant = n * xx - x * x
    return sums.filter(n >= min_quarters).select(
        "cnpj",
        n.cast("int").alias("quarter_count"),
        rounded_ratio(n * xy - x * y, determinant).alias("slope"),
        rounded_ratio(xx * y - x * xy, determinant).alias("next_total"),
    )


def run_top_growth(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Report the operators whose expenses grew most from the first to the last stored quarter."""
    return top_growth(read_table(spark, data_dir, "stored_expenses"), k)


def run_top_growth_by_state(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Report the fastest-growing operators in each state."""
    expenses = read_table(spark, data_dir, "stored_expenses")
    return top_growth_by_state(
        expenses, read_table(spark, data_dir, "stored_operators"), k
    )


def run_quarterly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's quarter-over-quarter and year-over-year change."""
    return quarterly_change(read_table(spark, data_dir, "stored_expenses"))


def run_rolling_summary(
    spark: SparkSession, data_dir: str, quarters: int = 3
) -> DataFrame:
    """Report each operator's rolling total, mean and standard deviation for every filed quarter."""
    return rolling_summary(read_table(spark, data_dir, "stored_expenses"), quarters)


def run_expense_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each operator's linear trend, a more stable measure than first-to-last growth."""
    return expense_trends(read_table(spark, data_dir, "stored_expenses"))
