"""Report totals at operator and operator-quarter grain. Pre-aggregating removes skew on CNPJ."""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quarterbook.functions.periods import quarter_index
from quarterbook.schemas import QUARTER_KEY


def group_by_quarter(expenses: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, year and quarter, casting the stored smallint year and quarter to int."""
    return expenses.groupBy(
        *keys, *(col(name).cast("int").alias(name) for name in QUARTER_KEY)
    )


def quarter_totals(expenses: DataFrame) -> DataFrame:
    """Return ``valor_total`` per CNPJ and quarter, with the sequential quarter ``index``."""
    return (
        group_by_quarter(expenses, "cnpj")
        .agg(F.sum("valor_despesas").alias("valor_total"))
        .withColumn("index", quarter_index())
    )


def operator_window() -> WindowSpec:
    """Return a chronological window over an operator's totals (at most one row per quarter)."""
    return Window.partitionBy("cnpj").orderBy("index")


def latest_quarter_index(expenses: DataFrame) -> int:
    """Return the sequential index of the latest quarter, or 0 for an empty table."""
    return expenses.agg(F.max(quarter_index())).first()[0] or 0


def operator_totals(expenses: DataFrame) -> DataFrame:
    """Return each CNPJ with its lexicographically greatest name and its total expenses."""
    return expenses.groupBy("cnpj").agg(
        F.max("razao_social").alias("razao_social"),
        F.sum("valor_despesas").alias("valor_total"),
    )


def with_known_state(totals: DataFrame, operators: DataFrame) -> DataFrame:
    """Add ``uf`` to the totals, keeping only registered operators that have a state."""
    return totals.join(operators.filter(col("uf") != "").select("cnpj", "uf"), "cnpj")
