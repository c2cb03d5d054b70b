"""Total, mean and sample standard deviation of valid expenses per company name and state.

The statistics are derived from mergeable *moments*: the row count, the exact total, and the sum
of squared deviations from the mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, sqrt, var_pop, when

from quarterbook.functions.numbers import rounded_ratio
from quarterbook.schemas import AMOUNT, SUMMARY, TOTAL, Schema, conform_to_schema

SUMMARY_KEY = ("razao_social", "uf")

MOMENTS: Schema = {
    **dict.fromkeys(SUMMARY_KEY, "string"),
    "row_count": "bigint",
    "valor_total": TOTAL,
    "squared_deviations": "double",
}


def compute_moments(expenses: DataFrame) -> DataFrame:
    """Compute the moments per summary key. ``expenses`` must include the ``uf`` column."""
    amount = col("valor_despesas")
    # Force exactly 0 for equal amounts: merging doubles across tasks can add rounding error.
    squared_deviations = when(
        F.min(amount) < F.max(amount), var_pop(amount) * count("*")
    )
    return expenses.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("row_count"),
        F.sum(amount).alias("valor_total"),
        squared_deviations.otherwise(0.0).alias("squared_deviations"),
    )


def merge_moments(parts: DataFrame) -> DataFrame:
    """Merge partial moments (one row per subset of expenses) into one row per key.

    The merged sum of squared deviations is the within-group plus the between-group sum of squares.
    """
    window = Window.partitionBy(*SUMMARY_KEY)
    overall_mean = F.sum("valor_total").over(window).cast(TOTAL) / F.sum(
        "row_count"
    ).over(window)
    group_mean = col("valor_total") / col("row_count")
    mean_deltas = parts.withColumn("gap", (group_mean - overall_mean).cast("double"))
    between_group_squares = col("row_count") * col("gap") * col("gap")
    merged = mean_deltas.groupBy(*SUMMARY_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("valor_total").alias("valor_total"),
        F.sum(col("squared_deviations") + between_group_squares).alias(
            "squared_deviations"
        ),
    )
    return conform_to_schema(merged, MOMENTS)


def with_mean_and_deviation(moments: DataFrame) -> DataFrame:
    """Add the mean per row and the sample standard deviation, which is 0 for a single row."""
    variance = col("squared_deviations") / greatest(col("row_count") - 1, lit(1))
    return moments.withColumns(
        {
            "media_por_trimestre": rounded_ratio("valor_total", "row_count").cast(
                AMOUNT
            ),
            "desvio_padrao_despesas": sqrt(variance),
        }
    )


def summarize(expenses: DataFrame) -> DataFrame:
    """Aggregate expenses by company name and ``uf``. CNPJs with the same name are combined."""
    return with_mean_and_deviation(compute_moments(expenses)).select(*SUMMARY)


def sort_by_total_desc(summary: DataFrame) -> DataFrame:
    """Sort in summary file order: total descending, then company name and state."""
    return summary.orderBy(desc("valor_total"), *SUMMARY_KEY)
