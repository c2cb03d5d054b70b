"""Impute expense totals for the quarters missing from an operator's history.

The two-way fixed effects model ``ln(total) = operator effect + quarter effect`` is fitted by exact
least squares. An operator's effect is its mean residual after subtracting the quarter effects.
Substituting this into the normal equations leaves one equation per quarter, regardless of the
number of operators. Spark aggregates the coefficients and NumPy solves the resulting small system.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    exp,
    explode,
    inline,
    lit,
    log,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from quarterbook.functions.periods import quarter_from_index
from quarterbook.rules.totals import quarter_totals
from quarterbook.schemas import QUARTER_KEY
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows


def _build_histories(expenses: DataFrame) -> DataFrame:
    """Return each operator's ``observed`` quarters with their log totals, and the mean log total."""
    log_total = log("valor_total").alias("log_total")
    return (
        quarter_totals(expenses)
        .filter(col("valor_total") > 0)
        .groupBy("cnpj")
        .agg(
            sort_array(collect_list(struct("index", log_total))).alias("observed"),
            avg(log_total).alias("mean_log"),
        )
    )


def _build_normal_equations(
    histories: DataFrame,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the observed quarters, and the matrix and right-hand side for their effects."""
    residual_sums = dict(
        histories.select("mean_log", inline("observed"))
        .groupBy("index")
        .agg(F.sum(col("log_total") - col("mean_log")))
        .collect()
    )
    # Group by filing pattern, since operators with the same quarters add identical coefficients.
    cooccurrences = (
        histories.groupBy(col("observed.index").alias("pattern"))
        .count()
        .withColumn("row", explode("pattern"))
        .withColumn("column", explode("pattern"))
        .groupBy("row", "column")
        .agg(F.sum(col("count") / size("pattern")))
        .collect()
    )
    quarters = sorted(residual_sums)
    positions = {quarter: i for i, quarter in enumerate(quarters)}
    weights = np.zeros((len(quarters), len(quarters)))
    for row, column, weight in cooccurrences:
        weights[positions[row], positions[column]] = weight
    rhs = np.array([residual_sums[quarter] for quarter in quarters])
    return quarters, np.diag(weights.sum(axis=1)) - weights, rhs


def _solve_quarter_effects(
    matrix: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each quarter's effect and connected component id.

    Quarters are connected when they share an operator. Effects are identifiable only up to a
    constant per component, so each component's first quarter is fixed at 0.
    """
    indices = np.arange(len(matrix))
    components = indices
    for _ in indices:
        components = np.where(matrix != 0, components, components[:, None]).min(axis=1)
    is_free = components != indices
    effects = np.zeros(len(matrix))
    effects[is_free] = np.linalg.solve(matrix[np.ix_(is_free, is_free)], rhs[is_free])
    return effects, components


def impute_missing_quarters(expenses: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each missing quarter between an operator's first and last.

    The estimate is null if the quarter is outside the operator's connected component.
    """
    histories = checkpoint_rows(_build_histories(expenses))
    quarters, matrix, rhs = _build_normal_equations(histories)

    def to_quarter_map(values: np.ndarray) -> Column:
        keys = lit(quarters).cast("array<int>")
        return map_from_arrays(keys, lit(values.tolist()).cast("array<double>"))

    effects, components = map(to_quarter_map, _solve_quarter_effects(matrix, rhs))
    observed = col("observed.index")
    index = col("index")
    effect_sum = aggregate(
        observed, lit(0.0), lambda acc, quarter: acc + effects[quarter]
    )
    missing = array_except(sequence(array_min(observed), array_max(observed)), observed)
    estimate = when(
        components[index] == col("block"), exp(col("level") + effects[index])
    )
    return (
        histories.select(
            "cnpj",
            (col("mean_log") - effect_sum / size(observed)).alias("level"),
            components[observed[0]].alias("block"),
            explode(missing).alias("index"),
        )
        .withColumns(quarter_from_index(index))
        .select("cnpj", *QUARTER_KEY, estimate.alias("estimate"))
    )


def run_impute_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quarterly totals from operator and quarter fixed effects."""
    return impute_missing_quarters(read_table(spark, data_dir, "stored_expenses"))
