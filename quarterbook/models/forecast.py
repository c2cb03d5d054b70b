"""Forecast each operator's next quarter with a single regression pooled across all operators.

Totals are log-transformed and centered on the operator's recent level, its four-quarter rolling
median. This lets operators of any size share one model and limits the effect of an outlier quarter.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    when,
)

from quarterbook.rules.totals import (
    latest_quarter_index,
    operator_window,
    quarter_totals,
)
from quarterbook.sinks.folders import publishing
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import checkpoint_rows, output_folder

log = logging.getLogger(__name__)

# Deviations from the level beyond this (about a factor of 1.8) are clipped as outliers.
_MAX_LOG_DEVIATION = 0.6


def _clipped_deviation(log_value: Column) -> Column:
    return greatest(
        least(log_value - col("level"), lit(_MAX_LOG_DEVIATION)),
        lit(-_MAX_LOG_DEVIATION),
    )


def build_forecast_examples(totals: DataFrame) -> DataFrame:
    """Build point-in-time ``features`` and a next-quarter ``label`` for each positive total."""
    window = operator_window()
    log_total = col("log_total")
    history = (
        totals.filter(col("valor_total") > 0)
        .withColumn("log_total", F.log("valor_total"))
        .withColumns(
            {
                "level": percentile(log_total, 0.5).over(window.rangeBetween(-3, 0)),
                "old_level": percentile(log_total, 0.5).over(
                    window.rangeBetween(-7, -4)
                ),
                "next": F.max(log_total).over(window.rangeBetween(1, 1)),
            }
        )
    )
    features = array(
        _clipped_deviation(log_total),
        _clipped_deviation(coalesce("old_level", "level")),
        isnull("old_level").cast("double"),
        *((col("trimestre") == quarter).cast("double") for quarter in (1, 2, 3, 4)),
    )
    return history.select(
        "cnpj",
        "index",
        "valor_total",
        "level",
        array_to_vector(features).alias("features"),
        when(isnotnull("next"), _clipped_deviation(col("next"))).alias("label"),
    )


def fit_forecaster(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit on labelled examples in one pass; return None if no operator has consecutive quarters."""
    labelled = examples.dropna(subset="label")
    if labelled.isEmpty():
        log.warning(
            "there are no consecutive quarters to learn from; forecasting the recent level"
        )
        return None
    return LinearRegression(solver="normal", regParam=1e-3).fit(labelled)


def with_forecast(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add each example's next-quarter ``forecast``, rounded to the cent."""
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", lit(0.0))
    )
    predicted_total = F.round(exp(col("level") + col("prediction")), 2)
    return scored.withColumn("forecast", greatest(predicted_total, lit(0.01)))


def run_forecast_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the latest stored quarter from the earlier ones, and save ``forecast_model``.

    Reports the mean absolute log error of the model and of a naive baseline that repeats the
    previous total.
    """
    output = output_folder(spark, output_dir, "forecast_expenses")
    expenses = read_table(spark, data_dir, "stored_expenses")
    totals = quarter_totals(expenses)
    target = latest_quarter_index(expenses)
    index = col("index")
    examples = checkpoint_rows(build_forecast_examples(totals.filter(index < target)))
    model = fit_forecaster(examples)
    if model:
        with publishing(output / "forecast_model") as staging_dir:
            model.save(staging_dir.path)

    actuals = totals.filter(index == target).selectExpr(
        "cnpj", "valor_total AS actual_total"
    )
    forecasts = checkpoint_rows(
        with_forecast(examples.filter(index == target - 1), model)
        .join(actuals, "cnpj", "left")
        .select(
            "cnpj",
            col("valor_total").alias("previous_total"),
            "actual_total",
            "forecast",
        )
    )

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(F.log(prediction_col) - F.log("actual_total")))

    errors = forecasts.filter(col("actual_total") > 0).agg(
        count("*").alias("operators_tested"),
        mean_abs_log_error("forecast").alias("model_error"),
        mean_abs_log_error("previous_total").alias("previous_total_error"),
    )
    report_metrics(output, "forecast_expenses", **errors.first().asDict())
    return forecasts
