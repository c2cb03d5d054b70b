"""Predict missing operator categories from name tokens and expense magnitude."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    floor,
    lit,
    log10,
    lower,
    regexp_extract_all,
    substring,
    when,
)

from quarterbook.functions.text import cleaned, empty_if_null
from quarterbook.models.token_classifier import TokenClassifier
from quarterbook.sinks.folders import publishing
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import checkpoint_rows, output_folder


def build_category_examples(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return each operator's category, ``split`` and ``tokens`` (name words and expense magnitude).

    A fifth of the labelled operators are held out for testing, based on the tax id's eighth
    character.
    """
    magnitudes = (
        expenses.filter(col("valor_despesas") > 0)
        .groupBy("cnpj")
        .agg(floor(log10(avg("valor_despesas")) * 2).alias("magnitude"))
    )
    words = regexp_extract_all(
        lower(empty_if_null("razao_social")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokens = array_append(
        array_distinct(words), concat_ws(":", lit("size:"), "magnitude")
    )
    category = cleaned("modalidade")
    split = (
        when(category.isNull(), "unlabelled")
        .when(substring("cnpj", 8, 1).isin("0", "1"), "test")
        .otherwise("train")
    )
    return operators.join(magnitudes, "cnpj", "left").select(
        "cnpj",
        split.alias("split"),
        category.alias("modalidade"),
        tokens.alias("tokens"),
    )


def run_classify_operator_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_count: int = 3,
) -> DataFrame:
    """Predict every stored operator's category, and save ``category_model``.

    Reports holdout accuracy for the model and for a majority-class baseline. Words in fewer than
    ``min_count`` names are treated as proper nouns and ignored, since they don't generalize.
    """
    output = output_folder(spark, output_dir, "classify_operator_category")
    operators = read_table(spark, data_dir, "stored_operators")
    expenses = read_table(spark, data_dir, "stored_expenses")
    examples = checkpoint_rows(build_category_examples(operators, expenses))
    training = examples.filter(col("split") == "train").select(
        "tokens", col("modalidade").alias("label"), lit(1).alias("weight")
    )
    model = TokenClassifier.fit(training, min_count)
    with publishing(output / "category_model") as staging_dir:
        model.save(staging_dir)

    predictions = model.predict(examples)
    majority_label = model.commonest_label()
    accuracy = predictions.filter(col("split") == "test").agg(
        count("*").alias("operators_tested"),
        avg((col("modalidade") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("modalidade") == majority_label).cast("int")).alias(
            "commonest_accuracy"
        ),
    )
    report_metrics(output, "classify_operator_category", **accuracy.first().asDict())
    return predictions
