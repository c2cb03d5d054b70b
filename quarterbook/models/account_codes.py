"""Predict missing account codes from ledger line descriptions.

A description seen in training maps to its most frequent account. Unseen descriptions, such as new
typos, fall back to a character trigram classifier. Both operate on distinct descriptions, which are
far fewer than ledger lines; only the final lookup joins back to the lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from quarterbook.functions.text import cleaned, empty_if_null, folded, trigrams
from quarterbook.models.token_classifier import TokenClassifier
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.sinks.folders import publishing
from quarterbook.sources.tables import read_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import report_metrics
from quarterbook.storage.workspace import materialized, output_folder

# Hold out every tenth labelled line to measure accuracy.
_HOLDOUT_MODULUS = 10


def _with_tokens(descriptions: DataFrame) -> DataFrame:
    return descriptions.withColumn(
        "tokens", trigrams(folded(empty_if_null("descricao")))
    )


@dataclass(frozen=True)
class AccountModel:
    """Lookup of each description's most frequent account (``usual``), with a fallback classifier."""

    known: DataFrame
    classifier: TokenClassifier

    @classmethod
    def fit(cls, counts: DataFrame) -> "AccountModel":
        """Fit the model on the line ``count`` per ``descricao`` and ``account``."""
        frequency_order = struct(-col("count"), "account")
        top_accounts = keep_first(
            counts.dropna(subset="descricao"), ["descricao"], frequency_order
        )
        examples = _with_tokens(counts).withColumnsRenamed(
            {"account": "label", "count": "weight"}
        )
        lookup = top_accounts.select("descricao", col("account").alias("usual"))
        return cls(lookup, TokenClassifier.fit(examples))

    @classmethod
    def load(cls, folder: Location) -> "AccountModel":
        """Load a model written by :meth:`save`."""
        lookup = folder.spark.read.parquet((folder / "known_wordings").path)
        return cls(lookup, TokenClassifier.load(folder / "classifier"))

    def save(self, folder: Location) -> None:
        """Write the lookup table and classifier, overwriting any existing model."""
        with publishing(folder) as staging_dir:
            self.known.write.parquet((staging_dir / "known_wordings").path)
            self.classifier.save(staging_dir / "classifier")

    def predict(self, descriptions: DataFrame) -> DataFrame:
        """Return the ``predicted`` account for each distinct ``descricao``, including null."""
        distinct = descriptions.select("descricao").distinct()
        unseen = _with_tokens(distinct.join(self.known, "descricao", "left_anti"))
        return self.classifier.predict(unseen).union(
            distinct.join(self.known, "descricao")
        )


def _with_predictions(df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Attach predictions with a null-safe join on the description."""
    join_keys = {
        "wording": empty_if_null("descricao"),
        "has_wording": isnotnull("descricao"),
    }
    keyed_df, lookup = (
        side.withColumns(join_keys).drop("descricao") for side in (df, predictions)
    )
    return join_dimension(keyed_df, lookup, list(join_keys))


def run_recover_account_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict account codes for unlabelled and held-out lines, and save ``account_model``."""
    output = output_folder(spark, output_dir, "recover_account_codes")
    split = (
        when(isnull("account"), "unlabelled")
        .when(col("line_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    ledger = read_table(spark, data_dir, "ledger_lines")
    cleaned_ledger = with_columns_evaluated_once(
        ledger, account=cleaned("cd_conta_contabil")
    )
    lines = cleaned_ledger.select(
        "line_id", "descricao", "account", split.alias("split")
    )
    counts = materialized(lines.groupBy("split", "descricao", "account").count())
    is_training = col("split") == "train"

    model = AccountModel.fit(counts.filter(is_training))
    model.save(output / "account_model")
    predictions = materialized(model.predict(counts.filter(~is_training)))

    correct = when(col("predicted") == col("account"), col("count")).otherwise(0)
    accuracy = _with_predictions(
        counts.filter(col("split") == "test"), predictions
    ).agg(
        F.sum("count").alias("lines_tested"),
        (F.sum(correct) / F.sum("count")).alias("accuracy"),
    )
    report_metrics(output, "recover_account_codes", **accuracy.first().asDict())
    scored = _with_predictions(lines.filter(~is_training), predictions)
    return scored.select("line_id", "split", "account", "predicted")
