"""A naive Bayes classifier over token arrays, stored as two DataFrames of arbitrary size.

Training uses aggregations and scoring uses joins. Log values are stored as fixed-point integers
(scaled by 1e6), so sums are independent of row order and predictions are deterministic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    md5,
    min_by,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from quarterbook.operators.joins import join_dimension
from quarterbook.storage.files import Location
from quarterbook.storage.workspace import materialized

_SMOOTHING = 0.1


def _fixed_point_log(value: Column) -> Column:
    return F.round(log(value) * 1e6).cast("bigint")


@dataclass(frozen=True)
class TokenClassifier:
    """Scores a label as its ``prior`` plus ``per_token`` and ``lift`` for each vocabulary token.

    ``lifts`` is sparse: it holds only the (token, label) pairs seen in training.
    """

    labels: DataFrame
    lifts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, min_count: int = 1) -> "TokenClassifier":
        """Fit a model that predicts ``label`` from ``tokens``, weighting examples by ``weight``.

        Tokens seen fewer than ``min_count`` times are excluded from the vocabulary.
        """
        weight = F.sum("weight").alias("weight")
        exploded = examples.select("label", "weight", explode("tokens").alias("token"))
        counts = materialized(exploded.groupBy("token", "label").agg(weight))
        vocabulary = (
            counts.groupBy("token").agg(weight).filter(col("weight") >= min_count)
        )
        vocabulary = materialized(vocabulary.select("token"))
        vocab_counts = join_dimension(counts, vocabulary, ["token"], "left_semi")

        smoothed_total = zeroifnull("uses") + _SMOOTHING * max(vocabulary.count(), 1)
        token_totals = vocab_counts.groupBy("label").agg(F.sum("weight").alias("uses"))
        labels = (
            examples.groupBy("label").agg(weight).join(token_totals, "label", "left")
        )
        scores = {
            "prior": _fixed_point_log(col("weight")),
            "per_token": _fixed_point_log(_SMOOTHING / smoothed_total),
        }
        lift = _fixed_point_log(1 + col("weight") / _SMOOTHING).alias("lift")
        tables = labels.withColumns(scores), vocab_counts.select("token", "label", lift)
        return cls(*map(materialized, tables))

    @classmethod
    def load(cls, folder: Location) -> "TokenClassifier":
        """Load a model written by :meth:`save`."""
        read_parquet = folder.spark.read.parquet
        return cls(
            read_parquet((folder / "labels").path),
            read_parquet((folder / "lifts").path),
        )

    def save(self, folder: Location) -> None:
        """Write both model tables to a new folder as Parquet."""
        self.labels.write.parquet((folder / "labels").path)
        self.lifts.write.parquet((folder / "lifts").path)

    def commonest_label(self) -> str | None:
        """Return the highest-weight label (the smallest on ties), or None if there are no labels."""
        return self.labels.agg(
            min_by("label", struct(-col("weight"), "label"))
        ).first()[0]

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the ``predicted`` label.

        Selects the highest-scoring label seen in training with any of the row's tokens, falling
        back to the majority label.
        """
        keyed = materialized(df.withColumn("_case", unhex(md5(to_json("tokens")))))
        tokens = (
            keyed.select("_case", "tokens")
            .distinct()
            .withColumn("token", explode("tokens"))
        )
        # Flag exactly one label per token, so summing the flags counts in-vocabulary tokens.
        first_labels = self.lifts.groupBy("token").agg(
            F.min("label").alias("first_label")
        )
        lifts = materialized(
            join_dimension(self.lifts, first_labels, ["token"], "inner")
        )
        candidates = materialized(
            join_dimension(tokens.drop("tokens"), lifts, ["token"], "inner")
            .groupBy("_case", "label")
            .agg(
                F.sum("lift").alias("lift"),
                count_if(col("label") == col("first_label")).alias("marked"),
            )
        )
        token_counts = candidates.groupBy("_case").agg(F.sum("marked").alias("known"))
        score = col("prior") + col("known") * col("per_token") + col("lift")
        best_labels = (
            join_dimension(candidates, self.labels, ["label"], "inner")
            .join(token_counts, "_case")
            .groupBy("_case")
            .agg(min_by("label", struct(-score, "label")).alias("predicted"))
        )
        predicted = coalesce("predicted", lit(self.commonest_label())).alias(
            "predicted"
        )
        predictions = join_dimension(
            keyed.drop("tokens"), materialized(best_labels), ["_case"]
        )
        return predictions.select(*df.drop("tokens").columns, predicted)
