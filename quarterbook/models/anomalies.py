"""Rank filings by how far their trial balances deviate from their peer group.

Each line has two log-scale measures: ``proportion`` is its balance relative to the filing's size,
and ``movement`` is the ratio of its closing to its opening balance. Each filing has three more,
stored under the account ``*``: the fraction of expected accounts that are ``missing``, the fraction
of its own accounts that are ``unreadable``, and the ``size_jump`` from whichever of the filer's
other quarters is closest in size.

Baselines are fitted per account, quarter of the year and operator category. They use the median
and interquartile range, which are robust to the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    log1p,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from quarterbook.functions.text import cleaned, empty_if_null, registration_key
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.ordering import with_row_number
from quarterbook.operators.sizing import (
    repartition_by_keys,
    fits_broadcast,
    tasks_for_rows,
)
from quarterbook.rules.ledger import FILING_KEY, trial_balances
from quarterbook.rules.quarters import with_quarter_from_path
from quarterbook.schemas import QUARTER_KEY
from quarterbook.sinks.folders import publish_parquet
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows, materialized, output_folder

LINE_MEASURES = ("proportion", "movement")
FILING_MEASURES = ("missing", "unreadable", "size_jump")

_SEASONAL_ACCOUNT_KEY = ("account", "trimestre")
_PEER_GROUP_KEY = (*_SEASONAL_ACCOUNT_KEY, "measure", "modalidade")
# Peer groups with fewer lines than this fall back to a baseline pooled across all categories.
_MIN_PEERS = 30
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor the spread at about 5% so that rounding differences don't look anomalous.
_MIN_SPREAD = 0.05
_PERCENTILE_ACCURACY = 1_000


def _signed_log(balance_col: str) -> Column:
    """Apply a signed log1p transform, which is also defined for zero and negative balances."""
    return signum(balance_col) * log1p(F.abs(balance_col))


def _operator_categories(registry: DataFrame) -> DataFrame:
    categories = registry.select(
        registration_key("registro_ans").alias("reg_ans"),
        "row_id",
        cleaned("modalidade").alias("modalidade"),
    )
    return keep_first(categories.dropna(subset="reg_ans"), ["reg_ans"], "row_id").drop(
        "row_id"
    )


def _describe_filings(
    ledger: DataFrame, num_tasks: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the trial balances, and each filing's ``size`` and missing and unreadable rates."""
    balances = checkpoint_rows(trial_balances(ledger).drop("line_id"))
    log_closing = _signed_log("closing")
    account_stats = materialized(
        balances.groupBy(*_SEASONAL_ACCOUNT_KEY).agg(
            percentile_approx(log_closing, 0.5, _PERCENTILE_ACCURACY).alias(
                "usual_level"
            ),
            count("*").alias("filings"),
        )
    )
    enriched = repartition_by_keys(
        join_dimension(
            balances, account_stats, _SEASONAL_ACCOUNT_KEY, "inner", num_tasks
        ),
        num_tasks,
        *FILING_KEY,
    )
    # A filing's size is the median offset of its log balances from the per-account medians.
    filings = materialized(
        enriched.groupBy(*FILING_KEY).agg(
            percentile_approx(
                log_closing - col("usual_level"), 0.5, _PERCENTILE_ACCURACY
            ).alias("size"),
            F.sum("filings").alias("covered"),
            avg(isnull("closing").cast("int")).alias("unreadable"),
        )
    )
    expected = account_stats.groupBy("trimestre").agg(
        F.sum("filings").alias("expected")
    )
    missing = 1 - col("covered") / col("expected")
    return balances, filings.join(broadcast(expected), "trimestre").withColumn(
        "missing", missing
    )


def _compute_filing_level_measures(ledger: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute :data:`FILING_MEASURES` for every filing, including those with no account codes."""
    raw_keys = with_quarter_from_path(ledger).select(*FILING_KEY).distinct()
    filing_keys = (
        raw_keys.withColumn("reg_ans", registration_key("reg_ans")).dropna().distinct()
    )
    # Each window partition holds at most one row per calendar quarter.
    by_size = Window.partitionBy("reg_ans").orderBy("size", *QUARTER_KEY)
    lag_diff, lead_diff = (
        col("size") - func("size").over(by_size) for func in (lag, lead)
    )
    size_jump = when(lag_diff <= -lead_diff, lag_diff).otherwise(
        coalesce(lead_diff, lag_diff)
    )
    return (
        filing_keys.join(filings, list(FILING_KEY), "left")
        .fillna(1.0, "missing")
        .withColumns({"size_jump": size_jump, "account": lit("*")})
        .unpivot([*FILING_KEY, "account"], list(FILING_MEASURES), "measure", "value")
    )


def compute_filing_measures(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one ``value`` per filing, account and ``measure``, with the filer's category."""
    num_tasks = tasks_for_rows(ledger)
    categories = materialized(_operator_categories(registry))
    balances, filings = _describe_filings(ledger, num_tasks)
    log_closing = _signed_log("closing")
    profiles = materialized(
        filings.select(*FILING_KEY, "size").join(categories, "reg_ans", "left")
    )
    enriched = join_dimension(
        balances, profiles, FILING_KEY, "inner", num_tasks
    ).withColumns(
        {
            "proportion": log_closing - col("size"),
            "movement": when(col("opening") != 0, log_closing - _signed_log("opening")),
        }
    )
    id_cols = [*FILING_KEY, "account", "modalidade"]
    line_level = enriched.unpivot(id_cols, list(LINE_MEASURES), "measure", "value")
    filing_level = _compute_filing_level_measures(ledger, filings).join(
        categories, "reg_ans", "left"
    )
    measures = (
        line_level.select(*filing_level.columns)
        .union(filing_level)
        .dropna(subset="value")
    )
    return checkpoint_rows(
        measures.withColumn("modalidade", empty_if_null("modalidade"))
    )


def fit_baselines(measures: DataFrame) -> DataFrame:
    """Fit each measure's median (``usual``) and ``spread`` per account, season and category."""
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
    pooled = measures.groupBy(*_PEER_GROUP_KEY[:-1]).agg(quartiles.alias("pooled"))
    per_category = measures.groupBy(*_PEER_GROUP_KEY).agg(
        when(count("*") >= _MIN_PEERS, quartiles).alias("own")
    )
    spread = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREAD))
    return (
        per_category.join(pooled, list(_PEER_GROUP_KEY[:-1]))
        .withColumn("quartiles", coalesce("own", "pooled"))
        .select(*_PEER_GROUP_KEY, median.alias("usual"), spread.alias("spread"))
    )


def score_filings(measures: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank filings by anomaly ``score``, in units of the baseline spread.

    The squared score is the mean squared line-level z-score plus the sum of squared filing-level
    z-scores. ``top_account``, ``top_measure`` and ``top_deviation`` identify the largest deviation,
    for an auditor to review first.
    """
    z_score = (col("value") - col("usual")) / col("spread")
    deviation = col("deviation")
    is_filing_level = col("measure").isin(*FILING_MEASURES)
    line_mean_sq = zeroifnull(avg(when(~is_filing_level, deviation * deviation)))
    filing_sum_sq = F.sum(when(is_filing_level, deviation * deviation))
    deviation_details = struct(
        F.abs(deviation).alias("distance"),
        col("account").alias("top_account"),
        col("measure").alias("top_measure"),
        F.round(deviation, 4).alias("top_deviation"),
    )
    # A broadcast join keeps each filing's measures co-located, so no repartition is needed.
    num_tasks = None if fits_broadcast(baselines) else tasks_for_rows(measures)
    deviations = join_dimension(
        measures, baselines, _PEER_GROUP_KEY, "inner", num_tasks
    ).withColumn("deviation", z_score)
    scores = (
        repartition_by_keys(
            deviations.drop("value", "usual", "spread"), num_tasks, *FILING_KEY
        )
        .groupBy(*FILING_KEY, "modalidade")
        .agg(
            count_if(col("measure") == "proportion").alias("account_count"),
            F.round(sqrt(line_mean_sq + filing_sum_sq), 4).alias("score"),
            F.max(deviation_details).alias("worst"),
        )
        .select("*", "worst.*")
        .drop("worst", "distance")
    )
    ranked = with_row_number(scores, [desc("score"), *FILING_KEY], "position")
    return ranked.select("position", *scores.columns)


def run_score_filing_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all filings by anomaly score and save the fitted baselines as ``norms``."""
    output = output_folder(spark, output_dir, "score_filing_anomalies")
    ledger = read_table(spark, data_dir, "ledger_lines")
    measures = compute_filing_measures(
        ledger, read_table(spark, data_dir, "registry_rows")
    )
    return score_filings(
        measures, publish_parquet(fit_baselines(measures), output / "norms")
    )
