"""Single-pass approximate profiling of the full ledger. Only fixed-size sketches are shuffled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from quarterbook.functions.numbers import parse_amount
from quarterbook.functions.text import cleaned, registration_key
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.rules.ledger import account_lines
from quarterbook.rules.quarters import with_quarter_from_path
from quarterbook.schemas import AMOUNT, QUARTER_KEY
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import materialized

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1_000
# Amounts at or above this limit exceed the 15 significant digits that a double guarantees.
_DOUBLE_PRECISION_LIMIT = 1e13

HEAVY_HITTER_SHARE = 0.01
_MAX_TRACKED_FILERS = 10_000


def approx_filer_counts(ledger: DataFrame) -> DataFrame:
    """Count lines and estimate distinct filers per account by quarter, by year and overall.

    Yearly (quarter 0) and overall (year 0) rows merge quarterly sketches to avoid double counting.
    """
    quarterly = (
        account_lines(ledger)
        .groupBy("account", *QUARTER_KEY)
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg("reg_ans", _HLL_PRECISION).alias("filers"),
        )
    )
    all_years, all_quarters = (lit(0).alias(name) for name in QUARTER_KEY)
    rollup_levels = array(
        struct(*QUARTER_KEY),
        struct("ano", all_quarters),
        struct(all_years, all_quarters),
    )
    return (
        quarterly.select("account", inline(rollup_levels), "lines", "filers")
        .groupBy("account", *QUARTER_KEY)
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("filers")).alias("filer_estimate"),
        )
    )


def approx_balance_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate closing balance :data:`QUANTILES` per account and quarter, within 0.1% rank error.

    Each quantile is an actual filed amount. The sketch stores doubles, so in the rare case that an
    estimate is too large for cent precision, a second pass looks up the exact amount.
    """
    group_keys = ["account", *QUARTER_KEY]
    lines = with_columns_evaluated_once(
        with_quarter_from_path(ledger),
        account=cleaned("cd_conta_contabil"),
        amount=parse_amount("vl_saldo_final"),
    ).dropna(subset=["account", "amount"])
    as_double = col("amount").cast("double")
    sketch = percentile_approx(as_double, list(QUANTILES.values()), _QUANTILE_ACCURACY)
    estimates = materialized(
        lines.groupBy(*group_keys).agg(
            count("*").alias("line_count"), sketch.alias("doubles")
        )
    )
    estimate_cols = [col("doubles")[i] for i in range(len(QUANTILES))]
    amounts: Column = array(*(estimate.try_cast(AMOUNT) for estimate in estimate_cols))

    inexact = estimates.filter(
        greatest(*map(F.abs, estimate_cols)) >= _DOUBLE_PRECISION_LIMIT
    )
    if not inexact.isEmpty():
        exact_amounts = (
            F.min(when(as_double == estimate, col("amount")))
            for estimate in estimate_cols
        )
        candidates = join_dimension(
            lines.select(*group_keys, "amount"), inexact, group_keys, "inner"
        )
        grouped = candidates.groupBy(*group_keys)
        estimates = estimates.join(
            grouped.agg(array(*exact_amounts).alias("filed")), group_keys, "left"
        )
        amounts = coalesce("filed", amounts)
    quantiles = (amounts[i].alias(name) for i, name in enumerate(QUANTILES))
    return estimates.select(*group_keys, "line_count", *quantiles)


def find_heavy_filers(
    ledger: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find registrations with more than ``min_share`` of a quarter's lines.

    Uses a frequent-items sketch whose error is under 0.04% of the line count. To avoid false
    negatives, the threshold is lowered to 75% of ``min_share``.
    """
    threshold = min_share * 0.75
    filers = with_columns_evaluated_once(
        with_quarter_from_path(ledger), reg_ans=registration_key("reg_ans")
    )
    sketch = expr(f"approx_top_k(reg_ans, {int(2 / threshold)}, {_MAX_TRACKED_FILERS})")
    return (
        filers.dropna(subset="reg_ans")
        .groupBy(*QUARTER_KEY)
        .agg(count("*").alias("quarter_lines"), sketch.alias("top"))
        .select("*", inline("top").alias("reg_ans", "line_estimate"))
        .filter(col("line_estimate") > col("quarter_lines") * threshold)
        .select(*QUARTER_KEY, "reg_ans", "quarter_lines", "line_estimate")
    )


def run_approx_filer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many operators use each account: per quarter, per year and overall."""
    return approx_filer_counts(read_table(spark, data_dir, "ledger_lines"))


def run_approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of closing balances per account and quarter."""
    return approx_balance_quantiles(read_table(spark, data_dir, "ledger_lines"))


def run_heavy_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the registrations that account for a large share of a quarter's ledger lines."""
    return find_heavy_filers(read_table(spark, data_dir, "ledger_lines"))
