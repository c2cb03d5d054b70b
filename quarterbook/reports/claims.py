"""Reports computed directly from the ledger: claims ratios and point-in-time claims by state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from quarterbook.functions.numbers import percentage
from quarterbook.functions.text import empty_if_null, registration_key, trimmed
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.joins import join_as_of
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.rules.ledger import FILING_KEY, account_lines, claims_lines, is_account
from quarterbook.schemas import CLAIMS_ACCOUNT, QUARTER_KEY, REVENUE_ACCOUNT, TOTAL
from quarterbook.sources.tables import read_table


def quarterly_claims_ratio(ledger: DataFrame) -> DataFrame:
    """Compute each filing's quarterly claims and revenue, and claims as a percentage of revenue.

    Balances are year-to-date, so a quarter's movement is its closing minus its opening balance.
    For each account, the first line on which both balances can be parsed is used.
    """
    lines = account_lines(
        ledger.filter(is_account(CLAIMS_ACCOUNT) | is_account(REVENUE_ACCOUNT))
    )
    valid_lines = with_columns_evaluated_once(
        lines, opening=col("opening"), closing=col("closing")
    ).dropna()

    def first_balance(balance_col: str, account: str) -> Column:
        return min_by(balance_col, when(col("account") == account, col("line_id")))

    def movement(account: str) -> Column:
        return (
            first_balance("closing", account) - first_balance("opening", account)
        ).cast(TOTAL)

    ratio = when(
        col("revenue_movement") > 0, percentage("claims_movement", "revenue_movement")
    )
    return (
        valid_lines.groupBy(*FILING_KEY)
        .agg(
            first_balance("closing", CLAIMS_ACCOUNT).alias("claims_closing"),
            movement(CLAIMS_ACCOUNT).alias("claims_movement"),
            movement(REVENUE_ACCOUNT).alias("revenue_movement"),
        )
        .dropna(subset="claims_closing")
        .withColumn("claims_pct", ratio)
    )


def claims_by_state_as_of(ledger: DataFrame, editions: DataFrame) -> DataFrame:
    """Sum claims by quarter and state, using the registry as of when each filing was received."""
    claims = claims_lines(ledger).select(
        *FILING_KEY, "line_id", "valor_despesas", col("received_at").alias("time")
    )
    state_history = editions.select(
        registration_key("registro_ans").alias("reg_ans"),
        col("published_at").alias("time"),
        "row_id",
        "uf",
    )
    claims_with_state = join_as_of(
        keep_first(claims.dropna(subset="reg_ans"), FILING_KEY, "line_id"),
        keep_first(
            state_history.dropna(subset="reg_ans"), ["reg_ans", "time"], "row_id"
        ),
        key="reg_ans",
        time="time",
        value="uf",
    )
    return claims_with_state.groupBy(
        *QUARTER_KEY, trimmed(empty_if_null("uf")).alias("uf")
    ).agg(
        count("*").alias("filing_count"), F.sum("valor_despesas").alias("valor_total")
    )


def run_quarterly_claims_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each filer's claims and revenue within each quarter, and their ratio."""
    return quarterly_claims_ratio(read_table(spark, data_dir, "ledger_lines"))


def run_claims_by_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly claims totals by registered state as of when each filing was received."""
    ledger = read_table(spark, data_dir, "ledger_lines")
    return claims_by_state_as_of(
        ledger, read_table(spark, data_dir, "registry_editions")
    )
