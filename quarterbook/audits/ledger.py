"""Ledger audits for dates, amount formats, balance continuity and account rollups."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    isnull,
    left,
    lit,
    max_by,
    quarter,
    substring,
    when,
    xxhash64,
    year,
)

from quarterbook.functions.numbers import parse_amount, parse_grouped_amount
from quarterbook.functions.periods import parse_date, parse_archive_quarter_or_zero
from quarterbook.functions.text import is_blank
from quarterbook.operators.joins import join_dimension
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import TASK_ROWS, repartition_by_keys, task_count
from quarterbook.rules.ledger import FILING_ACCOUNT_KEY, FILING_KEY, trial_balances
from quarterbook.schemas import AMOUNT, QUARTER_KEY, TOTAL
from quarterbook.sources.tables import read_table
from quarterbook.storage.workspace import checkpoint_rows, materialized

# Account branches with more prefixes than this are treated as skewed and split across tasks.
BRANCH_PREFIXES = TASK_ROWS // 4
_PROBE_FRACTION = 0.01


def ledger_date_audit(ledger: DataFrame) -> DataFrame:
    """Count lines by archive quarter and reference-date quarter, using 0 where unknown.

    Paths and dates have low cardinality, so lines are aggregated first to parse each pair once.
    """
    path_date_counts = ledger.groupBy("archive_path", "data_ref").count()
    parsed = with_columns_evaluated_once(
        path_date_counts,
        date=parse_date("data_ref"),
        **parse_archive_quarter_or_zero("archive_path"),
    )
    same_quarter = (col("ano") == year("date")) & (col("trimestre") == quarter("date"))
    return parsed.groupBy(
        *QUARTER_KEY,
        coalesce(year("date"), lit(0)).alias("data_ano"),
        coalesce(quarter("date"), lit(0)).alias("data_trimestre"),
    ).agg(
        F.sum("count").alias("line_count"),
        coalesce(bool_and(same_quarter), lit(False)).alias("agrees"),
    )


def amount_format_audit(ledger: DataFrame) -> DataFrame:
    """Sum closing balances by quarter and format: blank, readable, thousands-grouped, unreadable."""
    raw_amount = col("vl_saldo_final")
    plain = col("plain")
    grouped = col("grouped")
    parsed = with_columns_evaluated_once(ledger, plain=parse_amount(raw_amount))
    parsed = with_columns_evaluated_once(
        parsed, grouped=when(plain.isNull(), parse_grouped_amount(raw_amount))
    )
    amount_format = (
        when(plain.isNotNull(), "readable")
        .when(grouped.isNotNull(), "grouped")
        .when(is_blank(raw_amount), "blank")
        .otherwise("unreadable")
    )
    return (
        parsed.withColumns(parse_archive_quarter_or_zero("archive_path"))
        .groupBy(*QUARTER_KEY, amount_format.alias("amount_form"))
        .agg(
            count("*").alias("line_count"),
            F.sum(coalesce(plain, grouped)).alias("valor_total"),
        )
    )


def balance_continuity(ledger: DataFrame) -> DataFrame:
    """Find opening balances that differ from the prior quarter's closing balance within a year."""
    partition_keys = ("reg_ans", "account", "ano")
    prev_quarter = (
        Window.partitionBy(*partition_keys).orderBy("trimestre").rangeBetween(-1, -1)
    )
    difference = (col("opening") - col("previous_closing")).cast(TOTAL)
    # The same task deduplicates and then sorts the lines, so halve the rows per task.
    return (
        trial_balances(ledger, together=partition_keys, weight=2)
        .withColumn("previous_closing", F.max("closing").over(prev_quarter))
        .select("reg_ans", "account", *QUARTER_KEY, "opening", "previous_closing")
        .withColumn("difference", difference)
        .filter(col("difference") != 0)
    )


def _root_account() -> Column:
    return substring("account", 1, 1)


def _explode_account_prefixes(accounts: DataFrame, widths: DataFrame) -> DataFrame:
    """Explode accounts to one row per ``prefix`` that could be a filed code, including their own."""
    return (
        join_dimension(accounts, widths, QUARTER_KEY, "inner")
        .withColumn("width", explode("width"))
        .filter(col("width") <= F.length("account"))
        .withColumn("prefix", left("account", "width"))
    )


def _children_by_sorting(
    accounts: DataFrame, widths: DataFrame, tasks: int
) -> DataFrame:
    """Sum each account's direct children with window functions, after a single shuffle by branch.

    A descendant is a direct child if no other descendant's code is a prefix of its code.
    """
    prefix_window = Window.partitionBy(*FILING_KEY, "root", "prefix")
    preceding_rows = prefix_window.orderBy("account").rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_descendant = col("account") != col("prefix")
    # Once hex-encoded, a code sorts between a prefix and its upper bound iff it has that prefix.
    hex_code = F.hex("account")
    upper_bound = concat(F.hex("account"), lit("Z"))
    child_closing = when(is_descendant, col("closing"))
    child_aggs = {
        "children_total": F.sum(child_closing),
        "child_count": count(child_closing),
    }
    return (
        _explode_account_prefixes(
            repartition_by_keys(accounts, tasks, *FILING_KEY, _root_account()), widths
        )
        .withColumn("root", _root_account())
        .withColumn(
            "nested_until", F.max(when(is_descendant, upper_bound)).over(preceding_rows)
        )
        .filter(isnull("nested_until") | (hex_code > col("nested_until")))
        .withColumns(
            {name: agg.over(prefix_window) for name, agg in child_aggs.items()}
        )
        .filter(~is_descendant)
        .select(*FILING_ACCOUNT_KEY, "closing", *child_aggs)
    )


def _sum_children_by_join(
    accounts: DataFrame, widths: DataFrame, tasks: int
) -> DataFrame:
    """Sum each account's direct children with a join, which shuffles more but handles skew."""
    candidates = (
        _explode_account_prefixes(accounts, widths)
        .filter(col("account") != col("prefix"))
        .withColumnsRenamed({"account": "child", "closing": "child_closing"})
        .withColumnRenamed("prefix", "account")
    )
    with_parent = (
        join_dimension(candidates, accounts, FILING_ACCOUNT_KEY, "inner", tasks)
        .groupBy(*FILING_KEY, "child", "child_closing")
        .agg(F.max("width").alias("width"), max_by("closing", "width").alias("closing"))
    )
    return with_parent.groupBy(
        *FILING_KEY, left("child", "width").alias("account"), "closing"
    ).agg(
        F.sum("child_closing").alias("children_total"), count("*").alias("child_count")
    )


def account_rollup_check(ledger: DataFrame) -> DataFrame:
    """Find accounts whose closing balance isn't the sum of their direct children in that filing.

    An account's parent is the longest filed code that is a proper prefix of it, so both are in the
    same branch: a filing's codes with the same first character. Accounts are matched on their own
    prefixes, which avoids comparing all pairs of accounts in a filing.
    """
    closing = coalesce("closing", lit(0)).cast(AMOUNT).alias("closing")
    accounts = checkpoint_rows(
        trial_balances(ledger).select(*FILING_ACCOUNT_KEY, closing)
    )
    length = F.length("account")
    prefix_count = F.sum(length).alias("prefixes")
    # A prefix can only be a filed code if its length matches one of the quarter's code lengths.
    quarter_stats = accounts.groupBy(*QUARTER_KEY).agg(
        collect_set(length).alias("width"), prefix_count
    )
    quarter_stats = materialized(quarter_stats)
    widths = quarter_stats.drop("prefixes")
    tasks = task_count(
        accounts, quarter_stats.agg(F.sum("prefixes")).first()[0] or 0, TASK_ROWS
    )

    # Sampling only selects each branch's aggregation strategy. Every account is still checked.
    branch_key = xxhash64(*FILING_KEY, _root_account())
    sampled_sizes = (
        accounts.sample(_PROBE_FRACTION, seed=0).groupBy(branch_key).agg(prefix_count)
    )
    skewed_branches = sampled_sizes.filter(
        col("prefixes") > _PROBE_FRACTION * BRANCH_PREFIXES
    )
    skewed_keys = [row[0] for row in skewed_branches.collect()]
    totals = _children_by_sorting(
        accounts.filter(~branch_key.isin(skewed_keys)), widths, tasks
    )
    if skewed_keys:
        skewed_totals = _sum_children_by_join(
            accounts.filter(branch_key.isin(skewed_keys)), widths, tasks
        )
        totals = totals.unionByName(skewed_totals)
    difference = (col("closing") - col("children_total")).cast(TOTAL)
    return totals.withColumn("difference", difference).filter(col("difference") != 0)


def run_ledger_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the quarter of each ledger line's date with the quarter of its source archive."""
    return ledger_date_audit(read_table(spark, data_dir, "ledger_lines"))


def run_amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable closing balances and those recoverable by allowing thousands separators."""
    return amount_format_audit(read_table(spark, data_dir, "ledger_lines"))


def run_balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance."""
    return balance_continuity(read_table(spark, data_dir, "ledger_lines"))


def run_account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filed accounts that don't equal the sum of their sub-accounts."""
    return account_rollup_check(read_table(spark, data_dir, "ledger_lines"))
