"""Parse the quarter, filer, account and balances of ledger lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quarterbook.functions.numbers import parse_amount
from quarterbook.functions.text import cleaned, registration_key, trimmed
from quarterbook.operators.dedup import keep_first
from quarterbook.operators.projection import with_columns_evaluated_once
from quarterbook.operators.sizing import repartition_by_keys, tasks_for_rows
from quarterbook.rules.quarters import with_quarter_from_path
from quarterbook.schemas import CLAIMS_ACCOUNT, QUARTER_KEY

FILING_KEY = ("reg_ans", *QUARTER_KEY)
"""The columns that identify one filer's trial balance for one quarter."""

FILING_ACCOUNT_KEY = (*FILING_KEY, "account")
"""The columns that identify one line of a trial balance."""


def is_account(account: str) -> Column:
    """Match exactly this account, excluding the sub-accounts that already roll up into it."""
    code = col("cd_conta_contabil")
    # The contains predicate is pushed down to the Parquet scan and avoids trimming most lines.
    return code.contains(account) & (trimmed(code) == account)


def claims_lines(ledger: DataFrame, account: str = CLAIMS_ACCOUNT) -> DataFrame:
    """Return the account's lines that have a quarter and a positive closing balance.

    That balance becomes ``valor_despesas``. ``reg_ans`` is normalized to a join key, null if blank.
    """
    return with_columns_evaluated_once(
        with_quarter_from_path(ledger.filter(is_account(account))),
        reg_ans=registration_key("reg_ans"),
        valor_despesas=parse_amount("vl_saldo_final"),
    ).filter(col("valor_despesas") > 0)


def account_lines(ledger: DataFrame) -> DataFrame:
    """Return lines with a quarter, a filer and an ``account``. Unparseable balances are null."""
    keyed = with_columns_evaluated_once(
        with_quarter_from_path(ledger),
        reg_ans=registration_key("reg_ans"),
        account=cleaned("cd_conta_contabil"),
    )
    return keyed.dropna(subset=["reg_ans", "account"]).select(
        "line_id",
        *FILING_KEY,
        "account",
        parse_amount("vl_saldo_inicial").alias("opening"),
        parse_amount("vl_saldo_final").alias("closing"),
    )


def trial_balances(
    ledger: DataFrame, together: Sequence[str] = FILING_ACCOUNT_KEY, weight: int = 1
) -> DataFrame:
    """Deduplicate by filing and account, keeping the first line regardless of its balances.

    A large ledger is repartitioned by ``together``, which is all or part of that key, so a caller
    can group by those columns without another shuffle. The caller's work then runs in the same
    tasks; ``weight`` multiplies the task count to allow for it.
    """
    lines = repartition_by_keys(
        account_lines(ledger), tasks_for_rows(ledger, weight), *together
    )
    return keep_first(lines, FILING_ACCOUNT_KEY, "line_id")
