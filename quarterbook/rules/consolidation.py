"""Consolidate filed records into one claims expense per operator and quarter.

A resubmitted filing repeats the full balance, so later records are dropped, not summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from quarterbook.operators.dedup import keep_first
from quarterbook.rules.ledger import FILING_KEY
from quarterbook.schemas import EXPENSES, QUARTER_KEY

OPERATOR_QUARTER_KEY = ("cnpj", *QUARTER_KEY)


def join_identities(claims: DataFrame, identities: DataFrame, order: str) -> DataFrame:
    """Join each filing's first claims record to its tax id and name, dropping unmatched filers.

    Deduplicating before the join is safe because only a filing's first record can be its
    operator's first. It also limits skew: a high-volume filer is reduced to one row per quarter.
    """
    deduped = keep_first(
        claims.select(*FILING_KEY, "valor_despesas", order), FILING_KEY, order
    )
    return deduped.join(identities.dropna(subset="cnpj"), "reg_ans").select(
        *EXPENSES, order
    )


def consolidate_claims(claims: DataFrame, identities: DataFrame) -> DataFrame:
    """Consolidate claims lines into expenses, keeping the source ``line_id`` of each."""
    return keep_first(
        join_identities(claims, identities, "line_id"), OPERATOR_QUARTER_KEY, "line_id"
    )


def consolidate_records(records: DataFrame, identities: DataFrame) -> DataFrame:
    """Consolidate archive records into expenses. Generic records already have a tax id and name."""
    is_ledger = col("layout") == "ledger"
    identified = join_identities(records.filter(is_ledger), identities, "reading_order")
    generic = records.filter(~is_ledger).select(*identified.columns)
    deduped = keep_first(
        identified.unionByName(generic), OPERATOR_QUARTER_KEY, "reading_order"
    )
    return deduped.select(*EXPENSES)


def sort_for_expense_file(expenses: DataFrame) -> DataFrame:
    """Sort rows in expense file order: by year, quarter and tax id.

    The hash tiebreaker lets the sort split a heavily skewed tax id across partitions.
    """
    return expenses.orderBy(*QUARTER_KEY, "cnpj", xxhash64(*expenses.columns))
