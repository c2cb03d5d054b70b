"""Tests for the trial balance audits: results on edge-case ledgers and shuffle behavior."""

import re
from itertools import product
from random import Random

import pytest

from quarterbook.audits import ledger, sql
from quarterbook.audits.ledger import run_account_rollup_check, run_balance_continuity
from quarterbook.operators import sizing
from tests.helpers import assert_same_rows, executed_plans, query_duckdb, write_tables

COLUMNS = (
    "archive_path",
    "reg_ans",
    "cd_conta_contabil",
    "vl_saldo_inicial",
    "vl_saldo_final",
)
Q1, Q2, Q3, Q4 = (f"2025/{quarter}T2025.zip" for quarter in range(1, 5))


def write_ledger(folder, lines) -> str:
    rows = [{"line_id": n, **dict(zip(COLUMNS, line))} for n, line in enumerate(lines)]
    return write_tables(folder, ledger_lines=rows)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan)
    )


@pytest.fixture(params=["small", "large"])
def any_plans(request, monkeypatch):
    """Run the test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("large_table_plans")
        monkeypatch.setattr(sizing, "TASK_ROWS", 500)


@pytest.fixture
def odd_ledger(tmp_path) -> str:
    """Write a synthetic ledger with duplicate keys, nulls, invalid amounts and arbitrary codes."""
    rng = Random(5)
    alphabet = "41é\x00\U0010ffff"
    codes = [
        "".join(code)
        for width in range(1, 5)
        for code in product(alphabet, repeat=width)
    ]
    column_values = (
        [Q1, Q2, Q3, Q4, "2024/4T2024.zip", "2025/notes.zip"],
        ["7", ' "7"', "8", "", None],
        [*codes, *codes[:30] * 20, " 41\t", "4" * 300, "", None],
        *[["1", "2,00", "-3", "0", "x", None]] * 2,
    )
    return write_ledger(
        tmp_path, [[*map(rng.choice, column_values)] for _ in range(4_000)]
    )


@pytest.mark.usefixtures("any_plans")
def test_rollup_matches_sql_on_edge_cases(spark, odd_ledger):
    expected = query_duckdb(odd_ledger, sql.ACCOUNT_ROLLUP_CHECK_SQL)
    assert len(expected) > 100
    assert_same_rows(run_account_rollup_check(spark, odd_ledger), expected)


@pytest.mark.usefixtures("any_plans")
def test_rollup_join_strategy_matches_sql_on_edge_cases(spark, odd_ledger, monkeypatch):
    monkeypatch.setattr(ledger, "BRANCH_PREFIXES", 0)
    result_df = run_account_rollup_check(spark, odd_ledger)
    assert "Union" in get_executed_plan(result_df)
    assert_same_rows(result_df, query_duckdb(odd_ledger, sql.ACCOUNT_ROLLUP_CHECK_SQL))


def test_skewed_branch_is_not_sorted_in_a_single_task(spark, tmp_path, monkeypatch):
    sorted_filers = set()
    original_fn = ledger._children_by_sorting

    def sorting_spy(accounts, *args):
        sorted_filers.update(row.reg_ans for row in accounts.collect())
        return original_fn(accounts, *args)

    monkeypatch.setattr(ledger, "_children_by_sorting", sorting_spy)
    codes = ["4", "40", *(f"4{n:06d}" for n in range(80_000, 130_000))]
    lines = [(Q1, "7", code, None, "1") for code in codes]
    lines += [(Q1, "8", "4", None, "3"), (Q1, "8", "41", None, "1")]
    result_df = run_account_rollup_check(spark, write_ledger(tmp_path, lines))
    assert sorted_filers == {"8"}
    assert sorted(map(tuple, result_df.collect())) == [
        ("7", 2025, 1, "4", 1, 30_001, 30_001, -30_000),
        ("7", 2025, 1, "40", 1, 20_000, 20_000, -19_999),
        ("8", 2025, 1, "4", 3, 1, 1, 2),
    ]


def test_parent_account_is_longest_prefix_in_same_filing(spark, tmp_path):
    balances = [
        ("4", "9"),
        ("41", None),
        ("4111", "2"),
        ("4111", "7"),
        ("412", "3"),
        ("421", "5"),
    ]
    lines = [(Q1, "7", code, None, closing) for code, closing in balances]
    lines += [
        (Q1, "8", "42", None, "1"),
        (Q2, "7", "411", None, "1"),
        (Q1, None, "4", None, "1"),
    ]
    result_df = run_account_rollup_check(spark, write_ledger(tmp_path, lines))
    assert sorted(map(tuple, result_df.collect())) == [
        ("7", 2025, 1, "4", 9, 5, 2, 4),
        ("7", 2025, 1, "41", 0, 5, 2, -5),
    ]


def test_rollup_returns_no_rows_for_empty_ledger(spark, tmp_path):
    assert run_account_rollup_check(spark, write_ledger(tmp_path, [])).collect() == []


def test_rollup_shuffles_accounts_once_without_shuffling_prefixes(spark, odd_ledger):
    with executed_plans(spark) as plans:
        run_account_rollup_check(spark, odd_ledger).collect()
    assert shuffle_keys(plans[-1]) == [
        "reg_ans, ano, trimestre, substring(account, 1, 1)"
    ]
    assert plans[-1].count("+- Sort ") == 1


@pytest.mark.usefixtures("any_plans")
def test_balance_continuity_matches_sql_on_edge_cases(spark, odd_ledger):
    expected = query_duckdb(odd_ledger, sql.BALANCE_CONTINUITY_SQL)
    assert len(expected) > 50
    assert_same_rows(run_balance_continuity(spark, odd_ledger), expected)


def test_balance_continuity_returns_no_rows_for_empty_ledger(spark, tmp_path):
    assert run_balance_continuity(spark, write_ledger(tmp_path, [])).collect() == []


def test_balance_continuity_shuffles_once_and_scales_partition_count(
    spark, odd_ledger, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 40)
    plan = get_executed_plan(run_balance_continuity(spark, odd_ledger))
    assert shuffle_keys(plan) == ["reg_ans, account, ano"]
    assert f", {max(200, spark.sparkContext.defaultParallelism)}), REPARTITION" in plan
