"""Test that sketch estimates stay within their error bounds and the audit sample is unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from quarterbook.audits import sketches
from quarterbook.audits.store import run_audit_sample
from quarterbook.rules.sql import LINES
from tests.helpers import query_duckdb, read_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write more filers than the sketches track, three of them near the heavy-hitter threshold."""
    filers = [*map(str, range(40_000)), *["a"] * 20_000, *["b"] * 620, *["c"] * 290]
    base_line = {"archive_path": "2025/1T2025.zip", "cd_conta_contabil": "41"}
    lines = [
        base_line
        | {"line_id": i, "reg_ans": filer, "vl_saldo_final": str(i * 7919 % 50_021)}
        for i, filer in enumerate(filers)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    for part in range(4):
        write_tables(data_dir, ledger_lines=lines[part::4])
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def ledger_dir(request):
    return request.getfixturevalue(request.param)


def query_ledger_lines(data_dir, *columns):
    not_null = "".join(f" AND {column} NOTNULL" for column in columns)
    sql = f"SELECT ano, trimestre, {', '.join(columns)} FROM {LINES} WHERE trimestre > 0{not_null}"
    return [tuple(line.values()) for line in query_duckdb(data_dir, sql)]


def test_approx_filer_counts_are_within_error_bounds(spark, ledger_dir):
    filers = defaultdict(list)
    for ano, trimestre, account, reg_ans in query_ledger_lines(
        ledger_dir, "account", "reg_ans"
    ):
        for period in ((ano, trimestre), (ano, 0), (0, 0)):
            filers[account, *period].append(reg_ans)
    estimates = sketches.run_approx_filer_counts(spark, ledger_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(filers)
    for row in estimates:
        exact_count = len(set(filers[row[:3]]))
        assert row.line_count == len(filers[row[:3]])
        assert abs(row.filer_estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_balance_quantiles_are_within_error_bounds(spark, ledger_dir):
    balances = defaultdict(list)
    for ano, trimestre, account, closing in query_ledger_lines(
        ledger_dir, "account", "closing"
    ):
        balances[account, ano, trimestre].append(closing)
    estimates = sketches.run_approx_balance_quantiles(spark, ledger_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(balances)
    for row in estimates:
        amounts = sorted(balances[row[:3]])
        assert row.line_count == len(amounts)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name]) <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_quantiles_preserve_decimal_precision(spark, tmp_path):
    max_amount = "9" * 16 + ".99"
    line = {"line_id": 1, "archive_path": "2025/1T2025.zip", "cd_conta_contabil": "41"}
    data_dir = write_tables(
        tmp_path, ledger_lines=[line | {"vl_saldo_final": max_amount}]
    )
    assert sketches.run_approx_balance_quantiles(
        spark, data_dir
    ).first().p50 == Decimal(max_amount)


def test_heavy_hitters_are_reported_within_error_bounds(spark, ledger_dir):
    lines = query_ledger_lines(ledger_dir, "reg_ans")
    per_filer = Counter(lines)
    per_quarter = Counter(line[:2] for line in lines)
    reported = {
        row[:3]: row for row in sketches.run_heavy_filers(spark, ledger_dir).collect()
    }
    heavy_hitters = {
        key for key, count in per_filer.items() if count > 0.01 * per_quarter[key[:2]]
    }
    assert heavy_hitters and heavy_hitters <= reported.keys()
    for key, row in reported.items():
        assert row.quarter_lines == per_quarter[key[:2]]
        assert per_filer[key] >= 0.005 * row.quarter_lines
        assert abs(row.line_estimate - per_filer[key]) <= 0.005 * row.quarter_lines


def test_audit_sample_is_stratified_and_unbiased(spark, data_dir):
    state_by_cnpj = {
        row["cnpj"]: row["uf"] for row in read_rows(data_dir, "stored_operators")
    }
    strata = defaultdict(list)
    for row in read_rows(data_dir, "stored_expenses"):
        strata[
            row["ano"], row["trimestre"], state_by_cnpj.get(row["cnpj"]) or ""
        ].append(row)
    sample = run_audit_sample(spark, data_dir).collect()
    assert len({row.id for row in sample}) == len(sample)
    sample_counts = Counter(row[2:5] for row in sample)
    assert sample_counts == {key: -(-len(rows) // 20) for key, rows in strata.items()}
    assert all(
        row.weight == len(strata[row[2:5]]) / sample_counts[row[2:5]] for row in sample
    )

    for columns in (("id", "cnpj"), ("valor_despesas", "id")):
        ranks = []
        for row in sample:
            ordered = sorted(
                [other[name] for name in columns] for other in strata[row[2:5]]
            )
            ranks.append(
                (ordered.index([row[name] for name in columns]) + 0.5)
                / row.stratum_rows
            )
        assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / len(ranks) ** 0.5
