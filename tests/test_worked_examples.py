"""Tests that audits and reports match hand-calculated results on a small synthetic dataset."""

from datetime import datetime
from decimal import Decimal
from math import sqrt

import pytest

from quarterbook.cli import find_jobs
from tests.helpers import assert_same_rows, write_tables

# CNPJs (tax IDs): A, B and C have valid check digits; D does not.
A = "11222333000181"
B = "00000000000191"
C = "00000000000000"
D = "123"
Q1, Q2, Q3 = (f"2025/{quarter}T2025.zip" for quarter in (1, 2, 3))
JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2025, month, 1) for month in (1, 2, 3, 4))


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "ledger_lines": table(
        "line_id archive_path reg_ans cd_conta_contabil vl_saldo_inicial vl_saldo_final",
        (1, "notes.zip", "7", "41", "0", "1"),
        (2, "2024/4T2024.zip", "7", "41", "0", "2"),
        (3, Q1, "7", "41", "0", "100"),
        (4, Q1, '"7"', " 41", "0", "100,00"),
        (5, Q1, "7", "31", "0", "300"),
        (6, Q1, "7", "411", "0", "60"),
        (7, Q1, "7", "41201", "0", "30"),
        (8, Q2, "7", "41", "90", "250"),
        (9, Q2, "7", "41", "100", "260"),
        (10, Q2, "7", "31", "300", "300"),
        (11, Q3, "7", "41", "250", "1.234,56"),
        (12, Q3, "8", "41", "0", "-5"),
        (13, Q3, "8", "41", "0", "40"),
        (14, Q2, "9", "41", "0", "11"),
        (15, Q3, "9", "41", "11", "12"),
        (16, Q3, " ", "41", "0", "3"),
    ),
    "registry_rows": table(
        "row_id registro_ans cnpj razao_social modalidade uf",
        (1, "7", "11.222.333/0001-81", " Alfa ", "Coop", "RJ"),
        (2, "8", "n/a"),
        (3, '"7"', C, "Gama"),
        (4, "5", A),
    ),
    "registry_editions": table(
        "row_id published_at cnpj registro_ans uf",
        (1, JANUARY, A, "7", "SP"),
        (2, FEBRUARY, A, " 7", "SP"),
        (3, MARCH, A, "7", "RJ"),
        (4, MARCH, A, "7", "MG"),
        (5, APRIL, A, "7", "SP"),
        (6, None, A, "7", "BA"),
    ),
    "stored_operators": table(
        "cnpj registro_ans razao_social modalidade uf",
        (A, "7", "Alfa", "Coop", "SP"),
        (B, "8", "Beta", "Coop", "SP"),
    ),
    "stored_expenses": table(
        "id cnpj ano trimestre valor_despesas razao_social",
        (1, A, 2022, 4, 10, "Alfa"),
        (2, A, 2023, 1, 15, "Alfa"),
        (3, A, 2023, 1, 5, "Alfa"),
        (4, A, 2023, 2, 30, "ALFA"),
        (5, A, 2023, 4, 100, "Alfa"),
        (6, B, 2022, 4, 0, "Beta"),
        (7, B, 2023, 1, 5, "Beta"),
        (8, B, 2023, 2, 30, None),
        (9, C, 2023, 4, 7, "Gama"),
        (10, D, 2023, 4, 1, "Delta"),
    ),
    "expense_imports": table(
        "row_id cnpj ano trimestre valor_despesas",
        (1, A, "2023", "1.9", "20"),
        (2, C, "2023", "1", "4"),
        (3, A, "2023", "2", "31,5"),
        (4, B, "2023", "2", "30"),
        (5, A, "2023", "3", "9"),
        (6, B, "2022", "4", "-1"),
    ),
}

EXPECTED = {
    "consolidation_funnel": [
        ("no_quarter", 1, 1),
        ("old_quarter", 1, 2),
        ("other_account", 4, 690),
        ("unreadable", 1, 0),
        ("not_positive", 1, -5),
        ("unidentified", 4, 66),
        ("duplicate", 2, 360),
        ("kept", 2, 350),
    ],
    "unmatched_registrations": [
        ("8", "no_cnpj", 1, 1, 40),
        ("9", "unknown", 2, 2, 23),
        ("", "blank", 1, 1, 3),
    ],
    "duplicate_filings": [
        ("7", 2025, 1, 3, 100, 1, 100, False),
        ("7", 2025, 2, 8, 250, 1, 260, True),
    ],
    "balance_continuity": [("7", "41", 2025, 2, 90, 100, -10)],
    "account_rollup_check": [("7", 2025, 1, "41", 100, 90, 2, 10)],
    "quarterly_claims_ratio": [
        ("7", 2024, 4, 2, 2, None, None),
        ("7", 2025, 1, 100, 100, 300, Decimal("33.33")),
        ("7", 2025, 2, 250, 160, 0, None),
        ("8", 2025, 3, -5, -5, None, None),
        ("9", 2025, 2, 11, 11, None, None),
        ("9", 2025, 3, 12, 1, None, None),
    ],
    "above_peer_average": [(A, "Coop", 4, 2, 2)],
    "quarterly_change": [
        (A, 2022, 4, 10, None, None, None, None),
        (A, 2023, 1, 20, 10, None, 100, None),
        (A, 2023, 2, 30, 20, None, 50, None),
        (A, 2023, 4, 100, None, 10, None, 900),
        (B, 2022, 4, 0, None, None, None, None),
        (B, 2023, 1, 5, 0, None, None, None),
        (B, 2023, 2, 30, 5, None, 500, None),
        (C, 2023, 4, 7, None, None, None, None),
        (D, 2023, 4, 1, None, None, None, None),
    ],
    "rolling_summary": [
        (A, 2022, 4, 1, 10, 10, 0.0),
        (A, 2023, 1, 2, 30, 15, sqrt(50)),
        (A, 2023, 2, 3, 60, 20, 10.0),
        (A, 2023, 4, 2, 130, 65, sqrt(2450)),
        (B, 2022, 4, 1, 0, 0, 0.0),
        (B, 2023, 1, 2, 5, Decimal("2.50"), sqrt(12.5)),
        (B, 2023, 2, 3, 35, Decimal("11.67"), sqrt(775 / 3)),
        (C, 2023, 4, 1, 7, 7, 0.0),
        (D, 2023, 4, 1, 1, 1, 0.0),
    ],
    "expense_trends": [
        (A, 4, Decimal("22.86"), Decimal("114.29")),
        (B, 3, 15, Decimal("71.67")),
    ],
    "state_category_totals": [
        (2022, "state_category", "SP", "Coop", 2, 10, 5),
        (2022, "state", "SP", "*", 2, 10, 5),
        (2022, "category", "*", "Coop", 2, 10, 5),
        (2022, "all", "*", "*", 2, 10, 5),
        (2023, "state_category", "SP", "Coop", 2, 185, Decimal("92.50")),
        (2023, "state_category", "", "", 2, 8, 4),
        (2023, "state", "SP", "*", 2, 185, Decimal("92.50")),
        (2023, "state", "", "*", 2, 8, 4),
        (2023, "category", "*", "Coop", 2, 185, Decimal("92.50")),
        (2023, "category", "*", "", 2, 8, 4),
        (2023, "all", "*", "*", 4, 193, Decimal("48.25")),
    ],
    "market_concentration": [
        ("SP", 2022, 4, 1, 10, 1.0, 1.0, A),
        ("SP", 2023, 1, 2, 25, 1.0, 0.68, A),
        ("SP", 2023, 2, 2, 60, 1.0, 0.5, B),
        ("SP", 2023, 4, 1, 100, 1.0, 1.0, A),
    ],
    "filing_gaps": [(A, 20233, 20233, 1, False), (B, 20233, 20234, 2, True)],
    "expense_outliers": [(A, 2023, 4, 100, 20, "high")],
    "name_conflicts": [
        (A, "Alfa", 20224, 20234, 4, 130, 2, True),
        (A, "ALFA", 20232, 20232, 1, 30, 2, False),
    ],
    "report_coverage": [
        (2022, 4, "covered", 1, 1, 10),
        (2022, 4, "zero_amount", 1, 1, 0),
        (2023, 1, "covered", 3, 2, 25),
        (2023, 2, "covered", 1, 1, 30),
        (2023, 2, "blank_name", 1, 1, 30),
        (2023, 4, "covered", 1, 1, 100),
        (2023, 4, "unregistered", 1, 1, 7),
        (2023, 4, "bad_cnpj", 1, 1, 1),
    ],
    "restated_expenses": [
        (B, 2023, 1, "removed", 5, None, -5),
        (C, 2023, 1, "added", None, 4, 4),
        (A, 2023, 2, "restated", 30, Decimal("31.50"), Decimal("1.50")),
    ],
    "registry_history": [
        (A, JANUARY, MARCH, "7", None, None, "SP"),
        (A, MARCH, APRIL, "7", None, None, "RJ"),
        (A, APRIL, None, "7", None, None, "SP"),
    ],
    "registry_changes": [(A, "changed", "uf"), (B, "absent", ""), (C, "added", "")],
    "registry_conflicts": [("registro_ans", "7", 2, 1, 2), ("cnpj", A, 2, 1, 2)],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_calculated_result(spark, example_dir, job):
    result_df = find_jobs()[job](spark, example_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[job]],
    )
