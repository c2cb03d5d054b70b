"""End-to-end tests from raw downloads to reports, using synthetic data and hand-checked results."""

import json
import zipfile
from decimal import Decimal
from pathlib import Path

import pytest

from quarterbook.cli import find_jobs, main
from quarterbook.plans.ingest import run_read_generic_files
from quarterbook.plans.load import run_load_warehouse
from quarterbook.reports import averages, growth, profiles, ranking, search, states
from quarterbook.sources.tables import read_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import read_latest_metrics
from tests.awkward_data import build_zip
from tests.helpers import read_rows

ALFA = "00000014000105"

REGISTRY = """Registro_ANS;CNPJ;Razao_Social;Modalidade;UF
100001;00.000.014/0001-05;ALFA;Medicina de Grupo;SP
100002;11222333000181;BETA;Cooperativa Médica;SP
100003;11444777000161;GAMA;Autogestão;RJ
100004;11222333000180;DELTA;Filantropia;MG
100005;22333444000181;EPSILON;Autogestão;
100002;33444555000181;BETA DUP;Filantropia;BA
"""

FILINGS = {
    "2024/4T2024.zip": "100001;41;1,00",
    "2025/1T2025.zip": """100001;41;100,00 100001;41;999,00 100001;411;50,00 100002;41;200,00
                          100003;41;0,00 100004;41;10,00 999999;41;70,00""",
    "2025/2T2025.zip": """100001;41;150,00 100002;41;300,00 100003;41;-5,00 100003;41;60,00
                          100005;41;90,00""",
    "2025/3T2025.zip": "100001;41;250,00 100002;41;100,00 100003;41;80,00 100004;41;40,00",
}

EXPENSE_FILE = """CNPJ;RazaoSocial;Trimestre;Ano;ValorDespesas
00000014000105;ALFA;1;2025;100.00
11222333000180;DELTA;1;2025;10.00
11222333000181;BETA;1;2025;200.00
00000014000105;ALFA;2;2025;150.00
11222333000181;BETA;2;2025;300.00
11444777000161;GAMA;2;2025;60.00
22333444000181;EPSILON;2;2025;90.00
00000014000105;ALFA;3;2025;250.00
11222333000180;DELTA;3;2025;40.00
11222333000181;BETA;3;2025;100.00
11444777000161;GAMA;3;2025;80.00
"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    """Land sample downloads in ``data``, build ``warehouse`` via the CLI, and return their parent."""
    root = tmp_path_factory.mktemp("walkthrough") / "saúde suplementar"
    for path, lines in FILINGS.items():
        content = "\n".join(
            ["REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL", *lines.split()]
        )
        (root / "downloads" / path).parent.mkdir(parents=True, exist_ok=True)
        (root / "downloads" / path).write_bytes(
            build_zip({"ledger.csv": content, "notes.txt": "hi"})
        )
    (root / "downloads/2024/3T2025.zip").write_bytes(b"PK, cut short on purpose")
    (root / "registry.csv").write_text(REGISTRY, "latin-1")

    source_args = [
        "--archives",
        f"{root}/downloads",
        "--registry",
        f"{root}/registry.csv",
    ]
    assert main(["land_files", f"{root}/data", *source_args]) == 0
    output_args = ["--output-dir", f"{root}/warehouse", "--save", f"{root}/statistics"]
    assert main(["archives_to_statistics", f"{root}/data", *output_args]) == 0
    return root


@pytest.fixture(scope="module")
def warehouse(root) -> str:
    return str(root / "warehouse")


def test_exports_expenses_as_csv_and_zip(root):
    (csv_file,) = root.glob("warehouse/expenses_csv/*.csv")
    assert csv_file.read_text() == EXPENSE_FILE
    (zip_file,) = root.glob("warehouse/expenses_zip/archives/*")
    with zipfile.ZipFile(zip_file) as archive:
        assert archive.getinfo("expenses.csv").compress_type == zipfile.ZIP_DEFLATED
        assert archive.read("expenses.csv").decode() == EXPENSE_FILE


def test_exports_summary_as_csv(root):
    (csv_file,) = root.glob("warehouse/summary_csv/*.csv")
    header, first, *_, last = csv_file.read_text().splitlines()
    assert header == "RazaoSocial;UF;ValorTotal;MediaPorTrimestre;DesvioPadraoDespesas"
    assert (first, last) == ("BETA;SP;600.00;200.00;100.0", "EPSILON;;90.00;90.00;0.0")


def test_exports_statistics_as_single_json_document_preserving_nulls(
    spark, warehouse, tmp_path
):
    states.run_expense_statistics(spark, warehouse, str(tmp_path))
    (json_file,) = tmp_path.glob("statistics/*.json")
    smallest_operator = json.loads(json_file.read_text())["top_5_operadoras"][-1]
    assert smallest_operator == {
        "razao_social": "EPSILON",
        "uf": None,
        "valor_total": 90,
    }


def test_reports_skipped_files_and_rejected_rows(spark, warehouse):
    output = Location(spark, warehouse)
    metrics = read_latest_metrics(output, "consolidate_archives")
    assert (metrics["corrupt_archives"], metrics["unusable_files"]) == (1, 3)
    assert read_latest_metrics(output, "summarize_expenses") == {
        "rows_read": 11,
        "rows_valid": 9,
        "rows_rejected": 2,
        "rows_rejected_for_cnpj": 2,
    }
    invalid_rows = read_rows(output / "invalid_expenses")
    reasons = [(row["razao_social"], row["reasons"]) for row in invalid_rows]
    assert reasons == [("DELTA", ["bad_cnpj"])] * 2


def test_stored_summary_matches_expected_rows(spark, warehouse):
    assert sorted(read_table(spark, warehouse, "stored_summary").collect()) == [
        (1, "BETA", "SP", 600, 200, 100),
        (2, "ALFA", "SP", 500, Decimal("166.67"), Decimal("76.38")),
        (3, "GAMA", "RJ", 140, 70, Decimal("14.14")),
        (4, "EPSILON", None, 90, 90, 0),
    ]


def test_analytical_reports_match_expected_rows(spark, warehouse):
    assert growth.run_top_growth(spark, warehouse).drop("cnpj").collect() == [
        (1, "DELTA", 10, 40, 300),
        (2, "ALFA", 100, 250, 150),
        (3, "BETA", 200, 100, -50),
    ]
    top_states_df = states.run_top_states(spark, warehouse)
    assert top_states_df.collect() == [(1, "SP", 1100, 550), (2, "RJ", 140, 140)]
    assert averages.run_count_above_average(spark, warehouse).collect() == [(1,)]


def test_statistics_report_matches_expected_values(root):
    (report,) = read_rows(root / "statistics")
    assert (report["total_despesas"], report["media_despesas"]) == (
        1330,
        Decimal("332.50"),
    )
    top_operators = [
        operator["razao_social"] for operator in report["top_5_operadoras"]
    ]
    assert top_operators == ["BETA", "ALFA", "GAMA", "EPSILON"]
    assert report["despesas_por_uf"] == [
        {"uf": "SP", "total": 1100},
        {"uf": "RJ", "total": 140},
    ]


def test_paginates_operators_and_validates_page_size(spark, warehouse):
    page_df = ranking.run_operator_page(spark, warehouse, page_no=2, page_size=2)
    assert page_df.drop("cnpj").collect() == [
        ("GAMA", 140, 3, 5, 3),
        ("EPSILON", 90, 4, 5, 3),
    ]
    with pytest.raises(ValueError):
        ranking.run_operator_page(spark, warehouse, page_size=101)


def test_looks_up_operator_details_and_history_by_cnpj(spark, warehouse):
    operators_df = read_table(spark, warehouse, "stored_operators")
    expenses_df = read_table(spark, warehouse, "stored_expenses")
    lookup_keys_df = spark.createDataFrame([(ALFA,)], "cnpj string")
    details_df = profiles.run_operator_details(
        spark, warehouse, cnpjs=["9", "14000105"]
    )
    (registered_row,) = details_df.collect()
    assert registered_row == (
        2,
        ALFA,
        "100001",
        "ALFA",
        "Medicina de Grupo",
        "SP",
        "registry",
    )
    unregistered_df = profiles.operator_details(
        lookup_keys_df, operators_df.limit(0), expenses_df
    )
    assert unregistered_df.collect() == [(ALFA, None, "ALFA", None, None, "expenses")]
    history = profiles.run_operator_history(
        spark, warehouse, ["00.000.014/0001-05"]
    ).collect()
    assert {row.position: row.valor_despesas for row in history} == {
        1: 100,
        2: 150,
        3: 250,
    }


def test_searches_operators_by_name_or_cnpj(spark, warehouse):
    matches_df = search.run_search_operators(
        spark, warehouse, ["alf", " ALF", "11.444", "zzz"]
    )
    assert sorted(matches_df.select("search_text", "razao_social").collect()) == [
        ("11.444", "GAMA"),
        ("alf", "ALFA"),
    ]


def test_exported_csv_files_load_into_another_warehouse(spark, warehouse, tmp_path):
    source_args = [
        "--expenses",
        f"{warehouse}/expenses_csv",
        "--summary",
        f"{warehouse}/summary_csv",
    ]
    assert main(["land_files", str(tmp_path), *source_args]) == 0
    assert sorted(run_load_warehouse(spark, str(tmp_path)).collect()) == [
        ("expenses", 11, 11, 0, 1380),
        ("operators", 0, 0, 0, None),
        ("summary", 4, 4, 0, 1330),
    ]


def test_ingests_unpacked_filings(spark, tmp_path):
    for path in ("2025/1T2025/sub/a.csv", "2025/2t2025.ZIP/b.txt", "loose/c.csv"):
        (tmp_path / "files" / path).parent.mkdir(parents=True)
        (tmp_path / "files" / path).write_text(f"cnpj,valor\n{ALFA},5")
    data_dir = str(tmp_path / "data")
    assert main(["land_files", data_dir, "--unpacked", str(tmp_path / "files")]) == 0
    file_names = {
        file["file_id"]: file["file_name"]
        for file in read_rows(data_dir, "landed_files")
    }
    assert file_names == {1: "sub/a.csv", 2: "b.txt", 3: "c.csv"}
    records_df = run_read_generic_files(spark, data_dir).select(
        "file_id", "ano", "trimestre"
    )
    assert sorted(records_df.collect()) == [(1, 2025, 1), (2, 2025, 2), (3, 0, 0)]


def test_cli_reports_missing_input_table(spark, tmp_path, caplog):
    assert main(["top_growth", str(tmp_path), "--k", "3"]) == 1
    assert "no table stored_expenses" in caplog.text


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [job for job in find_jobs() if f"`{job}`" not in readme] == []
