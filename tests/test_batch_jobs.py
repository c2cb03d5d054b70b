"""Tests for batch job error handling, reporting, idempotency and recovery."""

import csv
import io
import json
import zipfile
from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest

from quarterbook.audits.imports import run_check_constraints
from quarterbook.errors import MissingInputError
from quarterbook.plans import consolidate, end_to_end, load, sql, summarize
from quarterbook.plans.backfill import run_backfill_quarters
from quarterbook.reports.profiles import run_operator_details, run_operator_documents
from quarterbook.reports.ranking import (
    run_list_operator_pages,
    run_operator_page,
    run_operator_ranking,
)
from quarterbook.sources.handoff import EXPENSES_CSV, read_handoff
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import read_latest_metrics
from quarterbook.storage.warehouse import Warehouse
from tests.awkward_data import CNPJS, build_zip
from tests.helpers import (
    Stopped,
    assert_same_rows,
    query_duckdb,
    read_rows,
    fail_before_publishing,
    write_tables,
)

LINE = {
    "line_id": 1,
    "archive_path": "2025/1T2025.zip",
    "reg_ans": "7",
    "cd_conta_contabil": "41",
    "vl_saldo_final": "5",
}
REGISTRY = [
    {
        "row_id": 1,
        "registro_ans": "7",
        "cnpj": CNPJS[0],
        "razao_social": "A",
        "uf": "SP",
    }
]
IMPORT = {"row_id": 1, "cnpj": CNPJS[0], "razao_social": "A", "valor_despesas": "5"}
LEDGER_FILE = b"REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n7;41;5"


def read_json_documents(folder):
    files = Path(str(folder)).glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def parse_csv_records(content: bytes):
    header, *records = csv.reader(
        io.StringIO(content.decode(), newline=""), delimiter=";"
    )
    assert ";".join(header) == EXPENSES_CSV.header
    return records


def read_stored_as_text(data_dir):
    rows = read_rows(data_dir, "stored_expenses")
    values = ([row[name] for name in EXPENSES_CSV.schema] for row in rows)
    return sorted(
        ["" if value is None else str(value) for value in row] for row in values
    )


@pytest.mark.parametrize(
    ("change", "registry", "message"),
    [
        ({"archive_path": "drafts/1T2025.zip"}, REGISTRY, "names a quarter"),
        ({"cd_conta_contabil": "411"}, REGISTRY, "no line of account 41"),
        ({}, [], "no registry"),
    ],
)
def test_ledger_consolidation_fails_on_missing_inputs(
    spark, tmp_path, output, change, registry, message
):
    data_dir = write_tables(
        tmp_path, ledger_lines=[LINE | change], registry_rows=registry
    )
    with pytest.raises(MissingInputError, match=message):
        consolidate.run_consolidate_ledger(spark, data_dir, output.path)
    assert not output.exists()


@pytest.mark.parametrize(
    ("path", "zip_bytes", "message"),
    [
        ("1T2025.zip", build_zip({"a.csv": LEDGER_FILE}), "names a quarter"),
        ("2025/1T2025.zip", None, r"no expense record \(1 corrupt"),
        ("2025/1T2025.zip", build_zip({"a.csv": LEDGER_FILE}), "no registry"),
    ],
    ids=["no quarter", "no record", "no registry"],
)
def test_archive_consolidation_fails_on_missing_inputs(
    spark, tmp_path, output, path, zip_bytes, message
):
    archive = {"archive_id": 1, "archive_path": path, "zip_bytes": zip_bytes}
    data_dir = write_tables(tmp_path, filing_archives=[archive])
    with pytest.raises(MissingInputError, match=message):
        consolidate.run_consolidate_archives(spark, data_dir, output.path)
    assert not output.exists()


def test_rerun_with_different_parameters_overwrites_expense_file(
    spark, tmp_path, output
):
    older_line = LINE | {
        "line_id": 2,
        "archive_path": "2024/2T2024.zip",
        "cd_conta_contabil": "31",
    }
    revenue_line = LINE | {
        "line_id": 3,
        "cd_conta_contabil": "31",
        "vl_saldo_final": "9",
    }
    data_dir = write_tables(
        tmp_path, ledger_lines=[LINE, older_line, revenue_line], registry_rows=REGISTRY
    )
    consolidate.run_consolidate_ledger(spark, data_dir, output.path)
    rerun_df = consolidate.run_consolidate_ledger(
        spark, data_dir, output.path, "31", quarters=1
    )
    assert rerun_df.collect() == [(CNPJS[0], "A", 1, 2025, 9)]


def test_stage_publishes_nothing_if_last_output_fails(spark, awkward_dir, output):
    with mock.patch.object(
        consolidate, "set_aside", side_effect=Stopped
    ), pytest.raises(Stopped):
        consolidate.run_consolidate_archives(spark, awkward_dir, output.path)
    assert output.glob("*") == []


def test_summarize_succeeds_without_registry(spark, tmp_path):
    data_dir = write_tables(tmp_path, expense_imports=[IMPORT])
    summary_df = summarize.run_summarize_expenses(spark, data_dir)
    assert summary_df.collect() == [("A", "", 5, 5, 0.0)]


@pytest.mark.parametrize(
    "job", [summarize.run_summarize_expenses, summarize.run_validate_expenses]
)
def test_expense_input_table_and_columns_are_required(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="no table"):
        job(spark, str(tmp_path))
    spark.range(1).toDF("row_id").write.parquet(
        str(tmp_path / "expense_imports.parquet")
    )
    with pytest.raises(MissingInputError, match="valor_despesas"):
        job(spark, str(tmp_path))


def test_valid_and_invalid_rows_reconcile_with_input(spark, awkward_dir, output):
    validated_rows = summarize.run_validate_expenses(
        spark, awkward_dir, output.path
    ).collect()
    raw_by_id = {
        row["row_id"]: row for row in read_rows(awkward_dir, "expense_imports")
    }
    error_flags = ("bad_cnpj", "bad_amount", "blank_name")
    expected = [
        raw_by_id[row.row_id] | {"reasons": [flag for flag in error_flags if row[flag]]}
        for row in validated_rows
        if not row.is_valid
    ]
    assert_same_rows(read_rows(output / "invalid_expenses"), expected)
    assert len(read_rows(output / "valid_expenses")) == len(raw_by_id) - len(expected)
    metrics = read_latest_metrics(output, "validate_expenses")
    assert metrics["rows_rejected_for_cnpj"] == sum(
        row.bad_cnpj for row in validated_rows
    )


def test_warehouse_load_is_idempotent(spark, awkward_dir, output):
    def load_and_collect():
        load.run_load_warehouse(spark, awkward_dir, output.path)
        names = ("operators", "expenses", "summary")
        tables = (spark.table(name).drop("load_id") for name in names)
        return [Counter(table.collect()) for table in tables]

    first_load = load_and_collect()
    assert sorted(row.id for row in first_load[1]) == list(
        range(1, len(first_load[1]) + 1)
    )
    assert load_and_collect() == first_load


def test_expense_load_is_atomic_and_idempotent(spark, awkward_dir, output):
    table = Warehouse(output).expenses
    with fail_before_publishing("stored_expenses", after=1), pytest.raises(Stopped):
        load.run_load_expenses(spark, awkward_dir, output.path)
    assert_same_rows(table.read(), read_rows(awkward_dir, "stored_expenses"))

    load.run_load_expenses(spark, awkward_dir, output.path)
    first_load = sorted(table.read().collect())
    load.run_load_expenses(spark, awkward_dir, output.path)
    assert sorted(table.read().collect()) == first_load
    assert len({row.id for row in first_load}) == len(first_load)

    rejected = read_rows(output / "rejected_expenses")
    assert {row["reason"] for row in rejected} == {
        "bad_cnpj",
        "bad_period",
        "bad_amount",
    }
    rows_loaded = read_latest_metrics(output, "load_expenses")["rows_loaded"]
    assert rows_loaded + len(rejected) == len(read_rows(awkward_dir, "expense_imports"))


def test_append_is_atomic(spark, tmp_path, output):
    row = IMPORT | {"trimestre": "1", "ano": "2025"}
    imports = [row, row | {"row_id": 9, "ano": "2024"}]
    data_dir = write_tables(tmp_path, stored_expenses=[], expense_imports=imports)
    with fail_before_publishing("stored_expenses", after=1), pytest.raises(Stopped):
        load.run_append_expenses(spark, data_dir, output.path)
    stored_df = load.run_append_expenses(spark, data_dir, output.path)
    assert sorted(stored_df.select("id", "ano").collect()) == [(1, 2025), (2, 2024)]
    assert read_latest_metrics(output, "append_expenses") == {"rows_appended": 2}


def test_upsert_overwrites_with_nulls_and_records_rejection_reasons(
    spark, tmp_path, output
):
    stored = [{"cnpj": CNPJS[n], "registro_ans": str(n), "uf": "SP"} for n in range(2)]
    keys = zip([CNPJS[0], CNPJS[0], CNPJS[2], "12", CNPJS[3], CNPJS[4]], "0516 4")
    registry = [
        {"row_id": n, "cnpj": cnpj, "registro_ans": key}
        for n, (cnpj, key) in enumerate(keys)
    ]
    data_dir = write_tables(tmp_path, stored_operators=stored, registry_rows=registry)
    for _ in range(2):
        merged_df = load.run_upsert_registry(spark, data_dir, output.path)
        states = sorted(merged_df.select("registro_ans", "uf").collect())
        assert states == [("0", None), ("1", "SP"), ("4", None)]
    rejected = {
        row["row_id"]: row["reason"] for row in read_rows(output / "refused_operators")
    }
    assert rejected == {1: "repeat", 2: "taken", 3: "bad_cnpj", 4: "bad_registration"}


def test_backfill_resumes_after_completed_quarters(spark, awkward_dir, output):
    with fail_before_publishing("stored_expenses", after=2), pytest.raises(Stopped):
        run_backfill_quarters(spark, awkward_dir, output.path, quarters_per_step=2)
    resumed_df = run_backfill_quarters(
        spark, awkward_dir, output.path, quarters_per_step=2
    )
    assert read_latest_metrics(output, "backfill_quarters")["published"] == [
        20244,
        20251,
        20252,
    ]
    assert_same_rows(resumed_df, query_duckdb(awkward_dir, sql.BACKFILL_QUARTERS_SQL))

    rerun_df = run_backfill_quarters(spark, awkward_dir, output.path)
    assert read_latest_metrics(output, "backfill_quarters")["published"] == []
    assert sorted(rerun_df.collect()) == sorted(resumed_df.collect())
    stored_df = Warehouse(output).expenses.read()
    assert stored_df.select("id").distinct().count() == stored_df.count()


def test_pipeline_resumes_after_last_completed_stage(spark, awkward_dir, output):
    with fail_before_publishing("stored_summary"), pytest.raises(Stopped):
        end_to_end.run_filings_to_top_states(spark, awkward_dir, output.path)
    warehouse = Warehouse(output)
    assert warehouse.expenses.exists() and not warehouse.summary.exists()

    resumed_df = end_to_end.run_filings_to_top_states(spark, awkward_dir, output.path)
    assert_same_rows(
        resumed_df, query_duckdb(awkward_dir, sql.FILINGS_TO_TOP_STATES_SQL)
    )
    assert not (output / "_replaced").exists()
    assert warehouse.expenses.superseded() == []


def test_pipeline_restarts_when_new_filings_arrive(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, ledger_lines=[LINE], registry_rows=REGISTRY)
    growth_df = end_to_end.run_filings_to_top_growth(spark, data_dir, output.path)
    assert growth_df.first().crescimento_pct == 0
    next_quarter_line = LINE | {
        "line_id": 2,
        "archive_path": "2025/2T2025.zip",
        "vl_saldo_final": "4",
    }
    invalid_year_line = LINE | {"line_id": 3, "archive_path": "2025/1T2205.zip"}
    write_tables(tmp_path, ledger_lines=[next_quarter_line, invalid_year_line])
    growth_df = end_to_end.run_filings_to_top_growth(spark, data_dir, output.path)
    assert growth_df.first().crescimento_pct == -20
    (rejected,) = read_rows(output / "rejected_expenses")
    assert (rejected["ano"], rejected["reason"]) == ("2205", "bad_period")


def test_rejects_handoff_file_with_swapped_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "CNPJ;RazaoSocial;Ano;Trimestre;ValorDespesas\n1;A;2025;1;5\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_handoff(spark, tmp_path, EXPENSES_CSV).collect()


def test_returns_valid_pages_and_rejects_invalid_requests_with_reason(
    spark, tmp_path, output
):
    expense = {
        "id": 1,
        "cnpj": CNPJS[0],
        "ano": 2023,
        "trimestre": 1,
        "valor_despesas": Decimal(5),
    }
    pages = [(None, None), (1, 10), (2, 1), (0, 10), (1, 101)]
    requests = [
        {
            "request_id": request_id,
            "kind": "list",
            "page_no": page_no,
            "page_size": page_size,
        }
        for request_id, (page_no, page_size) in enumerate(pages)
    ]
    data_dir = write_tables(
        tmp_path, stored_expenses=[expense], lookup_requests=requests * 2
    )
    run_list_operator_pages(spark, data_dir, output.path)
    entry = {"cnpj": CNPJS[0], "razao_social": None, "valor_total": 5}
    assert sorted(
        read_json_documents(output / "pages"), key=lambda response: response["page"]
    ) == [
        {"data": [entry], "total": 1, "page": 1, "limit": 10},
        {"data": [], "total": 1, "page": 2, "limit": 1},
    ]
    rejected = [
        (row["request_id"], row["reason"])
        for row in read_rows(output / "refused_pages")
    ]
    assert sorted(rejected) == [(3, "bad_page"), (4, "bad_size")]


def test_each_detail_request_is_answered_or_reported(spark, awkward_dir, output):
    responses_df = run_operator_details(spark, awkward_dir, output.path)
    answered_ids = [row.request_id for row in responses_df.collect()]
    unanswered_ids = [row["request_id"] for row in read_rows(output / "unanswered")]
    requests = read_rows(awkward_dir, "lookup_requests")
    request_ids = {
        request["request_id"] for request in requests if request["kind"] == "detail"
    }
    assert sorted(answered_ids + unanswered_ids) == sorted(request_ids)


def test_documents_preserve_null_fields(spark, awkward_dir, output):
    run_operator_documents(spark, awkward_dir, output.path)
    expected = dict.fromkeys(("razao_social", "modalidade", "uf"))
    expected |= {"cnpj": "77", "registro_ans": "idle", "despesas": []}
    assert expected in read_json_documents(output / "documents")


def test_constraint_check_reports_storable_inputs(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path, registry_rows=REGISTRY, expense_imports=[IMPORT], summary_imports=[]
    )
    assert run_check_constraints(spark, data_dir, output.path).count() == 23
    storable = {
        "registry_rows": True,
        "expense_imports": False,
        "summary_imports": True,
    }
    assert read_latest_metrics(output, "check_constraints") == {"storable": storable}


def test_state_total_exceeding_max_amount_ranks_first(spark, tmp_path):
    large_lines = [
        LINE
        | {"line_id": n, "archive_path": f"2025/{n}T2025.zip", "vl_saldo_final": "6e15"}
        for n in (1, 2)
    ]
    other_operator = {
        "row_id": 2,
        "registro_ans": "8",
        "cnpj": CNPJS[1],
        "razao_social": "B",
        "uf": "RJ",
    }
    lines = [*large_lines, LINE | {"line_id": 3, "reg_ans": "8"}]
    data_dir = write_tables(
        tmp_path, ledger_lines=lines, registry_rows=[*REGISTRY, other_operator]
    )
    states_df = end_to_end.run_filings_to_top_states(spark, data_dir)
    assert sorted(states_df.collect()) == [
        (1, "SP", 12 * 10**15, 12 * 10**15),
        (2, "RJ", 5, 5),
    ]
    assert [dtype for _, dtype in states_df.dtypes[2:]] == ["decimal(28,2)"] * 2


def test_pipeline_restarts_on_input_change_with_same_file_size(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path / "data", ledger_lines=[LINE], registry_rows=REGISTRY
    )
    end_to_end.run_filings_to_top_growth(spark, data_dir, output.path)
    corrected_dir = write_tables(
        tmp_path / "new", ledger_lines=[LINE | {"vl_saldo_final": "8"}]
    )
    old_file, new_file = (
        Path(root, "ledger_lines.parquet/part-0.parquet")
        for root in (data_dir, corrected_dir)
    )
    assert old_file.stat().st_size == new_file.stat().st_size
    old_file.write_bytes(new_file.read_bytes())
    rerun_df = end_to_end.run_filings_to_top_growth(spark, data_dir, output.path)
    assert rerun_df.first().valor_ultimo == 8


def test_catalog_tables_reflect_only_loads_to_registered_warehouse(spark, tmp_path):
    row = IMPORT | {"trimestre": "1", "ano": "2025"}
    data_dir = write_tables(tmp_path / "data", expense_imports=[row])
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    load.run_load_warehouse(spark, data_dir, first_dir)
    load.run_append_expenses(spark, data_dir, first_dir)
    assert spark.table("expenses").count() == 2
    load.run_load_warehouse(spark, data_dir, second_dir)
    load.run_append_expenses(spark, data_dir, first_dir)
    assert spark.table("expenses").count() == 1


def test_pagination_covers_full_ranking_and_out_of_range_pages_are_empty(
    spark, sample_dir
):
    ranking = run_operator_ranking(spark, sample_dir).orderBy("position").collect()
    num_pages = -(-len(ranking) // 100)
    pages = [
        run_operator_page(spark, sample_dir, n + 1, 100).collect()
        for n in range(num_pages)
    ]
    assert sum(pages, []) == [(*row[:4], len(ranking), num_pages) for row in ranking]
    for page_no in (5_000_000, 10**30):
        assert run_operator_page(spark, sample_dir, page_no, 100).collect() == []
