"""Tests for reading long records, large archive members and externally produced hand-off files."""

import io

import pytest

from quarterbook.errors import MissingInputError
from quarterbook.plans.land import run_land_files
from quarterbook.sources import unzip
from quarterbook.sources.archives import unpack_text_blocks
from quarterbook.sources.filings import detect_layouts, parse_filings
from quarterbook.sources.handoff import EXPENSES_CSV
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import read_latest_metrics
from tests.awkward_data import build_zip
from tests.helpers import executed_plans, read_rows, write_tables

HEADER = b"cnpj;nome;valor\n"


def test_72_mib_quoted_field_is_not_split_across_blocks():
    record = b'1;"' + b"9;x;7\n" * (12 << 20) + b'";5\n'
    content = HEADER + record + b"2;b;6\n" * 10
    blocks = [block["content"] for block in unzip._blocks(io.BytesIO(content), 1 << 20)]
    assert b"".join(blocks) == content
    assert len(blocks[0]) >= len(HEADER + record)


def test_rejects_only_the_member_with_an_oversized_record(monkeypatch):
    monkeypatch.setattr(unzip, "LARGEST_BLOCK_BYTES", 1_000)
    lines = b"9;x;7\n" * 1_000
    members = {
        "notes.txt": HEADER + b'1;"' + lines + b'";5\n',
        "good.csv": HEADER + lines,
    }
    error_row, *blocks = unzip._unpack(build_zip(members), 64, False)
    assert (error_row["member_name"], error_row["content"]) == ("notes.txt", b"")
    assert "record exceeds" in error_row["error"]
    assert b"".join(block["content"] for block in blocks) == members["good.csv"]

    monkeypatch.setattr(unzip, "LONGEST_HEADER_BYTES", len(HEADER))
    members["one_line.txt"] = b"x" * 100
    assert (
        "header exceeds"
        in list(unzip._unpack(build_zip(members), 64, False))[-1]["error"]
    )

    chunks = list(unzip._unpack(build_zip(members), 64, True, whole_records=False))
    assert not any("error" in chunk for chunk in chunks)
    assert b"".join(chunk["content"] for chunk in chunks) == b"".join(members.values())


def test_unclosed_quote_is_treated_as_literal_beyond_block_limit(monkeypatch):
    monkeypatch.setattr(unzip, "LARGEST_BLOCK_BYTES", 1_000)
    monkeypatch.setattr(unzip, "_READ_BYTES", 5)
    content = HEADER + b'0;"a\nb";1\n1;"stray\n' + b'9;"";7\n' * 1_000
    blocks = [
        block["content"]
        for block in unzip._unpack(build_zip({"a.csv": content}), 64, False)
    ]
    assert b"".join(blocks) == content and max(map(len, blocks)) < 200


def test_filters_out_other_accounts_before_repartitioning(spark, tmp_path):
    ledger = (
        b'REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n41;411;41\n7;31;1,41\n7;" 41";5\n'
    )
    archive = {"archive_id": 1, "zip_bytes": build_zip({"a.csv": ledger})}
    data_dir = write_tables(tmp_path, filing_archives=[archive])
    blocks = detect_layouts(
        unpack_text_blocks(read_table(spark, data_dir, "filing_archives"))
    )
    records = parse_filings(blocks, "41", ["archive_id"]).select(
        "record_no", "valor_despesas"
    )
    assert records.collect() == [(3, 5)]


def test_land_files_handles_mixed_encodings_and_column_orders(spark, tmp_path, output):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    reordered_csv = "Nota;ano ;VALORDESPESAS;RazaoSocial;Trimestre;CNPJ\r\n"
    reordered_csv += 'x;2025;1,5;"SAÚDE; ""A""";;007\r\n'
    (input_dir / "a.csv").write_bytes(reordered_csv.encode("latin-1"))
    (input_dir / "b.csv").write_bytes(
        f"{EXPENSES_CSV.header}\n9; É ;1\n8".encode("utf-8-sig")
    )
    run_land_files(spark, output.path, expenses=str(input_dir))
    assert sorted(read_table(spark, output.path, "expense_imports").collect()) == [
        (1, "007", 'SAÚDE; "A"', None, "2025", "1,5"),
        (2, "9", " É ", "1", None, None),
        (3, "8", None, None, None, None),
    ]
    assert read_latest_metrics(output, "land_files") == {"expense_imports": 3}

    (input_dir / "c.csv").write_text(
        "CNPJ;RazaoSocial;Trimestre;ValorDespesas\n1;A;1;5\n"
    )
    with pytest.raises(MissingInputError, match="c.csv lacks required columns: Ano"):
        run_land_files(spark, output.path, expenses=str(input_dir))


def test_large_handoff_file_parses_in_parallel_and_in_order_without_shuffle(
    spark, tmp_path
):
    records = (f'\n{number};"A\n;B";1;2025;5' for number in range(1, 40_001))
    (tmp_path / "a.csv").write_text(EXPENSES_CSV.header + "".join(records))
    data_dir = tmp_path / "data"
    with executed_plans(spark) as plans:
        run_land_files(
            spark, str(data_dir), expenses=str(tmp_path / "a.csv"), range_bytes=10_000
        )
    (parse_plan,) = (plan for plan in plans if "record_no" in plan)
    assert "Exchange" not in parse_plan.partition("MapInArrow")[0]

    parts = [
        read_rows(part)
        for part in sorted(data_dir.glob("expense_imports.parquet/part*"))
    ]
    assert len(parts) > 2 and max(map(len, parts)) < 20_000
    landed = [
        (row["row_id"], row["line_no"], row["cnpj"]) for part in parts for row in part
    ]
    assert landed == [(number, 2 * number, str(number)) for number in range(1, 40_001)]
