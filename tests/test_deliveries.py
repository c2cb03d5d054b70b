"""Zipped handoff files are ingested the same way as uncompressed files."""

import pytest

from quarterbook.errors import MissingInputError
from quarterbook.plans.land import run_land_files
from quarterbook.sources.handoff import EXPENSES_CSV
from tests.awkward_data import build_zip
from tests.helpers import read_rows


def build_expense_file(*cnpjs: object, encoding: str = "utf-8") -> bytes:
    records = (f'\n{cnpj};"SAÚDE\n;B";1;2025;5' for cnpj in cnpjs)
    return (EXPENSES_CSV.header + "".join(records)).encode(encoding)


def test_ingests_zipped_and_plain_files_in_order(spark, tmp_path, output):
    folder = tmp_path / "delivery"
    folder.mkdir()
    members = {
        "z.csv": build_expense_file(*range(2, 2_000), encoding="latin-1"),
        "__MACOSX/._z.csv": b"\x00\x05",
        "empty.csv": b"",
        "letter.pdf": b"%PDF",
        "./deep/a.TXT": build_expense_file(2_000),
    }
    (folder / "a.csv").write_bytes(build_expense_file(1))
    (folder / "b.ZIP").write_bytes(build_zip(members))
    (folder / "c.csv").write_bytes(build_expense_file(2_001))
    run_land_files(spark, output.path, expenses=str(folder), range_bytes=1_000)

    rows = sorted(
        read_rows(output.path, "expense_imports"), key=lambda row: row["row_id"]
    )
    assert [(row["row_id"], row["cnpj"]) for row in rows] == [
        (n, str(n)) for n in range(1, 2_002)
    ]
    assert {row["razao_social"] for row in rows} == {"SAÚDE\n;B"}
    assert all(row["line_no"] == 2 * row["record_no"] for row in rows)
    file_counts = read_rows(f"{output.path}/expense_imports_per_file")
    assert sorted(tuple(row.values()) for row in file_counts) == [
        ("a.csv", "utf-8", 1),
        ("b.ZIP/./deep/a.TXT", "utf-8", 1),
        ("b.ZIP/z.csv", "latin-1", 1_998),
        ("c.csv", "utf-8", 1),
    ]


def corrupt_checksum(archive: bytes) -> bytes:
    crc_offset = archive.rindex(b"PK\x01\x02") + 16
    return (
        archive[:crc_offset]
        + bytes([archive[crc_offset] ^ 1])
        + archive[crc_offset + 1 :]
    )


# The corruption in these cases is synthetic.
@pytest.mark.parametrize(
    ("archive", "fault"),
    [
        (build_zip({"a.csv": build_expense_file(1)})[:-30], "export.zip: "),
        (
            corrupt_checksum(
                build_zip({"a.csv": build_expense_file(1), "b.csv": b"x"})
            ),
            "zip: .*CRC",
        ),
        (build_zip({"a.xlsx": b"x"}), "export.zip: it holds no .csv"),
        (
            build_zip({"a.csv": b"CNPJ;Ano\n1;2025"}),
            "export.zip/a.csv lacks required columns: Razao",
        ),
    ],
    ids=["cut_short", "checksum", "no_text", "columns"],
)
def test_invalid_archive_is_named_in_error_and_nothing_is_ingested(
    spark, tmp_path, output, archive, fault
):
    (tmp_path / "export.zip").write_bytes(archive)
    with pytest.raises(MissingInputError, match=fault):
        run_land_files(spark, output.path, expenses=str(tmp_path / "export.zip"))
    assert not (output / "expense_imports.parquet").exists()
