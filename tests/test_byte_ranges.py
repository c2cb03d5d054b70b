"""Byte-range reads match whole-file reads regardless of split boundaries."""

import csv
import io
import random
import re
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from quarterbook.errors import MissingInputError
from quarterbook.plans.land import run_land_files
from quarterbook.sources import byte_ranges, filings
from quarterbook.sources.byte_ranges import plan_blocks, read_blocks, read_chunks
from quarterbook.sources.folders import inline_small_files, list_files
from quarterbook.sources.handoff import EXPENSES_CSV
from quarterbook.sources.registry_files import read_registry_files
from quarterbook.storage.files import Location
from tests import brute_force
from tests.awkward_data import EMOJI, NAMES
from tests.helpers import assert_same_rows, read_rows, collect_rows

# Match a CSV record as a sequential reader would. An unclosed quote is treated as literal text.
FIELD = rb'(?:"(?:[^"]|"")*+")?+[^;\n]*+'
LINE = re.compile(rb"%b(?:;%b)*+\n?" % (FIELD, FIELD))


def write_and_list_files(spark, folder, contents):
    """Write each byte string to a file and return the listing, with ``file_id`` starting at 1."""
    for file_id, content in enumerate(contents, 1):
        (folder / f"{file_id:05d}.csv").write_bytes(content)
    return list_files(Location(spark, folder)).drop("modified_at")


def numbered_records(body, first_line_no):
    return [
        (first_line_no + body.count(b"\n", 0, match.start()), match[0])
        for match in LINE.finditer(body)
        if match[0] not in (b"", b"\n", b"\r\n")
    ]


def generate_fuzz_files(count):
    """Yield random file contents that stress split boundaries, including malformed quoting."""
    rng = random.Random(3)
    tokens = [
        b'"',
        b'"',
        b'""',
        b";",
        b";",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"x",
        b'"' * 70,
    ]
    tokens += ["é".encode(), "€".encode(), EMOJI.encode()]
    for i in range(count):
        file_tokens = [*tokens, b"\x80", b"\xe9"] if i % 4 == 0 else tokens
        yield b"".join(rng.choices(file_tokens, k=rng.randrange(45)))


@pytest.mark.parametrize("range_bytes", [1, 7, 64])
def test_arbitrary_splits_preserve_records_line_numbers_and_encoding(
    spark, tmp_path, range_bytes
):
    contents = list(generate_fuzz_files(40 if range_bytes == 1 else 300))
    plan = plan_blocks(
        write_and_list_files(spark, tmp_path, contents),
        separator=";",
        range_bytes=range_bytes,
    )
    blocks = read_blocks(plan, separator=";", number_lines=True).collect()
    assert len(blocks) > 2 * len(contents)
    for file_id, content in enumerate(contents, 1):
        file_blocks, records = [
            block for block in blocks if block.file_id == file_id
        ], []
        assert b"".join(block.content for block in file_blocks) == content
        assert {block.is_utf8 for block in file_blocks} == {
            brute_force.decode(content)[0] == "utf-8"
        }
        for block in file_blocks[1:]:
            assert block.records_before == len(records)
            texts = (text for _, text in numbered_records(bytes(block.content), 0))
            records += zip(block.line_nos, texts, strict=True)
        assert records == numbered_records(content.partition(b"\n")[2], 2)


def test_ranged_and_inline_reads_match_for_malformed_quoting(spark, tmp_path):
    contents = [b"registro;cnpj;uf\n" + content for content in generate_fuzz_files(300)]
    files_df = write_and_list_files(spark, tmp_path, contents)
    inline_df = read_registry_files(inline_small_files(files_df, "file_bytes"))
    ranged_df = read_registry_files(
        inline_small_files(files_df, "file_bytes", 0), range_bytes=11
    )
    assert_same_rows(ranged_df, collect_rows(inline_df))


def test_ranged_and_inline_reads_match_for_filings(spark, awkward_dir, tmp_path):
    contents = [
        file["file_bytes"] or b"" for file in read_rows(awkward_dir, "landed_files")
    ]
    files_df = write_and_list_files(spark, tmp_path, contents).selectExpr(
        "*", "'2025/1T2025.zip' AS archive_path"
    )
    inline_df, mixed_df = (
        inline_small_files(files_df, "file_bytes", size).cache()
        for size in (1 << 30, 200)
    )
    assert 0 < mixed_df.dropna(subset="address").count() < len(contents)
    for read in (
        lambda df: filings.read_ledger_files(df, range_bytes=97),
        lambda df: filings.read_generic_files(df, range_bytes=97),
        lambda df: filings.describe_texts(filings.decode_files(df, range_bytes=97)),
        lambda df: filings.detect_file_layouts(df).select(
            "file_id", "layout", *filings.POSITION_COLUMNS
        ),
        filings.find_expense_files,
    ):
        expected = sorted(read(inline_df).collect(), key=str)
        assert expected and sorted(read(mixed_df).collect(), key=str) == expected


def test_latin_1_byte_in_last_range_determines_file_encoding(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}nome\r\n" + f"é€{EMOJI}\N{BYTE ORDER MARK}" * 50
    contents = [
        text.encode(),
        text.encode() + b"\xe9",
        text.encode()[:-1],
        EMOJI.encode() * 99,
    ]
    files_df = write_and_list_files(spark, tmp_path, contents).selectExpr(
        "*", "'' AS archive_path"
    )
    assert (
        max(
            len(chunk.content)
            for chunk in read_chunks(files_df, range_bytes=5).collect()
        )
        <= 8
    )

    texts_df = filings.decode_files(
        inline_small_files(files_df, "file_bytes", 0), range_bytes=5
    )
    chunks = sorted(texts_df.select("file_id", "block_no", "text").collect())
    expected = []
    for file_id, content in enumerate(contents, 1):
        encoding, decoded = brute_force.decode(content)
        assert (
            "".join(chunk.text for chunk in chunks if chunk.file_id == file_id)
            == decoded
        )
        digest = sha256(decoded.encode()).hexdigest()
        expected.append(
            (file_id, encoding, len(decoded), brute_force.header(content), digest)
        )
    assert [row[1] for row in expected] == ["utf-8", "latin-1", "latin-1", "utf-8"]
    assert sorted(filings.describe_texts(texts_df).collect()) == expected


def test_landed_record_and_line_numbers_match_source_csv(spark, tmp_path, output):
    rng = random.Random(5)
    folder = tmp_path / "registry"
    expected = []
    folder.mkdir()
    for name, encoding, line_end in (
        ("a.csv", "utf-8", "\n"),
        ("b.csv", "latin-1", "\r\n"),
    ):
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=";", lineterminator=line_end)
        writer.writerow(["Razao_Social", "CNPJ", "Registro_ANS"])
        for record_no in range(1, 301):
            operator_name = (
                (rng.choice(NAMES) or "").encode(encoding, "replace").decode(encoding)
            )
            lineage = (
                len(expected) + 1,
                name,
                record_no,
                buffer.getvalue().count("\n") + 1,
                encoding,
            )
            expected.append(
                (*lineage, " 7", f"{record_no:05d}", operator_name or None, None, None)
            )
            writer.writerows(
                [
                    [operator_name, f"{record_no:05d}", " 7"],
                    *[[]] * (record_no % 9 == 0),
                ]
            )
        (folder / name).write_bytes(buffer.getvalue().encode(encoding))
    (folder / "empty.csv").touch()
    (folder / "_SUCCESS").write_text("not data")

    run_land_files(spark, output.path, registry=str(folder), range_bytes=500)
    landed_rows = read_rows(output, "registry_rows")
    assert sorted(tuple(row.values()) for row in landed_rows) == expected
    counts = sorted(
        tuple(row.values()) for row in read_rows(output / "registry_rows_per_file")
    )
    assert counts == [("a.csv", "utf-8", 300), ("b.csv", "latin-1", 300)]

    (tmp_path / "expenses.csv").write_text(f"{EXPENSES_CSV.header}\n1;A;1;2025;5\n")
    (folder / "c.csv").write_text("Registro_ANS;UF\n1;SP\n")
    with pytest.raises(MissingInputError, match="c.csv lacks required columns: CNPJ"):
        run_land_files(
            spark, output.path, registry=folder, expenses=tmp_path / "expenses.csv"
        )
    assert read_rows(output, "registry_rows") == landed_rows
    assert not (output / "expense_imports.parquet").exists()


def test_oversized_record_invalidates_only_its_own_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_ranges, "LARGEST_BLOCK_BYTES", 1_000)
    monkeypatch.setattr(byte_ranges, "LONGEST_HEADER_BYTES", 100)
    header, lines = b"registro;cnpj\n", b"1;2\n" * 500
    contents = [
        header + b'3;"' + lines + b'"\n',
        header + b'3;"stray\n' + lines,
        b"x" * 200,
    ]
    files_df = inline_small_files(
        write_and_list_files(spark, tmp_path, contents), "file_bytes", 0
    )
    rows = read_registry_files(files_df, range_bytes=100).collect()
    assert (
        sum(row.file_id == 2 and not row.unusable for row in rows)
        == len(rows) - 2
        == 501
    )
    assert {row.file_id for row in rows if row.unusable and row.unusable.error} == {
        1,
        3,
    }
    with pytest.raises(
        MissingInputError, match="00001.csv: no block .* ending at byte 2019"
    ):
        run_land_files(
            spark, f"{tmp_path}/_data", registry=str(tmp_path), range_bytes=100
        )


def test_read_fails_if_file_changes_after_planning(spark, tmp_path):
    plan = plan_blocks(write_and_list_files(spark, tmp_path, [b"a;b\n1;2\n"]))
    (tmp_path / "00001.csv").write_bytes(b"a;b\n10;20\n")
    with pytest.raises(PythonException, match="has changed since it was listed"):
        read_blocks(plan).collect()
    with pytest.raises(MissingInputError, match="no file or folder"):
        list_files(Location(spark, tmp_path / "absent"))
