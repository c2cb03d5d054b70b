"""Test the index page, archive and text file readers against standard library parsers."""

import random
import re
import zipfile
from hashlib import sha256

import pyarrow as pa
import pytest

from quarterbook.errors import MissingInputError
from quarterbook.plans import ingest
from quarterbook.plans.consolidate import run_consolidate_archives
from quarterbook.plans.land import run_extract_ledger_lines
from quarterbook.sources import unzip
from quarterbook.sources.archives import read_archives, unpack_text_blocks
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import read_latest_metrics
from tests import brute_force
from tests.awkward_data import build_zip
from tests.helpers import assert_same_rows, read_rows, write_tables


def text_files(data_dir):
    files = read_rows(data_dir, "landed_files")
    return [file for file in files if brute_force.is_text(file["file_name"])]


def parse_quarter(path):
    return dict(zip(("ano", "trimestre"), brute_force.quarter(path)))


def test_extract_index_links(spark, data_dir):
    expected = [
        {"page_id": page["page_id"], "position": position, "link_url": link}
        for page in read_rows(data_dir, "index_pages")
        for position, link in enumerate(brute_force.extract_links(page), 1)
    ]
    assert_same_rows(ingest.run_extract_index_links(spark, data_dir), expected)


@pytest.mark.parametrize("quarters", [1, 3])
def test_discover_latest_quarters(spark, data_dir, quarters):
    archives = {
        link: (int(match[2]), int(match[1]))
        for page in read_rows(data_dir, "index_pages")
        if re.search(r"/(20\d\d|2100)/*$", page["url"])
        for link in brute_force.extract_links(page)
        if (match := re.search(r"/([1-4])t(\d{4})\.zip/*$", link.lower()))
    }
    latest_quarters = sorted(set(archives.values()))[-quarters:]
    expected = [
        {"archive_url": link, "ano": ano, "trimestre": trimestre}
        for link, (ano, trimestre) in archives.items()
        if (ano, trimestre) in latest_quarters
    ]
    assert_same_rows(
        ingest.run_discover_latest_quarters(spark, data_dir, quarters), expected
    )


def test_discovery_raises_when_no_quarter_is_found(spark, tmp_path):
    page = {
        "page_id": 1,
        "url": "https://files.example/old/",
        "html": '<a href="1T2025.zip">',
    }
    with pytest.raises(MissingInputError, match="quarter"):
        ingest.run_discover_latest_quarters(
            spark, write_tables(tmp_path, index_pages=[page])
        )


def test_missing_archives(spark, data_dir):
    def get_key(path):
        return "/".join(path.lower().split("/")[-3:])

    archives = read_rows(data_dir, "filing_archives")
    existing = {
        get_key(archive["archive_path"]) for archive in archives if archive["zip_bytes"]
    }
    pages = read_rows(data_dir, "index_pages")
    links = [link for page in pages for link in brute_force.extract_links(page)]
    expected = {
        get_key(link): {"archive_key": get_key(link), "archive_url": link}
        | parse_quarter(link)
        for link in sorted(links, reverse=True)
        if brute_force.quarter(link) != (0, 0) and get_key(link) not in existing
    }
    assert_same_rows(
        ingest.run_missing_archives(spark, data_dir), list(expected.values())
    )


def test_unpack_archives(spark, data_dir, output):
    expected, contents = [], {}
    for archive in read_rows(data_dir, "filing_archives"):
        members = brute_force.read_text_members(archive["zip_bytes"])
        archive_id = archive["archive_id"]
        if members is None:
            expected.append((archive_id, 0, "corrupt", None, None, None))
        for member_no, (name, content) in enumerate(members or [], 1):
            digest = sha256(content).hexdigest()
            expected.append((archive_id, member_no, "ok", name, len(content), digest))
            contents[archive_id, member_no] = content
    result_df = ingest.run_unpack_archives(spark, data_dir, output.path)
    assert sorted(result_df.collect()) == sorted(expected)

    written = [row for row in read_rows(output / "members") if not row["error"]]
    assert {
        (row["archive_id"], row["member_no"]): row["content"] for row in written
    } == contents
    corrupt_count = len(expected) - len(contents)
    assert read_latest_metrics(output, "unpack_archives") == {
        "corrupt_archives": corrupt_count
    }


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archives_do_not_fail_task_or_yield_corrupt_content(compression):
    content = b"cnpj;valor\n1;5\n" * 9
    rng = random.Random(compression)
    archives = []
    # Fuzz a synthetic archive by overwriting a few random bytes in each copy.
    for _ in range(1_000):
        corrupted = bytearray(build_zip({"é.csv": content}, compression))
        for _ in range(rng.randint(1, 3)):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                [0, 255, rng.randrange(256)]
            )
        archives.append(
            {"archive_id": 1, "archive_path": "", "zip_bytes": bytes(corrupted)}
        )
    batches = unzip.unpack_batches(
        [pa.RecordBatch.from_pylist(archives)], block_bytes=1_000
    )
    assert set(pa.Table.from_batches(batches)["content"].to_pylist()) == {content, None}


def test_block_size_does_not_affect_bytes_or_records(spark, awkward_dir):
    archives = read_table(spark, awkward_dir, "filing_archives")
    blocks_by_member = {}
    for block in (
        unpack_text_blocks(archives, block_bytes=7).orderBy("block_no").collect()
    ):
        member_key = (block.archive_id, block.member_no, block.sha256)
        blocks_by_member.setdefault(member_key, []).append(block.content)
    assert max(map(len, blocks_by_member.values())) > 10
    for (_, _, digest), blocks in blocks_by_member.items():
        assert digest is None or sha256(b"".join(blocks)).hexdigest() == digest

    small_block_df, large_block_df = (
        read_archives(archives, block_bytes=size)
        .orderBy("reading_order")
        .drop("reading_order")
        for size in (7, 1 << 20)
    )
    assert small_block_df.collect() == large_block_df.collect()


def test_decode_files(spark, data_dir):
    expected = []
    for file in text_files(data_dir):
        if (content := file["file_bytes"]) is not None:
            encoding, text = brute_force.decode(content)
            digest = sha256(text.encode()).hexdigest()
            header = brute_force.header(content)
            expected.append((file["file_id"], encoding, len(text), header, digest))
    assert sorted(ingest.run_decode_files(spark, data_dir).collect()) == sorted(
        expected
    )


def test_find_expense_files(spark, data_dir):
    hits = []
    for file in read_rows(data_dir, "landed_files"):
        name = file["file_name"].lower().rpartition("/")[2]
        content = file.pop("file_bytes")
        header = (
            brute_force.header(content).lower() if brute_force.is_text(name) else ""
        )
        if not name.endswith((".csv", ".txt", ".xls", ".xlsx")):
            continue
        if re.search("despesa|evento|sinistro", f"{name} {header[:2000]}"):
            hits.append(file | {"reason": "keyword"})
        elif "cnpj" in header[:1500] and "valor" in header[:1500]:
            hits.append(file | {"reason": "columns"})
    keyword_archives = {
        hit["archive_path"] for hit in hits if hit["reason"] == "keyword"
    }
    expected = [
        hit
        for hit in hits
        if hit["reason"] == "keyword" or hit["archive_path"] not in keyword_archives
    ]
    assert {hit["reason"] for hit in expected} == {"keyword", "columns"}
    assert_same_rows(ingest.run_find_expense_files(spark, data_dir), expected)


def test_detect_file_layouts(spark, data_dir):
    expected = [
        {"file_id": file["file_id"]} | brute_force.layout(file["file_bytes"])
        for file in text_files(data_dir)
    ]
    assert_same_rows(ingest.run_detect_file_layouts(spark, data_dir), expected)


@pytest.mark.parametrize("layout", ["ledger", "generic"])
def test_read_filings(spark, data_dir, output, layout):
    job = f"read_{layout}_files"
    expected = []
    unusable_ids = set()
    for file in text_files(data_dir):
        detected = brute_force.layout(file["file_bytes"])
        if detected["layout"] == layout:
            file_metadata = {"file_id": file["file_id"]} | parse_quarter(
                file["archive_path"]
            )
            records = brute_force.expense_records(file["file_bytes"])
            expected += [file_metadata | record for record in records]
            unusable_ids |= set() if detected["usable"] else {file["file_id"]}
    assert_same_rows(
        getattr(ingest, f"run_{job}")(spark, data_dir, output.path), expected
    )
    assert {
        row["file_id"] for row in read_rows(output / "unusable_files" / job)
    } == unusable_ids


def test_large_file_preserves_record_numbers_across_slices(spark, tmp_path):
    lines = (
        f"{number};{41 if number % 7 else 411};1,5\n\n" for number in range(1, 12_001)
    )
    content = f"REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n{''.join(lines)}".encode()
    file = {
        "file_id": 1,
        "archive_path": "",
        "file_name": "a.csv",
        "file_bytes": content,
    }
    records = ingest.run_read_ledger_files(
        spark, write_tables(tmp_path, landed_files=[file])
    )
    expected = [(number, str(number)) for number in range(1, 12_001) if number % 7]
    assert sorted(records.select("record_no", "reg_ans").collect()) == expected


def test_read_registry_files(spark, data_dir):
    expected = [
        {"file_id": file["file_id"]} | record
        for file in read_rows(data_dir, "registry_files")
        for record in brute_force.parse_registry_records(file["file_bytes"])
    ]
    assert_same_rows(ingest.run_read_registry_files(spark, data_dir), expected)


def test_reports_registry_files_missing_key_columns(spark, tmp_path, output):
    contents = [b"Registro;CNPJ\n1;2", b"Codigo;CNPJ\n1;2", b"", None]
    files = [
        {"file_id": i, "file_name": "a", "file_bytes": raw}
        for i, raw in enumerate(contents)
    ]
    ingest.run_read_registry_files(
        spark, write_tables(tmp_path, registry_files=files), output.path
    )
    reported = read_rows(output / "unusable_files/read_registry_files")
    assert sorted(file["file_id"] for file in reported) == [1, 2, 3]


def test_consolidate_archives(spark, data_dir):
    expected = brute_force.consolidate_archives(
        read_rows(data_dir, "filing_archives"), read_rows(data_dir, "registry_rows")
    )
    assert_same_rows(run_consolidate_archives(spark, data_dir), expected)


def test_latin_1_byte_in_last_block_sets_encoding_for_all_blocks(spark, tmp_path):
    content = (
        "cnpj;razao;valor\n1;é;5\n".encode() + b"2;x;0\n" * 400_000 + b"3;\xe9;7\n"
    )
    archive = {"archive_id": 1, "archive_path": "2025/1T2025.zip"}
    write_tables(
        tmp_path,
        filing_archives=[archive | {"zip_bytes": build_zip({"a.csv": content})}],
    )
    expenses = run_consolidate_archives(spark, str(tmp_path))
    assert dict(expenses.select("valor_despesas", "razao_social").collect()) == {
        5: "Ã©",
        7: "é",
    }


def test_extract_ledger_lines(spark, data_dir):
    expected = []
    archives = read_rows(data_dir, "filing_archives")
    headers = "data reg_ans cd_conta_contabil descricao vl_saldo_inicial vl_saldo_final".split()
    for archive, content in brute_force.members_in_reading_order(archives):
        detected, names = brute_force.layout(content), brute_force.header_names(
            content, ";"
        )
        if detected["usable"] and detected["layout"] == "ledger":
            positions = {
                header: brute_force.position(names, header.__eq__) for header in headers
            }
            for _, values in brute_force.records(content, ";", positions):
                expected.append(
                    (len(expected) + 1, archive["archive_path"], *values.values())
                )
    lines = run_extract_ledger_lines(spark, data_dir).drop("received_at")
    assert sorted(lines.collect()) == expected
