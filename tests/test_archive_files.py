"""Tests for reading ZIP files in place, member by member. Archives and corruption are synthetic."""

import io
import random
import struct
import zipfile
import zlib
from hashlib import sha256
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import count, least

from quarterbook.plans import ingest
from quarterbook.plans.consolidate import run_consolidate_archives
from quarterbook.plans.land import (
    run_extract_archives,
    run_extract_ledger_lines,
    run_land_files,
)
from quarterbook.sources import folders, zip_members
from quarterbook.sources.archive_files import extract_members, is_file
from quarterbook.sources.archives import read_archives
from quarterbook.sources.folders import list_files
from quarterbook.sources.tables import read_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import read_latest_metrics
from quarterbook.storage.task_files import open_file
from quarterbook.streaming.filings import run_stream_archive_ingest
from tests import brute_force
from tests.awkward_data import build_zip
from tests.helpers import assert_same_rows, executed_plans, read_rows

LEDGER = b"REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL\n" + b'7;41;"1,5"\n8;31;2\n' * 200
MEMBERS = {
    "ledger.csv": LEDGER,
    "../../outside.txt": b'a;"never closed\n' * 100,
    "/absolute/é.gz": random.Random(1).randbytes(3_000),
    "_hidden/.empty": b"",
    "small.bin": b"\xff\x00",
}


def write_files(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def extract_without_spark(path):
    """Return each member's bytes using only executor-side code, or None for a corrupt archive."""
    archive, members = (str(path), path.stat().st_size), []
    for dir_entry in zip_members.read_directory(*archive):
        if "error" in dir_entry:
            return None
        member_args = (
            dir_entry["member_name"],
            dir_entry["entry"],
            "unused",
            "unused",
            1 << 60,
        )
        members += zip_members.extract_member(*archive, *member_args)
    is_valid = all("error" not in member for member in members)
    return [member["file_bytes"] for member in members] if is_valid else None


def test_extracts_all_members_intact_and_skips_corrupt_archives(
    spark, tmp_path, output
):
    zip_to_corrupt = build_zip({**MEMBERS, "last": b"intact"}, zipfile.ZIP_STORED)
    downloads = {
        "2025/1T2025.zip": build_zip({"sub/": b"", **MEMBERS}),
        "2025/2T2025.zip": zip_to_corrupt.replace(b"intact", b"broken"),
        "2025/3T2025.zip": build_zip(MEMBERS)[:-40],
        "2025/4T2025.zip": b"",
        "odd name %20.ZIP": build_zip({"a": b"1"}),
        "none.zip": build_zip({}),
        "notes.txt": b"no archive",
    }
    folder = write_files(tmp_path / "down loads", downloads)
    for _ in range(2):
        members_df = run_extract_archives(
            spark, output.path, folder, largest_held=1_000
        )
    metadata = [
        (name, len(data), sha256(data).hexdigest())
        for name, data in {**MEMBERS, "a": b"1"}.items()
    ]
    expected = [(2025, 1, *entry) for entry in metadata[:-1]] + [(0, 0, *metadata[-1])]
    assert sorted(members_df.drop("archive_path").collect()) == sorted(expected)

    rows = read_rows(output, "landed_files")
    contents = {
        row["file_name"]: (
            open_file(row["address"]).read() if row["address"] else row["file_bytes"]
        )
        for row in rows
    }
    assert (
        contents == {**MEMBERS, "a": b"1"}
        and len({row["file_id"] for row in rows}) == 6
    )
    assert len(list(Path(output.path).glob("landed_files.parquet/_large/*"))) == 3
    assert not list(tmp_path.rglob("*.partial")) and not list(
        tmp_path.parent.rglob("outside.txt")
    )
    corrupt_names = sorted(
        row["archive_path"][-10:] for row in read_rows(output / "corrupt_archives")
    )
    assert corrupt_names == ["2T2025.zip", "3T2025.zip", "4T2025.zip"]
    assert read_latest_metrics(output, "extract_archives") == {
        "members": 6,
        "corrupt_archives": 3,
    }

    claims_df = ingest.run_read_ledger_files(spark, output.path).select(
        "record_no", "ano"
    )
    assert sorted(claims_df.collect()) == [
        (record_no, 2025) for record_no in range(1, 400, 2)
    ]


def test_large_archive_members_are_extracted_in_separate_tasks(spark, tmp_path, output):
    members = {f"{i}.csv": bytes([i]) * (2 << 20) for i in range(4)}
    files_df = list_files(
        Location(spark, write_files(tmp_path / "in", {"a.zip": build_zip(members)}))
    )
    archives_df = files_df.selectExpr(
        "*", "file_id AS archive_id", "file_name AS archive_path"
    )
    with mock.patch("quarterbook.operators.tasks.split_bytes", return_value=2 << 20):
        extracted_df = extract_members(archives_df, output, is_file()).members
    partitions = [
        read_rows(file.removeprefix("file://")) for file in extracted_df.inputFiles()
    ]
    assert sorted(len(partition) for partition in partitions if partition) == [1] * 4


def test_reads_only_central_directory_and_requested_member(tmp_path):
    path, chunks_read = tmp_path / "a.zip", []
    path.write_bytes(
        build_zip({"large": random.Random(2).randbytes(1 << 20), "a.csv": LEDGER})
    )
    original_read = zip_members._RangedFile.read

    def spy_read(file, size=-1):
        chunks_read.append(original_read(file, size))
        return chunks_read[-1]

    with mock.patch.object(zip_members._RangedFile, "read", spy_read):
        archive = (str(path), path.stat().st_size)
        _, dir_entry = zip_members.read_directory(*archive)
        assert (
            b"".join(zip_members._inflate(*archive, "a.csv", dir_entry["entry"]))
            == LEDGER
        )
    assert sum(map(len, chunks_read)) < 1_000


def test_member_with_unicode_path_extra_field_is_valid(tmp_path):
    info = zipfile.ZipInfo("sa_de.csv")
    name = "saúde.csv".encode()
    info.extra = (
        struct.pack("<HHBI", 0x7075, 5 + len(name), 1, zlib.crc32(b"sa_de.csv")) + name
    )
    (tmp_path / "a.zip").write_bytes(build_zip({info: LEDGER}))
    assert extract_without_spark(tmp_path / "a.zip") == [LEDGER]


def test_reads_members_beyond_4_gib_offset(tmp_path):
    path = tmp_path / "sparse.zip"
    with path.open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr("a.csv", LEDGER)
    assert path.stat().st_size > 5 << 30 and extract_without_spark(path) == [LEDGER]


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corruption_detection_matches_full_archive_read(tmp_path, compression):
    rng = random.Random(compression)
    path = tmp_path / "a.zip"
    outcomes = set()
    for _ in range(500):
        corrupted = bytearray(
            build_zip({"a.csv": LEDGER[:99], "b.csv": b"2"}, compression)
        )
        corrupted[rng.randrange(len(corrupted))] = rng.choice(
            [0, 255, rng.randrange(256)]
        )
        path.write_bytes(corrupted)
        try:
            with zipfile.ZipFile(io.BytesIO(corrupted)) as archive:
                expected = [archive.read(info) for info in archive.infolist()]
        except Exception:
            expected = None
        actual = extract_without_spark(path)
        assert actual == expected or (
            expected is None and actual == [LEDGER[:99], b"2"]
        )
        outcomes.add(actual is None)
    assert outcomes == {True, False}


def test_filesystem_error_is_not_treated_as_corruption():
    failing_file = mock.Mock(**{"read_at.side_effect": OSError("connection reset")})
    with mock.patch.object(zip_members, "open_file", return_value=failing_file):
        with pytest.raises(zip_members.StorageError):
            list(zip_members.read_directory("a.zip", 1_000))


def test_job_results_match_for_in_place_and_inline_archives(
    spark, awkward_dir, tmp_path
):
    archives = sorted(
        read_rows(awkward_dir, "filing_archives"), key=lambda row: row["archive_id"]
    )
    files = {
        f"{i:03d}/{archive['archive_path']}": archive["zip_bytes"] or b""
        for i, archive in enumerate(archives)
    }
    folder = write_files(tmp_path / "in", files)
    inline_dir = f"{tmp_path}/a"
    mixed_dir = f"{tmp_path}/b"
    for data_dir, max_inline_bytes in ((inline_dir, 1 << 30), (mixed_dir, 600)):
        run_land_files(spark, data_dir, archives=folder, largest_held=max_inline_bytes)
    landed_df = read_table(spark, mixed_dir, "filing_archives")
    assert landed_df.agg(least(count("address"), count("zip_bytes"))).first()[0] > 10

    for job in (
        ingest.run_unpack_archives,
        ingest.run_quarter_manifest,
        run_stream_archive_ingest,
    ):
        assert sorted(job(spark, mixed_dir).collect()) == sorted(
            job(spark, inline_dir).collect()
        )
    ranged_df, inline_df = (
        read_archives(read_table(spark, data_dir, "filing_archives"), block_bytes=size)
        for data_dir, size in ((mixed_dir, 150), (inline_dir, 1 << 20))
    )
    assert [
        row[:4] + row[6:] for row in ranged_df.orderBy("reading_order").collect()
    ] == [row[:4] + row[6:] for row in inline_df.orderBy("reading_order").collect()]

    registry_df = read_table(spark, awkward_dir, "registry_rows")
    registry_df.write.parquet(f"{mixed_dir}/registry_rows.parquet")
    expected = brute_force.consolidate_archives(
        archives, read_rows(awkward_dir, "registry_rows")
    )
    assert_same_rows(run_consolidate_archives(spark, mixed_dir), expected)


def test_large_inline_archives_are_read_per_member(
    spark, awkward_dir, output, monkeypatch
):
    expected = sorted(run_extract_ledger_lines(spark, awkward_dir).collect())
    monkeypatch.setattr(folders, "LARGEST_UNSPLIT_BYTES", 600)
    with executed_plans(spark) as plans:
        lines_df = run_extract_ledger_lines(spark, awkward_dir, output.path)
    assert sorted(lines_df.collect()) == expected and "entry_no" in "".join(plans)

    archives = read_rows(awkward_dir, "filing_archives")
    members_by_id = {
        row["archive_id"]: brute_force.read_text_members(row["zip_bytes"])
        for row in archives
    }
    corrupt_ids = {
        archive_id for archive_id, members in members_by_id.items() if members is None
    }
    skipped = read_rows(output / "skipped_files")
    assert {
        row["archive_id"] for row in skipped if row["problem"] == "corrupt"
    } == corrupt_ids
    assert any(row["problem"] == "unusable" for row in skipped)
