"""Tests that token files round-trip each document's token IDs exactly and in order."""

import os
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from quarterbook.llm import token_files
from quarterbook.llm.token_files import Layout, TokenSequences
from quarterbook.storage.files import Location
from tests.helpers import read_rows, settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_adversarial_corpus, prose

ROWS = [(n * 7 % 300, prose(n, n % 90)) for n in range(300)]
SMALL_LAYOUT = Layout(sequence_length=100, batch_sequences=7, file_tokens=5_000)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    tokenizer.encode_special_tokens = True

    def encode_to_bytes(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 2], "<u4").tobytes()

    return encode_to_bytes


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    target = Location(spark, tmp_path_factory.mktemp("written") / "all tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        token_files.write_token_files(
            make_adversarial_corpus(spark, ROWS), target, SMALL_LAYOUT
        )
    return target


@pytest.fixture(scope="module")
def read_back(folder):
    return sorted(
        token_files.read_token_documents(folder).collect(), key=lambda row: row.start
    )


def test_sample_round_trip_matches_tokenizer_output(spark, sample_dir, encode):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = encode(row["text"])
        expected.append((row["doc_id"], start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert (
        sorted(token_files.run_write_token_files(spark, sample_dir).collect())
        == expected
    )


def test_edge_case_rows_round_trip_in_doc_id_order(read_back, encode):
    expected = Counter((row[0], encode(row[1])) for row in [*ROWS, *EDGE_CASE_ROWS])
    assert Counter((row.doc_id, bytes(row.ids)) for row in read_back) == expected
    doc_ids = [row.doc_id for row in read_back]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    starts = accumulate((row.n_tokens for row in read_back[:-1]), initial=0)
    assert [row.start for row in read_back] == list(starts)


def test_arrow_files_have_fixed_length_sequences_and_only_trailing_padding(
    folder, read_back
):
    files = sorted(Path(folder.path).glob("*.arrows"))
    unmasked = []
    for file in files:
        table = pa.ipc.open_stream(file.read_bytes()).read_all()
        assert table["input_ids"].type == pa.list_(pa.uint16(), 100)
        ids, mask = (
            np.ravel(table[name].to_pylist())
            for name in ("input_ids", "attention_mask")
        )
        assert mask[: mask.sum()].all() and len(mask) - mask.sum() < 100
        unmasked.append(ids[mask].astype("<u4").tobytes())
    assert any(file.name.endswith("00001.arrows") for file in files)
    assert b"".join(unmasked) == b"".join(row.ids for row in read_back)


def test_sequences_support_zero_copy_random_access(folder, read_back):
    sequences = TokenSequences(folder.path)
    allocated_before = pa.total_allocated_bytes()
    reversed_sequences = [sequences[i] for i in reversed(range(len(sequences)))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        not reversed_sequences[0]["input_ids"]
        .to_numpy(zero_copy_only=True)
        .flags.writeable
    )
    ids = pa.concat_arrays(
        [s["input_ids"].filter(s["attention_mask"]) for s in reversed_sequences[::-1]]
    )
    assert ids.to_numpy().astype("<u4").tobytes() == b"".join(
        row.ids for row in read_back
    )
    doc_ids = [
        doc_id
        for sequence in reversed_sequences[::-1]
        for doc_id in sequence["doc_ids"].to_pylist()
    ]
    assert doc_ids == [row.doc_id for row in read_back]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_read_fails_on_file_truncated_at_batch_boundary(spark, output):
    manifest_entry = token_files.write_token_files(
        documents(spark, ROWS), output, SMALL_LAYOUT
    ).first()
    os.truncate(
        (output / manifest_entry.file_name).path, manifest_entry.batch_offsets[2]
    )
    with pytest.raises(PythonException, match="tokens that its manifest lists"):
        token_files.read_token_documents(output).collect()


def test_rerun_overwrites_output_and_empty_input_leaves_no_token_files(spark, output):
    token_files.write_token_files(documents(spark, [(1, None)]), output, end_id=70_000)
    assert token_files.read_token_documents(output).first().ids == (70_000).to_bytes(
        4, "little"
    )
    assert token_files.write_token_files(documents(spark, []), output).collect() == []
    assert token_files.read_token_documents(output).collect() == []
    assert len(TokenSequences(output.path)) == 0 and not output.glob("*.arrows")
