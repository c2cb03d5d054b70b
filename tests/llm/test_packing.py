"""Tests for sequence packing against a per-chunk reference, and for exact token round trips."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.llm import packing, tokenizing
from quarterbook.llm.inputs import vocabulary_path
from tests.helpers import read_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_adversarial_corpus, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path(None, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def pieces_of(ids, capacity):
    ids = np.array([*ids, 1], "<u4")
    return [
        ids[start : start + capacity].tobytes()
        for start in range(0, len(ids), capacity)
    ]


def reference_bin_loads(lengths, capacity):
    large = sorted(n for n in lengths if 3 * n > capacity)
    loads = []
    while large:
        loads.append(large.pop())
        if candidates := [n for n in large if loads[-1] + n <= capacity]:
            loads[-1] += large.pop(len(candidates) - 1)
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidates := [load for load in loads if load + length <= capacity]:
            loads[loads.index(max(candidates))] += length
        else:
            loads.append(length)
    return sorted(loads)


def validated_bin_loads(placements):
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_per_chunk_packing(histogram):
    placements = {}
    for plan in packing.plan_packing(histogram, 30):
        for i in range(plan.pieces):
            sequence, slot = divmod(i, plan.per_sequence)
            placement = (
                plan.first_sequence + sequence,
                plan.offset + slot * plan.length,
                plan.length,
            )
            assert (
                placements.setdefault((plan.length, plan.first_rank + i), placement)
                == placement
            )
    assert placements.keys() == {
        (length, n) for length in histogram for n in range(histogram[length])
    }
    lengths = list(Counter(histogram).elements())
    assert validated_bin_loads(placements.values()) == reference_bin_loads(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    assert len(packing.plan_packing(histogram, 4096)) < 50_000


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n's.Σ́")), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encode, texts):
    encoder = tokenizing._get_encoder(vocabulary_path(None, "word_bpe_49k.json"))
    assert encoder(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_whitespace_sensitive_tokenizer_encodes_full_text():
    path = vocabulary_path(None, "byte_bpe_50k.json")
    text = "Two  words,\n\n and more "
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokenizing._get_encoder(path)(pa.array([text])).to_pylist() == [expected]


def test_chunks_and_packs_all_sample_documents(spark, sample_dir, encode):
    rows = packing.run_pack_documents(spark, sample_dir).collect()
    expected = [
        (doc["doc_id"], chunk_index, chunk_index * 4096, len(ids) // 4, zlib.crc32(ids))
        for doc in read_rows(sample_dir, "documents")
        for chunk_index, ids in enumerate(pieces_of(encode(doc["text"]), 4096))
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = validated_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == reference_bin_loads([row.length for row in rows], 4096)
    assert len(loads) <= sum(loads) / 4096 + 2


@pytest.mark.usefixtures("large_table_plans")
def test_packed_sequences_preserve_tokens_of_edge_case_rows(spark, encode):
    extra_rows = [
        (1, "a " * 499),
        (2, "a " * 500),
        *((n, prose(0, 30)) for n in range(3, 60)),
    ]
    packed = packing.pack_chunks(
        packing.split_into_chunks(make_adversarial_corpus(spark, extra_rows), 500), 500
    )
    unpacked = Counter()
    for sequence in packing.assemble_sequences(packed).collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 500
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)[:-1]
        )
        unpacked.update(zip(sequence.doc_ids, (chunk.tobytes() for chunk in chunks)))
    encoded = [(row[0], encode(row[1])) for row in [*extra_rows, *EDGE_CASE_ROWS]]
    assert unpacked == Counter(
        (n, chunk) for n, ids in encoded for chunk in pieces_of(ids, 500)
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        packing.pack_chunks(packing.split_into_chunks(documents(spark, []))).collect()
        == []
    )


def test_packing_preserves_extra_columns_with_arbitrary_names(spark):
    extra_columns = ("1 AS `a.b`", "2 AS `c``d`", "3 AS count", "'stale' AS offset")
    chunks = packing.split_into_chunks(
        documents(spark, [(1, "a"), (2, "b c")])
    ).selectExpr("*", *extra_columns)
    rows = sorted(packing.pack_chunks(chunks).collect())
    assert [row[6:] for row in rows] == [(1, 2, 3, 3, 0), (1, 2, 3, 0, 0)]
