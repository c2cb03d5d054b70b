"""Test greedy string tiling against a brute-force reference, and detection of benchmark leaks."""

import random
import re
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import decontamination, tiling
from quarterbook.llm.batches import mix64
from quarterbook.llm.tiling import TextSeedIndex, greedy_tiles
from tests.helpers import read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_adversarial_corpus,
    prose,
    words,
)


def reference_greedy_tiling(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, j):
        pairs = zip([*item[i:], "end"], [*text[j:], "stop"])
        return next(n for n, (a, b) in enumerate(pairs) if a != b)

    while True:
        matches = (
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        )
        i, j, length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], text[j : j + length] = ["used"] * length, [
            "taken"
        ] * length


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


short_token_lists = st.lists(st.integers(1, 3), max_size=25)


@settings(deadline=None, max_examples=200)
@given(short_token_lists, short_token_lists, st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_match):
    hashes = (mix64(np.array(tokens, np.uint64)) for tokens in (item, text))
    assert greedy_tiles(*hashes, min_match) == reference_greedy_tiling(
        item, text, min_match
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(1, 3), st.integers(2, 9))
def test_seed_index_tiling_matches_full_text_tiling(seed, min_match, vocab_size):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(min_match, 10), rng.integers(400)
    item, text = (
        mix64(rng.integers(1, vocab_size + 1, size, np.uint64)) for size in sizes
    )
    common_offsets = np.flatnonzero(
        rng.random(len(item) - min_match + 1) < rng.random() + 0.3
    )
    assert TextSeedIndex(text, min_match).tiles(item, common_offsets) == greedy_tiles(
        item, text, min_match
    )


def test_tiling_cost_per_item_is_independent_of_document_size():
    tiled_lengths = []
    for n_items in (200, 20_000):
        unique_tokens = np.arange(100, 100 + 20 * n_items).reshape(n_items, 20)
        items = mix64(
            np.c_[np.tile(np.arange(1, 14), (n_items, 1)), unique_tokens].astype(
                np.uint64
            )
        )
        with mock.patch.object(
            tiling, "greedy_tiles", wraps=greedy_tiles
        ) as tiling_spy:
            assert TextSeedIndex(items.ravel(), 4).tiles(items[150], range(10)) == [
                (0, 33 * 150, 33)
            ]
        tiled_lengths.append(len(tiling_spy.call_args.args[1]))
    assert tiled_lengths[0] == tiled_lengths[1] < 1_000


def test_find_leaks_matches_all_pairs_tiling(spark):
    rng = random.Random(4)
    items = [rng.choices("abcdefg", k=rng.randrange(2, 14)) for _ in range(25)]
    texts = [rng.choices("abcdefg", k=rng.randrange(60)) for _ in range(40)]
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := reference_greedy_tiling(item, text, 3))
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark(spark, enumerate(map(" ".join, items))), 3
    )
    actual = leaks_df.select("row_key.doc_id", "item_id", "coverage", "tiles").collect()
    assert len(expected) > 20 and sorted(actual) == expected


def test_shared_instruction_flags_nothing_but_benchmark_dump_flags_every_item(spark):
    instruction = " ".join(words(1, 13))
    items = [(n, f"{instruction} {' '.join(words(n, 9))}") for n in range(100, 300)]
    items += [
        (1, f"{instruction} why not"),
        *((n, prose(2, 12)) for n in range(10, 50)),
    ]
    texts = [
        f"{prose(3)} {instruction} why {prose(4)}",
        "\n".join(text for _, text in items),
    ]
    docs_df = documents(
        spark, enumerate([*texts, " ".join(words(100, 9)), prose(2, 7)])
    )
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark(spark, items), 5, min_coverage=0.3
    )
    true_leak_counts = {1: len(items), 2: 1, 3: 40}
    assert dict(leaks_df.groupBy("row_key.doc_id").count().collect()) == {
        0: 201,
        **true_leak_counts,
    }
    true_leaks_df = leaks_df.filter("NOT rests_on_stock")
    assert (
        dict(true_leaks_df.groupBy("row_key.doc_id").count().collect())
        == true_leak_counts
    )


def test_shared_passage_leaks_every_item_meeting_min_coverage(spark):
    passage = words(1, 16)
    items = [passage + words(n, n % 20) for n in range(100, 140)]
    items += [words(n, n % 5) + passage[n % 3 :] for n in range(200, 215)]
    texts = [
        passage,
        passage[:9],
        passage[7:],
        passage[8:] + passage[:8],
        passage[:5],
        items[19],
    ]
    expected = [
        (doc_id, item_id, coverage, tiles)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (tiles := reference_greedy_tiling(item, text, 4))
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    actual = leaks_df.select("row_key.doc_id", "item_id", "coverage", "tiles").collect()
    assert len(expected) > 100 and sorted(actual) == expected


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = list(map(normalize_text, read_rows(sample_dir, "benchmark")))
    texts = {
        doc["doc_id"]: normalize_text(doc) for doc in read_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flagged_df = decontamination.run_find_contamination(spark, sample_dir)
    assert any(expected.values())
    assert dict(flagged_df.select("doc_id", "contaminated").collect()) == expected


@pytest.mark.usefixtures("large_table_plans")
def test_flags_reordered_passages_but_not_fragments_or_boilerplate(spark):
    item, boilerplate = words(1, 40), words(2, 10)
    items = [(n, " ".join(boilerplate + words(n, 10))) for n in range(100, 150)]
    items += [(7, " ".join(item))] * 2 + [(8, " ".join(item)), (9, None), (10, "one")]
    items.append((None, " ".join(words(9010, 200_000)[-30:])))
    texts = {
        1: f"{prose(3)} {', '.join(item[25:] + ['then'] + item[:25]).upper()}!",
        2: " ".join(item[:24]),
        3: " ".join(item[:23] * 3),
        4: " ".join(reversed(item)),
        5: " ".join(boilerplate),
        6: " ".join(boilerplate + words(120, 5)),
    }
    docs_df = make_adversarial_corpus(spark, texts.items())
    leaks_df = decontamination.find_leaks(
        docs_df, benchmark(spark, items), min_coverage=0.6
    )
    rows = decontamination.flag_contaminated(docs_df, leaks_df).collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    flagged = (row for row in rows if row.contaminated)
    actual = {row.doc_id: (row.n_items, row.item_id, row.coverage) for row in flagged}
    assert actual == {
        1: (2, 7, 1),
        2: (2, 7, 0.6),
        6: (1, 120, 0.75),
        -(2**63): (1, None, 1),
    }
    clean_df = decontamination.drop_contaminated(docs_df, leaks_df)
    assert clean_df.dtypes == docs_df.dtypes and clean_df.count() == len(rows) - len(
        actual
    )


def test_empty_benchmark_flags_nothing(spark):
    docs_df = documents(spark, [(1, prose(1))])
    leaks_df = decontamination.find_leaks(docs_df, benchmark(spark, []))
    assert decontamination.drop_contaminated(docs_df, leaks_df).count() == 1


def test_empty_corpus_returns_empty_result(spark):
    docs_df = documents(spark, [])
    leaks_df = decontamination.find_leaks(docs_df, benchmark(spark, [(1, prose(1))]))
    assert decontamination.flag_contaminated(docs_df, leaks_df).collect() == []
