"""Tests for jump consistent hashing against the published algorithm, and for shard invariants."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from quarterbook.llm import sharding
from tests.helpers import executed_plans, read_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_adversarial_corpus


def jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    slots = {(shard, slot) for shard, size in sizes.items() for slot in range(size)}
    assert {(row.shard, row.slot) for row in rows} == slots


def test_jump_hash_matches_published_algorithm(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 9, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(300)),
    ]
    df = spark.createDataFrame(zip(keys), "key bigint")
    rows = df.select(
        *(sharding.jump_hash(col("key"), count) for count in shard_counts)
    ).collect()
    assert rows == [
        tuple(jump_hash(key, count) for count in shard_counts) for key in keys
    ]


def test_shards_are_balanced_and_rows_move_only_to_added_shard(spark, sample_dir):
    with executed_plans(spark) as plans:
        rows = sharding.run_shard_documents(spark, sample_dir).collect()
    assert plans and not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", "".join(plans)
    )
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_contiguous_slots(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    sizes = Counter(row.grown_shard for row in rows)
    assert sizes == pytest.approx(dict.fromkeys(range(9), len(rows) / 9), rel=0.3)


def test_slots_are_independent_of_partitioning(spark, request):
    docs = documents(spark, [(n % 150, str(n)) for n in range(200)])
    before = sorted(
        sharding.assign_shards(docs, 3).select("text", "shard", "slot").collect()
    )
    request.getfixturevalue("large_table_plans")
    after = sharding.assign_shards(docs.repartition(7), 3).select(
        "text", "shard", "slot"
    )
    assert sorted(after.collect()) == before


def test_written_shards_preserve_all_edge_case_rows(spark, output):
    sharding.write_shards(make_adversarial_corpus(spark), 4, output.path)
    rows = spark.read.parquet(output.path).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert sharding.assign_shards(documents(spark, []), 4).collect() == []


def test_null_text_is_treated_as_empty(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "é")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(sharding.run_shard_documents(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == [
        (1, 1, 0),
        (2, 1, 0),
        (3, 3, zlib.crc32("é".encode())),
    ]
