"""Tests that each corpus pipeline stage applies its transformation and changes nothing else."""

import pytest

import corpus_pipeline
from tests.helpers import read_rows
from tests.llm.corpus import documents, make_adversarial_corpus, prose


def write_inputs(spark, folder, docs, items):
    docs.selectExpr("*", "length(text) AS n_chars").write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    benchmark.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, output):
    banner = "Subscribe to our letter and never miss any of the news again"
    benchmark_text = prose(77, 36)
    pages = [(n, f"{banner}\n{prose(n)}", f"site{n}") for n in range(10)]
    injected_rows = [
        (20, banner),
        (21, prose(3) + " Again."),
        (22, f"{prose(22)} {benchmark_text}"),
        (23, "No."),
    ]
    mirror_ids = range(30, 42)
    injected_rows += [
        (n, f"{banner}\n{prose(30)}\n{prose(31)}", f"site{n}") for n in mirror_ids
    ]
    data_dir = write_inputs(
        spark,
        tmp_path,
        make_adversarial_corpus(spark, [*pages, *injected_rows]),
        [(1, benchmark_text)],
    )
    chunks = corpus_pipeline.run(spark, data_dir, output.path).collect()

    stage_outputs = [
        read_rows(output / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    final_ids = [*range(10), mirror_ids[0], 9006, 9007, None, -(2**63)]
    duplicate_ids = [21, *mirror_ids[1:], 9006, 9007]
    extra_ids_by_stage = [[20, 22, *duplicate_ids], [22, *duplicate_ids], [22], []]
    for rows, extra_ids in zip(stage_outputs, extra_ids_by_stage, strict=True):
        assert sorted(str(row["doc_id"]) for row in rows) == sorted(
            map(str, final_ids + extra_ids)
        )
        assert list(rows[0]) == list(read_rows(data_dir, "documents")[0])
    for row in stage_outputs[-1]:
        assert banner not in row["text"] and row["n_chars"] == len(row["text"])
        assert row["kept"] == row["n_removed_lines"] == row["document"] == "extra"
    assert {chunk.doc_id for chunk in chunks} == set(final_ids)
    assert all(len(chunk.ids) == 4 * chunk.length for chunk in chunks)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, tmp_path, stage):
    docs = documents(spark, [])
    assert (
        stage(
            spark, docs, write_inputs(spark, tmp_path, docs, [(1, prose(1))])
        ).collect()
        == []
    )
