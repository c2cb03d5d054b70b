"""Test cross-site boilerplate removal against exact distinct site counts."""

from collections import Counter

import pytest

from quarterbook.llm import boilerplate
from tests.helpers import assert_same_rows, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_adversarial_corpus, prose


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, boilerplate.TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(boilerplate.run_remove_boilerplate(spark, sample_dir), expected)


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [10, *range(4_990, 5_010), 9_000]
    lines_df = spark.createDataFrame(zip(site_counts), "line_hash bigint").selectExpr(
        "line_hash",
        "explode(sequence(line_hash * 10000 + 1, line_hash * 10001)) AS site",
    )
    actual = boilerplate.find_frequent_lines(lines_df, 5_000).collect()
    assert sorted(row.line_hash for row in actual) == [
        n for n in site_counts if n >= 5_000
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_removes_only_cross_site_lines_and_preserves_edge_case_rows(spark):
    cases = [
        ((1, "menu\nfirst\n\nmenu\nown", "a"), "first\n\nown", 2),
        ((2, " menu\r\n\nown\n", "b"), "\nown\n", 1),
        ((3, "menu", "c"), "", 1),
        ((3, "menu", "c"), "", 1),
        ((3, "\nMenu", "c"), "\nMenu", 0),
        ((4, "own\nown", "a"), "own\nown", 0),
        ((None, "own\nmenu", None), "own", 1),
    ]
    cleaned_df = boilerplate.remove_boilerplate(
        make_adversarial_corpus(spark, [case[0] for case in cases]), 3
    )
    expected = [(row[0], text, n_removed) for row, text, n_removed in cases]
    expected += [(doc_id, text, 0) for doc_id, text, _ in EDGE_CASE_ROWS]
    rows = cleaned_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in rows
    ) == Counter(expected)
    assert {(row.site, row["a.b"]) for row in rows} == {("extra", "extra")}


def test_removes_banners_and_preserves_mirrored_pages(spark):
    banner = prose(1, 60)
    page = "\n".join(prose(n, 48) for n in range(2, 6))
    mirrors = [f"{page}\nMirror {n}" for n in range(4)] + [prose(6)] * 4
    texts = [
        *mirrors,
        *(f"{banner}\n{prose(n, 24)}" for n in range(10, 14)),
        f"{page}\n{banner}",
    ]
    docs_df = documents(spark, [(n, text, f"site{n}") for n, text in enumerate(texts)])
    cleaned_df = boilerplate.remove_boilerplate(docs_df, 4, mirror_percent=80)
    expected = [*mirrors, *(prose(n, 24) for n in range(10, 14)), page]
    assert [row.text for row in sorted(cleaned_df.collect())] == expected


def test_preserves_mirrored_page_when_its_lines_are_quoted_elsewhere(spark):
    lines = [prose(n, 36) for n in range(3)]
    texts = ["\n".join(lines)] * 3 + [
        f"{lines[n % 3]}\n{prose(n)}" for n in range(10, 19)
    ]
    docs_df = documents(spark, [(n, text, f"site{n}") for n, text in enumerate(texts)])
    cleaned_df = boilerplate.remove_boilerplate(docs_df, 3, mirror_percent=80)
    expected = [*texts[:3], *map(prose, range(10, 19))]
    assert [row.text for row in sorted(cleaned_df.collect())] == expected


def test_empty_input_returns_empty_result(spark):
    assert boilerplate.remove_boilerplate(documents(spark, [])).collect() == []
