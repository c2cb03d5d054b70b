"""Tests for license detection on injected notices with varying offsets and line wrapping."""

import math
import random
import re

import pytest

from quarterbook.llm import licenses
from quarterbook.llm.license_templates import TEMPLATES, read_templates
from tests.helpers import executed_plans, read_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_adversarial_corpus,
    prose,
    words,
)

SAMPLE_NOTICES = {
    "Apache-2.0": "apache license",
    "CC-BY-NC-4.0": "cc by-nc",
    "GPL-3.0": "general public license",
    "LicenseRef-All-Rights-Reserved": "all rights reserved",
    "MIT": "mit license",
}


def make_templates(spark, pairs):
    return spark.createDataFrame(list(pairs), "license string, text string")


def shingles(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def find_best_window(text, template):
    """Return (start, end, containment) for the best template-scaled window of shingles, or None."""
    stride = 2 ** math.ceil(math.log2(max(len(template) * 0.625, 1)))
    template_set = set(template)
    matches = []
    for start in range(0, len(text), stride):
        hits = [
            i
            for i in range(start, min(start + 3 * stride, len(text)))
            if text[i] in template_set
        ]
        if (containment := len({text[i] for i in hits}) / len(template_set)) >= 0.8:
            matches.append((hits[0], hits[-1] + 3, containment))
    return min(
        matches,
        key=lambda match: (-match[2], match[1] - match[0], match[0]),
        default=None,
    )


def test_scans_sample_without_python_udfs(spark, sample_dir):
    with executed_plans(spark) as plans:
        rows = licenses.run_scan_licenses(spark, sample_dir).collect()
    assert plans and not re.search("Python|Arrow|Pandas|RDD|NestedLoop", "".join(plans))
    texts = {
        doc["doc_id"]: doc["text"].lower() for doc in read_rows(sample_dir, "documents")
    }
    assert {row.doc_id: row.licenses for row in rows} == {
        doc_id: ",".join(
            name for name, notice in SAMPLE_NOTICES.items() if notice in text
        )
        for doc_id, text in texts.items()
    }


def test_distinguishes_similar_templates(spark):
    wrapped = (text.upper().replace(" ", "\n * ") for _, text in TEMPLATES)
    rows = [
        (n, f"{prose(n, 12 + n)} {text} {prose(0)}") for n, text in enumerate(wrapped)
    ]
    scanned = sorted(licenses.find_licenses(documents(spark, rows)).collect())
    actual = [
        [(match.license, match.start) for match in row.license_matches]
        for row in scanned
    ]
    assert actual == [[(name, 12 + n)] for n, (name, _) in enumerate(TEMPLATES)]


def test_common_notice_variants_match_correct_license(spark):
    gnu = (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU {} Public License as published by the Free Software Foundation; either version "
        "{} of the License, or (at your option) any later version."
    )
    commons = "This work is licensed under a Creative Commons Attribution-{} 4.0 International"
    bsd = max((text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len)
    notices = [
        ("LGPL-3.0", gnu.format("Lesser General", 3)),
        ("LGPL-2.0", gnu.format("Library General", 2)),
        ("GPL-2.0", gnu.format("General", 2)),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
        (
            "GPL-3.0",
            "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C)",
        ),
        ("MIT-0", "# SPDX-License-Identifier: MIT-0"),
        ("BSD-3-Clause", "/* SPDX-License-Identifier: BSD-3-Clause */"),
        (
            "BSD-3-Clause",
            re.sub(r"\d\.", "*", bsd).replace("the copyright holder nor", "Acme nor"),
        ),
        ("CC-BY-NC-SA-4.0", commons.format("NonCommercial-ShareAlike")),
        ("CC-BY-NC-ND-4.0", commons.format("NonCommercial-NoDerivatives")),
    ]
    docs = documents(spark, enumerate(text for _, text in notices))
    result = licenses.find_licenses(docs).select("doc_id", "license_matches.license")
    assert [names for _, names in sorted(result.collect())] == [
        [name] for name, _ in notices
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_directory_of_similar_templates_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)

    def perturb_words(original, rate):
        return [
            word if rng.random() > rate else f"w{rng.randrange(99)}"
            for word in original
        ]

    base_texts = [words(size, size) for size in (4, 9, 20, 53, 130, 600)]
    texts = {f"L-{n}.0": perturb_words(base_texts[n % 6], 0.03) for n in range(24)}
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text("\n".join(text))
    notices = (perturb_words(text, rng.random() / 10) for text in [*texts.values()] * 3)
    rows = [
        (n, " ".join(words(n + 999, n) + notice + notice[: n % 9]))
        for n, notice in enumerate(notices)
    ]
    expected = [
        (doc_id, name, *match)
        for doc_id, text in rows
        for name, template in texts.items()
        if (match := find_best_window(shingles(text), shingles(" ".join(template))))
    ]
    assert 50 < len(expected) < 4 * len(rows)
    templates = read_templates(spark, str(tmp_path))
    with executed_plans(spark) as plans:
        matches = licenses.match_templates(documents(spark, rows), templates)
        fields = (
            f"match.{name}" for name in ("license", "start", "end", "containment")
        )
        assert sorted(matches.select("row_key.doc_id", *fields).collect()) == sorted(
            expected
        )
    assert not re.search(r"Broadcast|#\d+L INSET|Cartesian", "".join(plans))


def test_containment_threshold_applies_at_every_window_offset(spark):
    template = words(1, 52)
    rows = [
        (
            100 * n_words + offset,
            " ".join(words(2, offset) + template[:n_words] + words(offset + 3, 99)),
        )
        for n_words in (41, 42)
        for offset in range(70)
    ]
    custom_templates = make_templates(spark, [("own", " ".join(template))])
    scanned = licenses.find_licenses(documents(spark, rows), custom_templates)
    actual = {
        row.doc_id: row.license_matches
        for row in scanned.collect()
        if row.license_matches
    }
    assert actual == {
        4200 + offset: [(offset, offset + 42, "own", 0.8)] for offset in range(70)
    }


@pytest.mark.usefixtures("large_table_plans")
def test_scans_edge_case_rows_without_truncation(spark):
    extra_rows = [(None, prose(1, 240_000) + " Released under the MIT license")] * 2
    rows = licenses.find_licenses(make_adversarial_corpus(spark, extra_rows)).collect()
    actual = sorted(row.license_matches for row in rows)
    assert actual == [[]] * len(EDGE_CASE_ROWS) + [[(240_001, 240_005, "MIT", 1.0)]] * 2
    assert licenses.find_licenses(documents(spark, [])).collect() == []


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="under 3 words"):
        licenses.find_licenses(
            documents(spark, []), make_templates(spark, [("short", "two words")])
        )
