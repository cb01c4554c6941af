"""Test patience alignment and detection of licenses embedded in synthetic text."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bizhours.llm import license_texts, queries
from bizhours.llm.licenses import scan_licenses
from bizhours.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)

WORDS_STRATEGY = st.lists(st.integers(0, 6), max_size=14)


def collect_licenses(spark, texts, **options):
    rows_by_id = collect_by_doc_id(
        scan_licenses(create_documents_df(spark, texts), **options)
    )
    return [rows_by_id[doc_id].licenses for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    candidates = [
        c
        for size in range(9)
        for c in combinations(values, size)
        if list(c) == sorted(c)
    ]
    assert tuple(subsequence) in candidates and len(subsequence) == len(candidates[-1])


@settings(deadline=None, database=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_align_returns_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_repeated_words_become_anchors_within_gaps():
    pairs = align("x the y A z the w".split(), "the A q the".split())
    assert pairs == [(1, 0), (3, 1), (5, 3)]


def test_detects_every_template_within_surrounding_text(spark):
    context = "The license of the software is in 2 parts, é. "
    texts = [
        f"{context}{template.text.strip()}\n{context}"
        for template in license_texts.TEMPLATES
    ]
    for template, matches in zip(
        license_texts.TEMPLATES, collect_licenses(spark, texts)
    ):
        assert [match[:3] for match in matches] == [
            (template.license, 1.0, len(context))
        ]


def test_coverage_reflects_edits_and_all_occurrences_are_detected(spark):
    words = license_texts.MIT.split()
    edited_text = "\n * ".join(
        "changed" if i % 10 == 5 else word for i, word in enumerate(words)
    )
    filler = " the ".join(generate_random_words(1, 50_000))
    texts = [edited_text, " ".join(words[:80]), " ".join(words[::-1])]
    texts.append(filler + license_texts.ISC * 3 + filler)
    edited_matches, truncated_matches, reversed_matches, repeated_matches = (
        collect_licenses(spark, texts)
    )
    assert [match[:2] for match in edited_matches] == [
        ("MIT", pytest.approx(0.9, abs=0.02))
    ]
    assert truncated_matches == reversed_matches == []
    assert [texts[3][m.start : m.end] for m in repeated_matches] == 3 * [
        license_texts.ISC.strip("\n.")
    ]


def test_distinguishes_notices_by_name_and_version(spark):
    cases = {
        "Licensed under CC BY-NC 4.0. All rights reserved.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "under the terms of the GNU General Public License version 2": ["GPL-2.0"],
        "under the MIT License or under the Apache License, Version 2.0": [
            "MIT",
            "Apache-2.0",
        ],
        license_texts.GNU_HEADER.format(
            name="GNU Library General Public License", version=2
        ): ["LGPL-2.0"],
        "under the terms of the GNU Free Documentation License, Version 1.3": [
            "GFDL-1.3"
        ],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0 OR MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */": ["GPL-2.0 OR MIT"],
        "# SPDX-License-Identifier: Unlicense": ["Unlicense"],
        "Mozilla Public License Version 2.0\n1. Definitions\n1.1. Contributor": [],
        "She studied under a professor, and later at MIT got her license": [],
    }
    license_ids = [
        [match.license for match in matches]
        for matches in collect_licenses(spark, list(cases))
    ]
    assert license_ids == list(cases.values())


def test_handles_edge_case_rows_and_custom_templates(spark):
    custom_templates = [
        license_texts.Template("Own", "Word!"),
        license_texts.Template("Empty", ""),
    ]
    assert list(
        map(len, collect_licenses(spark, EDGE_CASE_TEXTS, templates=custom_templates))
    ) == [0, 0, 0, 1, 0, 0]
    docs_df = create_documents_df(
        spark, 2 * [(None, "all rights reserved")]
    ).withColumn("licenses", F.lit(1))
    assert scan_licenses(docs_df).filter("size(licenses) = 1").count() == 2
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_distinguishes_license_revisions_loaded_from_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        license_texts.read_templates(str(tmp_path))
    base_words = generate_random_words("terms", 3000, vocabulary=700)
    texts = [
        " ".join(base_words),
        " ".join(
            base_words[:1500] + generate_random_words("clause", 90) + base_words[1500:]
        ),
    ]
    for license_id, text in zip(("Own-1.0", "Own-1.1"), texts):
        (tmp_path / f"{license_id}.txt").write_text(text)
    matches_per_doc = collect_licenses(
        spark, texts, templates=license_texts.read_templates(str(tmp_path))
    )
    assert [[m[:2] for m in matches] for matches in matches_per_doc] == [
        [("Own-1.0", 1.0)],
        [("Own-1.1", 1.0)],
    ]


def test_query_matches_substring_search(spark, sample_dir):
    phrases = {"MIT": "under the MIT License", "CC-BY-NC-4.0": "under CC BY-NC 4.0"}
    rows_by_id = collect_by_doc_id(queries.license_matches(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        for license_id, phrase in phrases.items():
            assert (license_id in rows_by_id[doc.doc_id].licenses.split(",")) == (
                phrase in doc.text
            )
