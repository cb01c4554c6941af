"""Tests for PII and sensitive term detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from bizhours.llm import personal_data, queries
from bizhours.llm.personal_data import RedactionPolicy, find_personal_data, sanitise
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, create_documents_df

FILLER = (
    "the doctor and a nurse write to us about the medicine for her or him today " * 40
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def find_reference_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"0 . - + @ ( a é 🙂 _ 25 256 0000000000007 a@b.c 1.2.3.4".split(),
        " ",
        "\n",
    ]
    fragments += ["4111 1111-1111 1111", "+1 (555) 010-0199", "000000000000"]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    docs = create_documents_df(spark, texts).withColumns(
        {"spans": F.lit(1), "key": F.lit(2)}
    )
    result = find_personal_data(docs)
    assert result.columns == ["doc_id", "text", "key", "spans"]
    for doc_id, row in collect_by_doc_id(result).items():
        assert [
            span[:3] for span in row.spans if span.kind != "term"
        ] == find_reference_identifiers(texts[doc_id])


def test_sanitise_preserves_rows_columns_and_non_sensitive_text(spark):
    long_text = "a" * 300_000 + " " + "1-" * 150_000
    cases = [
        (1, FILLER, FILLER),
        (2, "🙂 write to jo@example.org﻿ today", "🙂 write to [EMAIL]﻿ today"),
        *2
        * [
            (
                3,
                "Quillfeather 10.0.0.1 or QUILLFEATHER",
                "[REDACTED] [IP] or [REDACTED]",
            )
        ],
        (3, "us: +4222222222222.", "us: [PHONE]."),
        (None, "10.0.0.1 " * 20_000, "[IP] " * 20_000),
        (4, long_text, long_text),
        (5, None, None),
        (6, "", ""),
    ]
    conflicting_columns = {name: F.lit(name) for name in ("spans", "row", "key")}
    docs = create_documents_df(spark, [case[:2] for case in cases]).withColumns(
        conflicting_columns
    )
    result = sanitise(docs)
    assert result.columns == docs.columns
    assert_rows_equal(
        result,
        [(doc_id, expected, *conflicting_columns) for doc_id, _, expected in cases],
    )


def test_context_window_extends_past_other_matches_up_to_its_length(spark):
    card = "4111 1111 1111 1111"
    gap = " in 2019 a ".ljust(94)
    cases = [
        2 * (FILLER + "in 2019 " * 40,),
        (
            f"Zarv in 2019 a {card} in 2019 Plomb",
            "[REDACTED] in 2019 a [CARD] in 2019 [REDACTED]",
        ),
        (f"Wendra{gap}{card}{gap}Oskelt", f"[REDACTED]{gap}[CARD]{gap}[REDACTED]"),
        (f"Hurnick{gap}{card}{gap}Trelmop", f"Hurnick{gap}[CARD]{gap}Trelmop"),
    ]
    result = sanitise(create_documents_df(spark, [text for text, _ in cases]))
    assert_rows_equal(
        result, [(doc_id, expected) for doc_id, (_, expected) in enumerate(cases)]
    )


def test_context_words_are_counted_once_per_entity(spark):
    rng = random.Random(2)
    fragments = ["1.2.3.4", "5.6.7.8", "999.1.1.1", "é🙂", "word", "\ufeff", *5 * [" "]]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(50)]
    expected = set()
    for doc_id, text in enumerate(texts):
        for start, end in (
            span[1:] for span in find_reference_identifiers(text) if span[0] == "ip"
        ):
            expected |= {
                (doc_id, f"ip{text[start:end]}", word[0], word.start())
                for word in re.finditer(r"\w+", text)
                if (start - 30 <= word.start() and word.end() < start)
                or (end < word.start() and word.end() <= end + 30)
            }
    keyed_docs = create_documents_df(spark, texts).toDF("key", "text")
    mentions = personal_data._find_mentions(keyed_docs, RedactionPolicy()).filter(
        "kind = 'ip'"
    )
    contexts = personal_data._extract_contexts(keyed_docs, mentions, 30)
    assert_rows_equal(
        contexts.select("key", "entity", F.explode("words")),
        [row[:3] for row in expected],
    )


def test_terms_are_generalised_when_safe_and_redacted_otherwise(spark):
    texts = [
        "the doctor and Ada Lark write about zolprex and harp",
        "harp for ada lark or zolprex today",
        "a nurse about Ada Lark and zolprex once",
        "zolprex for her and Ada Larkin",
        FILLER,
    ]
    taxonomy_rows = [
        ("zolprex", "medicine"),
        ("harp", "instrument"),
        (None, "x"),
        ("once", None),
    ]
    taxonomy = create_df(spark, taxonomy_rows, "term string, broader string")
    policy = RedactionPolicy(
        ["Ada Lark"], strictness=1.5, min_texts=2, taxonomy=taxonomy, everywhere=True
    )
    result = collect_by_doc_id(sanitise(create_documents_df(spark, texts), policy))
    assert [result[doc_id].text for doc_id in range(5)] == [
        "the doctor and [NAME] write about medicine and [REDACTED]",
        "[REDACTED] for [NAME] or medicine today",
        "a nurse about [NAME] and medicine once",
        "medicine for her and Ada Larkin",
        FILLER,
    ]


def test_sanitise_handles_empty_input(spark):
    assert sanitise(create_documents_df(spark, [])).count() == 0


def test_query_adds_terms_only_to_documents_with_identifiers(spark, sample_dir):
    result = collect_by_doc_id(queries.personal_data_spans(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        row, base_spans = result[doc.doc_id], find_reference_identifiers(doc.text)
        formatted_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", row.spans) == formatted_spans
        assert base_spans or not row.spans
    assert any(row.n_term for row in result.values())
