"""Compare passage deduplication with a brute-force reference that indexes every sliding window."""

import hashlib

import pytest
from pyspark.sql import functions as F

from bizhours.llm import queries
from bizhours.llm.repeats import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)


def deduplicate_brute_force(rows, window):
    """Map each (doc_id, text) to its original word count and the words left after deduplication."""
    words_by_row = {row: (row[1] or "").encode().split() for row in rows}
    occurrences = [
        (tuple(words[start : start + window]), row, start)
        for row, words in words_by_row.items()
        if row[0] is not None
        for start in range(len(words) - window + 1)
    ]
    first_seen = {}
    removed = {row: set() for row in rows}
    for words, row, start in sorted(
        occurrences, key=lambda occurrence: (occurrence[1][0], occurrence[2])
    ):
        if first_seen.setdefault(words, (row[0], start)) < (row[0], start):
            removed[row].update(range(start, start + window))
    return {
        row: (
            len(words),
            [word for n, word in enumerate(words) if n not in removed[row]],
        )
        for row, words in words_by_row.items()
    }


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeats(
        create_documents_df(spark, rows), window, **options
    ).collect()
    expected = deduplicate_brute_force(rows, window)
    assert len(result) == len(rows)
    for row in result:
        word_count, kept_words = expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed) == (
            word_count,
            word_count - len(kept_words),
        )
        assert row.kept_text.encode().split() == kept_words


@pytest.mark.parametrize("window, vocabulary", [(1, 400), (4, 6), (11, 2)])
def test_matches_brute_force_on_random_texts(spark, window, vocabulary):
    texts = [
        " ".join(generate_random_words(n, 5 * n, vocabulary)) for n in range(40)
    ] + 2 * EDGE_CASE_TEXTS
    rows = [((n * 37) % 101 - 50, text) for n, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows, window, bucket_bytes=2000)


def test_handles_duplicates_frequent_passages_and_long_texts(spark):
    passage = generate_random_words("passage", 70)
    long_doc = generate_random_words("long", 40_000)
    texts = [
        generate_random_words(n, 30)
        + passage[n % 9 :]
        + generate_random_words(-n, n % 25)
        for n in range(1, 300)
    ]
    texts += [
        long_doc,
        long_doc,
        long_doc[:500] + ["edit"] + long_doc[500:],
        ["again"] * 20_000,
        passage[:19],
    ]
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), 20, bucket_bytes=50_000
    )


def test_handles_null_and_duplicate_ids(spark):
    words = generate_random_words(1, 60)
    text = " ".join(words)
    variant_a, variant_b = (
        " ".join(words[:n] + ["edit"] + words[n + 1 :]) for n in (10, 40)
    )
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, variant_a),
        (2, variant_b),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 5)


def test_preserves_whitespace_and_reports_original_offsets(spark):
    docs = create_documents_df(spark, ["a b c", "É\n\na  b\tc, a b\nc Z"])
    docs = docs.withColumns({"n_words": F.lit("old"), "origin": F.lit("mine")})
    row = collect_by_doc_id(remove_repeats(docs, window=3))[1]
    assert (row.kept_text, row.n_words, row.origin) == ("É\n\na  b\tc,  Z", 8, "mine")
    assert [tuple(span) for span in row.removed_spans] == [(4, 3, 11, 16)]


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = collect_by_doc_id(queries.repeated_passages(spark, sample_dir))
    for (doc_id, _), (word_count, kept_words) in deduplicate_brute_force(
        rows, 20
    ).items():
        digest = hashlib.sha256(b" ".join(kept_words)).hexdigest()
        assert tuple(result[doc_id])[1:] == (
            word_count,
            word_count - len(kept_words),
            digest,
        )
