"""Test automaton-based contamination detection against brute-force n-gram matching."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bizhours import scratch
from bizhours.llm import queries
from bizhours.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)


def items(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def tokenize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force_contamination(texts, benchmark, window):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for words in map(tokenize_words, texts):
        hit_positions, item_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [10**6, 400])
def test_find_contamination_matches_brute_force(spark, automaton_bytes):
    benchmark = [
        (n, " ".join(generate_random_words(-n, 2 + n, vocabulary=5)))
        for n in range(1, 13)
    ]
    benchmark += [(None, "WORD"), (20, None), (21, "?!"), (22, "🙂 end"), benchmark[0]]
    texts = [
        ", ".join(generate_random_words(n, n, vocabulary=5)).upper() for n in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(0, 50_000, vocabulary=5)),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        items(spark, benchmark),
        window=4,
        automaton_bytes=automaton_bytes,
    )
    rows = [
        (r.n_words, r.n_hit, r.item_ids)
        for _, r in sorted(collect_by_doc_id(result_df).items())
    ]
    assert rows == list(brute_force_contamination(texts, benchmark, 4))


def test_multiple_automata_leave_one_scratch_table(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: tmp_path.as_uri())
    benchmark_df = items(
        spark, [(item_id, f"answer {item_id}") for item_id in range(5)]
    )
    docs_df = create_documents_df(spark, ["answer 0 or answer 4"])
    result_df = find_contamination(docs_df, benchmark_df, automaton_bytes=1)
    assert result_df.first().item_ids == ["0", "4"]
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_span_offsets_refer_to_original_text(spark):
    qa_rows = [("q1", "What is the capital of Öz?", "Emerald City")]
    benchmark_df = create_df(
        spark, qa_rows, "item_id string, question string, answer string"
    )
    text = "Né 🙂 -- WHAT is   the capital, of Öz!! It's... emerald\ncity. emerald cityscape"
    result_df = find_contamination(
        create_documents_df(spark, ["é", text], 1), benchmark_df, ("question", "answer")
    )
    matched_texts = [
        text[span.start : span.end]
        for span in collect_by_doc_id(result_df)[1].hit_spans
    ]
    assert matched_texts == ["WHAT is   the capital, of Öz", "emerald\ncity"]


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = create_documents_df(spark, ["a b", "a b", "a b"], partitions=1)
    assert drop_contaminated(docs_df, items(spark, [(1, "b a")])).count() == 3


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    rows = [
        (1, "a secret answer"),
        (2, "clean"),
        (2, "clean"),
        (None, None),
        (None, "Secret"),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"n_hit": F.lit(7), "document": F.lit("d")}
    )
    clean_df = drop_contaminated(docs_df, items(spark, [(1, "secret")]))
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [(2, "clean", 7, "d"), (2, "clean", 7, "d"), (None, None, 7, "d")]
    )


def test_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), items(spark, [(1, "a")])
        ).count()
        == 0
    )
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    assert drop_contaminated(docs_df, items(spark, [])).count() == len(EDGE_CASE_TEXTS)


def test_query_matches_brute_force(spark, sample_dir):
    docs, benchmark = (
        queries.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    rows_by_id = collect_by_doc_id(queries.benchmark_contamination(spark, sample_dir))
    for doc, (n_words, n_hit, item_ids) in zip(
        docs, brute_force_contamination([d.text for d in docs], benchmark, 10)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert tuple(rows_by_id[doc.doc_id])[1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows_by_id.values())
