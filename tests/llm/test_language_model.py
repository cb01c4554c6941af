"""Test PPM and the unigram baseline against dictionary-based reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bizhours.llm import queries, tallies
from bizhours.llm.language_model import (
    PpmModel,
    add_adaptive_scores,
    compute_unigram_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)


class ReferencePpm:
    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            for event in self.events(text):
                self.learn(*event)

    def learn(self, context, symbol):
        for start in range(self.order + 1):
            self.successors[context[start:]][symbol] += 1

    def events(self, text):
        padded = b"\xff" * self.order + (text or "").encode() + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context, symbol):
        prob, excluded = 1, set()
        for start in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.successors[context[start:]].items()
                if s not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
                if symbol in counts:
                    return prob
                excluded.update(counts)
        return prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def reference_adaptive_score(text, order):
    model, score = ReferencePpm([], order), 0
    for event in model.events(text):
        score += math.log10(model.probability(*event))
        model.learn(*event)
    return score


def reference_unigram_score(token_counts, text):
    tokens = [*(text or "").encode().lower().split(), None]
    total = token_counts.total()
    score = sum(
        math.log10((token_counts[t] + 1) / (total + len(token_counts) + 1))
        for t in tokens
    )
    return (
        len(tokens),
        sum(token in token_counts for token in tokens),
        total,
        pytest.approx(score),
    )


def count_words(texts):
    return Counter(
        t for text in texts for t in [*(text or "").encode().lower().split(), None]
    )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cabbage"], 2)
    for context in (b"ab", b"xa", b"xy", b"\xff\xff"):
        assert sum(
            model.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, broadcast", [(1, 0), (6, 300)])
def test_ppm_scores_match_reference_across_broadcast_limits(
    spark, monkeypatch, order, broadcast
):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_TOKENS", broadcast)
    train_texts = [
        " ".join(generate_random_words(n, 40, 50)) for n in range(20)
    ] + 2 * EDGE_CASE_TEXTS[:5]
    texts = [
        *train_texts[:3],
        *EDGE_CASE_TEXTS,
        "w1 ☃ W2",
        " ".join(generate_random_words("long", 20_000, 90)),
    ]
    scored_df = PpmModel.train(create_documents_df(spark, train_texts), order).score(
        create_documents_df(spark, texts)
    )
    reference_model = ReferencePpm(train_texts, order)
    assert {row.document.doc_id: row.score for row in scored_df.collect()} == {
        doc_id: pytest.approx(reference_model.score(text))
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("order", [1, 4, 6])
def test_adaptive_scores_match_reference(spark, order):
    texts = [
        "abracadabra",
        "abracadabra",
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words("long", 12_000, 900)),
    ]
    rows_by_id = collect_by_doc_id(
        add_adaptive_scores(create_documents_df(spark, texts), order)
    )
    assert [rows_by_id[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        [reference_adaptive_score(text, order) for text in texts]
    )


def test_adaptive_scoring_preserves_rows_and_compresses_repetitive_text(spark):
    rows = [
        (1, "buy now " * 200),
        (2, " ".join(generate_random_words(0, 400, 900))),
        (None, None),
        (None, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"score": F.lit("old"), "_0": F.lit(1)}
    )
    scored_df = add_adaptive_scores(docs_df)
    assert scored_df.columns == ["doc_id", "text", "_0", "score", "bits_per_byte"]
    assert scored_df.count() == len(rows)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_df.collect()}
    assert (
        bits_per_byte[1] < 0.2
        and bits_per_byte[2] > 2
        and bits_per_byte[None] == pytest.approx(8)
    )
    assert add_adaptive_scores(create_documents_df(spark, [])).count() == 0


def test_unigram_scores_handle_nulls_and_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_TOKENS", 2)
    train_texts = ["a A a b $END", "É é a", *EDGE_CASE_TEXTS]
    rows = [
        (1, "a b new"),
        (1, "a b new"),
        (1, " É\x0bb "),
        (None, "$END b"),
        (2, None),
    ]
    docs_df = create_documents_df(spark, rows).withColumns(
        {"document": F.lit(1), "token": F.lit(2)}
    )
    scored_rows = compute_unigram_scores(
        create_documents_df(spark, train_texts), docs_df
    ).collect()
    results = [(row.document.doc_id, *row[1:]) for row in scored_rows]
    assert len(results) == len(set(rows))
    for doc_id, text in rows:
        assert (
            doc_id,
            *reference_unigram_score(count_words(train_texts), text),
        ) in results


def test_empty_inputs(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, ["ab"])
    untrained_model = PpmModel.train(empty_df, 2)
    assert untrained_model.score(single_doc_df).first().bits_per_byte == pytest.approx(
        8
    )
    assert untrained_model.score(empty_df).count() == 0
    assert compute_unigram_scores(empty_df, single_doc_df).first()[1:] == (2, 0, 0, 0.0)


def test_query_fits_on_train_split_and_compresses_held_out_split(spark, sample_dir):
    texts = {
        d.doc_id: d.text
        for d in queries.read_table(spark, sample_dir, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    token_counts = count_words(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows_by_id = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id][1:6] == (
            doc_id in held_out_ids,
            *reference_unigram_score(token_counts, text),
        )
    assert (
        sum(rows_by_id[doc_id].bits_per_byte for doc_id in held_out_ids)
        / len(held_out_ids)
        < 3
    )
