"""Tests for the toxicity classifier chain on held-out texts. The category keywords are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizhours.llm import queries, toxicity
from bizhours.llm.toxicity import ClassifierChain
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus():
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.15
        keywords = is_insult * ["grobnik", "snarf"] + is_threat * [
            "krumpet",
            f"thwackle{doc_id}",
        ]
        texts.append(" ".join(generate_random_words(doc_id, 40, 300) + keywords))
        labels.append(
            (doc_id, int(is_insult), int(is_threat), int(is_insult or is_threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    texts, labels = corpus
    edge_case_labels = [
        (None, 1, 1, 1),
        (600, None, None, None),
        (10**6, 1, 1, 1),
        labels[0],
    ]
    train_labels = create_df(spark, labels[:600] + edge_case_labels, LABELS_SCHEMA)
    return ClassifierChain.train(
        create_documents_df(spark, texts), train_labels, CATEGORIES
    )


def test_held_out_predictions_match_labels_for_every_category(spark, corpus, chain):
    texts, labels = corpus
    predictions = collect_by_doc_id(chain.predict(create_documents_df(spark, texts)))
    assert [
        (n, *(int(p >= 0.5) for p in predictions[n][2:])) for n in range(600, 900)
    ] == labels[600:]


def test_later_models_use_earlier_probabilities(chain):
    assert (chain.models[-1].weights[-2:] > 0).all()


def test_memorised_labels_do_not_leak_into_later_models(spark, monkeypatch):
    rng, fit_calls = random.Random(1), []
    labels = [(doc_id, *3 * [rng.randrange(2)]) for doc_id in range(400)]
    original_fit = toxicity.LogisticModel.fit
    monkeypatch.setattr(
        toxicity.LogisticModel,
        "fit",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    docs = create_documents_df(
        spark,
        [" ".join(generate_random_words(doc_id, 30, 600)) for doc_id in range(400)],
    )
    overfit_chain = ClassifierChain.train(
        docs, create_df(spark, labels, LABELS_SCHEMA), CATEGORIES[:2]
    )
    features, inputs, targets, _ = fit_calls[-1]
    in_sample_probs = overfit_chain.models[0].probabilities(features, inputs[:, :1])
    assert abs(np.corrcoef(inputs[:, 1], targets)[0, 1]) < 0.2
    assert np.corrcoef(in_sample_probs, targets)[0, 1] > 0.7


def test_learns_rare_keywords_alongside_many_common_ones(spark):
    common = [" ".join(f"c{20 * n + k}" for k in range(20)) for n in range(75)]
    rare = [[f"r{5 * n + k}" for k in range(5)] for n in range(20)]
    suffixes = 6 * common + 2 * [" ".join(words) for words in rare] + 1000 * [""]
    texts = [
        " ".join([*generate_random_words(doc_id, 30, 300), suffix])
        for doc_id, suffix in enumerate(suffixes)
    ]
    labels = create_df(
        spark,
        [(n, 0, 0, int(bool(suffix))) for n, suffix in enumerate(suffixes)],
        LABELS_SCHEMA,
    )
    model = ClassifierChain.train(create_documents_df(spark, texts), labels, ["toxic"])

    unseen = [
        " ".join(generate_random_words(5000 + n, 30, 300) + suffix)
        for n, suffix in enumerate(rare + 20 * [[]])
    ]
    assert sorted(
        collect_by_doc_id(model.drop(create_documents_df(spark, unseen), "toxic"))
    ) == list(range(20, 40))


def test_sample_respects_limits_and_weights_restore_class_proportions(spark, corpus):
    texts, labels = corpus
    tables = create_documents_df(spark, texts), create_df(spark, labels, LABELS_SCHEMA)
    sample = toxicity._sample(*tables, CATEGORIES, rows=100, size=9000)
    assert 30 < len(sample) <= 100 and sum(map(len, sample["text"].to_pylist())) <= 9000
    weights, is_toxic = (sample[name].to_numpy() for name in ("weight", "label_2"))
    assert weights[is_toxic].sum() == pytest.approx(sum(row[3] for row in labels))


def test_drop_scores_full_text_and_preserves_clean_rows(spark, chain):
    clean = [(None, text) for text in 2 * EDGE_CASE_TEXTS]
    toxic_ending = " ".join(
        generate_random_words(0, 100_000, 300) + ["grobnik", "snarf"] * 3000
    )
    docs = create_documents_df(spark, [*clean, (1, toxic_ending)]).withColumn(
        "p_toxic", F.lit("mine")
    )
    assert_rows_equal(chain.drop(docs, "toxic"), [(*row, "mine") for row in clean])


def test_chain_trained_without_labels_drops_nothing(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    untrained = ClassifierChain.train(
        docs, create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert untrained.drop(docs, "toxic").count() == len(EDGE_CASE_TEXTS)
    assert untrained.predict(docs.limit(0)).count() == 0


def test_held_out_precision_and_recall_on_sample_data(spark, large_sample_dir):
    docs, labels = (
        queries.read_table(spark, large_sample_dir, t) for t in ("documents", "labels")
    )
    is_held_out = queries.is_held_out("doc_id")
    model = ClassifierChain.train(docs, labels.where(~is_held_out), queries.LABEL_CHAIN)
    predictions = (
        model.predict(docs.join(labels.where(is_held_out), "doc_id"))
        .drop("text")
        .toPandas()
    )
    is_flagged = predictions.p_toxic >= toxicity.REJECT_THRESHOLD
    is_toxic = predictions.toxic == 1
    assert is_toxic[is_flagged].mean() >= 0.95 and is_flagged[is_toxic].mean() >= 0.85
