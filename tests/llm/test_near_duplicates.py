"""Test signatures against weighted Jaccard similarity and clusters against all-pairs comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizhours.llm import frames, near_duplicates, queries
from bizhours.llm.arrays import lengths_to_offsets, mix64
from bizhours.llm.darts import WeightedSets, compute_signatures
from bizhours.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)


def brute_force_clusters(texts: dict) -> dict:
    """Map each ID to the smallest ID in its connected component (edges have similarity >= 0.8)."""
    shingle_weights = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        shingle_weights[doc_id] = {
            shingle: 1 + math.log(count) for shingle, count in counts.items()
        }
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for shingle, doc_ids in inverted_index.items():
        for a, b in combinations(doc_ids, 2):
            overlaps[a, b] += min(
                shingle_weights[a][shingle], shingle_weights[b][shingle]
            )
    totals = {
        doc_id: sum(weights.values()) for doc_id, weights in shingle_weights.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for (a, b), overlap in overlaps.items():
        if (
            clusters[a] != clusters[b]
            and overlap / (totals[a] + totals[b] - overlap) > 0.8 - 1e-9
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                n: low if label == high else label for n, label in clusters.items()
            }
    return clusters


def apply_random_edits(words, seed, num_edits):
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return words


@pytest.mark.parametrize(
    "elements, scale", [(1, 1.0), (3, 40.0), (50, 0.05), (4000, 2.5)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, scale):
    rng = np.random.default_rng(elements)
    weights_a, weights_b = rng.uniform(0.05, 1, (2, elements)) * scale
    trials, signature_length = 60, 128
    keys = mix64(np.arange(trials * elements)).reshape(trials, elements)
    sets = WeightedSets(
        np.hstack([keys, keys]).ravel(),
        np.tile(np.append(weights_a, weights_b), trials),
        lengths_to_offsets(np.full(2 * trials, elements)),
    )
    signatures = compute_signatures(sets, signature_length)
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        expected, abs=0.02
    )


@pytest.mark.parametrize("block_bytes", [2 << 20, 20_000])
def test_clusters_match_brute_force(spark, block_bytes):
    base_doc = generate_random_words("base", 120)
    passage = generate_random_words("passage", 60)
    long_doc = generate_random_words("long", 60_000)
    groups = [
        [apply_random_edits(base_doc, n, 1 + n % 5) for n in range(150)],
        [passage + generate_random_words(n, n % 30) for n in range(1, 100)],
        [long_doc[8 * n : 8 * n + 100] for n in range(25)],
        [
            long_doc,
            apply_random_edits(long_doc, 1, 200),
            [word.upper() for word in base_doc],
            generate_random_words(0, 9) * 30,
        ],
        [
            generate_random_words(0, 9) * 2,
            generate_random_words(7, 14),
            generate_random_words(7, 12),
            generate_random_words(8, 13),
            generate_random_words(8, 11),
        ],
        [generate_random_words(f"clean{n}", 50) for n in range(50)] + [base_doc] * 40,
    ]
    texts = [
        " ".join(words) for group in groups for words in group
    ] + 2 * EDGE_CASE_TEXTS
    random.Random(0).shuffle(texts)
    rows_by_id = collect_by_doc_id(
        near_duplicate_classes(
            create_documents_df(spark, texts), block_bytes=block_bytes
        )
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    cluster_sizes = Counter(expected.values())
    assert {doc_id: tuple(row)[1:] for doc_id, row in rows_by_id.items()} == {
        doc_id: (label, cluster_sizes[label]) for doc_id, label in expected.items()
    }


def test_skips_comparing_documents_that_only_share_a_footer(spark, monkeypatch):
    compared_count = spark.sparkContext.accumulator(0)
    original_spanning_links = near_duplicates._spanning_links

    def spanning_links_spy(sets, classes, threshold):
        compared_count.add(len(classes))
        return original_spanning_links(sets, classes, threshold)

    monkeypatch.setattr(near_duplicates, "_spanning_links", spanning_links_spy)
    footer = generate_random_words("footer", 100)
    pages = [generate_random_words(n, 35) + footer for n in range(1500)]
    mostly_footer_pages = [
        generate_random_words(f"bare{n}", 8) + footer for n in range(3)
    ]
    docs_df = create_documents_df(
        spark, [" ".join(words) for words in pages + mostly_footer_pages]
    )
    duplicates_df = near_duplicate_classes(docs_df, block_bytes=50_000).filter(
        "class_size > 1"
    )
    assert_rows_equal(
        duplicates_df, [(len(pages) + n, len(pages), 3) for n in range(3)]
    )
    assert 0 < compared_count.value < 2 * len(pages)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    text = " ".join(generate_random_words(1, 80))
    rows = [
        (3, text),
        (3, text),
        (5, text + " more"),
        (None, text),
        (7, None),
        (8, ""),
        (9, "own"),
    ]
    docs_df = create_documents_df(spark, rows).select(
        F.lit("mine").alias("class_id"), "text", "doc_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [("mine", t, n) for n, t in [(3, text), (None, text), (7, None), (9, "own")]],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    rows_by_id = collect_by_doc_id(queries.near_duplicate_classes(spark, sample_dir))
    expected = brute_force_clusters({doc.doc_id: doc.text for doc in docs})
    assert {doc_id: row.class_id for doc_id, row in rows_by_id.items()} == expected
    assert sum(row.keep for row in rows_by_id.values()) == len(set(expected.values()))
