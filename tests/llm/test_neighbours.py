"""Test graph index construction and search against exact inner product search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizhours.llm import descent, neighbours, queries
from bizhours.llm.best_lists import TopKLists
from bizhours.llm.neighbours import GraphIndex
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = points @ points[ids == query_id][0]
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(results, ground_truth) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in results}
    return np.mean(
        [
            scores.get((q, v)) == pytest.approx(s, rel=1e-12)
            for q, _, v, s in ground_truth
        ]
    )


def spy_on_block_sizes(monkeypatch, module) -> list[list[int]]:
    """Patch `module.by_block` and return a list that records per-block vector counts per call."""
    block_sizes = []
    original_by_block = module.by_block

    def by_block_spy(df, num_blocks):
        if "vector" in df.columns:
            block_sizes.append(
                [n for _, n in df.groupBy("block").agg(F.count("vector")).collect()]
            )
        return original_by_block(df, num_blocks)

    monkeypatch.setattr(module, "by_block", by_block_spy)
    return block_sizes


def test_small_input_returns_all_candidates_and_skips_invalid_rows(spark):
    valid_vectors = {
        0: [1, 0],
        1: [2, 0],
        2: [2, 5],
        3: [-1, 0],
        4: [1, 0],
        5: [0, 1e30],
    }
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        (0, [1, 0]),
        (1, [3, 0]),
    ]
    vectors_df = create_df(spark, rows, SCHEMA).withColumns(
        {"vector": F.lit(1), "node": F.lit(2)}
    )
    assert_rows_equal(
        GraphIndex.build(vectors_df).search(vectors_df, 20),
        brute_force_neighbours(valid_vectors, valid_vectors, 20),
    )


def test_recall_with_clusters_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    points += rng.normal(scale=0.3, size=points.shape)
    points *= rng.uniform(0.7, 1, (3000, 1))
    points[::3] = 2 * points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")

    index = GraphIndex.build(vectors_df, degree=12)
    result_df = index.search_to_recall(queries_df, 10, beam=32)
    recall = compute_recall(
        collect_sorted_rows(result_df),
        brute_force_neighbours(vectors, range(0, 3000, 20), 10),
    )
    assert recall >= 0.92 and index.recall(queries_df, result_df, 10) == pytest.approx(
        recall
    )
    assert_rows_equal(
        result_df.filter("query_id = 0"), brute_force_neighbours(vectors, [0], 10)
    )


@pytest.mark.parametrize("graph_fits_a_block", [True, False])
def test_large_query_set_is_partitioned_into_blocks(
    spark, monkeypatch, graph_fits_a_block
):
    points = np.random.default_rng(1).normal(size=(1500, 4))
    vectors_df = create_df(spark, list(enumerate(points.tolist())), SCHEMA)
    index = GraphIndex.build(vectors_df.filter("vec_id < 6"))
    monkeypatch.setattr(
        descent, "BLOCK_BYTES", 1 << 18 if graph_fits_a_block else 1 << 20
    )
    monkeypatch.setattr(neighbours, "BLOCK_BYTES", 1 << 18 if graph_fits_a_block else 0)
    block_counts = []

    def by_block_spy(df, num_blocks):
        block_counts.append(num_blocks)
        return descent.by_block(df, num_blocks)

    monkeypatch.setattr(neighbours, "by_block", by_block_spy)
    result_df = index.search(vectors_df.filter("vec_id >= 6"), 1)
    nearest_ids = (points[6:] @ points[:6].T).argmax(axis=1).tolist()
    assert_rows_equal(
        result_df.select("query_id", "vec_id"), list(enumerate(nearest_ids, 6))
    )
    assert block_counts[0] >= 16


def test_build_shuffles_each_vector_once_and_splits_skewed_blocks(spark, monkeypatch):
    points = np.random.default_rng(2).normal(size=(2400, 8))
    points[:1200] = np.linspace(1, 2, 1200)[:, None] * np.eye(8)[0]
    monkeypatch.setattr(descent, "BLOCK_BYTES", 1 << 20)
    block_sizes = spy_on_block_sizes(monkeypatch, descent)
    index = GraphIndex.build(create_df(spark, list(enumerate(points.tolist())), SCHEMA))
    assert sum(map(sum, block_sizes)) == index.nodes.count() == 2400
    assert max(map(max, block_sizes)) < 600


def test_search_probes_only_shards_needed_for_target_recall(spark, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    points += rng.normal(scale=0.3, size=points.shape)
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, list(vectors.items()), SCHEMA)
    monkeypatch.setattr(descent, "BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr(neighbours, "_LEAST_REACH", 0)
    index = GraphIndex.build(vectors_df)

    block_sizes = spy_on_block_sizes(monkeypatch, neighbours)
    results = collect_sorted_rows(
        index.search_to_recall(vectors_df.filter("vec_id % 5 = 0"), 10)
    )
    assert (
        len(results) == 12000
        and compute_recall(
            results, brute_force_neighbours(vectors, range(0, 6000, 5), 10)
        )
        >= 0.9
    )
    assert sum(map(sum, block_sizes[::2])) < 1200 * len(index.cells.shard_sizes) / 2


def test_wide_beam_search_is_exact_across_shards_and_rounds(spark, monkeypatch):
    points = np.random.default_rng(4).integers(-3, 4, (900, 4)) * np.array(
        [1.0, 1, 1, -1]
    )
    vectors = {
        vec_id: point for vec_id, point in enumerate(points.tolist()) if any(point)
    }
    vectors_df = create_df(
        spark, list(vectors.items()), "vec_id long, embedding array<double>"
    )
    monkeypatch.setattr(descent, "BLOCK_BYTES", 1 << 17)
    monkeypatch.setattr(neighbours, "_LEAST_REACH", 0)
    index = GraphIndex.build(vectors_df)
    assert_rows_equal(
        index.search(vectors_df, 5), brute_force_neighbours(vectors, vectors, 5)
    )
    assert index.search(vectors_df, 100, reach=1).count() == 100 * len(vectors)


def test_top_k_lists_keep_highest_scoring_distinct_items():
    rng = np.random.default_rng(5)
    scores = rng.normal(size=(50, 40)).astype(np.float32)
    top_k = TopKLists(50, 40, 6)
    offered_mask = np.zeros(scores.shape, bool)
    for _ in range(4):
        previous_items = top_k.items().tolist()
        list_ids = rng.integers(50, size=200)
        items = rng.integers(40, size=200)
        offered_mask[list_ids, items] = True
        top_k.offer_pairs(list_ids, items, scores[list_ids, items])
        top_k.merge()
        expected = [
            [n for n in np.argsort(-row) if seen[n]][:6]
            for row, seen in zip(scores, offered_mask)
        ]
        assert top_k.items().tolist() == [
            row + [40] * (6 - len(row)) for row in expected
        ]
        new_items = [
            n for row, old in zip(expected, previous_items) for n in row if n not in old
        ]
        assert top_k.take_fresh(6)[1].tolist() == new_items


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    for rows in ([], [(0, [1.0])]):
        vectors_df = create_df(spark, rows, SCHEMA)
        assert GraphIndex.build(vectors_df).search_to_recall(vectors_df, 5).count() == 0


def test_query_meets_target_recall(spark, large_sample_dir):
    vectors_df = queries.read_table(spark, large_sample_dir, "embeddings")
    vectors = dict(vectors_df.select("vec_id", "embedding").collect())
    result_df = queries.nearest_neighbours(spark, large_sample_dir)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    results = collect_sorted_rows(result_df)
    ground_truth = brute_force_neighbours(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.95
    )
