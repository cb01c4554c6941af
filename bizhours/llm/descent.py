"""Build maximum inner product graphs with NN-descent (Dong, Charikar and Li, 2011) and search them.

Nodes that share a neighbour are likely to be neighbours. Each iteration compares every node's
forward and reverse neighbours pairwise and merges the better pairs into the top-k lists. Links
stay within a bounded-size shard, so each vector is shuffled once regardless of iteration count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from bizhours.llm.arrays import concat_ranges, run_starts
from bizhours.llm.best_lists import TopKLists, iter_chunks
from bizhours.llm.frames import release_unused_memory, store
from bizhours.llm.vectors import l2_normalize, to_matrix, pack_rows, rescale

BLOCK_BYTES = 128 << 20
_GRAPH_SCHEMA = "shard int, node long, vector binary, links binary"
_BYTES_PER_NEIGHBOUR = 40
_PIVOTS = 256
_PIVOTS_PER_VISIT = 8
_HOSTS = 512
_LONG_RANGE_LINKS = 4
_ENTRY_POINTS = 256
_NODES_PER_ENTRY_POINT = 16
_QUERIES_PER_TILE = 32


def build_graph(
    nodes: DataFrame, n_shards: int, dimension: int, degree: int = 32
) -> DataFrame:
    """Build a graph per shard, adding packed `links` to rows of `shard`, `node` and packed `vector`.

    A link is the index of its target among the shard's nodes, sorted by id.
    """

    def build_shard_graph(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = (
            pa.Table.from_batches(batches)
            .sort_by("node")
            .rename_columns({"block": "shard"})
        )
        points = rescale(to_matrix(table["vector"], dimension))
        release_unused_memory()
        links = _build_links(points, degree)
        for chunk in iter_chunks(len(table), table.nbytes // len(table)):
            yield from table[chunk].append_column(
                "links", pack_rows(links[chunk])
            ).to_batches()
        release_unused_memory()

    blocks = nodes.selectExpr("shard AS block", "node", "vector")
    return store(
        by_block(blocks, n_shards).applyInArrow(build_shard_graph, _GRAPH_SCHEMA)
    )


def shard_capacity(vector_bytes: int, degree: int) -> int:
    """Return the maximum number of nodes a task can index within `BLOCK_BYTES`."""
    return max(BLOCK_BYTES // (3 * vector_bytes + _BYTES_PER_NEIGHBOUR * degree), 1)


def link_dtype(size: int) -> np.dtype:
    """Return the dtype used for links in a shard of `size` nodes."""
    return np.min_scalar_type(size)


def by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group by `block`, one partition per block, since blocks are compute-heavy for their size."""
    return rows.repartitionById(n_blocks, "block").groupBy("block")


def greedy_search(
    points: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    beam: int,
    min_seeds: int,
) -> np.ndarray:
    """Beam search one shard and return each query's top `beam` nodes once all are expanded.

    Each query is seeded with at least `min_seeds` of the best random entry points and rejects
    nodes that score below its worst seed. Empty slots hold the sentinel `len(points)`.
    """
    size = len(points)
    query_ids = np.arange(len(queries))
    beams = TopKLists(len(queries), size, min(beam, size))
    entry_points = np.random.default_rng(0).permutation(size)
    entry_points = entry_points[
        : max(size // _NODES_PER_ENTRY_POINT, _ENTRY_POINTS, min_seeds)
    ]
    # Use enough seeds that about 3 * beam of the shard's nodes score above the worst one.
    n_seeds = max(3 * beam * len(entry_points) // size, min_seeds)
    thresholds = _push_top_candidates(
        queries, query_ids, points, entry_points, n_seeds, beams
    )
    if n_seeds < len(entry_points):
        beams.refuse_below(thresholds)

    while True:
        beams.merge()
        frontier_mask, frontier = beams.take_fresh(math.ceil(beam / 2))
        if not len(frontier):
            return beams.items()
        for sources, tile_query_ids in _iter_tiles(
            frontier, np.repeat(query_ids, frontier_mask.sum(axis=1))
        ):
            for chunk in iter_chunks(
                len(sources), links.shape[1] * max(points[0].nbytes, 256)
            ):
                neighbours = links[sources[chunk]]
                query_vectors = queries.take(tile_query_ids[chunk], axis=0)
                beams.offer(
                    tile_query_ids[chunk],
                    neighbours,
                    points.take(neighbours, axis=0) @ query_vectors.mT,
                )


def _push_top_candidates(
    queries, query_ids, points, candidate_ids, k: int, top_k: TopKLists
) -> np.ndarray:
    """Push each query's `k` best candidates into `top_k` and return each query's cutoff score."""
    candidates = points[candidate_ids].T
    thresholds = []
    kth = max(len(candidate_ids) - k, 0)
    for chunk in iter_chunks(
        len(query_ids), 8 * len(candidate_ids) + queries[0].nbytes
    ):
        scores = queries.take(query_ids[chunk], axis=0) @ candidates
        thresholds.append(np.partition(scores, kth)[:, kth].copy())
        idx = np.flatnonzero(scores >= thresholds[-1][:, None])
        top_k.offer_pairs(
            query_ids[chunk][idx // len(candidate_ids)],
            candidate_ids[idx % len(candidate_ids)],
            scores.take(idx),
        )
    return np.concatenate(thresholds)


def _iter_tiles(
    nodes: np.ndarray, query_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield nodes with a row of query ids each, so the queries share one neighbour vector lookup."""
    pairs = np.sort(nodes.astype(np.int64) << 32 | query_ids)
    nodes, query_ids = pairs >> 32, pairs & 0xFFFFFFFF
    positions = concat_ranges(0, np.diff(run_starts(nodes), append=len(nodes)))
    starts = np.flatnonzero(positions % _QUERIES_PER_TILE == 0)
    sizes = np.diff(starts, append=len(nodes))
    for size in np.unique(sizes):
        tile_starts = starts[sizes == size]
        yield nodes[tile_starts], query_ids[tile_starts[:, None] + np.arange(size)]


def _build_links(points: np.ndarray, degree: int, tolerance: float = 0.3) -> np.ndarray:
    """Run NN-descent and return one row of links per point.

    Iteration stops once the fraction of new neighbours is at most `tolerance`. A node's links are
    its `degree` neighbours, its `degree` best reverse neighbours, and a few long-range links from
    random cycles over all nodes, which keep distant clusters connected.
    """
    size, rng = len(points), np.random.default_rng(0)
    top_k = _init_neighbour_lists(points, degree, rng)
    while (fresh := top_k.take_fresh(degree)[0]).sum() > tolerance * (
        top_k.items() < size
    ).sum():
        # Sample reverse neighbours at random, giving priority to new ones.
        reverse = _reverse_neighbours(
            top_k.items(), rng.random(fresh.shape, np.float32) + fresh
        )
        neighbourhoods = _concat_and_pad(top_k, reverse)
        fresh = np.hstack([fresh, reverse.scores() >= 1])
        del reverse
        _local_join(points, neighbourhoods, fresh, top_k)

    long_links = np.empty((size, _LONG_RANGE_LINKS), link_dtype(size))
    for successors in long_links.T:
        cycle = rng.permutation(size)
        successors[cycle] = np.roll(cycle, 1)
    return np.hstack(
        [
            _concat_and_pad(top_k, _reverse_neighbours(top_k.items(), top_k.scores())),
            long_links,
        ]
    )


def _init_neighbour_lists(
    points: np.ndarray, degree: int, rng: np.random.Generator
) -> TopKLists:
    """Build the initial neighbour lists for NN-descent.

    Nodes are clustered around random pivots, then compared with samples of their nearest clusters.
    """
    size = len(points)
    n_pivots = min(math.ceil(size / degree), _PIVOTS)
    pivots = l2_normalize(points[rng.choice(size, n_pivots, replace=False)]).T
    nearest = np.empty((size, math.ceil(n_pivots / _PIVOTS_PER_VISIT)), np.uint16)
    for chunk in iter_chunks(size, 16 * n_pivots):
        nearest[chunk] = np.argsort(-points[chunk] @ pivots)[:, : nearest.shape[1]]

    top_k = TopKLists(size, size, degree, others_only=True)
    clusters = {
        pivot: np.flatnonzero(nearest[:, 0] == pivot)
        for pivot in np.unique(nearest[:, 0])
    }
    samples = {
        pivot: rng.permutation(cluster)[:_HOSTS] for pivot, cluster in clusters.items()
    }
    for pivot, cluster in clusters.items():
        _push_top_candidates(points, cluster, points, samples[pivot], degree + 1, top_k)
    for probed_pivots in np.split(nearest, [1, 4, 12], axis=1)[1:]:
        top_k.merge()
        for pivot, sample in samples.items():
            query_ids = np.flatnonzero(probed_pivots == pivot) // max(
                probed_pivots.shape[1], 1
            )
            for chunk in iter_chunks(
                len(query_ids), 8 * len(sample) + points[0].nbytes
            ):
                scores = points[sample] @ points.take(query_ids[chunk], axis=0).T
                top_k.offer(query_ids[None, chunk], sample[None], scores[None])
    top_k.merge()
    return _reverse_neighbours(top_k.items(), top_k.scores(), top_k)


def _reverse_neighbours(
    neighbours, scores, existing: TopKLists | None = None
) -> TopKLists:
    """Return each node's top-scoring reverse neighbours, merged into `existing` if given."""
    size, degree = neighbours.shape
    reverse = existing or TopKLists(size, size, degree)
    for chunk in iter_chunks(size, 64 * degree):
        is_valid = neighbours[chunk] < size
        nodes = np.flatnonzero(is_valid) // degree + chunk.start
        reverse.offer_pairs(neighbours[chunk][is_valid], nodes, scores[chunk][is_valid])
    reverse.merge()
    return reverse


def _concat_and_pad(*neighbour_lists: TopKLists) -> np.ndarray:
    """Concatenate each node's neighbour lists, padding empty slots with the node's own index."""
    neighbours = np.hstack([top_k.items() for top_k in neighbour_lists])
    nodes = np.arange(len(neighbours), dtype=link_dtype(len(neighbours)))
    return np.where(
        neighbours < len(neighbours), neighbours.astype(nodes.dtype), nodes[:, None]
    )


def _local_join(
    points: np.ndarray, neighbourhoods: np.ndarray, fresh: np.ndarray, top_k: TopKLists
):
    """Score all pairs within each neighbourhood and merge them into `top_k`."""
    width = neighbourhoods.shape[1]
    for chunk in iter_chunks(
        len(neighbourhoods), width * (2 * points[0].nbytes + 4 * width)
    ):
        neighbours = neighbourhoods[chunk]
        is_new = fresh[chunk]
        vectors = points.take(neighbours, axis=0)
        # Skip pairs of old neighbours, which were compared in an earlier iteration.
        pair_mask = None if is_new.all() else is_new[:, :, None] | is_new[:, None, :]
        top_k.offer(neighbours, neighbours, vectors @ vectors.mT, pair_mask)
    top_k.merge()
