"""Approximate nearest neighbours by inner product: greedy search of NN-descent graphs.

Vectors are partitioned by direction into shards of bounded size, each with its own graph. Queries
are routed to their nearest shards, each shard's graph is searched, and the results are merged.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from bizhours.llm.arrays import lengths_to_offsets, mix64, lengths_to_row_indices
from bizhours.llm.best_lists import iter_chunks
from bizhours.llm.cells import Cells
from bizhours.llm.descent import (
    BLOCK_BYTES,
    build_graph,
    by_block,
    greedy_search,
    link_dtype,
    shard_capacity,
)
from bizhours.llm.frames import map_batches, release_unused_memory, slice_batches, store
from bizhours.llm.vectors import to_matrix, pack_rows, rescale, unpack_rows
from bizhours.operators.grouping import first_per_group, top_per_group
from bizhours.operators.skew import salted_join
from bizhours.scratch import release

_LOG = logging.getLogger(__name__)
_RECALL_QUERIES = 200
_LEAST_REACH = 1 << 16
_MIN_BLOCK_QUERIES = 64
_BYTES_PER_BEAM_SLOT = 32
_SEARCH_RESULT_SCHEMA = "query_id long, node long, score double, ahead long"


@dataclass(frozen=True)
class GraphIndex:
    """Graph index with one `node` per distinct `vector`, and its `shard`, `links` and `vec_id`s."""

    nodes: DataFrame
    members: DataFrame
    cells: Cells
    dimension: int
    vector_bytes: int

    @classmethod
    def build(cls, embeddings: DataFrame, degree: int = 32) -> "GraphIndex":
        """Build an index from a DataFrame with `vec_id` and `embedding` columns.

        Rows are dropped if the id is null, or if the vector is null, zero, not of the most common
        length, or has a null or non-finite component. For duplicate ids, the smallest vector is
        kept. Identical vectors share one node, so duplicates cannot displace other neighbours.
        """
        lengths = (
            _filter_valid_embeddings(embeddings)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = lengths.orderBy(F.desc("count"), "length").first()
        dimension = most_common.length if most_common else 1
        nodes, members = _deduplicate_vectors(_deduplicate_by_id(embeddings, dimension))

        vector_bytes = _bytes(embeddings, dimension)
        distinct = nodes.drop("copies")
        cells = Cells.fit(
            distinct, dimension, vector_bytes, shard_capacity(vector_bytes, degree)
        )
        graph = build_graph(
            cells.assign(distinct), len(cells.shard_sizes), dimension, degree
        )
        release(nodes)
        return cls(graph, members, cells, dimension, vector_bytes)

    def search(
        self, queries: DataFrame, k: int, beam: int = 128, reach: float = math.inf
    ) -> DataFrame:
        """Return each query's approximate `k` nearest neighbours, excluding its own id.

        `queries` has `vec_id` and `embedding` columns, and is validated and deduplicated like the
        indexed rows. Output columns are `query_id`, a 1-based `rank`, `vec_id` and `score`, the
        exact inner product in double precision. Ties are broken by ascending id. A query probes
        its nearest cells until they cover `reach` nodes. In each shard it keeps the top `beam`
        nodes and expands their neighbours until no new node enters the beam.
        """
        valid_queries = store(self._screened(queries))
        top_nodes = self._best_nodes(valid_queries, k + 1, beam, reach)
        results = store(self._rows_of(top_nodes, k).drop("ahead"))
        release(valid_queries, top_nodes)
        return results

    def search_to_recall(
        self, queries: DataFrame, k: int, min_recall: float = 0.92, beam: int = 128
    ) -> DataFrame:
        """Run `search` with `beam` and `reach` tuned for a sampled recall of at least `min_recall`.

        The sample is searched across all cells first, doubling the beam width until the target is
        met. All queries then run with the `reach` that the sample required, plus a margin.
        """
        sample = self._sample(queries)
        ground_truth = self._truth(sample, k)
        while True:
            top_nodes = self._best_nodes(sample, k + 1, beam, math.inf)
            n_expected, hits = _find_recall_hits(
                ground_truth, self._rows_of(top_nodes, k)
            )
            nodes_ahead = np.sort(hits.select("ahead").toArrow()["ahead"].to_numpy())
            release(top_nodes)
            if len(nodes_ahead) >= min_recall * n_expected:
                break
            if beam >= self.cells.sizes.max():
                raise RuntimeError(
                    f"recall stays at {len(nodes_ahead) / n_expected:.3f}"
                )
            beam *= 2

        # Add a safety margin for queries outside the sample.
        target_hits = math.ceil((min_recall + (1 - min_recall) / 8) * n_expected)
        reach = int(nodes_ahead[:target_hits].max(initial=_LEAST_REACH)) + 1
        recall = (nodes_ahead < reach).sum() / n_expected if n_expected else 1
        _LOG.info(
            "recall at %d is %.3f with a beam of %d, reaching %d",
            k,
            recall,
            beam,
            reach,
        )
        release(sample, ground_truth)
        return self.search(queries, k, beam, reach)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Estimate recall@k of `results` against a brute-force search for 200 sampled queries.

        A row that ties with the last true neighbour counts as a hit.
        """
        sample = self._sample(queries)
        ground_truth = self._truth(sample, k)
        n_expected, hits = _find_recall_hits(ground_truth, results)
        recall_at_k = hits.count() / n_expected if n_expected else 1.0
        release(sample, ground_truth)
        return recall_at_k

    def _sample(self, queries: DataFrame) -> DataFrame:
        hash_ordered = self._screened(queries).orderBy(F.xxhash64("query_id", F.lit(1)))
        return store(hash_ordered.limit(_RECALL_QUERIES))

    def _truth(self, sample: DataFrame, k: int) -> DataFrame:
        """Compute each query's neighbour count (`due`) and lowest score (`last`) by brute force."""
        score_fn = partial(_top_k_per_slice, sample.toArrow(), self.dimension, k + 1)
        nodes = self.nodes.select("node", "vector")
        scored = map_batches(nodes, score_fn, "query_id long, node long, score double")
        top_nodes = store(_top_k_per_query(scored, k + 1))
        agg_exprs = F.expr("count(*) AS due"), F.expr("min(score) AS last")
        ground_truth = store(
            self._rows_of(top_nodes, k).groupBy("query_id").agg(*agg_exprs)
        )
        release(top_nodes)
        return ground_truth

    def _rows_of(self, best: DataFrame, k: int) -> DataFrame:
        """Expand each query's top nodes into its top `k` rows, excluding its own id.

        A node's id is its smallest `vec_id`, so the top k + 1 nodes always contain those rows.
        """
        top_members = top_per_group(self.members, ["node"], ["vec_id"], k + 1).drop(
            "place"
        )
        candidates = salted_join(best, top_members, ["node"]).filter(
            "vec_id != query_id"
        )
        ranked = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
        metric_cols = best.drop("query_id", "node", "place").columns
        return ranked.selectExpr("query_id", "place AS rank", "vec_id", *metric_cols)

    def _screened(self, queries: DataFrame) -> DataFrame:
        return _deduplicate_by_id(queries, self.dimension).toDF("query_id", "vector")

    def _best_nodes(
        self, queries: DataFrame, count: int, beam: int, reach: float
    ) -> DataFrame:
        """Return each query's top `count` nodes, with the node count of nearer cells as `ahead`.

        A block is one shard and a subset of the queries routed to it. Blocks run in waves that
        release their shuffle files, so disk usage does not grow with the number of shard visits.
        """
        spark = queries.sparkSession
        beam = max(beam, count)
        reach = max(reach, count)
        parts, waves = self._blocks(queries, beam, reach)
        shards = lengths_to_row_indices(parts)
        search_fn = partial(_search_shard, self.dimension, count, beam)
        best = store(
            spark.createDataFrame([], f"{_SEARCH_RESULT_SCHEMA}, place int").limit(0)
        )
        for wave in waves:
            thresholds = best.filter(f"place = {count}").selectExpr(
                "query_id", "score AS floor"
            )
            routed_queries = map_batches(
                queries.join(thresholds, "query_id", "left"),
                partial(_route_queries, self.cells, reach, parts, wave),
                "query_id long, vector binary, floor double, ahead long, block int",
            )
            shard_blocks = pa.table({"shard": shards[wave], "block": wave - wave[0]})
            blocks = F.broadcast(
                spark.createDataFrame(shard_blocks, "shard int, block int")
            )
            in_wave = F.col("shard").between(
                int(shards[wave[0]]), int(shards[wave[-1]])
            )
            graphs = self.nodes.filter(in_wave).join(blocks, "shard")
            cogrouped = by_block(routed_queries, len(wave)).cogroup(
                by_block(graphs, len(wave))
            )
            results = cogrouped.applyInArrow(
                lambda block_queries, graph: search_fn(block_queries, graph),
                _SEARCH_RESULT_SCHEMA,
            )
            previous = best
            best = store(_top_k_per_query(results.union(best.drop("place")), count))
            release(previous)
        return best

    def _blocks(
        self, queries: DataFrame, beam: int, reach: float
    ) -> tuple[np.ndarray, list]:
        """Return the block count per shard, and waves that each shuffle about the index's size."""
        sizes = self.cells.shard_sizes
        node_bytes = 2 * self.vector_bytes
        count_fn = partial(_count_visits, self.cells, reach)
        partial_counts = map_batches(queries, count_fn, "shard long, visits long")
        visits = np.zeros_like(sizes)
        for shard, total in partial_counts.groupBy("shard").sum("visits").collect():
            visits[shard] = total if sizes[shard] else 0

        capacity = (BLOCK_BYTES - sizes * node_bytes) // (
            node_bytes + _BYTES_PER_BEAM_SLOT * beam
        )
        parts = -(-visits // np.maximum(capacity, _MIN_BLOCK_QUERIES))
        n_blocks = parts.sum()
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        if not n_blocks:
            return parts, []
        wave_fraction = max(sizes.sum(), _LEAST_REACH) / (parts @ sizes + visits.sum())
        wave_size = max(int(n_blocks * wave_fraction / n_cores), 1) * n_cores
        return parts, np.split(
            np.arange(n_blocks), range(wave_size, n_blocks, wave_size)
        )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    element_type = "float" if _is_single_precision(embeddings) else "double"
    vector = F.col("embedding").cast(f"array<{element_type}>").alias("vector")
    rows = embeddings.select(F.expr("bigint(vec_id) AS vec_id"), vector)
    # With no match, array_contains returns null if any element is null, so those rows drop too.
    no_nans = f"NOT array_contains(vector, {element_type}('nan'))"
    max_abs = F.expr("greatest(array_max(vector), -array_min(vector))")
    return rows.filter(f"vec_id IS NOT NULL AND {no_nans}").filter(
        ~max_abs.isin(0.0, math.inf)
    )


def _deduplicate_by_id(embeddings: DataFrame, dimension: int) -> DataFrame:
    """Return one valid, packed `vector` per `vec_id`, sorting only if there are duplicate ids."""
    valid_rows = _filter_valid_embeddings(embeddings).filter(
        F.size("vector") == dimension
    )
    ids = embeddings.selectExpr("bigint(vec_id) AS vec_id").dropna()
    if not ids.groupBy("vec_id").count().filter("count > 1").isEmpty():
        valid_rows = first_per_group(valid_rows, ["vec_id"], ["vector"])

    def pack_vectors(batches):
        for batch in slice_batches(batches, "vector"):
            # Adding zero normalises -0.0 to 0.0, so equal vectors have identical bytes.
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimension) + 0
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": pack_rows(vectors)}
            )

    return map_batches(valid_rows, pack_vectors, "vec_id long, vector binary")


def _deduplicate_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one `node` per distinct `vector`, and the mapping from nodes to `vec_id`s.

    Only duplicated vectors are mapped through a join on `vector`.
    """
    rows = store(rows)
    agg_exprs = F.expr("min(vec_id) AS node"), F.expr("count(*) AS copies")
    nodes = store(rows.groupBy("vector").agg(*agg_exprs))
    duplicates = store(nodes.filter("copies > 1"))
    unique = nodes.filter("copies = 1").selectExpr("node", "node AS vec_id")
    members = store(
        unique.union(salted_join(rows, duplicates, ["vector"]).select("node", "vec_id"))
    )
    release(rows, duplicates)
    return nodes, members


def _is_single_precision(embeddings: DataFrame) -> bool:
    return embeddings.select("embedding").schema[0].dataType.elementType == FloatType()


def _bytes(embeddings: DataFrame, dimension: int) -> int:
    """Estimate a fetched vector's size in memory, with a minimum to cover per-row overhead."""
    return max(dimension * (4 if _is_single_precision(embeddings) else 8), 256)


def _top_k_per_query(scored: DataFrame, count: int) -> DataFrame:
    return top_per_group(scored, ["query_id"], [F.desc("score"), "node"], count)


def _find_recall_hits(
    ground_truth: DataFrame, results: DataFrame
) -> tuple[int, DataFrame]:
    """Return the true neighbour count, and the `results` that meet their query's score cutoff."""
    n_expected = ground_truth.selectExpr("nvl(sum(due), 0)").first()[0]
    return n_expected, results.join(ground_truth, "query_id").filter(
        "score >= last - 1e-12 * abs(last)"
    )


def _iter_shard_priorities(
    cells: Cells, batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in iter_chunks(len(batch), 32 * len(cells.shard_sizes)):
            yield batch[chunk], cells.ahead(batch[chunk]["vector"])


def _count_visits(cells: Cells, reach: float, batches):
    visits = np.zeros_like(cells.shard_sizes)
    for _, nodes_ahead in _iter_shard_priorities(cells, batches):
        visits += (nodes_ahead < reach).sum(axis=0)
    yield pa.record_batch({"shard": np.arange(len(visits)), "visits": visits})


def _route_queries(
    cells: Cells, reach: float, parts: np.ndarray, wave: np.ndarray, batches
):
    """Replicate each query to every block it is routed to in this wave."""
    for queries, nodes_ahead in _iter_shard_priorities(cells, batches):
        rows, shards = np.nonzero((nodes_ahead < reach) & (parts > 0))
        id_hashes = mix64(queries["query_id"].to_numpy()).view(np.int64)[rows]
        blocks = lengths_to_offsets(parts)[shards] + id_hashes % parts[shards] - wave[0]
        routed_indices = np.flatnonzero((blocks >= 0) & (blocks < len(wave)))
        for chunk in iter_chunks(len(routed_indices), queries.nbytes // len(queries)):
            idx = routed_indices[chunk]
            routed = queries.take(rows[idx]).append_column(
                "ahead", nodes_ahead[rows[idx], shards[idx]]
            )
            yield routed.append_column("block", blocks[idx].astype(np.int32))


def _search_shard(
    dimension: int, count: int, beam: int, queries: pa.Table, graph: pa.Table
) -> pa.Table:
    """Search one shard, rescore the beams exactly, and return candidates for the top `count`."""
    if not len(queries) or not len(graph):
        return pa.table({})
    graph = graph.sort_by("node")
    ids = graph["node"].to_numpy()
    points = to_matrix(graph["vector"], dimension)
    links = unpack_rows(graph["links"], link_dtype(len(ids)))
    vectors = to_matrix(queries["vector"], dimension)
    del graph
    # Centring the points preserves each query's ranking and improves floating-point precision.
    centred = rescale(
        points / 2 - np.median(points[:: len(points) // 99 + 1] / 2, axis=0)
    )
    release_unused_memory()
    beams = greedy_search(centred, links, rescale(vectors, axis=1), beam, count)

    thresholds = queries["floor"].fill_null(-np.inf).to_numpy()
    results = []
    kth = max(beams.shape[1] - count, 0)
    for chunk in iter_chunks(len(beams), 12 * dimension * beams.shape[1]):
        is_valid = beams[chunk] < len(ids)
        candidates = points.take(beams[chunk], axis=0, mode="clip")
        scores = np.einsum(
            "qij,qj->qi", candidates.astype(float), vectors[chunk].astype(float)
        )
        scores[~is_valid] = -np.inf
        min_scores = np.maximum(thresholds[chunk], np.partition(scores, kth)[:, kth])
        rows, cols = np.nonzero(is_valid & (scores >= min_scores[:, None]))
        results.append(
            (rows + chunk.start, ids[beams[chunk][rows, cols]], scores[rows, cols])
        )
    rows, nodes, scores = map(np.concatenate, zip(*results))
    query_ids, nodes_ahead = (
        queries[name].take(rows) for name in ("query_id", "ahead")
    )
    return pa.table(
        {"query_id": query_ids, "node": nodes, "score": scores, "ahead": nodes_ahead}
    )


def _top_k_per_slice(queries: pa.Table, dimension: int, k: int, batches):
    """Yield each query's top `k` nodes per slice, pruning those below an earlier slice's top k."""
    if not len(queries):
        return
    query_ids = queries["query_id"].to_numpy()
    vectors = to_matrix(queries["vector"], dimension).astype(np.float64)
    thresholds = np.full((len(queries), 1), -np.inf)
    for batch in slice_batches(batches, "vector"):
        scores = vectors @ to_matrix(batch["vector"], dimension).astype(np.float64).T
        top_indices = np.argpartition(scores, max(len(batch) - k, 0))[:, -k:]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        rows, cols = np.nonzero(scores >= thresholds)
        if len(batch) >= k:
            thresholds = np.maximum(thresholds, scores[:, :1])
        columns = {
            "query_id": query_ids[rows],
            "node": batch["node"].to_numpy()[top_indices[rows, cols]],
            "score": scores[rows, cols],
        }
        yield pa.record_batch(columns)
