"""Connected components by iterative graph contraction."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.skew import HotKeys, salted_join
from bizhours.scratch import materialize, release

_MAX_EDGES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` (its smallest node id) and `size` for the ids in `a` and `b`.

    Each iteration rehashes the nodes and merges every node into the lowest-hash node it is
    connected to within any block of edges. This removes a constant fraction of the nodes
    regardless of partitioning, so even a long chain takes only O(log n) iterations, and no
    component has to fit in a single task. Nodes with only self-loops are excluded.
    """
    edges = materialize(edges.select("a", "b").filter("a != b").distinct())
    mappings = []
    for seed in count():
        mappings.append(materialize(_find_merge_targets(edges, seed)))
        contracted = materialize(
            _relabel_nodes(edges, mappings[-1], ("a", "b")).filter("a != b").distinct()
        )
        release(edges)
        edges = contracted
        if edges.isEmpty():
            break

    roots = mappings[-1]
    if len(mappings) > 1:
        for mapping in reversed(mappings[:-1]):
            roots = _relabel_nodes(mapping, roots, ("target",))
        roots = materialize(roots)
        release(*mappings)
    release(edges)
    components = roots.groupBy("target").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return salted_join(roots, components, ["target"]).drop("target")


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Replace the ids in `columns` with their merge targets, leaving unmapped ids unchanged."""
    hot_keys_per_column = [HotKeys.of(df, [column]) for column in columns]
    for column, hot_keys in zip(columns, hot_keys_per_column):
        lookup = mapping.selectExpr(f"node AS {column}", "target AS merged")
        joined = hot_keys.join(df, lookup, "left")
        df = joined.withColumn(column, F.coalesce("merged", column)).drop("merged")
    return df


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_block_roots(batches):
        table = pa.Table.from_batches(batches)
        endpoints = pa.chunked_array(table["a"].chunks + table["b"].chunks)
        endpoints = endpoints.combine_chunks().dictionary_encode()
        nodes = endpoints.dictionary
        node_idx = endpoints.indices.to_numpy()

        hashes = np.empty(len(nodes), np.int64)
        hashes[node_idx] = np.concatenate(
            [table["hash_a"].to_numpy(), table["hash_b"].to_numpy()]
        )
        by_rank = np.argsort(hashes)
        a, b = np.argsort(by_rank)[node_idx].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch(
            {"node": nodes.take(by_rank), "root": nodes.take(by_rank[root])}
        )

    def find_partition_roots(batches):
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= _MAX_EDGES_IN_MEMORY:
                yield find_block_roots(block)
                block = []
        if block:
            yield find_block_roots(block)

    id_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
    )
    # Rebalancing colocates a node's edges while still splitting oversized partitions.
    return (
        hashed.hint("rebalance", "a")
        .mapInArrow(find_partition_roots, f"node {id_type}, root {id_type}")
        .groupBy("node")
        .agg(F.expr(f"min_by(root, xxhash64(root, {seed})) AS target"))
    )
