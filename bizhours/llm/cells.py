"""Cluster vectors into cells by cosine similarity and split the cells into bounded-size shards."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import lengths_to_offsets, mix64, lengths_to_row_indices
from bizhours.llm.best_lists import iter_chunks
from bizhours.llm.frames import add_columns
from bizhours.llm.vectors import l2_normalize, to_matrix

_SAMPLE_PER_CELL = 512
_SAMPLE_BYTES = 16 << 20
_CENTRE_BYTES = 1 << 20
_KMEANS_ITERATIONS = 10
_FILL_FACTOR = 0.85
_FEW_CELLS = 8
_SMALL_CELL = 1024


@dataclass(frozen=True)
class Cells:
    """A k-means partitioning that stores each cell's centroid, node count and shard count."""

    centres: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray

    @classmethod
    def fit(
        cls, nodes: DataFrame, dimension: int, vector_bytes: int, capacity: int
    ) -> "Cells":
        """Fit spherical k-means on a random sample of up to about 16 MB, then count nodes per cell.

        A cell with more than `capacity` nodes is split evenly into as many shards as it needs.
        """
        n_nodes = nodes.count()
        min_cells = min(math.ceil(n_nodes / _SMALL_CELL), _FEW_CELLS)
        n_cells = max(
            min(
                math.ceil(n_nodes / capacity / _FILL_FACTOR),
                _CENTRE_BYTES // vector_bytes,
            ),
            min_cells,
        )
        sample_size = min(n_cells * _SAMPLE_PER_CELL, _SAMPLE_BYTES // vector_bytes)
        sample = nodes.filter(
            F.pmod(F.xxhash64("node"), F.lit(max(n_nodes, 1))) < sample_size
        ).toArrow()
        centres = np.zeros((1, dimension), np.float32)
        if len(sample):
            points = to_matrix(sample.sort_by("node")["vector"], dimension)
            centres = _k_means(l2_normalize(points), n_cells)

        sizes = np.zeros(len(centres), np.int64)
        unsharded = cls(centres, sizes, np.ones_like(sizes))
        for cell, node_count in (
            unsharded.assign(nodes).groupBy("shard").count().collect()
        ):
            sizes[cell] = node_count
        return cls(centres, sizes, np.maximum(-(-sizes // capacity), 1))

    @property
    def shard_sizes(self) -> np.ndarray:
        """Approximate number of nodes in each shard."""
        return np.repeat(-(-self.sizes // self.shards), self.shards)

    def assign(self, nodes: DataFrame) -> DataFrame:
        """Add a `shard` column to rows of `node` and packed `vector`."""

        def compute_shard_ids(
            vectors: pa.Array, node_ids: pa.Array
        ) -> list[np.ndarray]:
            cells = _nearest_centres(self._directions(vectors), self.centres)
            id_hashes = mix64(node_ids.to_numpy()).view(np.int64)
            return [
                lengths_to_offsets(self.shards)[cells] + id_hashes % self.shards[cells]
            ]

        return add_columns(
            nodes, ["vector", "node"], "shard int", lambda: compute_shard_ids
        )

    def ahead(self, vectors: pa.Array) -> np.ndarray:
        """For each packed vector and shard, count the nodes in cells closer than the shard's cell."""
        order = np.argsort(-self._directions(vectors) @ self.centres.T, kind="stable")
        sizes = self.sizes[order]
        closer_counts = np.empty(order.shape, np.int64)
        np.put_along_axis(closer_counts, order, sizes.cumsum(axis=1) - sizes, axis=1)
        return closer_counts[:, lengths_to_row_indices(self.shards)]

    def _directions(self, vectors: pa.Array) -> np.ndarray:
        return l2_normalize(to_matrix(vectors, self.centres.shape[1])).astype(
            np.float64
        )


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = iter_chunks(len(points), 8 * len(centres))
    return np.concatenate(
        [(points[chunk] @ centres.T).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    centres = points[np.random.default_rng(0).permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        assignments = _nearest_centres(points, centres)
        np.add.at(sums, assignments, points)
        centres = l2_normalize(sums[np.unique(assignments)])
    return np.unique(centres, axis=0)
