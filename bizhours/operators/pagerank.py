"""PageRank on an undirected bipartite graph."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.execution import cached
from bizhours.operators.skew import HotKeys
from bizhours.scratch import materialize, release

_MAX_ITERATIONS = 100


def compute_bipartite_pagerank(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return `node`, `degree` and `score` for the `node` side of distinct (`node`, `via`) edges.

    On both sides `score = 1 - damping + damping * sum(neighbour's score / neighbour's degree)`.
    Each iteration propagates the estimated scores to the `via` side and back. The `floor` is the
    constant term of this update, independent of the estimate. Once no score changes by more than
    `tolerance` times its floor, every score is within that relative tolerance of the solution.

    The next estimate is extrapolated from the last two (Chebyshev acceleration), which converges
    much faster than power iteration. Edges are shuffled once per side, not in every iteration.
    """
    edges = materialize(edges)
    hot_nodes = HotKeys.of(edges, ["node"])
    hot_vias = HotKeys.of(edges, ["via"])
    decay = damping**2

    # AQE has already sized the materialized files, so the file count is a good partition count.
    partitions = max(len(edges.inputFiles()), 1)
    edges_by_node = hot_nodes.partition(edges, partitions)
    edges_by_via = hot_vias.partition(edges, partitions)

    def propagate_scores(contributions: DataFrame) -> DataFrame:
        via_stats = contributions.groupBy("via").agg(
            F.expr("avg(share) AS share"), F.expr("count(*) AS via_degree")
        )
        floor_expr = f"{1 - damping}D * (1 + {damping}D * sum(1 / via_degree))"
        return (
            hot_vias.join(edges_by_via, via_stats)
            .groupBy("node")
            .agg(
                F.expr("count(*) AS degree"),
                F.expr(f"{floor_expr} AS floor"),
                F.expr(f"{floor_expr} + {decay}D * sum(share) AS score"),
            )
        )

    with cached(edges_by_node), cached(edges_by_via):
        # The initial estimate is proportional to the floor and sums to the correct total.
        initial_score = F.expr(f"floor / {1 - decay}D")
        floors = propagate_scores(edges.withColumn("share", F.lit(0.0)))
        scores = materialize(
            floors.withColumns({"guess": initial_score, "tried": initial_score})
        )

        for weight in _generate_chebyshev_weights(decay / (2 - decay)):
            node_contributions = scores.selectExpr("node", "guess / degree AS share")
            update_expr = f"guess + {2 / (2 - decay)}D * (score - guess)"
            extrapolated = F.expr(f"tried + {weight}D * ({update_expr} - tried)")
            previous_scores = scores
            scores = materialize(
                propagate_scores(hot_nodes.join(edges_by_node, node_contributions))
                .join(previous_scores.select("node", "guess", "tried"), "node")
                .withColumns({"guess": extrapolated, "tried": F.col("guess")})
            )
            release(previous_scores)
            if scores.filter(f"abs(score - tried) > {tolerance}D * floor").isEmpty():
                return scores.select("node", "degree", "score")
    raise ArithmeticError(
        f"scores are not within {tolerance} after {_MAX_ITERATIONS} sweeps"
    )


def _generate_chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    for _ in range(_MAX_ITERATIONS - 1):
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
