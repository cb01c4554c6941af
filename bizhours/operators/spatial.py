"""Exact distance searches that avoid all-pairs comparisons in dense areas.

Each search indexes the points on a grid. Points in sparse cells are compared directly. Dense
cells are evaluated by their bounding box and one representative point, and are subdivided only
where those bounds are inconclusive.

Positions are stored in the `at` column; see `add_position`. `on` lists additional equi-join keys.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions import geo
from bizhours.operators.grouping import count_by, top_per_group
from bizhours.operators.skew import HotKeys, salted_join
from bizhours.scratch import materialize

CELL_CAPACITY = 256
_BLOCK_SIDE_IN_RADII = 5
_REFINEMENT_FACTOR = 4
_RESOLUTION_M = 1e-6


def add_position(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add their Cartesian position as `at`."""
    return df.filter(geo.has_valid_coordinates()).withColumn(
        "at", geo.cartesian_position()
    )


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    on: Sequence[str] = (),
    *,
    others_only: bool = False,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return the nearest `target` and its `distance_m` for each `probe` with one within the radius.

    An id may have several positions; the nearest pair is used, with ties broken by the smallest
    target id. `others_only` excludes self-matches. A probe is compared with at most `capacity`
    targets per candidate cell: denser cells are subdivided, and only the subcells that could
    contain the nearest target are searched.
    """
    chord_radius = geo.chord_length(radius_m) + _RESOLUTION_M
    cell_side = 2 * chord_radius
    cell_keys = [*on, "cell"]
    probe_cells = (
        probes.select("probe", *on, "latitude", "longitude", "at")
        .distinct()
        .withColumn(
            "cell", F.explode(geo.grid_cells_around("at", chord_radius, cell_side))
        )
        .withColumn("bound", F.lit(chord_radius))
    )
    sites = materialize(_deduplicate_colocated_targets(targets, on, others_only))
    sites = sites.withColumn("cell", geo.grid_cell("site", cell_side))

    pair_dfs = []
    while cell_side > _RESOLUTION_M:
        dense_cells = count_by(sites, cell_keys, "crowd").filter(f"crowd > {capacity}")
        if dense_cells.isEmpty():
            break
        sites = materialize(salted_join(sites, dense_cells, cell_keys, "left"))
        hot_keys = HotKeys.of(probe_cells, cell_keys)
        pair_dfs.append(
            hot_keys.join(probe_cells, sites.filter("crowd IS NULL").drop("crowd"))
        )

        cell_side /= _REFINEMENT_FACTOR
        sites = sites.filter("crowd IS NOT NULL").withColumn(
            "part", geo.grid_cell("site", cell_side)
        )
        subcells = sites.groupBy(*cell_keys, "part").agg(
            geo.bounding_box("site").alias("box"),
            F.expr("min(struct(target, site)) AS first"),
            F.expr("max(struct(target, site)) AS last"),
        )
        probe_cells = materialize(
            _expand_to_candidate_subcells(
                hot_keys.join(probe_cells, subcells), probe_cells.columns, others_only
            )
        )
        sites = sites.drop("crowd", "cell").withColumnRenamed("part", "cell")
    pair_dfs.append(salted_join(probe_cells, sites, cell_keys))

    candidates = reduce(DataFrame.unionByName, pair_dfs)
    if others_only:
        candidates = candidates.filter("target != probe")
    distance = geo.great_circle_m(
        "latitude", "longitude", "site_latitude", "site_longitude"
    )
    return (
        candidates.filter(geo.euclidean_distance("at", "site") <= F.col("bound"))
        .withColumn("distance_m", distance)
        .filter(F.col("distance_m") <= radius_m)
        .groupBy("probe")
        .agg(F.expr("min(struct(distance_m, target)) AS best"))
        .select("probe", "best.target", "best.distance_m")
    )


def _deduplicate_colocated_targets(
    targets: DataFrame, on: Sequence[str], others_only: bool
) -> DataFrame:
    """Keep the smallest target id per position, or the smallest two when excluding self-matches."""
    site_keys = [*on, "latitude", "longitude"]
    distinct_targets = targets.select("target", *site_keys, "at").distinct()
    return top_per_group(
        distinct_targets, site_keys, ["target"], 2 if others_only else 1
    ).selectExpr(
        "target",
        *on,
        "latitude AS site_latitude",
        "longitude AS site_longitude",
        "at AS site",
    )


def _expand_to_candidate_subcells(
    candidates: DataFrame, columns: Sequence[str], others_only: bool
) -> DataFrame:
    """Replace each probe's split cells with the subcells that could contain its nearest target."""
    representative_expr = "first.site"
    if others_only:
        candidates = candidates.filter("first.target != probe OR last.target != probe")
        representative_expr = "IF(first.target != probe, first.site, last.site)"
    with_bounds = candidates.withColumn(
        "known", F.expr(representative_expr)
    ).withColumns(
        {
            "at_least": geo.distance_to_box("at", "box"),
            "bound": F.least(
                "bound", geo.euclidean_distance("at", "known") + _RESOLUTION_M
            ),
            "cell": F.col("part"),
        }
    )
    return (
        with_bounds.filter("at_least <= bound")
        .withColumn("bound", F.min("bound").over(Window.partitionBy("probe", "at")))
        .filter("at_least <= bound")
        .select(*columns)
    )


def _tight_cell_side(radius_m: float) -> float:
    """Return the side length of a *tight* cell, in which any two points are within the radius."""
    return geo.chord_length(radius_m) / math.sqrt(3) - _RESOLUTION_M


def find_isolated_points(
    points: DataFrame, radius_m: float, min_neighbours: int
) -> DataFrame:
    """Return each `id` with fewer than `min_neighbours` other points within the radius.

    `around` lists the ids within the radius, including the point's own. Points with enough
    neighbours in their own tight cell skip the search. That leaves few probes per cell, so every
    point is compared with a bounded number of them, regardless of local density.
    """
    chord_radius = geo.chord_length(radius_m)
    block_side = _BLOCK_SIDE_IN_RADII * chord_radius
    indexed_points = points.withColumn(
        "cell", geo.grid_cell("at", _tight_cell_side(radius_m))
    )
    sparse_cells = count_by(indexed_points, ["cell"]).filter(
        f"count <= {min_neighbours}"
    )
    probes = salted_join(indexed_points, sparse_cells, ["cell"], "semi").select(
        F.expr("id AS seeker"),
        F.expr("at AS seeker_at"),
        F.explode(geo.grid_cells_around("at", chord_radius, block_side)).alias("block"),
    )
    pairs = salted_join(
        points.withColumn("block", geo.grid_cell("at", block_side)), probes, ["block"]
    )
    neighbours = pairs.filter(geo.euclidean_distance("at", "seeker_at") <= chord_radius)
    return (
        top_per_group(neighbours, ["seeker"], ["id"], min_neighbours + 1)
        .groupBy("seeker")
        .agg(F.expr("collect_list(id) AS around"))
        .filter(f"size(around) <= {min_neighbours}")
        .withColumnRenamed("seeker", "id")
    )


def build_proximity_edges(
    points: DataFrame, radius_m: float, on: Sequence[str] = ()
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as the full fixed-radius graph.

    All points in a tight cell are within the radius of each other, so each is linked only to the
    cell's leader (its smallest id). Two leaders are linked if any points in their cells are within
    the radius. A cell pair is accepted if its representative points are in range, and pruned if
    its bounding boxes are not. The remaining pairs are subdivided until they are resolved.
    """
    chord_radius = geo.chord_length(radius_m)
    cell_side = _tight_cell_side(radius_m)
    cell_keys = [*on, "cell"]
    points = points.select(
        "id", "at", *on, geo.grid_cell("at", cell_side).alias("cell")
    )
    cells = materialize(
        points.groupBy(cell_keys).agg(
            F.expr("min(id) AS leader"),
            F.expr("min(id) != max(id) AS has_followers"),
            *_bounding_box_aggregates(),
        )
    )
    leaders = cells.filter("has_followers").select(*cell_keys, "leader")
    edge_dfs = [
        salted_join(points, leaders, cell_keys).selectExpr("id AS a", "leader AS b")
    ]

    pairs = _find_candidate_cell_pairs(
        cells.withColumn("part", F.col("cell")), chord_radius, on
    )
    while True:
        pairs = materialize(_prune_and_link_cell_pairs(pairs, chord_radius, on))
        edge_dfs.append(
            pairs.filter("is_linked").selectExpr("leader_a AS a", "leader_b AS b")
        )
        pairs = pairs.filter("NOT is_linked")
        if pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)

        parent_cell = geo.grid_cell("at", cell_side).alias("whole")
        cell_side /= _REFINEMENT_FACTOR
        subcell = geo.grid_cell("at", cell_side).alias("part")
        subcells = points.groupBy(*cell_keys, parent_cell, subcell).agg(
            *_bounding_box_aggregates()
        )
        for suffix in "ab":
            pairs = pairs.withColumnRenamed(f"part_{suffix}", f"whole_{suffix}")
            pairs = pairs.join(
                _add_column_suffix(subcells, suffix, on),
                [*on, f"cell_{suffix}", f"whole_{suffix}"],
            )


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregates for a group's representative point (`known`) and bounding box (`box`)."""
    return [F.expr("min(at) AS known"), geo.bounding_box("at").alias("box")]


def _find_candidate_cell_pairs(
    cells: DataFrame, chord_radius: float, on: Sequence[str]
) -> DataFrame:
    """Return each unordered pair of cells that could contain points within the radius.

    The join is keyed by grid block, and each block holds a bounded number of cells.
    """
    # Every point in a cell is within the radius of its representative, so the representatives of
    # two linked cells are at most three times the radius apart.
    search_radius = 3 * chord_radius
    block_side = _BLOCK_SIDE_IN_RADII * search_radius
    join_keys = [*on, "block"]
    left = cells.withColumn(
        "block", F.explode(geo.grid_cells_around("known", search_radius, block_side))
    )
    right = cells.withColumn("block", geo.grid_cell("known", block_side))
    pairs = _add_column_suffix(left, "a", join_keys).join(
        _add_column_suffix(right, "b", join_keys), join_keys
    )
    return pairs.filter("cell_a < cell_b")


def _prune_and_link_cell_pairs(
    pairs: DataFrame, chord_radius: float, on: Sequence[str]
) -> DataFrame:
    """Drop out-of-range subcell pairs and flag cell pairs confirmed in range as `is_linked`."""
    within_radius = (
        geo.euclidean_distance("known_a", "known_b") <= chord_radius + _RESOLUTION_M
    )
    return pairs.filter(
        geo.distance_between_boxes("box_a", "box_b") <= chord_radius
    ).select(
        *on,
        *(f"{name}_{suffix}" for name in ("cell", "leader", "part") for suffix in "ab"),
        F.max(within_radius)
        .over(Window.partitionBy(*on, "cell_a", "cell_b"))
        .alias("is_linked"),
    )


def _add_column_suffix(df: DataFrame, suffix: str, exclude: Sequence[str]) -> DataFrame:
    return df.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in df.columns)
    )
