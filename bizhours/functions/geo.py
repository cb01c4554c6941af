"""Geospatial column expressions using a spherical Earth model.

Spatial searches use Earth-centred `x`, `y`, `z` coordinates in metres. Euclidean distance increases
with great-circle distance, and a cubic grid has no discontinuity at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude_col: str = "latitude", longitude_col: str = "longitude"
) -> Column:
    """Return whether latitude and longitude are both in range; false for null and NaN."""
    return F.expr(
        f"(abs({latitude_col}) <= 90 AND abs({longitude_col}) <= 180) IS TRUE"
    )


def cartesian_position() -> Column:
    """Convert the `latitude` and `longitude` columns to a struct of `x`, `y` and `z`."""
    return F.expr(f"""struct(
        {EARTH_RADIUS_M}D * cos(radians(latitude)) * cos(radians(longitude)) AS x,
        {EARTH_RADIUS_M}D * cos(radians(latitude)) * sin(radians(longitude)) AS y,
        {EARTH_RADIUS_M}D * sin(radians(latitude)) AS z)""")


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def great_circle_m(
    lat_a_col: str, lon_a_col: str, lat_b_col: str, lon_b_col: str
) -> Column:
    """Return the haversine distance in metres."""
    return F.expr(f"""
        {2 * EARTH_RADIUS_M}D * asin(least(1D, sqrt(
            pow(sin(radians({lat_b_col} - {lat_a_col}) / 2), 2)
            + cos(radians({lat_a_col})) * cos(radians({lat_b_col}))
              * pow(sin(radians({lon_b_col} - {lon_a_col}) / 2), 2))))""")


def _length(components: list[str]) -> Column:
    return F.expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two points."""
    return _length([f"{left_col}.{axis} - {right_col}.{axis}" for axis in AXES])


def median_position(point_col: str) -> Column:
    """Aggregate points to their approximate per-axis median, which is robust to outliers."""
    medians = (
        f"percentile_approx({point_col}.{axis}, 0.5, 1000) AS {axis}" for axis in AXES
    )
    return F.expr(f"struct({', '.join(medians)})")


def bounding_box(point_col: str) -> Column:
    """Aggregate points to their axis-aligned bounding box, with corners `low` and `high`."""
    low, high = (
        ", ".join(f"{agg}({point_col}.{a}) AS {a}" for a in AXES)
        for agg in ("min", "max")
    )
    return F.expr(f"struct(struct({low}) AS low, struct({high}) AS high)")


def distance_to_box(point_col: str, box_col: str) -> Column:
    """Return the minimum distance from a point to a bounding box."""
    return _length(
        [
            f"greatest({box_col}.low.{a} - {point_col}.{a}, {point_col}.{a} - {box_col}.high.{a}, 0D)"
            for a in AXES
        ]
    )


def distance_between_boxes(left_col: str, right_col: str) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _length(
        [
            f"greatest({left_col}.low.{a} - {right_col}.high.{a}, {right_col}.low.{a} - {left_col}.high.{a}, 0D)"
            for a in AXES
        ]
    )


def grid_cell(point_col: str, cell_size_m: float) -> Column:
    """Return the cubic grid cell with edge length `cell_size_m` that contains a point."""
    return F.expr(
        f"struct({', '.join(f'floor({point_col}.{a} / {cell_size_m}D) AS {a}' for a in AXES)})"
    )


def grid_cells_around(point_col: str, radius_m: float, cell_size_m: float) -> Column:
    """Return the grid cells that cover everything within `radius_m` of a point.

    There are at most eight if the cell size is at least twice the radius. Larger cells make a
    single-cell result more likely.
    """
    xs, ys, zs = (
        f"sequence(floor(({point_col}.{a} - {radius_m}D) / {cell_size_m}D),"
        f" floor(({point_col}.{a} + {radius_m}D) / {cell_size_m}D))"
        for a in AXES
    )
    z_cells_sql = f"transform({zs}, z -> struct(x AS x, y AS y, z AS z))"
    return F.expr(
        f"flatten(transform({xs}, x -> flatten(transform({ys}, y -> {z_cells_sql}))))"
    )
