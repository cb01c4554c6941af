"""Geospatial analysis of listings by proximity, independent of listed city or postal code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.hours import DAYS, daily_seconds
from bizhours.functions.text import parse_categories, normalize_name
from bizhours.operators import listings, spatial
from bizhours.operators.components import connected_components
from bizhours.operators.grouping import count_by
from bizhours.operators.skew import salted_join
from bizhours.scratch import materialize


def _join_nearest_match(
    businesses: DataFrame, nearest: DataFrame, target_column: str
) -> DataFrame:
    matches = nearest.toDF("business_id", target_column, "distance_m")
    return (
        businesses.select("business_id").distinct().join(matches, "business_id", "left")
    )


def find_nearest_alternatives(
    businesses: DataFrame, day: str = "Sunday", radius_m: float = 1000.0
) -> DataFrame:
    """For each business without hours on `day`, find the nearest active one open on that day.

    The two listings must share a category. `alternative_id` and `distance_m` are null if there
    is no match within the radius.
    """
    points = spatial.add_position(listings.filter_with_hours(businesses))
    closed_listings = listings.filter_closed_on_day(points, day)
    open_listings = listings.add_week(listings.filter_active(points)).filter(
        F.get(daily_seconds(), DAYS.index(day)) > 0
    )
    category = F.explode(parse_categories())
    nearest = spatial.find_nearest_within_radius(
        closed_listings.withColumnRenamed("business_id", "probe").withColumn(
            "category", category
        ),
        open_listings.withColumnRenamed("business_id", "target").withColumn(
            "category", category
        ),
        radius_m,
        on=["category"],
        others_only=True,
    )
    return _join_nearest_match(closed_listings, nearest, "alternative_id")


def infer_postal_codes(businesses: DataFrame, radius_m: float = 1000.0) -> DataFrame:
    """Infer each missing postal code from the nearest listing in the same state.

    `postal_code` and `distance_m` are null if no listing within the radius has a postal code.
    """
    points = spatial.add_position(businesses.filter("state IS NOT NULL"))
    missing_postal_code = points.filter("postal_code IS NULL OR postal_code = ''")
    nearest = spatial.find_nearest_within_radius(
        missing_postal_code.withColumnRenamed("business_id", "probe"),
        points.filter("postal_code != ''").withColumnRenamed("postal_code", "target"),
        radius_m,
        on=["state"],
    )
    return _join_nearest_match(missing_postal_code, nearest, "postal_code")


def group_duplicate_listings(
    businesses: DataFrame, radius_m: float = 100.0
) -> DataFrame:
    """Group duplicate listings that share a normalized name and are within `radius_m`.

    Matching is transitive, and `group_id` is the smallest ID in the group. An unmatched listing
    forms its own group.
    """
    points = spatial.add_position(businesses).withColumnRenamed("business_id", "id")
    normalized = points.filter("trim(name) != ''").withColumn(
        "name", normalize_name("name")
    )
    edges = spatial.build_proximity_edges(normalized, radius_m, on=["name"])
    components = connected_components(edges).withColumnRenamed("node", "business_id")
    return (
        businesses.select("business_id")
        .distinct()
        .join(components, "business_id", "left")
        .selectExpr(
            "business_id",
            "coalesce(component, business_id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def cluster_late_night_districts(
    businesses: DataFrame, radius_m: float = 200.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster the businesses that are open past 21:00 into districts using DBSCAN.

    A business is 'core' if it has at least `min_neighbours` neighbours within the radius, 'edge'
    (a border point) if one of its neighbours is core, and otherwise 'alone' (noise). Connected
    core points form a district, identified by its smallest core ID. A border point is assigned
    to the adjacent district with the smallest ID.
    """
    points = materialize(
        spatial.add_position(listings.filter_open_after(businesses))
        .groupBy(F.expr("business_id AS id"))
        .agg(F.expr("min_by(at, struct(latitude, longitude)) AS at"))
    )
    non_core_points = materialize(
        spatial.find_isolated_points(points, radius_m, min_neighbours)
    )
    core_points = points.join(non_core_points, "id", "anti")
    components = connected_components(
        spatial.build_proximity_edges(core_points, radius_m)
    )
    core_labels = core_points.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr("id", "'core' AS kind", "coalesce(component, id) AS district_id")
    non_core_labels = (
        non_core_points.selectExpr("id", "explode(around) AS neighbour")
        .join(core_labels.withColumnRenamed("id", "neighbour"), "neighbour", "left")
        .groupBy("id")
        .agg(
            F.expr("IF(count(district_id) > 0, 'edge', 'alone') AS kind"),
            F.expr("min(district_id) AS district_id"),
        )
    )
    labels = materialize(core_labels.union(non_core_labels))

    members = labels.filter("district_id IS NOT NULL")
    district_sizes = count_by(members, ["district_id"], "district_size")
    return (
        salted_join(members, district_sizes, ["district_id"])
        .unionByName(labels.filter("district_id IS NULL"), allowMissingColumns=True)
        .selectExpr("id AS business_id", "kind", "district_id", "district_size")
    )
