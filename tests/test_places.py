"""Tests for spatial searches, checked against brute force, and city name canonicalization."""

import itertools
import random

import pytest

from bizhours.operators import spatial
from bizhours.plans.city_names import build_canonical_city_mapping
from bizhours.sources.tables import Tables
from tests import brute_force
from tests.helpers import assert_rows_equal, businesses, create_df, collect_sorted_rows


def generate_clustered_points(seed, count):
    """Generate (id, kind, latitude, longitude) tuples clustered around the antimeridian.

    The spread varies, and some points have identical coordinates.
    """
    rng = random.Random(seed)
    points = []
    for _ in range(count):
        spread = rng.choice([0, 1e-4, 2e-3, 2e-2])
        longitude = (360 + rng.gauss(0, spread)) % 360 - 180
        id_and_kind = f"p{rng.randrange(count)}", rng.choice("xy")
        points.append((*id_and_kind, rng.gauss(60, spread), longitude))
    return points


def make_spatial_df(spark, points, id_column):
    schema = f"{id_column} string, kind string, latitude double, longitude double"
    return spatial.add_position(create_df(spark, points, schema))


@pytest.mark.parametrize("others_only", [False, True])
def test_nearest_neighbor_matches_brute_force_in_dense_cells(
    spark, salting, others_only
):
    targets = generate_clustered_points(1, 300)
    probes = generate_clustered_points(2, 150) + targets[:100]
    expected = {}
    for (probe, kind, *probe_coords), (
        target,
        target_kind,
        *target_coords,
    ) in itertools.product(probes, targets):
        candidate = brute_force.distance_m(probe_coords, target_coords), target
        if (
            kind == target_kind
            and candidate[0] <= 500
            and not (others_only and probe == target)
        ):
            expected[probe] = min(candidate, expected.get(probe, candidate))
    nearest_df = spatial.find_nearest_within_radius(
        make_spatial_df(spark, probes, "probe"),
        make_spatial_df(spark, targets, "target"),
        500,
        ["kind"],
        others_only=others_only,
        capacity=12,
    )
    assert_rows_equal(
        nearest_df,
        [
            (probe, target, distance_m)
            for probe, (distance_m, target) in expected.items()
        ],
    )


@pytest.mark.parametrize("radius_m", [3, 60, 400])
def test_proximity_edges_yield_same_components_as_brute_force(spark, salting, radius_m):
    points = [
        (f"p{n}", *point[1:])
        for n, point in enumerate(generate_clustered_points(3, 600))
    ]
    nearby_pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] == b[1] and brute_force.distance_m(a[2:], b[2:]) <= radius_m
    ]
    edges = set(
        collect_sorted_rows(
            spatial.build_proximity_edges(
                make_spatial_df(spark, points, "id"), radius_m, ["kind"]
            )
        )
    )
    assert sorted(brute_force.find_connected_components(edges)) == sorted(
        brute_force.find_connected_components(nearby_pairs)
    )
    assert len(edges) < 2 * len(points) < len(nearby_pairs)


def test_city_names_merge_only_on_spelling_postal_code_or_position(spark):
    origin = (50.0, 8.0)
    nearby = (50.01, 8.0)
    distant = (52.0, 8.0)
    # Raw city name -> (listing count, postal code, coordinates, expected city, expected reason).
    cases = {
        "Saint-Émile": (12, "1", origin, "Saint-Émile", "itself"),
        " SAINT  EMILE.": (1, "9", distant, "Saint-Émile", "spelling"),
        "Saint-E\u0301mile": (1, "1", origin, "Saint-Émile", "spelling"),
        "Saint-Émile, AA": (1, "1", (None, None), "Saint-Émile", "postal_code"),
        "Saint-Émile/Old Town": (2, "2", nearby, "Saint-Émile", "position"),
        "Saint-Émile Old Town East": (1, "2", nearby, "Saint-Émile", "position"),
        "Saint-Émile Falls": (1, "3", distant, "Saint-Émile Falls", "itself"),
        "Saint-Émile Heights": (9, "4", nearby, "Saint-Émile Heights", "itself"),
        "Harbury": (1, "1", origin, "Harbury", "itself"),
        "": (2, "1", origin, "", "itself"),
    }
    rows = [
        {
            "city": city,
            "postal_code": code,
            "latitude": coords[0],
            "longitude": coords[1],
        }
        for city, (count, code, coords, _, _) in cases.items()
        for _ in range(count)
    ]
    rows += [{"city": None}, {"state": "BB", "city": "saint emile", "postal_code": "1"}]
    rows += [{"state": "aa ", "city": "Saintemile", "postal_code": "1"}]
    expected = [
        ("AA", city, "AA", case[3], case[0], case[4]) for city, case in cases.items()
    ]
    expected.append(("BB", "saint emile", "BB", "saint emile", 1, "itself"))
    expected.append(("aa ", "Saintemile", "AA", "Saint-Émile", 1, "spelling"))
    assert_rows_equal(build_canonical_city_mapping(businesses(spark, rows)), expected)


@pytest.mark.parametrize(
    "bare, suffixed, usual", [(2, 9, "Marl Township"), (9, 2, "Marl")]
)
def test_listing_counts_determine_canonical_name_but_not_grouping(
    spark, bare, suffixed, usual
):
    # Synthetic raw city name -> (listing count, postal code, latitude, expected canonical name).
    cases = {
        "Marl": (bare, "1", 50.0, usual),
        "Marl Township": (suffixed, "1", None, usual),
        "Marl Twp.": (1, "7", None, usual),
        "Marl (Centre)": (8, "2", 50.01, usual),
        "Marl Crossing": (30, "3", 55.0, "Marl Crossing"),
        "Brønnæs": (2, "4", 60.0, "Brønnæs"),
        "Bronnaes": (1, "4", 60.0, "Brønnæs"),
        "Saint Orrin": (1, "5", 40.0, "St. Orrin"),
        "St. Orrin": (3, "5", 40.0, "St. Orrin"),
        "Orrin": (1, "5", 40.0, "Orrin"),
    }
    rows = [
        {"city": city, "postal_code": code, "latitude": latitude, "longitude": 8.0}
        for city, (count, code, latitude, _) in cases.items()
        for _ in range(count)
    ]
    mapping_df = build_canonical_city_mapping(businesses(spark, rows)).select(
        "city", "canonical_city"
    )
    assert_rows_equal(mapping_df, [(city, case[3]) for city, case in cases.items()])


def test_city_mapping_is_complete_and_idempotent(spark, sample_dir, awkward):
    businesses_df = Tables(spark, sample_dir).businesses.union(awkward.businesses)
    mapping = {
        row[:2]: row[2:4]
        for row in collect_sorted_rows(build_canonical_city_mapping(businesses_df))
    }
    assert set(mapping) == set(
        collect_sorted_rows(businesses_df.select("state", "city").dropna())
    )
    assert all(mapping[canonical] == canonical for canonical in mapping.values())
