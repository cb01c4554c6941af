"""Compare sketch estimates with exact results, on groups large enough to trigger sketch compression."""

import math
from collections import Counter, defaultdict

import pytest

from bizhours.operators import listings
from bizhours.plans import estimates
from bizhours.sources.tables import Tables
from tests.helpers import reviews, collect_sorted_rows


def assert_within_rank_tolerance(estimate, values, percentile, tolerance):
    last_index = len(values) - 1
    low = math.floor(last_index * (percentile - tolerance) / 100)
    high = math.ceil(last_index * (percentile + tolerance) / 100)
    assert sorted(values)[low] <= estimate <= sorted(values)[high]


@pytest.fixture(scope="module")
def listed(spark, large_sample_dir, awkward):
    large_city_df = spark.range(60_000).selectExpr(
        "string(id) AS business_id",
        "'AA' AS state",
        "'Large' AS city",
        "'1' AS postal_code",
        "map('Monday', concat('0:1-', id * id % 23 + 1, ':', id % 59)) AS hours",
    )
    sample_df = Tables(spark, large_sample_dir).businesses.union(awkward.businesses)
    return sample_df.unionByName(large_city_df, allowMissingColumns=True)


def test_hours_percentiles_are_within_one_percent_rank_error(listed):
    seconds_by_city = defaultdict(list)
    weekly_df = listings.weekly_open_closed(listings.filter_with_location(listed))
    for state, city, seconds in collect_sorted_rows(
        weekly_df.select("state", "city", "open_seconds")
    ):
        seconds_by_city[state, city].append(seconds)
    result = collect_sorted_rows(estimates.estimate_hours_percentiles(listed))
    assert {row[:2]: row[2] for row in result} == {
        city: len(v) for city, v in seconds_by_city.items()
    }
    for state, city, _, median, p95 in result:
        assert_within_rank_tolerance(median, seconds_by_city[state, city], 50, 1)
        assert_within_rank_tolerance(p95, seconds_by_city[state, city], 95, 1)


def test_lag_percentiles_use_first_deliveries_and_are_within_half_percent_rank_error(
    spark,
):
    count = 60_000
    first_deliveries = spark.range(count).selectExpr(
        "string(id) AS review_id",
        "IF(id = 0, '2024-02-30 00:00:00', '2024-03-10 01:00:00') AS review_date",
        "TIMESTAMP_NTZ '2024-03-09 23:59:59.5' + id * id % 9973 * INTERVAL 1 SECOND"
        " AS delivered_at",
    )
    redeliveries = first_deliveries.selectExpr(
        "review_id", "'2024-03-10 01:00:00'", "delivered_at + INTERVAL 40 DAY"
    )
    lags = [n * n % 9973 - 3601 for n in range(1, count)]
    result = estimates.estimate_delivery_lag(
        first_deliveries.union(redeliveries).union(first_deliveries)
    )
    ((month, total, *lag_estimates),) = collect_sorted_rows(result)
    assert (str(month), total) == ("2024-03-01", len(lags))
    for percentile, estimate in zip((50, 95, 99), lag_estimates):
        assert_within_rank_tolerance(estimate, lags, percentile, 0.5)


def test_distinct_author_counts_are_within_five_percent(
    spark, large_sample_dir, awkward, listed
):
    deliveries = Tables(spark, large_sample_dir).reviews.union(awkward.reviews)
    joined_df = deliveries.join(listings.get_primary_locations(listed), "business_id")
    authors_by_group = defaultdict(list)
    for state, city, user in collect_sorted_rows(
        joined_df.select("state", "city", "user_id").dropna()
    ):
        for group in (
            ("city", state, city),
            ("state", state, None),
            ("all", None, None),
        ):
            authors_by_group[group].append(user)
    result = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            estimates.estimate_distinct_authors(listed, deliveries)
        )
    }
    assert result == {
        group: (len(users), pytest.approx(len(set(users)), rel=0.05))
        for group, users in authors_by_group.items()
    }


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total = 300_000
    deliveries = spark.range(0, total, numPartitions=5).selectExpr(
        "string(bigint(pow(1e9, pmod(xxhash64(id), 1000000) / 1e6))) AS business_id",
        "1 AS cool",
    )
    exact_counts = Counter(
        business_id for business_id, _ in collect_sorted_rows(deliveries)
    )
    heavy_hitters = collect_sorted_rows(estimates.find_cool_heavy_hitters(deliveries))
    assert len(exact_counts) > 100_000
    assert {row[0] for row in heavy_hitters} >= {
        b for b, n in exact_counts.items() if n >= 0.001 * total
    }
    for business_id, estimate, total_cool in heavy_hitters:
        assert (
            exact_counts[business_id]
            >= 0.0005 * total
            >= abs(estimate - exact_counts[business_id])
        )
        assert total_cool == total


def test_heavy_hitters_are_empty_without_cool_reviews(spark):
    assert estimates.find_cool_heavy_hitters(
        reviews(spark, [{"business_id": "a", "cool": 0}])
    ).isEmpty()
