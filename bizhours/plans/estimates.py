"""Approximate aggregations using mergeable sketches, whose size is independent of group size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizhours.functions.clock import seconds_between
from bizhours.operators import listings
from bizhours.operators.grouping import percentile_columns
from bizhours.operators.reviews import (
    cool_reviews,
    filter_dated_reviews,
    get_first_deliveries,
)
from bizhours.schemas import CITY_COLUMNS

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
_MERGE_TASKS = 64


def _approx_percentile_columns(
    value_col: str, percentiles: dict[str, float], rank_error: float
) -> list[Column]:
    fractions = ", ".join(f"{percent / 100}D" for percent in percentiles.values())
    percentiles_expr = f"percentile_approx({value_col}, array({fractions}), {math.ceil(1 / rank_error)})"
    return [
        F.expr(f"{percentiles_expr}[{index}] AS {name}")
        for index, name in enumerate(percentiles)
    ]


def estimate_hours_percentiles(
    businesses: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the median and p95 of weekly open seconds per city, within a relative rank error."""
    percentiles = percentile_columns("open", (50, 95))
    return (
        listings.add_weekly_measures(listings.filter_reportable(businesses))
        .groupBy(*CITY_COLUMNS)
        .agg(
            F.expr("count(*) AS businesses"),
            *_approx_percentile_columns("open_seconds", percentiles, rank_error),
        )
    )


def estimate_delivery_lag(reviews: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate monthly percentiles of the seconds from writing a review to its first delivery."""
    percentiles = percentile_columns("lag", (50, 95, 99))
    return (
        filter_dated_reviews(get_first_deliveries(reviews))
        .withColumn("lag", seconds_between("written_at", "delivered_at"))
        .groupBy(F.expr("trunc(date(delivered_at), 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS reviews"),
            *_approx_percentile_columns("lag", percentiles, rank_error),
        )
    )


def estimate_distinct_authors(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return exact review counts and estimated distinct authors per city, per state and overall.

    HyperLogLog sketches are built per business before the join, then merged in the rollup.
    """
    per_business = (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            F.expr("count(*) AS reviews"),
            # Hash first, since the sketch would skip the empty string, which is a valid id.
            F.expr(
                f"hll_sketch_agg(xxhash64(user_id), {_DISTINCT_PRECISION}) AS authors"
            ),
        )
    )
    merge_aggs = [
        F.expr("sum(reviews) AS reviews"),
        F.expr("hll_union_agg(authors) AS authors"),
    ]
    with_location = per_business.join(
        listings.get_primary_locations(businesses), "business_id"
    )
    grain = "CASE WHEN state IS NULL THEN 'all' WHEN city IS NULL THEN 'state' ELSE 'city' END"
    return (
        with_location.groupBy(*CITY_COLUMNS)
        .agg(*merge_aggs)
        .rollup(*CITY_COLUMNS)
        .agg(*merge_aggs)
        .selectExpr(
            f"{grain} AS grain",
            *CITY_COLUMNS,
            "reviews",
            "hll_sketch_estimate(authors) AS reviewers",
        )
    )


def find_cool_heavy_hitters(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find businesses with at least `min_share` of all cool reviews and estimate their counts.

    The count error is less than a quarter of that threshold, so no business above it is missed,
    and none below half of it is reported. Only sketches are shuffled, and they are merged in two
    stages so that no task has to read one from every input split.
    """
    max_items_tracked = math.ceil(12 / min_share)
    sketches = (
        cool_reviews(reviews)
        .selectExpr(
            "business_id", f"spark_partition_id() % {_MERGE_TASKS} AS merge_task"
        )
        .groupBy("merge_task")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(
                f"approx_top_k_accumulate(business_id, {max_items_tracked}) AS sketch"
            ),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(total) AS total_cool_reviews"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    estimated_counts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items_tracked})) AS (business_id, cool_reviews)",
        "total_cool_reviews",
    )
    return estimated_counts.filter(
        f"cool_reviews >= {0.75 * min_share}D * total_cool_reviews"
    )
