"""Rankings of businesses and review authors. Ties are always broken by the smallest ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.hours import days_without_hours
from bizhours.operators import listings
from bizhours.operators.grouping import count_by, top_per_group
from bizhours.operators.reviews import (
    attach_review_counts,
    count_cool_reviews,
    cool_reviews,
    get_latest_deliveries,
)
from bizhours.operators.skew import HotKeys
from bizhours.plans.reports import (
    get_coolest_candidates,
    get_location_leaders,
    compute_hours_metrics,
)
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS
from bizhours.scratch import materialize


def get_top_businesses_per_location(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` businesses by cool review count in each location, regardless of hours."""
    scored = attach_review_counts(
        listings.get_primary_locations(businesses), count_cool_reviews(reviews)
    )
    ranked = top_per_group(
        scored, LOCATION_COLUMNS, [F.desc("cool_reviews"), "business_id"], top_n
    )
    return ranked.select(*LOCATION_COLUMNS, "place", "business_id", "cool_reviews")


def get_coolest_by_votes(
    businesses: DataFrame, reviews: DataFrame, day: str = "Sunday"
) -> DataFrame:
    """Return each location's top business by cool votes, among active ones without hours on `day`.

    Reviews are deduplicated, keeping the vote totals from the latest delivery.
    """
    votes = (
        cool_reviews(get_latest_deliveries(reviews))
        .groupBy("business_id")
        .agg(F.expr("sum(cool) AS cool_votes"), F.expr("count(*) AS cool_reviews"))
    )
    candidates = get_coolest_candidates(
        compute_hours_metrics(listings.filter_active(businesses), day=day)
    )
    return get_location_leaders(attach_review_counts(candidates, votes), "cool_votes")


def get_coolest_per_closed_day(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the coolest-business report for all seven days at once, with candidate counts."""
    closed_days = listings.filter_reportable(businesses).withColumn(
        "day_name", F.explode(days_without_hours())
    )
    candidates = listings.get_min_location_per_business(
        closed_days, per=("business_id", "day_name")
    )
    return (
        attach_review_counts(candidates, count_cool_reviews(reviews))
        .groupBy("day_name", *LOCATION_COLUMNS)
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr(
                "min_by(business_id, struct(-cool_reviews, business_id)) AS business_id"
            ),
            F.expr("max(cool_reviews) AS cool_reviews"),
        )
    )


def get_top_cool_authors(
    businesses: DataFrame, reviews: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's `top_n` authors by cool review count, with their share of the city total."""
    authored_reviews = cool_reviews(reviews).filter("user_id IS NOT NULL")
    business_author_counts = count_by(authored_reviews, ["business_id", "user_id"])
    author_totals = materialize(
        HotKeys.of(authored_reviews, ["business_id"])
        .join(business_author_counts, listings.get_primary_locations(businesses))
        .groupBy(*CITY_COLUMNS, "user_id")
        .agg(F.expr("sum(count) AS cool_reviews"), F.expr("count(*) AS businesses"))
    )
    city_totals = author_totals.groupBy(*CITY_COLUMNS).agg(
        F.expr("sum(cool_reviews) AS city_total")
    )
    ranked = top_per_group(
        author_totals, CITY_COLUMNS, [F.desc("cool_reviews"), "user_id"], top_n
    )
    share_expr = "cool_reviews / city_total AS city_share"
    return ranked.join(city_totals, list(CITY_COLUMNS)).selectExpr(
        *CITY_COLUMNS, "place", "user_id", "cool_reviews", "businesses", share_expr
    )
