"""Hours and review metrics segmented by location, category, attribute and weekly open hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.clock import HOUR_SECONDS
from bizhours.functions.text import parse_attributes, parse_categories
from bizhours.operators import listings
from bizhours.operators.grouping import (
    merge_metrics,
    percentile_columns,
    integer_percentiles,
)
from bizhours.operators.reviews import attach_review_counts, count_cool_reviews
from bizhours.plans.reports import compute_hours_metrics
from bizhours.schemas import LOCATION_COLUMNS


def build_location_overview(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build one wide row per location with its listing, hours, late-opening and review metrics."""
    listing_metrics = (
        compute_hours_metrics(listings.filter_with_location(businesses))
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("count_if(is_reportable) AS with_hours"),
            F.expr("count_if(late_days > 0) AS open_late"),
            F.expr("count_if(lacks_day) AS no_sunday"),
            *integer_percentiles("open_seconds", {"open_p50": 50}),
        )
    )
    review_metrics = (
        listings.get_primary_locations(businesses)
        .join(count_cool_reviews(reviews), "business_id")
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.expr("sum(cool_reviews) AS cool_reviews"))
    )
    return merge_metrics([listing_metrics, review_metrics], LOCATION_COLUMNS).fillna(
        {"cool_reviews": 0}
    )


def profile_hours_by_category(businesses: DataFrame) -> DataFrame:
    """Summarize weekly hours, late opening and missing Sunday hours per state and category."""
    return (
        compute_hours_metrics(listings.filter_reportable(businesses))
        .withColumn("category", F.explode(parse_categories()))
        .groupBy("state", "category")
        .agg(
            F.expr("count(*) AS businesses"),
            F.expr("count_if(late_days > 0) AS open_late"),
            F.expr("count_if(lacks_day) AS no_sunday"),
            *integer_percentiles("open_seconds", percentile_columns("open", (50, 95))),
        )
    )


def profile_late_opening_by_attribute(businesses: DataFrame) -> DataFrame:
    """Compute the share of listings open late for each attribute value, including nested attributes."""
    return (
        compute_hours_metrics(listings.filter_with_hours(businesses))
        .filter("attributes IS NOT NULL")
        .select("late_days", F.inline(parse_attributes()))
        .groupBy("attribute", "setting")
        .agg(
            F.expr("count(*) AS businesses"),
            F.expr("count_if(late_days > 0) AS open_late"),
        )
        .withColumn("late_share", F.expr("open_late / businesses"))
    )


def compute_cool_rate_by_weekly_hours(
    businesses: DataFrame, reviews: DataFrame, bucket_hours: int = 12
) -> DataFrame:
    """Compute review volume, cool share and mean rating per bucket of weekly open hours.

    A business with multiple listings is bucketed by its maximum weekly open hours.
    """
    bucket_expr = f"int(max(open_seconds) div {bucket_hours * HOUR_SECONDS} * {bucket_hours}) AS band_hours"
    bucketed = (
        compute_hours_metrics(listings.filter_with_hours(businesses))
        .groupBy("business_id")
        .agg(F.expr(bucket_expr))
    )
    review_counts = reviews.groupBy("business_id").agg(
        F.expr("count(*) AS reviews"),
        F.expr("count_if(cool > 0) AS cool_reviews"),
        F.expr("count_if(stars BETWEEN 1 AND 5) AS ratings"),
        F.expr("sum(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS stars"),
    )
    return (
        attach_review_counts(bucketed, review_counts)
        .groupBy("band_hours")
        .agg(
            F.expr("count(*) AS businesses"),
            F.expr("sum(reviews) AS reviews"),
            F.expr("sum(cool_reviews) AS cool_reviews"),
            F.expr("try_divide(sum(cool_reviews), sum(reviews)) AS cool_share"),
            F.expr("try_divide(sum(stars), sum(ratings)) AS mean_stars"),
        )
    )
