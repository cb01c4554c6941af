"""Filters and counts over review deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions.clock import parse_review_time
from bizhours.functions.evaluation import prevent_inlining
from bizhours.operators.grouping import count_by, first_per_group


def cool_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews with at least one cool vote, excluding zero, negative and null totals."""
    return reviews.filter("cool > 0")


def count_cool_reviews(reviews: DataFrame) -> DataFrame:
    """Count `cool_reviews` (rows, not votes) per business, omitting businesses with none."""
    return count_by(cool_reviews(reviews), ["business_id"], "cool_reviews")


def attach_review_counts(businesses: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join counts to businesses, defaulting to 0. Both inputs must have one row per id."""
    measures = [name for name in counts.columns if name != "business_id"]
    return businesses.join(counts, "business_id", "left").fillna(0, measures)


def get_cool_review_edges(reviews: DataFrame) -> DataFrame:
    """Return the distinct (`user_id`, `business_id`) pairs of cool reviews with a known author."""
    with_author = cool_reviews(reviews).filter("user_id IS NOT NULL")
    return with_author.select("user_id", "business_id").distinct()


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Parse `review_date` into `written_at`, dropping reviews without a valid date."""
    parsed = reviews.withColumn("written_at", prevent_inlining(parse_review_time()))
    return parsed.filter("written_at IS NOT NULL")


def get_latest_deliveries(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the latest delivery, which has the most recent vote totals."""
    return first_per_group(reviews, ["review_id"], [F.desc("delivered_at")])


def get_first_deliveries(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the earliest delivery."""
    return first_per_group(reviews, ["review_id"], ["delivered_at"])
