"""Cool review queries: counts, rankings, trends and reviewer graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from bizhours.operators import listings, reviews
from bizhours.plans import coverage, estimates, network, rankings, segments, trends
from bizhours.sources.tables import Tables


def cool_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review deliveries with at least one cool vote."""
    tables = Tables(spark, data_dir)
    return reviews.cool_reviews(tables.reviews).select(
        "review_id", "business_id", "cool"
    )


def cool_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cool reviews per business, omitting businesses with none."""
    return reviews.count_cool_reviews(Tables(spark, data_dir).reviews)


def attach_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed business to its cool review count, defaulting to zero."""
    tables = Tables(spark, data_dir)
    businesses = listings.get_min_location_per_business(tables.businesses)
    return reviews.attach_review_counts(
        businesses, reviews.count_cool_reviews(tables.reviews)
    )


def top_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three businesses per location by cool review count."""
    tables = Tables(spark, data_dir)
    return rankings.get_top_businesses_per_location(tables.businesses, tables.reviews)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine hours, late-opening and review metrics into one row per location."""
    tables = Tables(spark, data_dir)
    return segments.build_location_overview(tables.businesses, tables.reviews)


def coolest_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top active business without Sunday hours, ranked by cool votes."""
    tables = Tables(spark, data_dir)
    return rankings.get_coolest_by_votes(tables.businesses, tables.reviews)


def coolest_per_closed_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day and location, return the coolest business with no hours on that day."""
    tables = Tables(spark, data_dir)
    return rankings.get_coolest_per_closed_day(tables.businesses, tables.reviews)


def top_cool_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers per city by cool review count."""
    tables = Tables(spark, data_dir)
    return rankings.get_top_cool_authors(tables.businesses, tables.reviews)


def cool_rate_by_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume, cool review rate and ratings by weekly open hours."""
    tables = Tables(spark, data_dir)
    return segments.compute_cool_rate_by_weekly_hours(tables.businesses, tables.reviews)


def monthly_cool_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and cool reviews per city and month."""
    tables = Tables(spark, data_dir)
    return trends.compute_monthly_cool_trend(tables.businesses, tables.reviews)


def peak_cool_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30-day window with the most cool reviews for each business."""
    return trends.find_peak_cool_period(Tables(spark, data_dir).reviews)


def reviews_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews written outside each business's opening hours."""
    tables = Tables(spark, data_dir)
    return coverage.count_reviews_outside_hours(tables.businesses, tables.reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewer counts per city, per state and overall."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_distinct_authors(tables.businesses, tables.reviews)


def approx_cool_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that account for at least 0.1% of all cool reviews."""
    return estimates.find_cool_heavy_hitters(Tables(spark, data_dir).reviews)


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, find the five others that share the most cool review authors with it."""
    return network.find_co_reviewed_businesses(Tables(spark, data_dir).reviews)


def cool_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's PageRank in the cool review graph."""
    return network.compute_cool_review_pagerank(Tables(spark, data_dir).reviews)


def vote_ring_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts that jointly inflate the cool ranking of the same businesses."""
    return network.detect_vote_rings(Tables(spark, data_dir).reviews)
