"""Queries that train a model and score rows whose labels were not used in training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bizhours.models import listings, reviews
from bizhours.scratch import new_scratch_path
from bizhours.sources.tables import Tables

TRAINING_CUTOFF = date(2024, 7, 1)
FORECAST_START = date(2024, 12, 1)


def schedule_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the nearest of eight weekly schedule clusters."""
    tables = Tables(spark, data_dir)
    return listings.cluster_schedules(
        tables.businesses, new_scratch_path(spark, "clusters")
    )


def missing_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's listed and predicted weekly open time."""
    return listings.estimate_weekly_hours(Tables(spark, data_dir).businesses)


def closed_business_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each business has permanently closed."""
    tables = Tables(spark, data_dir)
    return listings.score_closures(tables.businesses, tables.reviews)


def cool_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a cool vote for each review on or after `TRAINING_CUTOFF`."""
    return reviews.predict_cool_reviews(
        Tables(spark, data_dir).reviews, TRAINING_CUTOFF
    )


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the star rating of each review on or after `TRAINING_CUTOFF`."""
    return reviews.predict_stars(Tables(spark, data_dir).reviews, TRAINING_CUTOFF)


def review_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast review counts for the 31 days starting at `FORECAST_START`."""
    return reviews.forecast_volume(
        Tables(spark, data_dir).reviews, FORECAST_START, days=31
    )
