"""Queries that replay a full feed through each streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession

from bizhours.scratch import new_scratch_path
from bizhours.sources.replay import replay
from bizhours.sources.tables import Tables
from bizhours.streaming import closures, deliveries, reports


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined review lines per dump file."""
    tables = Tables(spark, data_dir)
    job = deliveries.ReviewIngest(spark, new_scratch_path(spark, "stream"))
    replay(job.writer, tables.review_lines, order="line_id")
    return job.result()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate review deliveries."""
    tables = Tables(spark, data_dir)
    job = deliveries.DeliveryDeduplicator(spark, new_scratch_path(spark, "stream"))
    replay(job.writer, tables.reviews, order="delivered_at")
    return job.result().select(
        "review_id", "delivered_at", "business_id", "cool", "review_date"
    )


def stream_delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect review feed outages longer than six hours."""
    tables = Tables(spark, data_dir)
    job = deliveries.DeliveryOutages(spark, new_scratch_path(spark, "stream"))
    replay(job.writer, tables.reviews.select("delivered_at"), order="delivered_at")
    return job.result()


def stream_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly hours percentiles per location from the streamed business dump."""
    tables = Tables(spark, data_dir)
    job = reports.HoursPercentiles(spark, new_scratch_path(spark, "stream"))
    replay(job.writer, tables.business_lines, order="line_id")
    return job.result()


def stream_open_late_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings open after 21:00 per city, with all business updates applied."""
    tables = Tables(spark, data_dir)
    job = reports.OpenLateCounts(spark, new_scratch_path(spark, "stream"))
    job.initialize(tables.businesses)
    replay(job.writer, tables.business_updates, order="delivered_at")
    return job.result()


def stream_coolest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reviews and return each location's coolest business without Sunday hours."""
    tables = Tables(spark, data_dir)
    job = reports.CoolestBusiness(spark, new_scratch_path(spark, "stream"))
    job.initialize(tables.businesses)
    replay(job.writer, tables.reviews.drop("text"), order="delivered_at")
    return job.result()


def stream_daily_cool_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and cool reviews per city and review date."""
    tables = Tables(spark, data_dir)
    job = reports.DailyCoolReviews(spark, new_scratch_path(spark, "stream"))
    job.initialize(tables.businesses)
    replay(job.writer, tables.reviews.drop("text"), order="delivered_at")
    return job.result()


def stream_reviews_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each business closure or deletion to the reviews written in the following 30 days."""
    tables = Tables(spark, data_dir)
    job = closures.ReviewsAfterClosure(spark, new_scratch_path(spark, "stream"))
    replay(
        job.writer,
        tables.business_updates,
        tables.reviews.drop("text"),
        order="delivered_at",
    )
    return job.result()
