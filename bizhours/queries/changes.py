"""Queries for tables and reports maintained from change feeds, and for listing history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bizhours.operators.listings import add_weekly_measures
from bizhours.plans import history, percentiles
from bizhours.plans.incremental import CoolestBusinessRefresh
from bizhours.plans.releases import NightlyReleases
from bizhours.plans.upserts import ListingsTable, ReviewsTable
from bizhours.schemas import LOCATION_COLUMNS
from bizhours.scratch import new_scratch_path
from bizhours.sources.replay import split_into_batches, split_into_aligned_batches
from bizhours.sources.tables import Tables, replace_table

RUN_DATES = (date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1))
RELEASE_DATES = (date(2024, 11, 10), date(2024, 11, 14), date(2025, 1, 1))


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all business updates in batches and return the resulting listings."""
    tables = Tables(spark, data_dir)
    listings_table = ListingsTable(spark, new_scratch_path(spark, "listings"))
    listings_table.initialize(tables.businesses)
    for batch_id, updates in enumerate(
        split_into_batches(tables.business_updates, "delivered_at")
    ):
        listings_table.merge(batch_id, updates)
    return add_weekly_measures(listings_table.read()).select(
        "business_id",
        "update_id",
        "name",
        *LOCATION_COLUMNS,
        "is_open",
        "review_count",
        "open_seconds"
    )


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all review deliveries in batches and return the resulting reviews."""
    tables = Tables(spark, data_dir)
    reviews_table = ReviewsTable(spark, new_scratch_path(spark, "reviews"))
    for batch_id, reviews in enumerate(
        split_into_batches(tables.reviews, "delivered_at")
    ):
        reviews_table.merge(batch_id, reviews)
    return reviews_table.read().drop("stars", "text")


def incremental_coolest_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reviews and business updates in batches and return the coolest-business report."""
    tables = Tables(spark, data_dir)
    job = CoolestBusinessRefresh(spark, new_scratch_path(spark, "coolest"))
    job.initialize(tables.businesses)
    batches = split_into_aligned_batches(
        [tables.reviews, tables.business_updates], "delivered_at"
    )
    for batch_id, (reviews, updates) in enumerate(batches):
        job.refresh(batch_id, reviews, updates)
    return job.report()


def business_hours_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of each listing's hours."""
    tables = Tables(spark, data_dir)
    versions = history.build_hours_history(tables.business_updates)
    return replace_table(versions, new_scratch_path(spark, "history"))


def versioned_open_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the open-late report for each date in `RUN_DATES`."""
    tables = Tables(spark, data_dir)
    versions = history.OpenLateVersions(spark, new_scratch_path(spark, "versions"))
    versions.backfill(RUN_DATES, tables.businesses, tables.business_updates)
    return versions.read()


def nightly_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each date in `RELEASE_DATES` and return the log of run statuses and served releases."""
    tables = Tables(spark, data_dir)
    releases = NightlyReleases(spark, new_scratch_path(spark, "releases"))
    for run_date in RELEASE_DATES:
        releases.run(
            run_date, tables.businesses, tables.business_updates, tables.reviews
        )
    return releases.log()


def percentiles_report_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations whose weekly-hours percentiles have changed since the snapshot."""
    tables = Tables(spark, data_dir)
    return percentiles.find_percentile_changes(
        tables.businesses, tables.business_updates
    )


def reviews_as_of_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the listing version in effect when it was written (as-of join)."""
    tables = Tables(spark, data_dir)
    return history.join_reviews_to_listing_versions(
        tables.businesses, tables.business_updates, tables.reviews
    )
