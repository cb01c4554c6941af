"""Geospatial queries: nearest neighbors, districts, duplicate listings and canonical city names."""

from pyspark.sql import DataFrame, SparkSession

from bizhours.plans import city_names, cleaning, places, repairs
from bizhours.scratch import new_scratch_path
from bizhours.sources.tables import Tables


def nearest_sunday_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each business without Sunday hours to the nearest similar one with them within 1 km."""
    return places.find_nearest_alternatives(Tables(spark, data_dir).businesses)


def infer_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes from each listing's nearest neighbor within 1 km."""
    return places.infer_postal_codes(Tables(spark, data_dir).businesses)


def misplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings over 100 km from their city and flag swapped latitude and longitude."""
    return repairs.find_misplaced_listings(Tables(spark, data_dir).businesses)


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business ID to a duplicate group of listings with the same name within 100 m."""
    return places.group_duplicate_listings(Tables(spark, data_dir).businesses)


def late_night_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each business open after 21:00 with its district (density-based cluster), if any."""
    return places.cluster_late_night_districts(Tables(spark, data_dir).businesses)


def canonical_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw city name to its canonical name."""
    return city_names.build_canonical_city_mapping(Tables(spark, data_dir).businesses)


def cleaned_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the inputs and return each distinct business's corrected location and review counts."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "cleaned")
    cleaning.clean_inputs(tables.businesses, tables.reviews, output_dir)
    return cleaning.summarize_cleaned_inputs(spark, output_dir)
