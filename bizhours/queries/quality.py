"""Queries for input profiling, data quality checks and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession

from bizhours.plans import estimates, monitoring, profiling, quality, repairs
from bizhours.sources.tables import Tables


def missing_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, count listings that have hours but no entry for that day."""
    return profiling.count_missing_days(Tables(spark, data_dir).businesses)


def missing_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four businesses in the dump that have hours but no Sunday entry."""
    return profiling.sample_lines_missing_day(Tables(spark, data_dir).business_lines)


def first_voted_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first review in the dump with a nonzero cool vote count."""
    return profiling.find_first_voted_review(Tables(spark, data_dir).review_lines)


def vote_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of reviews by cool vote count."""
    return profiling.build_vote_histogram(Tables(spark, data_dir).reviews)


def vote_histogram_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of cool vote counts from -1 to 502, zero-filling empty bins."""
    return profiling.build_vote_histogram_range(
        Tables(spark, data_dir).reviews, low=-1, high=502
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the dumps."""
    tables = Tables(spark, data_dir)
    return profiling.profile_json_fields(
        businesses=tables.business_lines, reviews=tables.review_lines
    )


def input_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs against the reports' preconditions, counting failing rows per check."""
    tables = Tables(spark, data_dir)
    return quality.check_inputs(tables.businesses, tables.reviews)


def invalid_hours_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid hours entries that the reports silently treat as closed."""
    return quality.find_invalid_hours_values(Tables(spark, data_dir).businesses)


def suggest_hours_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a valid value for each malformed hours entry that has an unambiguous fix."""
    return repairs.suggest_hours_repairs(Tables(spark, data_dir).businesses)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities split across multiple report rows by case or whitespace differences."""
    return quality.find_city_spelling_variants(Tables(spark, data_dir).businesses)


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared review counts with the delivered reviews."""
    tables = Tables(spark, data_dir)
    return quality.reconcile_review_counts(tables.businesses, tables.reviews)


def delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's daily volume and delivery lag, flagging outages and volume anomalies."""
    tables = Tables(spark, data_dir)
    return monitoring.monitor_deliveries(tables.reviews, tables.business_updates)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of review delivery lag per month."""
    return estimates.estimate_delivery_lag(Tables(spark, data_dir).reviews)
