"""Opening hours queries, per listing and aggregated by location, category and time of week."""

from pyspark.sql import DataFrame, SparkSession

from bizhours.operators import grouping, listings
from bizhours.plans import coverage, estimates, percentiles, segments
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS
from bizhours.sources.tables import Tables


def with_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings with published hours, which are the ones included in the reports."""
    tables = Tables(spark, data_dir)
    return listings.filter_with_hours(tables.businesses).select(
        "business_id", "name", *LOCATION_COLUMNS
    )


def flatten_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each listing's raw hours into one column per day."""
    return listings.flatten_hours(Tables(spark, data_dir).businesses)


def parse_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hours into opening minute, closing minute and seconds open per listing and day."""
    return listings.parse_schedule(Tables(spark, data_dir).businesses)


def daily_open_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's open seconds, with one column per day."""
    return listings.daily_open_seconds(Tables(spark, data_dir).businesses)


def weekly_open_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's weekly open and closed seconds."""
    return listings.weekly_open_closed(Tables(spark, data_dir).businesses)


def keyed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot weekly open and closed seconds into (location, measure, value) rows."""
    tables = Tables(spark, data_dir)
    weekly_df = listings.weekly_open_closed(tables.businesses)
    return grouping.unpivot_measures(
        weekly_df, LOCATION_COLUMNS, ["open_seconds", "closed_seconds"]
    )


def open_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings open after 21:00, with the number of days each is open late."""
    tables = Tables(spark, data_dir)
    return listings.filter_open_after(tables.businesses).select(
        "business_id", *LOCATION_COLUMNS, "late_days"
    )


def closed_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings that have published hours but none for Sunday."""
    tables = Tables(spark, data_dir)
    return listings.filter_closed_on_day(tables.businesses).select(
        "business_id", "name", *LOCATION_COLUMNS
    )


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per state and city, without normalizing the names."""
    return grouping.count_by(Tables(spark, data_dir).businesses, CITY_COLUMNS)


def open_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile of weekly open seconds per location."""
    return percentiles.compute_open_percentiles(Tables(spark, data_dir).businesses)


def closed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile of weekly closed seconds per location."""
    return percentiles.compute_closed_percentiles(Tables(spark, data_dir).businesses)


def clock_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of opening and closing times per location."""
    return percentiles.compute_clock_time_percentiles(
        Tables(spark, data_dir).businesses
    )


def hours_percentiles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly hours percentiles at the location, city, state and overall levels."""
    return percentiles.compute_hours_percentiles_rollup(
        Tables(spark, data_dir).businesses
    )


def approx_hours_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of weekly open time per city."""
    return estimates.estimate_hours_percentiles(Tables(spark, data_dir).businesses)


def open_late_by_day_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings open after each hour from 18:00 to 23:00, per city and day."""
    return coverage.count_open_late_by_day_and_hour(Tables(spark, data_dir).businesses)


def open_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses open at the start of each hour of the week, per city."""
    return coverage.count_open_by_hour_of_week(Tables(spark, data_dir).businesses)


def effective_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's open time with overlaps merged, and its longest closed interval."""
    return coverage.compute_effective_weekly_hours(Tables(spark, data_dir).businesses)


def location_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals of the week when no business is open, per location."""
    return coverage.find_location_coverage_gaps(Tables(spark, data_dir).businesses)


def category_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile opening hours by state and category."""
    return segments.profile_hours_by_category(Tables(spark, data_dir).businesses)


def attribute_late_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late-opening rate for each attribute value."""
    return segments.profile_late_opening_by_attribute(
        Tables(spark, data_dir).businesses
    )
