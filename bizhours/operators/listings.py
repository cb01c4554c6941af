"""Filters and projections of listings. Duplicate rows are preserved unless stated otherwise."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions import hours
from bizhours.functions.evaluation import prevent_inlining
from bizhours.schemas import LOCATION_COLUMNS

HAS_LOCATION = " AND ".join(f"{column} IS NOT NULL" for column in LOCATION_COLUMNS)


def filter_with_hours(listings: DataFrame) -> DataFrame:
    """Return listings with non-null hours. An empty map is kept and means never open."""
    return listings.filter("hours IS NOT NULL")


def filter_with_location(listings: DataFrame) -> DataFrame:
    """Return listings with a non-null state, city and postal code. Empty strings are allowed."""
    return listings.filter(HAS_LOCATION)


def filter_reportable(listings: DataFrame) -> DataFrame:
    """Return the listings covered by the hours reports: those with hours and a location."""
    return filter_with_location(filter_with_hours(listings))


def filter_active(listings: DataFrame) -> DataFrame:
    """Return listings marked as still in business."""
    return listings.filter("is_open = 1")


def filter_closed_on_day(listings: DataFrame, day: str = "Sunday") -> DataFrame:
    """Return listings that have hours, but none for `day`."""
    return listings.filter(hours.is_day_missing(day))


def flatten_hours(listings: DataFrame) -> DataFrame:
    """Return id, location and raw `hours_monday` to `hours_sunday` for listings with hours."""
    day_exprs = (f"hours['{day}'] AS hours_{day.lower()}" for day in hours.DAYS)
    return filter_with_hours(listings).selectExpr(
        "business_id", *LOCATION_COLUMNS, *day_exprs
    )


def add_week(listings: DataFrame) -> DataFrame:
    """Add the parsed opening hours as `week`."""
    return listings.withColumn("week", hours.parse_week())


def add_weekly_measures(
    listings: DataFrame, late_after: time = hours.LATE_CLOSING_TIME
) -> DataFrame:
    """Add `week`, `open_seconds` (null without hours) and the number of `late_days`."""
    return add_week(listings).withColumns(
        {
            "open_seconds": F.when(F.expr("hours IS NOT NULL"), hours.weekly_seconds()),
            "late_days": hours.count_late_days(late_after),
        }
    )


def parse_schedule(listings: DataFrame) -> DataFrame:
    """Return seven rows per listing with hours: raw value, open and close times, seconds open."""
    days = add_week(filter_with_hours(listings)).withColumn(
        "day_name", hours.day_names()
    )
    days = days.selectExpr("business_id", "hours", "inline(arrays_zip(day_name, week))")
    return days.selectExpr(
        "business_id",
        "day_name",
        "hours[day_name] AS raw",
        "week.opens AS open_min",
        f"week.closes % {hours.DAY_MINUTES} AS close_min",
        "60L * coalesce(week.closes - week.opens, 0) AS open_seconds",
    )


def daily_open_seconds(listings: DataFrame) -> DataFrame:
    """Return one row per listing with hours, with columns `monday_seconds` to `sunday_seconds`."""
    durations = add_week(filter_with_hours(listings)).withColumn(
        "lengths", hours.daily_seconds()
    )
    day_exprs = (
        f"lengths[{i}] AS {day.lower()}_seconds" for i, day in enumerate(hours.DAYS)
    )
    return durations.selectExpr("business_id", *day_exprs)


def weekly_open_closed(listings: DataFrame) -> DataFrame:
    """Return id, location and weekly open and closed seconds for each listing with hours."""
    closed_expr = f"{hours.WEEK_SECONDS} - open_seconds AS closed_seconds"
    with_measures = add_weekly_measures(filter_with_hours(listings))
    return with_measures.selectExpr(
        "business_id", *LOCATION_COLUMNS, "open_seconds", closed_expr
    )


def filter_open_after(
    listings: DataFrame, after: time = hours.LATE_CLOSING_TIME
) -> DataFrame:
    """Return listings open after the given time on any day, with the number of `late_days`."""
    with_late_days = add_week(listings).withColumn(
        "late_days", prevent_inlining(hours.count_late_days(after))
    )
    return with_late_days.filter("late_days > 0").drop("week")


def get_min_location_per_business(
    listings: DataFrame, per: Sequence[str] = ("business_id",)
) -> DataFrame:
    """Deduplicate to one row per key in `per`, keeping the location that sorts first."""
    min_location = F.expr(f"min(struct({', '.join(LOCATION_COLUMNS)})) AS location")
    return listings.groupBy(*per).agg(min_location).select(*per, "location.*")


def get_primary_locations(listings: DataFrame) -> DataFrame:
    """Return each business's minimum complete location, to which its reviews are attributed."""
    return get_min_location_per_business(filter_with_location(listings))
