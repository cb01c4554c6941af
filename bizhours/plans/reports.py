"""The three nightly reports. Each is built from the output of `compute_hours_metrics`."""

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizhours.functions.hours import LATE_CLOSING_TIME, WEEK_SECONDS, is_day_missing
from bizhours.operators import listings
from bizhours.operators.grouping import count_by, first_per_group, integer_percentiles
from bizhours.operators.reviews import attach_review_counts
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS

PERCENTILES_SCHEMA = (
    "state string, city string, postal_code string, "
    "open_p50 bigint, open_p95 bigint, close_p50 bigint, close_p95 bigint"
)
OPEN_LATE_SCHEMA = "state string, city string, count bigint"
COOLEST_SCHEMA = "state string, city string, postal_code string, business_id string, cool_reviews bigint"

# Filters on the hours metrics that select listings for the open-late and coolest-business reports.
IS_LATE = "is_reportable AND late_days > 0"
IS_CANDIDATE = "is_reportable AND lacks_day"


def compute_hours_metrics(
    businesses: DataFrame, late_after: time = LATE_CLOSING_TIME, day: str = "Sunday"
) -> DataFrame:
    """Replace `hours` with the derived columns used by the reports, keeping every row.

    These are weekly `open_seconds`, `late_days` (days open past `late_after`), `lacks_day`
    (no hours on `day`) and `is_reportable` (has both hours and a location).
    """
    flags = {
        "is_reportable": F.expr(f"hours IS NOT NULL AND {listings.HAS_LOCATION}"),
        "lacks_day": is_day_missing(day),
    }
    hours_metrics = listings.add_weekly_measures(businesses, late_after)
    return hours_metrics.withColumns(flags).drop("hours", "week")


def build_percentile_aggregates() -> list[Column]:
    """Build the `open_p50`, `open_p95`, `close_p50` and `close_p95` aggregates over `open_seconds`.

    Closed time is the complement of open time, so its p95 is a full week minus the p5 of open
    time, and all four share one aggregation buffer. Truncation loses no precision: durations are
    whole minutes, so every percentile that is a multiple of 5 is a whole number of seconds.
    """
    percentiles = {"open_p5": 5, "open_p50": 50, "open_p95": 95}
    p5, p50, p95 = integer_percentiles("open_seconds", percentiles)
    closed_percentiles = (WEEK_SECONDS - p50).alias("close_p50"), (
        WEEK_SECONDS - p5
    ).alias("close_p95")
    return [p50, p95, *closed_percentiles]


def compute_hours_percentiles(hours_metrics: DataFrame) -> DataFrame:
    """Compute the median and 95th percentile of weekly open and closed seconds per location."""
    return (
        hours_metrics.filter("is_reportable")
        .groupBy(*LOCATION_COLUMNS)
        .agg(*build_percentile_aggregates())
    )


def open_late(hours_metrics: DataFrame) -> DataFrame:
    """Count each city's listings that are open late on at least one day, omitting cities with none."""
    return count_by(hours_metrics.filter(IS_LATE), CITY_COLUMNS)


def get_coolest_candidates(hours_metrics: DataFrame) -> DataFrame:
    """Return one row per business without hours on the target day, using its minimum matching location."""
    return listings.get_min_location_per_business(hours_metrics.filter(IS_CANDIDATE))


def get_location_leaders(
    scored: DataFrame, score_column: str = "cool_reviews"
) -> DataFrame:
    """Return each location's top-scoring business, even if it scores 0. Break ties by the smallest ID."""
    leaders = first_per_group(
        scored, LOCATION_COLUMNS, [F.desc(score_column), "business_id"]
    )
    return leaders.select(
        *LOCATION_COLUMNS,
        *(name for name in scored.columns if name not in LOCATION_COLUMNS),
    )


def get_coolest_business(
    hours_metrics: DataFrame, review_counts: DataFrame
) -> DataFrame:
    """Return each location's top business by `cool_reviews`, among those without hours on the target day.

    Reviews are pre-aggregated to one row per business, so heavily reviewed ones do not skew the join.
    """
    return get_location_leaders(
        attach_review_counts(get_coolest_candidates(hours_metrics), review_counts)
    )
