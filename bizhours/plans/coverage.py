"""Weekly opening-hours coverage per business and per area.

Opening intervals are half-open: they include the opening minute and exclude the closing minute.
Overnight hours extend into the next day, and Sunday night wraps around to Monday.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions import hours
from bizhours.functions.clock import period_index
from bizhours.operators import listings
from bizhours.operators.reviews import filter_dated_reviews
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS

# Append an empty sentinel span so that a listing that never opens still produces a row.
_SPANS_WITH_SENTINEL_EXPR = "inline(array_append(spans, struct(0 AS start, 0 AS stop)))"


def _add_spans(businesses: DataFrame) -> DataFrame:
    schedules = listings.add_week(listings.filter_with_hours(businesses))
    return schedules.withColumn("spans", hours.open_spans())


def compute_effective_weekly_hours(businesses: DataFrame) -> DataFrame:
    """Compute each listing's summed open time, open time without overlaps and longest closed gap."""
    with_measures = _add_spans(businesses).withColumns(
        {"open_seconds": hours.weekly_seconds(), "closed": hours.closed_minutes()}
    )
    return with_measures.selectExpr(
        "business_id",
        "open_seconds",
        f"{hours.WEEK_SECONDS} - 60L * closed.total AS effective_seconds",
        "60L * closed.longest AS longest_closed_seconds",
    )


def count_open_late_by_day_and_hour(
    businesses: DataFrame, after_hours: Sequence[int] = range(18, 24)
) -> DataFrame:
    """Return the count and share of listings that close after each given hour, per city and day."""
    schedules = listings.add_week(listings.filter_reportable(businesses))
    daily_hours = schedules.selectExpr(
        *CITY_COLUMNS, "posexplode_outer(week) AS (day_number, day)"
    )
    hourly_counts_sql = ", ".join(
        f"struct({hour} AS after_hour, count_if(day.closes > {60 * hour}) AS open_businesses)"
        for hour in after_hours
    )
    counts = daily_hours.groupBy(*CITY_COLUMNS, "day_number").agg(
        F.expr("count(*) AS listings"),
        F.expr(f"array({hourly_counts_sql}) AS evenings"),
    )
    day_name = F.get(hours.day_names(), "day_number").alias("day_name")
    exploded = counts.select(
        *CITY_COLUMNS, day_name, F.inline_outer("evenings"), "listings"
    )
    return exploded.withColumn("share", F.expr("open_businesses / listings")).drop(
        "listings"
    )


def count_open_by_hour_of_week(businesses: DataFrame) -> DataFrame:
    """Count the distinct businesses open in each city at the start of each hour of the week.

    Hour 0 is Monday 00:00. Each business is shuffled as seven bitmasks rather than up to 168 rows,
    and its duplicate listings are merged with a bitwise OR.
    """
    days = range(len(hours.DAYS))
    masks = (
        listings.add_week(listings.filter_reportable(businesses))
        .withColumn("masks", hours.full_hour_masks())
        .groupBy(*CITY_COLUMNS, "business_id")
        .agg(*(F.expr(f"bit_or(masks[{day}]) AS day_{day}") for day in days))
    )
    with_overnight_sql = ", ".join(
        f"day_{day} | shiftright(day_{days[day - 1]}, 24)" for day in days
    )
    hourly_counts_sql = ", ".join(f"sum(getbit(mask, {hour}))" for hour in range(24))
    return (
        masks.selectExpr(
            *CITY_COLUMNS, f"posexplode(array({with_overnight_sql})) AS (day, mask)"
        )
        .groupBy(*CITY_COLUMNS, "day")
        .agg(F.expr(f"array({hourly_counts_sql}) AS counts"))
        .selectExpr(
            *CITY_COLUMNS, "day", "posexplode_outer(counts) AS (hour, open_businesses)"
        )
        .selectExpr(*CITY_COLUMNS, "24 * day + hour AS hour_of_week", "open_businesses")
    )


def find_location_coverage_gaps(businesses: DataFrame) -> DataFrame:
    """Find the intervals, in minutes of the week, when no active business at a location is open.

    Openings and closings are pre-aggregated into a net change per minute, so each location's
    window partition has at most 10,081 rows.
    """
    spans = _add_spans(
        listings.filter_active(listings.filter_with_location(businesses))
    )
    changes = (
        spans.selectExpr(*LOCATION_COLUMNS, _SPANS_WITH_SENTINEL_EXPR)
        .selectExpr(
            *LOCATION_COLUMNS, "stack(2, start, 1, stop, -1) AS (minute, change)"
        )
        .groupBy(*LOCATION_COLUMNS, "minute")
        .agg(F.expr("sum(change) AS change"))
    )
    location_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy("minute")
    intervals = changes.select(
        *LOCATION_COLUMNS,
        F.col("minute").alias("gap_start"),
        F.lead("minute", 1, hours.WEEK_MINUTES).over(location_window).alias("gap_end"),
        F.sum("change").over(location_window).alias("open_now"),
    )
    return intervals.filter("open_now = 0 AND gap_start < gap_end").drop("open_now")


def count_reviews_outside_hours(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each business's reviews written while none of its listings was open.

    Reviews and openings are unioned and aggregated by minute of the week, which avoids a join and
    limits each business to 10,080 rows.
    """
    openings = _add_spans(businesses).selectExpr(
        "business_id", f"{_SPANS_WITH_SENTINEL_EXPR} AS (minute, open_until)"
    )
    minute_of_week = period_index("written_at", 60) % hours.WEEK_MINUTES
    review_events = filter_dated_reviews(reviews).select(
        "business_id", minute_of_week.alias("minute"), "cool"
    )
    per_minute = (
        review_events.unionByName(openings, allowMissingColumns=True)
        .groupBy("business_id", "minute")
        .agg(
            F.expr("max(open_until) AS open_until"),
            F.expr("count_if(open_until IS NULL) AS reviews"),
            F.expr("count_if(cool > 0) AS cool_reviews"),
        )
    )
    business_window = Window.partitionBy("business_id").orderBy("minute")
    return (
        per_minute.withColumn("open_until", F.max("open_until").over(business_window))
        .filter("open_until IS NOT NULL AND reviews > 0")
        .groupBy("business_id")
        .agg(
            F.expr("sum(reviews) AS reviews"),
            F.expr("sum(IF(minute >= open_until, reviews, 0)) AS outside_reviews"),
            F.expr(
                "sum(IF(minute >= open_until, cool_reviews, 0)) AS outside_cool_reviews"
            ),
        )
    )
