"""Review trends over time, based on the date each review was written."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions.clock import to_clock_seconds, from_clock_seconds
from bizhours.operators.listings import get_primary_locations
from bizhours.operators.reviews import cool_reviews, filter_dated_reviews
from bizhours.operators.timeline import fill_missing_periods
from bizhours.schemas import CITY_COLUMNS

_PERIOD_EXPRS = {
    "review_day": "date(written_at)",
    "month_start": "trunc(date(written_at), 'month')",
}


def count_reviews_by_city(
    primary_locations: DataFrame, reviews: DataFrame, period: str
) -> DataFrame:
    """Count `reviews` and `cool_reviews` per city and `period` (`review_day` or `month_start`).

    Reviews are aggregated to one row per business and period before the join to limit skew.
    """
    business_counts = (
        filter_dated_reviews(reviews)
        .groupBy("business_id", F.expr(f"{_PERIOD_EXPRS[period]} AS {period}"))
        .agg(
            F.expr("count(*) AS reviews"), F.expr("count_if(cool > 0) AS cool_reviews")
        )
    )
    return (
        business_counts.join(primary_locations, "business_id")
        .groupBy(*CITY_COLUMNS, period)
        .agg(
            F.expr("sum(reviews) AS reviews"),
            F.expr("sum(cool_reviews) AS cool_reviews"),
        )
    )


def compute_monthly_cool_trend(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute gap-filled monthly review counts per city, with the change and running total of cool reviews."""
    counts = count_reviews_by_city(
        get_primary_locations(businesses), reviews, "month_start"
    )
    city_window = Window.partitionBy(*CITY_COLUMNS).orderBy("month_start")
    return fill_missing_periods(
        counts, CITY_COLUMNS, "month_start", "1 MONTH"
    ).withColumns(
        {
            "cool_change": F.col("cool_reviews")
            - F.lag("cool_reviews").over(city_window),
            "cool_to_date": F.sum("cool_reviews").over(city_window),
        }
    )


def find_peak_cool_period(
    reviews: DataFrame, duration: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find the period with the most cool reviews for each business, breaking ties by earliest start.

    Each candidate period starts at a cool review. Time is split into blocks of length `duration`,
    so a period covers its own block from its start offset on, and the next block before that offset.
    Both are running sums within one block, so no window partition holds a business's full history.
    """
    seconds = int(duration.total_seconds())
    events = filter_dated_reviews(cool_reviews(reviews)).withColumn(
        "second", to_clock_seconds("written_at")
    )
    block_events = events.selectExpr(
        "business_id",
        f"second % {seconds} AS offset",
        f"stack(2, second div {seconds}, true, second div {seconds} - 1, false) AS (block, is_own)",
    )
    offset_counts = block_events.groupBy("business_id", "block", "offset").agg(
        F.expr("count_if(is_own) AS own"), F.expr("count_if(NOT is_own) AS next")
    )
    block_window = Window.partitionBy("business_id", "block").orderBy("offset")
    full_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = block_window.rowsBetween(Window.unboundedPreceding, -1)
    reviews_in_period = F.sum("own").over(full_frame) + F.zeroifnull(
        F.expr("sum(next - own)").over(preceding_frame)
    )
    peaks = (
        offset_counts.withColumns(
            {
                "reviews": reviews_in_period,
                "start": F.expr(f"block * {seconds} + offset"),
            }
        )
        .filter("own > 0")
        .groupBy("business_id")
        .agg(
            F.expr("sum(own) AS cool_reviews"),
            F.expr("max(reviews) AS peak_reviews"),
            F.expr("min_by(start, struct(-reviews, start)) AS period_start"),
        )
    )
    return peaks.withColumn("period_start", from_clock_seconds("period_start"))
