"""Feed health monitoring based on arrival time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions.clock import period_index, parse_review_time, seconds_between
from bizhours.operators.timeline import fill_missing_periods

BASELINE_DAYS = 7


def monitor_deliveries(
    reviews: DataFrame,
    updates: DataFrame,
    allowed_lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each feed's daily volume, late row count and `status`.

    The status is 'outage' if there are no deliveries, 'low' if volume is under half the previous
    week's mean, 'high' if it is over twice that mean, and 'ok' otherwise.
    """

    def flag_late_rows(feed_name: str, df: DataFrame, event_time: Column) -> DataFrame:
        is_late = F.col("delivered_at") - event_time > F.lit(allowed_lateness)
        delivery_day = F.expr("date(delivered_at) AS delivery_day")
        return df.select(
            F.lit(feed_name).alias("feed"), delivery_day, is_late.alias("is_late")
        )

    daily_counts = (
        flag_late_rows("reviews", reviews, parse_review_time())
        .union(flag_late_rows("business_updates", updates, F.col("changed_at")))
        .groupBy("feed", "delivery_day")
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("count_if(is_late) AS late_deliveries"),
        )
    )
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("delivery_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    has_full_baseline = F.count("*").over(baseline_window) == BASELINE_DAYS
    status_expr = """CASE
        WHEN deliveries = 0 THEN 'outage'
        WHEN deliveries < expected / 2 THEN 'low'
        WHEN deliveries > expected * 2 THEN 'high'
        ELSE 'ok' END"""
    return (
        fill_missing_periods(daily_counts, ["feed"], "delivery_day")
        .withColumn(
            "expected",
            F.when(has_full_baseline, F.avg("deliveries").over(baseline_window)),
        )
        .withColumn("status", F.expr(status_expr))
    )


def get_active_intervals(deliveries: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the `first` and `last` delivery time in each time bucket of length `max_gap`.

    An outage cannot fit within one bucket, so `find_outages` needs only these bounds.
    """
    time_bucket = period_index("delivered_at", int(max_gap.total_seconds()))
    bounds = deliveries.groupBy(time_bucket).agg(
        F.expr("min(delivered_at) AS first"), F.expr("max(delivered_at) AS last")
    )
    return bounds.select("first", "last")


def find_outages(active_intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find gaps longer than `max_gap` between the active intervals of each `batch`.

    The window scales with the time range rather than delivery volume: a six-hour `max_gap`
    gives at most four rows per day.
    """
    batch_window = Window.partitionBy("batch").orderBy("first")
    preceding_window = batch_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = active_intervals.select(
        F.max("last").over(preceding_window).alias("last_before"),
        F.expr("first AS first_after"),
    )
    outages = gaps.filter(F.expr("first_after - last_before") > F.lit(max_gap))
    return outages.withColumn(
        "gap_seconds", seconds_between("last_before", "first_after")
    )
