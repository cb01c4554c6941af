"""Count reviews written after a business was marked closed or deleted."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions.clock import DAY_SECONDS, period_index
from bizhours.operators.skew import salted_join
from bizhours.operators.timeline import (
    get_min_time_literal,
    min_after,
    scan_timeline,
    sum_before,
)

WATCH_PERIOD = timedelta(days=30)


def filter_closures(updates: DataFrame) -> DataFrame:
    """Return the updates that delete or permanently close a listing, including duplicates."""
    closures = updates.filter("is_deleted OR is_open = 0")
    return closures.select("update_id", "business_id", "changed_at")


def count_reviews_after_closure(
    closures: DataFrame, reviews: DataFrame, period: timedelta = WATCH_PERIOD
) -> DataFrame:
    """Return the distinct review count and first review time within `period` after each closure.

    `reviews` has `business_id`, `review_id` and `written_at`, and may contain duplicates. To avoid
    a range join, each review is converted to the interval of closure times that it counts towards.
    A running total over the interval endpoints then gives the count at each closure.
    """
    period_seconds = int(period.total_seconds())
    closure_periods = closures.withColumn(
        "first", period_index("changed_at", period_seconds)
    ).selectExpr("business_id", "explode(array(first, first + 1)) AS period")
    recent_reviews = reviews.filter(
        F.col("written_at") > get_min_time_literal(closures, "changed_at")
    )
    candidate_reviews = salted_join(
        recent_reviews.withColumn("period", period_index("written_at", period_seconds)),
        closure_periods.distinct(),
        ["business_id", "period"],
        "semi",
    )
    # A review may have several timestamps. Within a period their intervals always overlap and are
    # merged. Across periods, each interval is clipped so it does not overlap the previous one.
    review_window = Window.partitionBy("business_id", "review_id").orderBy("period")
    interval_start = F.greatest(
        F.col("first") - F.lit(period), F.lag("stop").over(review_window)
    )
    endpoints = (
        candidate_reviews.groupBy("business_id", "review_id", "period")
        .agg(F.expr("min(written_at) AS first"), F.expr("max(written_at) AS stop"))
        .withColumn("start", interval_start)
        .selectExpr("business_id", "stack(2, start, 1, stop, -1) AS (time, change)")
    )
    events = (
        endpoints.unionByName(
            candidate_reviews.selectExpr(
                "business_id", "written_at AS time", "written_at"
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            closures.withColumnRenamed("changed_at", "time"), allowMissingColumns=True
        )
        .groupBy("business_id", "time", "update_id")
        .agg(F.expr("sum(change) AS change"), F.expr("max(written_at) AS written_at"))
    )
    # A null `update_id` sorts first, so closures follow other events with the same timestamp.
    running_counts = scan_timeline(
        events,
        ["business_id"],
        ["time", "update_id"],
        period_index("time", DAY_SECONDS),
        reviews_after=sum_before("change"),
        next_review_at=min_after("written_at"),
    )
    return running_counts.filter("update_id IS NOT NULL").selectExpr(
        "update_id",
        "business_id",
        "time AS changed_at",
        "reviews_after",
        "IF(reviews_after > 0, next_review_at, NULL) AS first_review_at",
    )
