"""Join the stream of listing updates with the stream of reviews."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bizhours.operators.reviews import filter_dated_reviews
from bizhours.plans.closures import (
    WATCH_PERIOD,
    filter_closures,
    count_reviews_after_closure,
)
from bizhours.scratch import materialize_temporarily
from bizhours.sources.stored import AppendTable, KeyedTable
from bizhours.streaming.base import build_batch_writer


class ReviewsAfterClosure:
    """Counts the reviews written in the period after each closure, regardless of arrival order.

    Either stream may be arbitrarily late, so a stream-stream join could never evict state.
    Review IDs and timestamps are kept in a table instead, and each batch recomputes only its new
    closures and the stored ones whose period it may have added a review to. It scans only the
    review partitions that overlap those periods.
    """

    def __init__(
        self, spark: SparkSession, folder: str, period: timedelta = WATCH_PERIOD
    ):
        self.folder = folder
        self.period = period
        self._reviews = AppendTable(
            spark,
            f"{folder}/reviews",
            "business_id string, review_id string, written_at timestamp_ntz",
            time="written_at",
        )
        self._closures = KeyedTable(
            spark,
            f"{folder}/closures",
            "update_id bigint, business_id string, changed_at timestamp_ntz, "
            "reviews_after bigint, first_review_at timestamp_ntz",
            keys=["business_id", "update_id"],
            lookup=["business_id"],
        )

    def writer(self, updates_df: DataFrame, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a writer that reads both streams in one query, so they share a checkpoint."""
        dated_reviews_df = filter_dated_reviews(reviews_df).select(
            self._reviews.schema.names
        )
        events_df = filter_closures(updates_df).unionByName(
            dated_reviews_df, allowMissingColumns=True
        )
        return build_batch_writer(events_df, self.folder, self._store)

    def result(self) -> DataFrame:
        """Return every closure so far, with `reviews_after` and `first_review_at`."""
        return self._closures.read()

    def _store(self, batch_id: int, events_df: DataFrame) -> None:
        self._reviews.write(batch_id, events_df.filter("update_id IS NULL"))
        review_ranges_df = (
            self._reviews.changes(batch_id)
            .groupBy("business_id")
            .agg(F.expr("min(written_at) AS first"), F.expr("max(written_at) AS last"))
        )
        stale_closures_df = (
            self._closures.read(only=review_ranges_df)
            .join(review_ranges_df, "business_id")
            .filter(
                F.col("changed_at").between(
                    F.col("first") - F.lit(self.period), F.col("last")
                )
            )
        )
        columns = ["update_id", "business_id", "changed_at"]
        new_closures_df = events_df.filter("update_id IS NOT NULL")
        with materialize_temporarily(
            stale_closures_df.select(columns).union(new_closures_df.select(columns))
        ) as affected_df:
            if not affected_df.isEmpty():
                start = F.col("changed_at")
                periods_df = affected_df.withColumns(
                    {"start": start, "end": start + F.lit(self.period)}
                )
                reviews_df = self._reviews.read(during=periods_df)
                self._closures.write(
                    batch_id,
                    count_reviews_after_closure(affected_df, reviews_df, self.period),
                )
