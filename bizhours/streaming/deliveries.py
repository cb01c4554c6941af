"""Streaming jobs for the incoming review feed: ingestion, deduplication and outage alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from bizhours import schemas
from bizhours.execution import cached
from bizhours.operators import decoding
from bizhours.operators.grouping import first_per_group
from bizhours.operators.timeline import get_min_time_literal
from bizhours.plans import monitoring
from bizhours.sources.stored import AppendTable
from bizhours.streaming.base import build_batch_writer


class ReviewIngest:
    """Splits a stream of dump lines (`file_name`, `line`) into `accepted` and `quarantine`."""

    ACCEPTED_SCHEMA = StructType(
        [
            StructField("file_name", StringType()),
            *(
                field
                for field in schemas.REVIEWS_SCHEMA
                if field.name != "delivered_at"
            ),
            StructField("is_cool", BooleanType()),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.accepted = AppendTable(spark, f"{folder}/accepted", self.ACCEPTED_SCHEMA)
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, reason string, line string",
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends every line to exactly one of the two tables."""
        return build_batch_writer(
            lines_df.select("file_name", "line"), self.folder, self._store
        )

    def result(self) -> DataFrame:
        """Count each file's `accepted` and `quarantined` lines and its accepted `cool_reviews`."""
        outcomes_df = self.accepted.read().select("file_name", "is_cool")
        outcomes_df = outcomes_df.union(
            self.quarantine.read().selectExpr("file_name", "NULL")
        )
        return outcomes_df.groupBy("file_name").agg(
            F.expr("count(is_cool) AS accepted"),
            F.expr("count_if(is_cool IS NULL) AS quarantined"),
            F.expr("count_if(is_cool) AS cool_reviews"),
        )

    def _store(self, batch_id: int, lines_df: DataFrame) -> None:
        validated_df = decoding.clear_accepted_raw_lines(
            decoding.validate_full_reviews(lines_df)
        )
        with cached(validated_df):
            self.accepted.write(batch_id, decoding.accepted(validated_df))
            self.quarantine.write(batch_id, decoding.filter_rejected(validated_df))


class DeliveryDeduplicator:
    """Deduplicates review deliveries, dropping resent copies and keeping later revisions.

    Duplicates share their `delivered_at`, so a batch scans only the partitions that it has rows
    for, and is checked only against stored rows at or after its earliest timestamp: for an ordered
    feed, the last instant of the previous batch. Unlike a watermark, this drops no late data, and
    duplicates are combined before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._deliveries = AppendTable(
            spark, f"{folder}/deliveries", schemas.REVIEWS_SCHEMA, time="delivered_at"
        )

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the deduplicated rows, with all columns, to a table."""
        return build_batch_writer(reviews_df, self.folder, self._store)

    def result(self) -> DataFrame:
        """Return the deduplicated deliveries."""
        return self._deliveries.read().drop("batch")

    def _store(self, batch_id: int, reviews_df: DataFrame) -> None:
        dedup_keys = ["review_id", "delivered_at"]
        overlap_filter = F.col("delivered_at") >= get_min_time_literal(
            reviews_df, "delivered_at"
        )
        deduplicated_df = first_per_group(reviews_df, dedup_keys, ["review_id"])
        time_ranges_df = reviews_df.selectExpr(
            "delivered_at AS start", "delivered_at AS end"
        )
        new_df = deduplicated_df.join(
            self._deliveries.read(during=time_ranges_df).filter(overlap_filter),
            dedup_keys,
            "anti",
        )
        self._deliveries.write(batch_id, new_df)


class DeliveryOutages:
    """Reports each delivery gap longer than `max_gap`, once the next delivery arrives.

    Batches must arrive in `delivered_at` order. Each is aggregated into active intervals, a few
    rows a day, and stored with the last delivery before it. This avoids routing the whole feed
    through a single state key.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = timedelta(hours=6)
    ):
        self.folder = folder
        self.allowed_silence = max_gap
        self._activity = AppendTable(
            spark, f"{folder}/activity", "first timestamp_ntz, last timestamp_ntz"
        )
        self._alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            "last_before timestamp_ntz, first_after timestamp_ntz, gap_seconds bigint",
        )

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each outage to the alerts table."""
        return build_batch_writer(
            deliveries_df.select("delivered_at"), self.folder, self._store
        )

    def result(self) -> DataFrame:
        """Return the outages detected so far."""
        return self._alerts.read().drop("batch")

    def _store(self, batch_id: int, deliveries_df: DataFrame) -> None:
        previous_activity_df = self._activity.changes(batch_id - 1)
        last_delivery_df = previous_activity_df.selectExpr(
            "max(last) AS first", "max(last) AS last"
        )
        intervals_df = monitoring.get_active_intervals(
            deliveries_df, self.allowed_silence
        )
        self._activity.write(batch_id, last_delivery_df.union(intervals_df))
        alerts_df = monitoring.find_outages(
            self._activity.changes(batch_id), self.allowed_silence
        )
        self._alerts.write(batch_id, alerts_df)
