"""Persistent listings and reviews tables, maintained by upserting numbered batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from bizhours import schemas
from bizhours.operators.reviews import get_latest_deliveries
from bizhours.operators.skew import HotKeys
from bizhours.operators.updates import add_null_version, get_newer_updates
from bizhours.sources.stored import KeyedTable


class ListingsTable:
    """Current listings, built from a snapshot and updates that may arrive out of order.

    A deleted listing is kept as a tombstone with its deletion time, so that an older,
    late-arriving update cannot restore it.
    """

    SCHEMA = StructType(
        [f for f in schemas.BUSINESS_UPDATES_SCHEMA if f.name != "delivered_at"]
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.SCHEMA, ["business_id"])

    def initialize(self, snapshot: DataFrame) -> None:
        """Load the snapshot as the initial state, unless the table is already initialized."""
        self._table.initialize(
            add_null_version(snapshot).withColumn("is_deleted", F.lit(False))
        )

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert the updates that are newer than the stored records."""
        self._table.write(
            batch_id, get_newer_updates(updates, self._table.read(only=updates))
        )

    def read(self) -> DataFrame:
        """Return non-deleted listings with their latest `update_id` (null for snapshot rows)."""
        current_listings = self._table.read().filter("NOT is_deleted")
        return current_listings.select("update_id", *schemas.BUSINESSES_SCHEMA.names)


class ReviewsTable:
    """The latest delivery of each review, with `first_delivered_at` and a `deliveries` count.

    Batches must arrive in `delivered_at` order. A delivery is then new if and only if it is later
    than the stored one, so duplicates are detected without keeping the full delivery history.
    """

    SCHEMA = StructType(
        [
            *schemas.REVIEWS_SCHEMA,
            StructField("first_delivered_at", TimestampNTZType()),
            StructField("deliveries", LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self.SCHEMA, ["review_id"])

    def merge(self, batch_id: int, reviews: DataFrame) -> None:
        """Upsert the batch's new and updated reviews."""
        if self._table.has(batch_id):
            return
        existing = self._table.read(only=reviews).selectExpr(
            "review_id",
            "struct(delivered_at, first_delivered_at, deliveries) AS stored",
        )
        deliveries = reviews.select("review_id", "delivered_at").distinct()
        delivery_stats = (
            HotKeys.of(reviews, ["review_id"])
            .join(deliveries, existing, "left")
            .filter("stored IS NULL OR delivered_at > stored.delivered_at")
            .groupBy("review_id")
            .agg(
                F.expr(
                    "min(least(stored.first_delivered_at, delivered_at)) AS first_delivered_at"
                ),
                F.expr("coalesce(max(stored.deliveries), 0) + count(*) AS deliveries"),
            )
        )
        self._table.write(
            batch_id, get_latest_deliveries(reviews).join(delivery_stats, "review_id")
        )

    def read(self) -> DataFrame:
        """Return all review fields, plus `first_delivered_at` and `deliveries`."""
        return self._table.read()
