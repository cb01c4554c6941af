"""Streaming jobs that incrementally update the nightly reports and daily review counts."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bizhours.functions.hours import LATE_CLOSING_TIME
from bizhours.operators import decoding
from bizhours.operators.grouping import count_by
from bizhours.operators.listings import get_primary_locations
from bizhours.operators.reviews import count_cool_reviews
from bizhours.operators.updates import add_null_version, get_newer_updates
from bizhours.plans import reports
from bizhours.plans.trends import count_reviews_by_city
from bizhours.schemas import CITY_COLUMNS, LOCATION_COLUMNS
from bizhours.scratch import materialize_temporarily
from bizhours.sources.stored import KeyedTable
from bizhours.streaming.base import build_batch_writer, build_update_writer

_PRIMARY_LOCATIONS_SCHEMA = (
    "business_id string, state string, city string, postal_code string"
)


class HoursPercentiles:
    """Computes exact weekly-hours percentiles per location from a stream of business dump lines.

    A location's state is its histogram of weekly hours, at most 10,081 counters.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._report = KeyedTable(
            spark,
            f"{folder}/report",
            "state string, city string, postal_code string, businesses bigint, "
            "open_p50 bigint, open_p95 bigint, close_p50 bigint, close_p95 bigint",
            LOCATION_COLUMNS,
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts the locations updated by each batch."""
        percentiles_df = (
            reports.compute_hours_metrics(
                decoding.accepted(decoding.validate_business_lines(lines_df))
            )
            .groupBy(*LOCATION_COLUMNS)
            .agg(
                F.expr("count(*) AS businesses"), *reports.build_percentile_aggregates()
            )
        )
        return build_update_writer(percentiles_df, self.folder, self._report.write)

    def result(self) -> DataFrame:
        """Return the report for all lines processed so far."""
        return self._report.read()


class CoolestBusiness:
    """Tracks each location's business without Sunday hours that has the most cool reviews.

    Counts only increase, so the leader is either the previous one or a business in the batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._candidates = KeyedTable(
            spark, f"{folder}/candidates", _PRIMARY_LOCATIONS_SCHEMA, ["business_id"]
        )
        self._leaders = KeyedTable(
            spark, f"{folder}/leaders", reports.COOLEST_SCHEMA, LOCATION_COLUMNS
        )

    def initialize(self, businesses_df: DataFrame) -> None:
        """Write the candidates and the initial zero-count leaders, unless already initialized."""
        self._candidates.initialize(
            reports.get_coolest_candidates(reports.compute_hours_metrics(businesses_df))
        )
        zero_counts_df = self._candidates.read().withColumn(
            "cool_reviews", F.expr("0L")
        )
        self._leaders.initialize(reports.get_location_leaders(zero_counts_df))

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a writer that updates affected locations, counting in Spark's state store."""
        return build_update_writer(
            count_cool_reviews(reviews_df), self.folder, self._store
        )

    def result(self) -> DataFrame:
        """Return the current leader of every location that has a candidate."""
        return self._leaders.read()

    def _store(self, batch_id: int, counts_df: DataFrame) -> None:
        with materialize_temporarily(
            self._candidates.read(only=counts_df).join(counts_df, "business_id")
        ) as updated_df:
            candidates_df = self._leaders.read(only=updated_df).unionByName(updated_df)
            self._leaders.write(batch_id, reports.get_location_leaders(candidates_df))


class DailyCoolReviews:
    """Counts reviews and cool reviews per city and review date, however late they arrive.

    No day is ever finalized, so the totals are kept in a table rather than in the state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._homes = KeyedTable(
            spark, f"{folder}/homes", _PRIMARY_LOCATIONS_SCHEMA, ["business_id"]
        )
        self._totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "state string, city string, review_day date, reviews bigint, cool_reviews bigint",
            [*CITY_COLUMNS, "review_day"],
        )

    def initialize(self, businesses_df: DataFrame) -> None:
        """Write the city each business's reviews are attributed to, unless already initialized."""
        self._homes.initialize(get_primary_locations(businesses_df))

    def writer(self, reviews_df: DataFrame) -> DataStreamWriter:
        """Return a writer that adds each batch's review counts to the daily totals."""
        projected_df = reviews_df.select("business_id", "review_date", "cool")
        return build_batch_writer(projected_df, self.folder, self._store)

    def result(self) -> DataFrame:
        """Return the totals of every city and day that has a review."""
        return self._totals.read()

    def _store(self, batch_id: int, reviews_df: DataFrame) -> None:
        locations_df = self._homes.read(only=reviews_df)
        self._totals.add(
            batch_id, count_reviews_by_city(locations_df, reviews_df, "review_day")
        )


class OpenLateCounts:
    """Counts the listings open late per city, from a snapshot and a stream of updates.

    A second table holds each listing's contribution to the totals. An update retracts the
    previous contribution and adds the new one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, late_after: time = LATE_CLOSING_TIME
    ):
        self.folder = folder
        self.late_after = late_after
        self._totals = KeyedTable(
            spark, f"{folder}/totals", reports.OPEN_LATE_SCHEMA, CITY_COLUMNS
        )
        self._listings = KeyedTable(
            spark,
            f"{folder}/listings",
            "business_id string, changed_at timestamp_ntz, update_id bigint, "
            + reports.OPEN_LATE_SCHEMA,
            ["business_id"],
        )

    def initialize(self, snapshot_df: DataFrame) -> None:
        """Load the initial state from a snapshot of the listings, unless already initialized."""
        open_late_df = reports.compute_hours_metrics(
            snapshot_df, self.late_after
        ).filter(reports.IS_LATE)
        self._listings.initialize(
            add_null_version(count_by(open_late_df, ["business_id", *CITY_COLUMNS]))
        )
        totals_df = (
            self._listings.read()
            .groupBy(*CITY_COLUMNS)
            .agg(F.expr("sum(count) AS count"))
        )
        self._totals.initialize(totals_df)

    def writer(self, updates_df: DataFrame) -> DataStreamWriter:
        """Return a writer that applies updates newer than the stored ones, in any arrival order."""
        count_expr = f"bigint(NOT is_deleted AND {reports.IS_LATE}) AS count"
        metrics_df = reports.compute_hours_metrics(updates_df, self.late_after)
        counts_df = metrics_df.selectExpr(
            "business_id", "changed_at", "update_id", *CITY_COLUMNS, count_expr
        )
        return build_batch_writer(counts_df, self.folder, self._store)

    def result(self) -> DataFrame:
        """Return the current `count` of every city that has a listing open late."""
        return self._totals.read().filter("count > 0")

    def _store(self, batch_id: int, updates_df: DataFrame) -> None:
        self._listings.write(
            batch_id,
            get_newer_updates(updates_df, self._listings.read(only=updates_df)),
        )
        applied_df = self._listings.changes(batch_id)
        previous_df = self._listings.read(only=applied_df, before=batch_id)
        deltas_df = applied_df.select(*CITY_COLUMNS, "count").union(
            previous_df.selectExpr(*CITY_COLUMNS, "-count")
        )
        self._totals.add(batch_id, deltas_df.filter("count != 0"))
