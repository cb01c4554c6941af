"""Listing history: versioned opening hours and point-in-time reports."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.execution import cached, run_concurrently
from bizhours.functions.clock import HOUR_SECONDS, timestamp_literal, period_index
from bizhours.functions.hours import DAYS
from bizhours.operators.listings import add_weekly_measures
from bizhours.operators.reviews import filter_dated_reviews
from bizhours.operators.skew import HotKeys, salted_join
from bizhours.operators.timeline import max_before, min_after, scan_timeline, sum_before
from bizhours.operators.updates import get_current_listings
from bizhours.plans import reports
from bizhours.schemas import CITY_COLUMNS
from bizhours.scratch import materialize
from bizhours.sources.csv_reports import ReportVersions


def build_hours_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of listing hours, with validity `[valid_from, valid_to)`.

    A version starts whenever the status ('listed', 'no_hours' or 'deleted') or the raw value of
    a day changes. Among updates with the same timestamp, the highest `update_id` is kept.
    """
    day_exprs = ", ".join(f"hours['{day}']" for day in DAYS)
    states = add_weekly_measures(updates).selectExpr(
        "business_id",
        "changed_at",
        "update_id",
        f"""struct(
            CASE WHEN is_deleted THEN 'deleted' WHEN hours IS NULL THEN 'no_hours'
                 ELSE 'listed' END AS status,
            IF(is_deleted, NULL, array({day_exprs})) AS days,
            IF(is_deleted, NULL, open_seconds) AS open_seconds) AS state""",
    )
    changes = materialize(
        states.groupBy("business_id", "changed_at").agg(
            F.expr("max_by(state, update_id) AS state")
        )
    )
    timeline_args = (
        ["business_id"],
        ["changed_at"],
        period_index("changed_at", HOUR_SECONDS),
    )

    change_events = changes.withColumn("change", F.struct("changed_at", "state"))
    version_starts = materialize(
        scan_timeline(change_events, *timeline_args, previous=max_before("change"))
        .filter("state IS DISTINCT FROM previous.state")
        .selectExpr(
            "business_id",
            "changed_at",
            "state.status",
            "state.open_seconds",
            "1 AS one",
        )
    )
    versions = scan_timeline(
        version_starts,
        *timeline_args,
        earlier=sum_before("one"),
        valid_to=min_after("changed_at"),
    )
    return versions.selectExpr(
        "business_id",
        "int(earlier + 1) AS version_no",
        "status",
        "changed_at AS valid_from",
        "valid_to",
        "open_seconds",
    )


def join_reviews_to_listing_versions(
    businesses: DataFrame, updates: DataFrame, reviews: DataFrame
) -> DataFrame:
    """As-of join each dated review to the listing version in effect when it was written.

    `basis` is 'update' or 'deleted' from the first change onward, and 'snapshot' or 'unlisted'
    before it. To avoid joining each review to every change of its business, distinct review
    timestamps are merged into the change timeline and forward-filled with the latest change.
    """
    dated_reviews = materialize(
        filter_dated_reviews(reviews.select("review_id", "business_id", "review_date"))
    )
    changes = add_weekly_measures(updates).selectExpr(
        "business_id",
        "changed_at AS written_at",
        "struct(changed_at, update_id, is_deleted, open_seconds) AS change",
    )
    first_change_at = updates.agg(F.min("changed_at")).scalar()
    review_times = dated_reviews.filter(F.col("written_at") >= first_change_at).select(
        "business_id", "written_at"
    )
    events = materialize(
        changes.unionByName(review_times, allowMissingColumns=True)
        .groupBy("business_id", "written_at")
        .agg(F.expr("max(change) AS change"))
    )
    hour_bucket = period_index("written_at", HOUR_SECONDS)
    effective_changes = (
        scan_timeline(
            events,
            ["business_id"],
            ["written_at"],
            hour_bucket,
            last=max_before("change"),
        )
        .selectExpr("business_id", "written_at", "coalesce(change, last) AS change")
        .filter("change IS NOT NULL")
    )
    snapshot = (
        add_weekly_measures(businesses)
        .groupBy("business_id")
        .agg(F.expr("struct(max(open_seconds) AS open_seconds) AS snapshot"))
    )
    with_changes = salted_join(
        dated_reviews, effective_changes, ["business_id", "written_at"], "left"
    )
    with_versions = HotKeys.of(dated_reviews, ["business_id"]).join(
        with_changes, snapshot, "left"
    )
    return with_versions.selectExpr(
        "review_id",
        "business_id",
        "review_date",
        """CASE WHEN change.is_deleted THEN 'deleted' WHEN change IS NOT NULL THEN 'update'
                WHEN snapshot IS NOT NULL THEN 'snapshot' ELSE 'unlisted' END AS basis""",
        "change.update_id",
        """CASE WHEN change IS NULL THEN snapshot.open_seconds
                WHEN NOT change.is_deleted THEN change.open_seconds END AS open_seconds""",
    )


class OpenLateVersions:
    """Publishes one version of the open-late report per run date.

    A run uses only the updates delivered before the start of its date, so rerunning a past date
    reproduces the original report.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = ReportVersions(spark, folder, reports.OPEN_LATE_SCHEMA)

    def publish(
        self, run_dates: Iterable[date], snapshot: DataFrame, updates: DataFrame
    ) -> None:
        """Write or overwrite the version for each run date, parsing hours only once."""
        listing_columns = ["business_id", *CITY_COLUMNS, "is_reportable", "late_days"]
        cdc_columns = ["update_id", "is_deleted", "changed_at", "delivered_at"]
        listings = reports.compute_hours_metrics(snapshot).select(listing_columns)
        changes = reports.compute_hours_metrics(updates).select(
            *listing_columns, *cdc_columns
        )

        def publish_version(run_date: date) -> None:
            delivered_changes = changes.filter(
                F.col("delivered_at") < timestamp_literal(run_date)
            )
            report = reports.open_late(
                get_current_listings(
                    listings.filter(reports.IS_LATE), delivered_changes
                )
            )
            self._versions.publish(run_date.isoformat(), report)

        with cached(listings), cached(changes):
            run_concurrently(
                self._versions.spark, publish_version, sorted(set(run_dates))
            )

    def backfill(
        self, run_dates: Iterable[date], snapshot: DataFrame, updates: DataFrame
    ) -> None:
        """Publish the run dates that have no complete version yet."""
        published_dates = {
            date.fromisoformat(version) for version in self._versions.published()
        }
        self.publish(set(run_dates) - published_dates, snapshot, updates)

    def read(self) -> DataFrame:
        """Return all complete versions with their `run_date`."""
        return self._versions.read().selectExpr(
            "date(version) AS run_date", "* EXCEPT (version)"
        )
