"""Incremental refresh of the coolest-business report from nightly batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.operators.reviews import get_latest_deliveries
from bizhours.operators.updates import add_null_version
from bizhours.plans import reports
from bizhours.schemas import LOCATION_COLUMNS
from bizhours.sources.csv_reports import ReportVersions
from bizhours.sources.stored import KeyedTable

_LOCATION_STRUCT_EXPR = f"struct({', '.join(LOCATION_COLUMNS)})"


class CoolestBusinessRefresh:
    """Maintains four narrow state tables under `folder` and one report version per batch.

    - `votes`: the business each review currently counts toward, if any, and the one it counted
      toward before its latest delivery.
    - `standings`: each business's cool review count and the location it is ranked in, if any.
    - `rivals`: the same counts by location, null for a business that is no longer ranked there.
    - `leaders`: the top business per location, recomputed only for locations the batch affects.

    A batch writes these tables in order, then the report. Each step reads the persisted output
    of the previous one, so a batch can be safely retried after a failure at any point.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._votes = KeyedTable(
            spark,
            f"{folder}/votes",
            "review_id string, delivered_at timestamp_ntz, counts_for string, counted_for string",
            ["review_id"],
        )
        self._standings = KeyedTable(
            spark,
            f"{folder}/standings",
            "business_id string, cool_reviews bigint, changed_at timestamp_ntz, update_id bigint, "
            "competes_in struct<state: string, city: string, postal_code: string>",
            ["business_id"],
        )
        self._rivals = KeyedTable(
            spark,
            f"{folder}/rivals",
            reports.COOLEST_SCHEMA,
            [*LOCATION_COLUMNS, "business_id"],
            LOCATION_COLUMNS,
        )
        self._leaders = KeyedTable(
            spark, f"{folder}/leaders", reports.COOLEST_SCHEMA, LOCATION_COLUMNS
        )
        self._reports = ReportVersions(
            spark, f"{folder}/report", reports.COOLEST_SCHEMA
        )

    def initialize(self, snapshot: DataFrame) -> None:
        """Bootstrap the state tables from a listings snapshot, unless already initialized."""
        candidates = add_null_version(
            reports.get_coolest_candidates(reports.compute_hours_metrics(snapshot))
        )
        self._standings.initialize(
            candidates.selectExpr(
                "*", "0L AS cool_reviews", f"{_LOCATION_STRUCT_EXPR} AS competes_in"
            )
        )
        self._rivals.initialize(self._standings.read().select("*", "competes_in.*"))
        self._leaders.initialize(reports.get_location_leaders(self._rivals.read()))

    def refresh(self, batch_id: int, reviews: DataFrame, updates: DataFrame) -> None:
        """Apply one batch of both feeds and publish the report."""
        if not self._votes.has(batch_id):
            self._votes.write(batch_id, self._revised_votes(reviews))
        if not self._standings.has(batch_id):
            self._standings.write(
                batch_id, self._new_standings(self._votes.changes(batch_id), updates)
            )
        if not self._rivals.has(batch_id):
            self._rivals.write(batch_id, self._changed_rivals(batch_id))
        if not self._leaders.has(batch_id):
            affected_candidates = self._rivals.read(only=self._rivals.changes(batch_id))
            self._leaders.write(
                batch_id, reports.get_location_leaders(affected_candidates)
            )
        if not self._reports.has(str(batch_id)):
            self._reports.publish(
                str(batch_id), self._leaders.read().dropna(subset="cool_reviews")
            )

    def report(self) -> DataFrame:
        """Return the latest published report."""
        latest_version = max(self._reports.published(), key=int)
        return self._reports.read([latest_version]).drop("version")

    def _revised_votes(self, reviews: DataFrame) -> DataFrame:
        existing_votes = self._votes.read(only=reviews).selectExpr(
            "review_id", "delivered_at AS stored_at", "counts_for AS counted_for"
        )
        return (
            get_latest_deliveries(reviews)
            .join(existing_votes, "review_id", "left")
            .filter("stored_at IS NULL OR delivered_at > stored_at")
            .withColumn("counts_for", F.expr("IF(cool > 0, business_id, NULL)"))
        )

    def _new_standings(self, votes: DataFrame, updates: DataFrame) -> DataFrame:
        vote_deltas = votes.selectExpr(
            "stack(2, counts_for, 1L, counted_for, -1L) AS (business_id, cool_reviews)"
        ).filter("business_id IS NOT NULL")
        location_updates = reports.compute_hours_metrics(updates).selectExpr(
            "business_id",
            "changed_at",
            "update_id",
            f"IF(NOT is_deleted AND {reports.IS_CANDIDATE}, {_LOCATION_STRUCT_EXPR}, NULL) AS competes_in",
        )
        changes = vote_deltas.unionByName(location_updates, allowMissingColumns=True)
        return (
            changes.unionByName(self._standings.read(only=changes))
            .groupBy("business_id")
            .agg(
                F.expr("coalesce(sum(cool_reviews), 0) AS cool_reviews"),
                # Nulls sort first, so max() prefers updates, then the snapshot, then vote deltas.
                F.expr("max(struct(changed_at, update_id, competes_in)) AS listing"),
            )
            .select("business_id", "cool_reviews", "listing.*")
        )

    def _changed_rivals(self, batch_id: int) -> DataFrame:
        current = self._standings.changes(batch_id)
        previous = self._standings.read(only=current, before=batch_id).drop(
            "cool_reviews"
        )
        return (
            current.unionByName(previous, allowMissingColumns=True)
            .filter("competes_in IS NOT NULL")
            .select("competes_in.*", "business_id", "cool_reviews")
            .groupBy(*LOCATION_COLUMNS, "business_id")
            .agg(F.expr("max(cool_reviews) AS cool_reviews"))
        )
