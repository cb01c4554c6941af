"""Publish the three nightly reports as one release, skipping publication after a review feed outage."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.execution import cached
from bizhours.functions.clock import timestamp_literal
from bizhours.operators.reviews import count_cool_reviews, get_latest_deliveries
from bizhours.operators.updates import get_current_listings
from bizhours.plans import reports
from bizhours.schemas import LOCATION_COLUMNS
from bizhours.sources import revisions
from bizhours.sources.releases import Manifest
from bizhours.sources.tables import replace_table

# Each report's schema, and the column whose sum is logged as a control total.
REPORTS = {
    "percentiles": (reports.PERCENTILES_SCHEMA, "open_p50"),
    "open_late": (reports.OPEN_LATE_SCHEMA, "count"),
    "coolest": (reports.COOLEST_SCHEMA, "cool_reviews"),
}
LOG_SCHEMA = "run_date date, report string, status string, served_run date, row_count bigint, total bigint"


class NightlyReleases:
    """Manages `manifest.json`, `releases/<run date>/<report>` and a `log` under `folder`.

    A run uses only data delivered before the start of its run date. If no reviews were delivered
    on the previous day, the run is marked 'held' and the last release continues to be served.
    """

    def __init__(self, spark: SparkSession, folder: str, single_file: bool = False):
        self.spark = spark
        self.folder = folder
        self.single_file = single_file
        self.manifest = Manifest(spark, f"{folder}/manifest.json")

    def run(
        self,
        run_date: date,
        snapshot: DataFrame,
        updates: DataFrame,
        reviews: DataFrame,
    ) -> None:
        """Publish or hold a run and log it. Already logged runs are skipped; run dates must increase."""
        name = run_date.isoformat()
        logged_runs = self._logged()
        if name in logged_runs:
            return
        if name < max([self._served_run() or name, *logged_runs]):
            raise ValueError(f"the run of {name} is out of order in {self.folder}")

        before_cutoff = F.col("delivered_at") < timestamp_literal(run_date)
        on_previous_day = before_cutoff & (
            F.col("delivered_at") >= timestamp_literal(run_date - timedelta(days=1))
        )
        is_held = reviews.filter(on_previous_day).isEmpty()
        if not is_held:
            self._publish(
                name,
                snapshot,
                updates.filter(before_cutoff),
                reviews.filter(before_cutoff),
            )
        log_entries = self._served().selectExpr(
            f"DATE '{name}' AS run_date",
            "report",
            f"'{'held' if is_held else 'published'}' AS status",
            "* EXCEPT (report)",
        )
        replace_table(log_entries, f"{self.folder}/log/{name}")

    def log(self) -> DataFrame:
        """Return the `status`, served release, row count and control total for each run and report."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(*self._logged().values())

    def _logged(self) -> dict[str, str]:
        return revisions.get_current_revisions(self.spark, f"{self.folder}/log")

    def _served_run(self) -> str | None:
        return (self.manifest.current() or {}).get("release")

    def _publish(
        self, name: str, snapshot: DataFrame, updates: DataFrame, reviews: DataFrame
    ) -> None:
        listings = get_current_listings(
            snapshot.select("business_id", *LOCATION_COLUMNS, "hours"), updates
        )
        review_counts = count_cool_reviews(get_latest_deliveries(reviews))
        with cached(reports.compute_hours_metrics(listings)) as hours_metrics:
            report_dfs = {
                "percentiles": reports.compute_hours_percentiles(hours_metrics),
                "open_late": reports.open_late(hours_metrics),
                "coolest": reports.get_coolest_business(hours_metrics, review_counts),
            }
            outputs = {
                report: (df, f"{self.folder}/releases/{name}/{report}")
                for report, df in report_dfs.items()
            }
            self.manifest.publish(name, outputs, self.single_file)

    def _served(self) -> DataFrame:
        """Return each report's row count and control total for the manifest's current release."""
        served_run = self._served_run()
        if served_run is None:
            placeholder_rows = [(report, None, None, None) for report in REPORTS]
            schema = "report string, served_run date, row_count bigint, total bigint"
            return self.spark.createDataFrame(placeholder_rows, schema)
        totals = (
            self.manifest.read(report, schema).selectExpr(
                f"'{report}' AS report",
                f"DATE '{served_run}' AS served_run",
                "count(*) AS row_count",
                f"coalesce(sum({control_column}), 0) AS total",
            )
            for report, (schema, control_column) in REPORTS.items()
        )
        return reduce(DataFrame.union, totals)
