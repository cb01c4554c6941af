"""Nightly batch job that builds CSV reports from JSON Lines dumps.

Each dump is read and parsed once. Rejected lines are quarantined first, so a strict run fails
before modifying the existing reports. All reports are replaced in one atomic commit (see
`sources.releases`), so the job is safe to rerun after a failure at any point.
"""

from contextlib import ExitStack
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.execution import cached
from bizhours.operators import decoding
from bizhours.operators.grouping import count_by
from bizhours.plans import reports
from bizhours.plans.ingest import quarantine
from bizhours.sources.dumps import read_dump
from bizhours.sources.releases import Manifest


def run_nightly(
    spark: SparkSession,
    business_dump: str,
    review_dump: str | None = None,
    percentiles_path: str | None = None,
    open_late_path: str | None = None,
    coolest_path: str | None = None,
    *,
    rejects_path: str | None = None,
    manifest_path: str | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Publish each report that is given a path. Only the coolest-business report needs reviews.

    Rejected lines go to `rejects_path`, by default the first report's path plus `-rejected`.
    The manifest of current files defaults to the first report's path plus `-manifest.json`.
    With `strict`, a record with a missing or mistyped field raises `InvalidInputError`.
    `single_file` writes each report as one file, using a single task.
    """
    first_path = percentiles_path or open_late_path or coolest_path
    if not first_path:
        raise ValueError("give the path of at least one report")
    if coolest_path and not review_dump:
        raise ValueError("the coolest-business report needs the review dump")
    base_path = first_path.rstrip("/")

    businesses = reports.compute_hours_metrics(
        decoding.validate_business_lines(read_dump(spark, business_dump))
    )
    if not percentiles_path and not open_late_path:
        businesses = businesses.drop("open_seconds", "late_days")
    validated = {"businesses": businesses}
    if coolest_path:
        reviews = decoding.validate_review_lines(read_dump(spark, review_dump))
        validated["reviews"] = reviews.filter("reason IS NOT NULL OR is_cool")

    with ExitStack() as stack:
        # Cache only a few narrow columns and the raw text of rejected lines between writes.
        records = {
            source: stack.enter_context(cached(decoding.clear_accepted_raw_lines(df)))
            for source, df in validated.items()
        }
        quarantine(
            _union_rejects(records),
            rejects_path or f"{base_path}-rejected",
            stop_at=decoding.INVALID_RECORD_REASONS if strict else (),
        )

        listings = decoding.accepted(records["businesses"])
        outputs = {}
        if percentiles_path:
            outputs["percentiles"] = (
                reports.compute_hours_percentiles(listings),
                percentiles_path,
            )
        if open_late_path:
            outputs["open_late"] = (reports.open_late(listings), open_late_path)
        if coolest_path:
            cool_reviews = decoding.accepted(records["reviews"])
            review_counts = count_by(cool_reviews, ["business_id"], "cool_reviews")
            outputs["coolest"] = (
                reports.get_coolest_business(listings, review_counts),
                coolest_path,
            )
        release_id = datetime.now(timezone.utc).isoformat(timespec="seconds")
        manifest = Manifest(spark, manifest_path or f"{base_path}-manifest.json")
        manifest.publish(release_id, outputs, single_file)


def _union_rejects(records: dict[str, DataFrame]) -> DataFrame:
    rejected_dfs = (
        decoding.filter_rejected(df).select(
            F.lit(source).alias("source"), "file_name", "reason", "line"
        )
        for source, df in records.items()
    )
    return reduce(DataFrame.union, rejected_dfs)
