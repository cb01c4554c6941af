"""Load the dumps into typed tables, and quarantine and audit rejected lines."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bizhours import schemas
from bizhours.functions.json_values import non_string_keys
from bizhours.operators import decoding
from bizhours.sources.dumps import read_dump
from bizhours.sources.tables import replace_table, write_valid_and_rejected_rows

log = logging.getLogger(__name__)


def quarantine(rejects: DataFrame, path: str, stop_at: Sequence[str] = ()) -> DataFrame:
    """Overwrite the quarantine table at `path` and return its rows.

    Raises `InvalidInputError` if a line was rejected for a reason in `stop_at`. The table is
    written first so that it is available for debugging.
    """
    observation = Observation()
    reason_counts = (
        F.expr(f"count_if(reason = '{name}') AS {name}")
        for name in decoding.REJECT_REASONS
    )
    quarantined = replace_table(rejects.observe(observation, *reason_counts), path)
    log.info("set lines aside in %s: %s", path, observation.get)
    if stop_at:
        decoding.raise_on_rejects(quarantined, stop_at)
    return quarantined


def load_businesses(
    spark: SparkSession,
    dump: str,
    path: str,
    rejects_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the typed table at `path` with the business dump and return its rows.

    The dump is read and parsed once. Non-string map values keep their JSON text, and
    `hours_without_text` lists their keys in `hours`. Malformed lines go to `rejects_path`. With
    `strict`, any malformed line raises `InvalidInputError` and the existing table is unchanged.
    """
    non_string_hours = non_string_keys("fields.hours").alias("hours_without_text")
    decoded = decoding.decode_lines(
        read_dump(spark, dump), schemas.BUSINESSES_SCHEMA, non_string_hours
    )
    return _load_decoded_records(decoded, path, rejects_path, strict)


def load_reviews(
    spark: SparkSession,
    dump: str,
    path: str,
    rejects_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the review dump like `load_businesses`, renaming the `date` string to `review_date`."""
    decoded = decoding.decode_lines(read_dump(spark, dump), schemas.REVIEW_DUMP_SCHEMA)
    return _load_decoded_records(
        decoded.withColumnRenamed("date", "review_date"), path, rejects_path, strict
    )


def _load_decoded_records(
    decoded: DataFrame, path: str, rejects_path: str, strict: bool
) -> DataFrame:
    reject_columns = ["file_name", "line", "reason"]
    fatal_reasons = [decoding.MALFORMED_JSON] if strict else []
    return write_valid_and_rejected_rows(
        decoded.withColumns(
            {
                name: F.expr(f"IF(reason IS NULL, NULL, {name})")
                for name in reject_columns
            }
        ),
        [name for name in decoded.columns if name not in reject_columns],
        path,
        lambda rejects: quarantine(
            rejects.select(reject_columns), rejects_path, fatal_reasons
        ),
    )


def quarantine_unusable_lines(
    business_lines: DataFrame,
    review_lines: DataFrame,
    path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Quarantine each numbered line the nightly run cannot use, with its first reject reason.

    With `strict`, a record with a missing or mistyped field raises `InvalidInputError`.
    """
    rejects = decoding.filter_rejected(_validate_dumps(business_lines, review_lines))
    fatal_reasons = decoding.INVALID_RECORD_REASONS if strict else ()
    return quarantine(
        rejects.select("source", "line_id", "reason", "line"), path, fatal_reasons
    )


def audit_files(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome, so that bad data can be traced to a delivery.

    A line is `undecodable`, `skipped` (a business without hours, a review that is not cool),
    `invalid` or `used`.
    """
    outcomes = {
        "total": "true",
        "undecodable": f"reason = '{decoding.MALFORMED_JSON}'",
        "skipped": f"reason = '{decoding.NO_HOURS}' OR NOT is_cool",
        "invalid": f"reason IN {decoding.INVALID_RECORD_REASONS}",
        "used": "reason IS NULL AND is_cool IS NOT FALSE",
    }
    counts = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in outcomes.items()
    )
    return (
        _validate_dumps(business_lines, review_lines)
        .groupBy("source", "file_name")
        .agg(*counts)
    )


def _validate_dumps(business_lines: DataFrame, review_lines: DataFrame) -> DataFrame:
    businesses = decoding.validate_business_lines(business_lines)
    reviews = decoding.validate_review_lines(review_lines)
    return businesses.withColumn("source", F.lit("businesses")).unionByName(
        reviews.withColumn("source", F.lit("reviews")), allowMissingColumns=True
    )
