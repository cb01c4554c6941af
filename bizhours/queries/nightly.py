"""Queries for the nightly pipeline and its steps, from dump files to output reports and tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours import schemas
from bizhours.execution import run_concurrently
from bizhours.operators import decoding, listings
from bizhours.plans import ingest, quality, recovery, reports
from bizhours.plans.nightly import run_nightly
from bizhours.schemas import LOCATION_COLUMNS
from bizhours.scratch import new_scratch_path
from bizhours.sources import csv_reports
from bizhours.sources.csv_reports import read_report
from bizhours.sources.dumps import write_dump
from bizhours.sources.tables import Tables


def _write_scratch_dump(lines: DataFrame) -> str:
    folder = new_scratch_path(lines.sparkSession, "dump")
    write_dump(lines, folder)
    return folder


def _run_and_read_reports(tables: Tables) -> dict[str, DataFrame]:
    spark = tables.spark
    output_dir = new_scratch_path(tables.spark, "nightly")
    report_schemas = {
        "percentiles": reports.PERCENTILES_SCHEMA,
        "open_late": reports.OPEN_LATE_SCHEMA,
        "coolest": reports.COOLEST_SCHEMA,
    }
    dump_paths = run_concurrently(
        spark, _write_scratch_dump, [tables.business_lines, tables.review_lines]
    )
    run_nightly(
        spark, *dump_paths, *(f"{output_dir}/{name}" for name in report_schemas)
    )
    return {
        name: read_report(spark, f"{output_dir}/{name}", schema)
        for name, schema in report_schemas.items()
    }


def nightly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline and union its three reports, labeled by a `report` column."""
    report_dfs = _run_and_read_reports(Tables(spark, data_dir))
    labeled_dfs = (
        df.select(F.lit(name).alias("report"), "*") for name, df in report_dfs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def output_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run quality checks within and across the three reports, counting failing rows per check."""
    return quality.check_reports(**_run_and_read_reports(Tables(spark, data_dir)))


def hours_percentiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the report of weekly open and closed time per location."""
    dump_path = _write_scratch_dump(Tables(spark, data_dir).business_lines)
    output_dir = new_scratch_path(spark, "report")
    run_nightly(spark, dump_path, percentiles_path=output_dir)
    return read_report(spark, output_dir, reports.PERCENTILES_SCHEMA)


def open_late_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the report of businesses open after 21:00 per city."""
    dump_path = _write_scratch_dump(Tables(spark, data_dir).business_lines)
    output_dir = new_scratch_path(spark, "report")
    run_nightly(spark, dump_path, open_late_path=output_dir)
    return read_report(spark, output_dir, reports.OPEN_LATE_SCHEMA)


def coolest_business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the report of each location's coolest business without Sunday hours."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "report")
    dump_paths = run_concurrently(
        spark, _write_scratch_dump, [tables.business_lines, tables.review_lines]
    )
    run_nightly(spark, *dump_paths, coolest_path=output_dir)
    return read_report(spark, output_dir, reports.COOLEST_SCHEMA)


def scan_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business dump into a typed table and summarize its two map columns."""
    dump_path = _write_scratch_dump(Tables(spark, data_dir).business_lines)
    output_dir = new_scratch_path(spark, "load")
    return ingest.load_businesses(
        spark, dump_path, f"{output_dir}/table", f"{output_dir}/rejected"
    ).selectExpr(
        "* EXCEPT (attributes, hours, hours_without_text)",
        "array_size(map_keys(attributes)) AS attribute_keys",
        "array_size(map_keys(hours)) AS hours_keys",
        "IF(array_contains(hours_without_text, 'Sunday'), NULL, hours['Sunday']) AS sunday",
    )


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review dump into a typed table."""
    dump_path = _write_scratch_dump(Tables(spark, data_dir).review_lines)
    output_dir = new_scratch_path(spark, "load")
    return ingest.load_reviews(
        spark, dump_path, f"{output_dir}/table", f"{output_dir}/rejected"
    )


def decode_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decodable review lines into typed columns, keeping the source file and line ID."""
    lines = Tables(spark, data_dir).review_lines
    return decoding.decode_json_lines(lines, schemas.REVIEW_DUMP_SCHEMA).drop("line")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined lines from both dumps with their rejection reasons."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "quarantine")
    return ingest.quarantine_unusable_lines(
        tables.business_lines, tables.review_lines, output_dir
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantined lines from both dumps and return the recovered records."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "replay")
    ingest.quarantine_unusable_lines(
        tables.business_lines, tables.review_lines, f"{output_dir}/held"
    )
    return recovery.replay_quarantine(
        spark, f"{output_dir}/held", f"{output_dir}/recovered"
    ).drop("line")


def input_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion outcomes of the lines in each dump file."""
    tables = Tables(spark, data_dir)
    return ingest.audit_files(tables.business_lines, tables.review_lines)


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each listing's weekly open time to CSV and read it back."""
    weekly_df = listings.add_weekly_measures(
        listings.filter_with_hours(Tables(spark, data_dir).businesses)
    )
    export_df = weekly_df.select(
        "business_id", "name", *LOCATION_COLUMNS, "open_seconds"
    )
    output_dir = new_scratch_path(spark, "export")
    csv_reports.write_report(export_df, output_dir)
    return read_report(spark, output_dir, export_df.schema)


def render_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each listing as an unquoted, `;`-delimited line."""
    businesses = Tables(spark, data_dir).businesses.withColumn(
        "has_hours", F.isnotnull("hours")
    )
    columns = ["business_id", *LOCATION_COLUMNS, "review_count", "has_hours"]
    return csv_reports.render_delimited(businesses, columns).select(
        "business_id", "line"
    )
