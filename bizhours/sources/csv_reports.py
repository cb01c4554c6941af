"""Read and write reports as `;`-delimited UTF-8 files that round-trip unchanged."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from bizhours.sources import revisions

SEPARATOR = ";"
ROWS_PER_FILE = 5_000_000

# By default Spark trims values, escapes with backslashes and auto-detects the line ending.
_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_files(
    report: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Append the report to `folder`, with at most `rows_per_file` rows per file (0 for no limit).

    Every file starts with a header. Values containing a separator, a quote or a line break are
    quoted. Multiline CSV files are not splittable, hence the row limit.
    """
    writer = report.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_file
    )
    writer.csv(folder, mode="append")


def write_report(
    report: DataFrame,
    output: str,
    rows_per_file: int = ROWS_PER_FILE,
    single_file: bool = False,
) -> str:
    """Publish the report as the new current revision of `output` and return the revision path.

    `single_file` writes all rows in a single task, so use it only for small reports.
    """
    path = revisions.get_next_revision_path(report.sparkSession, output)
    if single_file:
        report, rows_per_file = report.repartition(1), 0
    write_files(report, path, rows_per_file)
    return path


def _scan(spark: SparkSession, paths: list[str], schema: StructType | str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST").csv(
        paths, schema
    )


def read_files(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read report files. CSV cannot represent null strings, so they are read back as ''."""
    return _scan(spark, paths, schema).fillna("")


def read_report(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read the latest published revision of a report."""
    return read_files(spark, [revisions.current(spark, output)], schema)


def render_delimited(
    rows: DataFrame, columns: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Concatenate `columns` into an unquoted `line`, for consumers that split on the separator.

    Booleans are rendered as `True` or `False` and nulls as `None`, so no value is skipped.
    """
    boolean_columns = {
        field.name for field in rows.schema if field.dataType == BooleanType()
    }

    def format_column(name: str) -> Column:
        text = F.col(name).cast("string")
        if name in boolean_columns:
            text = F.when(F.col(name), "True").when(~F.col(name), "False")
        return F.coalesce(text, F.lit("None"))

    return rows.withColumn("line", F.concat_ws(separator, *map(format_column, columns)))


@dataclass(frozen=True)
class ReportVersions:
    """Named versions of one report. A version is visible only once it is fully written."""

    spark: SparkSession
    folder: str
    schema: str

    def published(self) -> list[str]:
        """Return the names of the fully written versions."""
        return list(revisions.get_current_revisions(self.spark, self.folder))

    def has(self, version: str) -> bool:
        """Return whether a version is fully written, without checking the other versions."""
        return bool(revisions.get_current_revisions(self.spark, self.folder, version))

    def publish(self, version: str, report: DataFrame) -> None:
        """Add or replace one version, leaving the others unchanged."""
        write_report(report, f"{self.folder}/{version}")

    def read(self, versions: Sequence[str] | None = None) -> DataFrame:
        """Read the given versions (all by default), adding a leading `version` column."""
        paths = revisions.get_current_revisions(self.spark, self.folder)
        selected_paths = [
            paths[version] for version in (paths if versions is None else versions)
        ]
        version_expr = "element_at(split(_metadata.file_path, '/'), -3) AS version"
        return (
            _scan(self.spark, selected_paths, self.schema)
            .selectExpr(version_expr, "*")
            .fillna("")
        )
