"""JSON Lines dump files, read as raw lines to preserve the original text of malformed records."""

from pyspark.sql import DataFrame, SparkSession

_LINE_SCHEMA = "line string"
# Spark percent-encodes the file name but leaves plus signs unescaped.
_FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob into `file_name` and `line` columns, including blank lines."""
    return (
        spark.read.schema(_LINE_SCHEMA).text(path).selectExpr(_FILE_NAME_EXPR, "line")
    )


def read_dump_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in `folder` into `file_name` and `line` columns."""
    reader = spark.readStream.schema(_LINE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).selectExpr(_FILE_NAME_EXPR, "line")


def write_dump(lines: DataFrame, folder: str) -> None:
    """Write the `line` column as UTF-8 text files to a new folder, one file per partition."""
    lines.select("line").write.text(folder)
