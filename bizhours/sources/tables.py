"""Read the five Parquet input tables of a data folder, and publish and read job outputs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bizhours import folders, schemas
from bizhours.sources import revisions


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def businesses(self) -> DataFrame:
        """A snapshot of the listings, decoded but not cleaned. May contain duplicate IDs."""
        return self._read("businesses", schemas.BUSINESSES_SCHEMA)

    @property
    def business_updates(self) -> DataFrame:
        """Change events since the snapshot: a listing's full new record, or its deletion."""
        return self._read("business_updates", schemas.BUSINESS_UPDATES_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """One row per delivery of a review; a review is redelivered when its votes change."""
        return self._read("reviews", schemas.REVIEWS_SCHEMA)

    @property
    def business_lines(self) -> DataFrame:
        """The raw business dump, one numbered row per line."""
        return self._read("business_lines", schemas.DUMP_LINES_SCHEMA)

    @property
    def review_lines(self) -> DataFrame:
        """The raw review dump, one numbered row per line."""
        return self._read("review_lines", schemas.DUMP_LINES_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def replace_table(rows: DataFrame, output: str) -> DataFrame:
    """Publish `rows` as a Parquet table, replacing the previous revision, and read it back."""
    path = revisions.get_next_revision_path(rows.sparkSession, output)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_valid_and_rejected_rows(
    rows: DataFrame,
    columns: Sequence[str],
    output: str,
    handle_rejected: Callable[[DataFrame], object],
) -> DataFrame:
    """Publish `columns` of the valid rows (null `reason`), as `replace_table` does.

    `rows` is computed once. Rejected rows are passed to `handle_rejected` first; if it raises,
    the previous revision stays current.
    """
    spark = rows.sparkSession
    schema = rows.select(*columns).schema
    with folders.temporary_path(spark, output) as staging_path:
        rows.selectExpr("*", "int(reason IS NULL) AS kept").write.partitionBy(
            "kept"
        ).parquet(staging_path)
        partition_dirs = folders.glob_paths(spark, staging_path, "kept=*")
        rejected_paths = (
            [f"{staging_path}/kept=0"] if "kept=0" in partition_dirs else []
        )
        handle_rejected(spark.read.schema(rows.schema).parquet(*rejected_paths))

        path = revisions.get_next_revision_path(spark, output)
        if "kept=1" in partition_dirs:
            folders.move_app_folder(spark, f"{staging_path}/kept=1", path)
        # The files also have the columns that only rejected rows use. The schema omits them.
        folders.put_text(spark, f"{path}/_SCHEMA", schema.json())
        folders.put_text(spark, f"{path}/_SUCCESS", "")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest published revision of a table."""
    path = revisions.current(spark, output)
    if schema_json := folders.read_text(spark, f"{path}/_SCHEMA"):
        return spark.read.schema(StructType.fromJson(json.loads(schema_json))).parquet(
            path
        )
    return spark.read.parquet(path)
