"""Intermediate results, kept in the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bizhours import folders

_MATERIALIZED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors and valid until the application ends."""
    return f"{folders.own_folder(spark, _shared_folder(spark))}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size
    statistics, so later joins broadcast the result only if it is actually small.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    materialized_df = _write_and_read_back(rows, path)
    _MATERIALIZED[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        folders.delete_app_path(df.sparkSession, _MATERIALIZED.pop(df))


@contextmanager
def materialize_temporarily(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` and clean up on exit, so long-running streams do not accumulate files."""
    with folders.temporary_path(
        rows.sparkSession, _shared_folder(rows.sparkSession)
    ) as path:
        yield _write_and_read_back(rows, path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
