"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from bizhours.scratch import materialize

SLICE_BYTES = 1 << 20
MAX_BROADCAST_IDS = 2_000_000
_ROW_BYTES = 64
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_utf8_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` with a reduced memory footprint.

    Spark's default 64 MB batch is copied several times across the JVM and a Python worker that
    outlives its task. To limit this, the session's batch size is set to 8 MB unless already
    configured, and each task releases unused memory when it finishes.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF, "8m")

    def process_partition(batches):
        yield from func(batches)
        release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def release_unused_memory() -> None:
    """Release unused memory from this process's allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int = "text",
    size: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `size` bytes or items of `column`."""
    for batch in filter(len, batches):
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cum_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(cum_sizes // size)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def add_columns(
    rows: DataFrame,
    inputs: Sequence[Column | str],
    added: str,
    func_factory: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """Append the columns in the DDL schema `added`, computed in Python one batch slice at a time.

    `func_factory` runs once per task and returns a function that takes the `inputs` as Arrow
    arrays and returns the new columns. Slices are sized by the first input.
    """
    added_schema = StructType.fromDDL(added)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough = rows.drop(*added_schema.names).columns
    # Rename columns by position to avoid name collisions between the caller's columns and inputs.
    projected = rows.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough), *inputs
    )
    projected = projected.toDF(
        *(f"_{position}" for position in range(len(projected.columns)))
    )
    schema = StructType(
        projected.schema.fields[: len(passthrough)] + added_schema.fields
    )

    def append_columns(batches):
        compute = func_factory()
        for batch in slice_batches(batches, len(passthrough)):
            computed = map(
                _as_array, compute(*batch.columns[len(passthrough) :]), arrow_types
            )
            yield pa.record_batch(
                [*batch.columns[: len(passthrough)], *computed], names=schema.names
            )

    return map_batches(projected, append_columns, schema).toDF(
        *passthrough, *added_schema.names
    )


def _as_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Annotate `text`, filter on `condition`, and return the matching rows of `docs` unchanged."""
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    filtered = annotate(docs.select("text", row_struct)).where(condition)
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a shared scratch table and clean up the upstream shuffle files.

    Spark would otherwise keep them until its next garbage collection, making an operator's peak
    disk usage the sum of its steps instead of the largest one.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def filter_by_id(
    docs: DataFrame, ids: DataFrame, how: str, join_key: str = "doc_id"
) -> DataFrame:
    """Filter `docs` with a `semi` or `anti` join on a fixed-size id.

    Up to `MAX_BROADCAST_IDS` ids are broadcast to avoid shuffling the texts.
    """
    ids = ids.select(join_key)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.alias("docs").join(
        ids.alias("ids"), F.expr(f"docs.{join_key} = ids.{join_key}"), how
    )
