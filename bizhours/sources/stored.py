"""Parquet tables that incremental and streaming jobs write one numbered batch at a time.

A table is partitioned by time or by a hash of its key, and a batch adds one *segment* to each
partition that it touches. Reads prune the partitions that they do not need. When a partition has
too many segments, its newer ones are compacted; an old, large one is rewritten only once the rest
has grown to half its size.

A batch becomes visible once its commit lists the segments of every partition. Writes are
idempotent per batch, so a job recovers by replaying its last batch. Segments that the latest
commit does not reference are left to a retention policy. Concurrent writers are not supported.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bizhours import folders
from bizhours.functions.clock import DAY_SECONDS, period_index
from bizhours.operators.grouping import first_per_group
from bizhours.operators.skew import salted_join
from bizhours.scratch import materialize_temporarily
from bizhours.sources.commits import CommitLog

BUCKETS_SETTING = "spark.bizhours.table.buckets"
MAX_BROADCAST_KEY_BYTES = 64 << 20
_DEFAULT_BUCKETS = 8
_KEY_OVERHEAD_BYTES = 48
_INITIAL_STATE = -1


class Segment(NamedTuple):
    """A folder of data files: its path relative to the table root and its size in bytes."""

    path: str
    size: int


SegmentsByPartition = dict[int, list[Segment]]


class StoredTable(ABC):
    """Base table class. Subclasses define how rows are partitioned and segments are merged."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        order: Sequence[str],
        max_segments: int,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.order = order
        self.max_segments = max_segments
        self._commits = CommitLog(spark, f"{folder}/commits")

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        commit = self._commits.last(before=batch + 1)
        return commit is not None and commit["batch"] == batch

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write a batch, unless it is already committed. Batch IDs must increase."""
        if self.has(batch):
            return
        latest_commit = self._commits.last()
        if latest_commit and batch < latest_commit["batch"]:
            raise ValueError(f"batch {batch} is out of order in {self.folder}")

        parts = self._parts()
        new_segments = self._write_segments(
            rows.selectExpr(*self.schema.names, f"{batch}L AS batch")
        )
        for part, segment in new_segments.items():
            parts.setdefault(part, []).append(segment)
        to_compact = {
            p: _select_segments_to_compact(parts[p])
            for p in new_segments
            if len(parts[p]) > self.max_segments
        }
        if to_compact:
            for part, compacted in self._write_segments(
                self._combined(to_compact)
            ).items():
                parts[part][-len(to_compact[part]) :] = [compacted]
        self._commits.append(
            {
                "batch": batch,
                "added": list(new_segments.values()),
                "parts": parts,
                **self._layout(),
            }
        )

    def changes(self, batch: int) -> DataFrame:
        """Return the rows that a batch wrote, with its ID; empty if it is not committed."""
        added_segments = (
            self._commits.last(before=batch + 1)["added"] if self.has(batch) else []
        )
        return self._scan(map(Segment._make, added_segments))

    @abstractmethod
    def _part_of_row(self) -> Column:
        """Return the expression for a row's partition ID."""

    def _layout(self) -> dict:
        """Return the metadata that later runs need to partition rows consistently."""
        return {}

    def _combined(self, parts: SegmentsByPartition) -> DataFrame:
        return self._scan(
            segment for segments in parts.values() for segment in segments
        )

    def _parts(
        self, partition_ids: Collection[int] | None = None, before: float = math.inf
    ) -> SegmentsByPartition:
        commit = self._commits.last(before) or {"parts": {}}
        return {
            int(part): list(map(Segment._make, segments))
            for part, segments in commit["parts"].items()
            if partition_ids is None or int(part) in partition_ids
        }

    def _scan(self, segments: Iterable[Segment]) -> DataFrame:
        paths = [f"{self.folder}/{segment.path}" for segment in segments]
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not paths:
            # The filter lets Spark drop the empty table, and the joins with it, from the plan.
            return self.spark.createDataFrame([], schema).filter("false")
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_segments(self, rows: DataFrame) -> dict[int, Segment]:
        relative_path = f"data/{uuid.uuid4().hex}"
        partitioned_df = rows.withColumn("part", self._part_of_row()).hint(
            "rebalance", "part"
        )
        sorted_df = partitioned_df.sortWithinPartitions("part", *self.order)
        sorted_df.write.partitionBy("part").parquet(f"{self.folder}/{relative_path}")
        return {
            int(part.removeprefix("part=")): Segment(f"{relative_path}/{part}", size)
            for part, size in folders.get_subfolder_sizes(
                self.spark, f"{self.folder}/{relative_path}"
            ).items()
        }


def _select_segments_to_compact(segments: list[Segment]) -> list[Segment]:
    """Return the newest segments, starting at the first that is at most twice the total size of
    those after it. Fall back to the last two.
    """
    for index, segment in enumerate(segments):
        if segment.size <= 2 * sum(newer.size for newer in segments[index + 1 :]):
            return segments[index:]
    return segments[-2:]


class AppendTable(StoredTable):
    """An append-only table, partitioned into periods of the `time` column if one is given."""

    PERIOD_SECONDS = 60 * DAY_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        time: str | None = None,
        max_segments: int = 16,
    ):
        super().__init__(spark, folder, schema, [time] if time else [], max_segments)
        self.time = time

    def read(self, during: DataFrame | None = None) -> DataFrame:
        """Read all partitions, or those that overlap the (`start`, `end`) ranges in `during`.

        Each row includes its `batch` ID.
        """
        partition_ids = None
        if during is not None:
            bounds = (
                period_index(column, self.PERIOD_SECONDS) for column in ("start", "end")
            )
            periods_df = during.select(F.explode(F.sequence(*bounds))).distinct()
            partition_ids = {period for (period,) in periods_df.collect()}
        return self._combined(self._parts(partition_ids))

    def _part_of_row(self) -> Column:
        if self.time is None:
            return F.lit(0)
        return F.coalesce(period_index(self.time, self.PERIOD_SECONDS), F.lit(0))


class KeyedTable(StoredTable):
    """A table whose batches upsert rows by key; a batch holds at most one row per key.

    Rows are looked up and hash-bucketed by the `lookup` columns, by default the whole key. The
    bucket count is taken from `BUCKETS_SETTING` when the table is created. Keys must not be
    null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        lookup: Sequence[str] | None = None,
        max_segments: int = 16,
    ):
        super().__init__(spark, folder, schema, keys, max_segments)
        self.keys = list(keys)
        self.lookup = list(lookup or keys)
        metadata = self._commits.last() or {
            "buckets": spark.conf.get(BUCKETS_SETTING, None)
        }
        self.buckets = int(metadata["buckets"] or _DEFAULT_BUCKETS)

    def initialize(self, rows: DataFrame) -> None:
        """Write the initial state if the table has no commits. Duplicate keys are allowed here."""
        if self._commits.last() is None:
            self.write(_INITIAL_STATE, rows)

    def add(self, batch: int, increments_df: DataFrame) -> None:
        """Increment the stored totals. All non-key columns must be additive."""
        sums = (
            F.expr(f"sum({c}) AS {c}") for c in self.schema.names if c not in self.keys
        )
        with materialize_temporarily(increments_df) as materialized_df:
            combined_df = self.read(only=materialized_df).unionByName(materialized_df)
            self.write(batch, combined_df.groupBy(self.keys).agg(*sums))

    def read(
        self, only: DataFrame | None = None, before: float = math.inf
    ) -> DataFrame:
        """Read the latest state or that `before` a batch, optionally just for the keys in `only`.

        A lookup scans only its keys' buckets. Unless the keys are too large to broadcast, it also
        filters every segment map-side, so that no unmatched stored row is shuffled.
        """
        parts = self._parts(before=before)
        if only is None or not parts:
            return self._combined(parts).drop("batch")
        keys_df = only.select(self.lookup).distinct()
        key_bytes = F.octet_length(F.concat_ws("", *self.lookup)) + _KEY_OVERHEAD_BYTES
        key_bytes_by_bucket = dict(
            keys_df.groupBy(self._part_of_row()).agg(F.sum(key_bytes)).collect()
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if sum(key_bytes_by_bucket.values()) <= MAX_BROADCAST_KEY_BYTES:
                return rows.join(F.broadcast(keys_df), self.lookup, "semi")
            return salted_join(rows, keys_df, self.lookup, "semi")

        return self._combined(
            self._parts(key_bytes_by_bucket, before), filter_by_keys
        ).drop("batch")

    def _part_of_row(self) -> Column:
        return F.pmod(F.xxhash64(*self.lookup), F.lit(self.buckets))

    def _layout(self) -> dict:
        return {"buckets": self.buckets}

    def _combined(
        self, parts: SegmentsByPartition, filter_rows=lambda rows: rows
    ) -> DataFrame:
        """Merge each partition's newer segments into its base segment, which is never sorted."""
        base_df = filter_rows(self._scan(segments[0] for segments in parts.values()))
        updates_df = filter_rows(
            self._scan(
                segment for segments in parts.values() for segment in segments[1:]
            )
        )
        unchanged_df = base_df.join(updates_df, self.keys, "anti")
        if any(len(segments) > 2 for segments in parts.values()):
            updates_df = first_per_group(updates_df, self.keys, [F.desc("batch")])
        return unchanged_df.unionByName(updates_df).select(*self.schema.names, "batch")
