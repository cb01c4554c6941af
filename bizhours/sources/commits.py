"""Commit log that tracks which batches have been applied to a stored table."""

import json
import math
from bisect import bisect_left

from pyspark.sql import SparkSession

from bizhours import folders


class CommitLog:
    """An append-only log with one small JSON file per batch.

    Files are numbered consecutively from 0, and their `batch` field is increasing.

    The folder is never listed. A running job finds the latest entry with one probe, and a
    restarted job uses binary search, so the per-batch cost does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._known = 0

    def append(self, entry: dict) -> None:
        """Append an entry atomically."""
        folders.put_text(self._spark, self._path(self._length()), json.dumps(entry))

    def last(self, before: float = math.inf) -> dict | None:
        """Return the latest entry whose `batch` is less than `before`, or None."""
        length = self._length()
        if length and (latest_entry := self._entry(length - 1))["batch"] < before:
            return latest_entry
        cutoff_index = bisect_left(
            range(length), before, key=lambda i: self._entry(i)["batch"]
        )
        return self._entry(cutoff_index - 1) if cutoff_index else None

    def _length(self) -> int:
        def is_missing(index: int) -> bool:
            return not folders.exists(self._spark, self._path(index))

        step = 1
        while not is_missing(self._known + step - 1):
            self._known, step = self._known + step, 2 * step
        self._known += bisect_left(
            range(self._known, self._known + step - 1), True, key=is_missing
        )
        return self._known

    def _entry(self, index: int) -> dict:
        return json.loads(folders.read_text(self._spark, self._path(index)))

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:09d}.json"
