"""Salted joins for skewed data, where a few keys account for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a
shuffle. Most lookups here are aggregates, which rules that out, so hot keys are salted explicitly.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, TimestampNTZType

ROWS_PER_SALT_SETTING = "spark.bizhours.hotKey.rowsPerPiece"
_DEFAULT_ROWS_PER_SALT = 100_000
_SAMPLES_PER_SALT = 50
_MAX_PIECES = 16_384
_SALT_COLUMN = "hot_key_piece"
_EXACT_TYPES = (StringType, IntegralType, TimestampNTZType)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of a join key. `pieces` maps their hashes to salt bucket counts."""

    keys: Sequence[str]
    pieces: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate hot keys from a sample of the key columns; errors affect only performance.

        The target bucket size is at least 1 / `_MAX_PIECES` of the rows. Fewer than `_MAX_PIECES`
        keys can exceed that size, so all of them are detected and salted.
        """
        setting = rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, None)
        rows_per_salt = int(setting or _DEFAULT_ROWS_PER_SALT)
        samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
        key_counts = dict(
            rows.sample(samples_per_salt / rows_per_salt, seed=0)
            .rollup(F.expr(f"xxhash64({', '.join(keys)}) AS key"))
            .count()
            .filter(f"count > {samples_per_salt}")
            .orderBy(F.desc("count"))
            .take(_MAX_PIECES)
        )
        bucket_size = max(samples_per_salt, key_counts.pop(None, 0) / _MAX_PIECES)
        return cls(
            keys,
            {
                key: 2 ** ceil(log2(n / bucket_size))
                for key, n in key_counts.items()
                if n > bucket_size
            },
        )

    def partition(self, rows: DataFrame, partitions: int) -> DataFrame:
        """Salt, repartition and sort `rows` so that, once cached, `join` need not shuffle them."""
        repartitioned = self._salted(rows).repartition(partitions, *self._join_columns)
        return repartitioned.sortWithinPartitions(self._join_columns)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Compute `rows.join(lookup, keys, how)`, spreading each hot key over several tasks."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(
                f"a {how} join would repeat the unmatched rows of the lookup"
            )
        if self.pieces:
            lookup = lookup.withColumn(
                _SALT_COLUMN, F.expr(f"explode(sequence(0, {self._count} - 1))")
            )
        return (
            self._salted(rows).join(lookup, self._join_columns, how).drop(_SALT_COLUMN)
        )

    @property
    def _join_columns(self) -> list[str]:
        return [*self.keys, _SALT_COLUMN] if self.pieces else list(self.keys)

    @property
    def _count(self) -> str:
        """SQL expression for the number of salt buckets assigned to a row's key."""
        hash_expr = f"xxhash64({', '.join(self.keys)})"
        by_count = defaultdict(list)
        for key_hash, bucket_count in self.pieces.items():
            by_count[bucket_count].append(f"{key_hash}L")
        cases = (
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {n}"
            for n, hashes in by_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    def _salted(self, rows: DataFrame) -> DataFrame:
        if not self.pieces or _SALT_COLUMN in rows.columns:
            return rows
        # The salt must be deterministic across task retries. That rules out random numbers, and
        # doubles, whose sums are order-dependent. The partition id spreads out duplicate rows.
        stable_cols = (
            f"`{f.name}`" for f in rows.schema if isinstance(f.dataType, _EXACT_TYPES)
        )
        row_hash = f"xxhash64({', '.join(['spark_partition_id()', *stable_cols])})"
        return rows.withColumn(
            _SALT_COLUMN, F.expr(f"int(pmod({row_hash}, {self._count}))")
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may be skewed, to a `lookup` that has few rows per key."""
    return HotKeys.of(rows, keys).join(rows, lookup, how)
