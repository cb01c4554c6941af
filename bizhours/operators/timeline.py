"""Skew-resistant running totals and as-of lookups over each key's timeline.

A window partitioned by business would sort all rows of the busiest business in one task. Instead,
each timeline is split into time blocks. One window runs within each block, a second runs over one
summary row per block, and the two results are combined for each row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScanAggregate:
    """A cumulative aggregate of `column` over all preceding or all following rows of a key."""

    column: str
    aggregate: Callable[[str], Column]
    combine: Callable[[str, str], Column]
    looks_ahead: bool = False

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate over the preceding rows, or over the following rows if `looks_ahead` is set."""
        # Reverse the sort order to look ahead, since Spark recomputes a shrinking frame per row.
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(column: str) -> ScanAggregate:
    """Build a scan for the sum of the preceding rows, or 0 if there are none."""
    return ScanAggregate(
        column, F.sum, lambda a, b: F.expr(f"coalesce({a}, 0) + coalesce({b}, 0)")
    )


def max_before(column: str) -> ScanAggregate:
    """Build a scan for the maximum preceding value.

    For a struct whose first field is its timestamp, this is the latest preceding value.
    """
    return ScanAggregate(column, F.max, F.greatest)


def min_after(column: str) -> ScanAggregate:
    """Build a scan for the minimum following value, such as the next timestamp."""
    return ScanAggregate(column, F.min, F.least, looks_ahead=True)


def scan_timeline(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    **scans: ScanAggregate,
) -> DataFrame:
    """Add one cumulative aggregate column per scan, excluding the current row.

    `order_by` sorts the rows of each key, and `block` must be non-decreasing in that order. Keys
    and blocks must not be null.
    """
    df = df.withColumn("block", block)
    block_keys = [*keys, "block"]
    block_summaries = df.groupBy(block_keys).agg(
        *(scan.aggregate(scan.column).alias(name) for name, scan in scans.items())
    )
    cross_block = {
        f"{name}_beyond": scan.over(name, keys, ["block"])
        for name, scan in scans.items()
    }
    within_block = {
        f"{name}_within": s.over(s.column, block_keys, order_by)
        for name, s in scans.items()
    }
    combined = {
        name: s.combine(f"{name}_within", f"{name}_beyond") for name, s in scans.items()
    }
    return (
        df.withColumns(within_block)
        .join(block_summaries.withColumns(cross_block).drop(*scans), block_keys)
        .withColumns(combined)
        .drop("block", *within_block, *cross_block)
    )


def get_min_time_literal(df: DataFrame, time_col: str) -> Column:
    """Return the minimum of `time_col` as a literal, so a pushed-down filter can skip old files."""
    (min_time,) = df.selectExpr(f"string(min({time_col}))").first()
    return F.lit(min_time).cast("timestamp_ntz")


def fill_missing_periods(
    counts: DataFrame, keys: Sequence[str], period_col: str, step: str = "1 DAY"
) -> DataFrame:
    """Insert zero-filled rows for missing periods between each key's first and last period.

    `counts` has one row per key and `period_col` (a date), so the date range bounds the size of
    each window partition.
    """
    measures = [name for name in counts.columns if name not in (*keys, period_col)]
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_end = f"coalesce(following - INTERVAL {step}, {period_col})"
    return (
        counts.withColumn("following", next_period)
        .withColumn(
            "filled",
            F.expr(f"explode(sequence({period_col}, {fill_end}, INTERVAL {step}))"),
        )
        .selectExpr(
            *keys,
            f"filled AS {period_col}",
            *(f"IF(filled = {period_col}, {name}, 0) AS {name}" for name in measures),
        )
    )
