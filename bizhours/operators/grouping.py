"""Aggregation and ranking by key. Each operator reduces its groups map-side before the shuffle."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot `measures` to long format: the keys, the `measure` name and its `value`."""
    return df.unpivot(list(keys), list(measures), "measure", "value")


def count_by(
    df: DataFrame, keys: Sequence[str], output_col: str = "count"
) -> DataFrame:
    """Count rows per key. Keys are compared exactly, and null is treated as a regular key."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {output_col}"))


def percentile_columns(prefix: str, percents: Sequence[float]) -> dict[str, float]:
    """Map column names to percentiles, e.g. `<prefix>_p50` to 50 and `<prefix>_p99_9` to 99.9."""
    return {f"{prefix}_p{percent:g}".replace(".", "_"): percent for percent in percents}


def integer_percentiles(
    column: str, percents: Mapping[str, float], weight: str = "1"
) -> list[Column]:
    """Build exact, linearly interpolated percentile aggregates of an integer column, rounded down.

    `percents` maps each output column to a percentile from 0 to 100. All of them share one
    aggregation buffer per group, with one counter per distinct value: at most 10,081 for weekly
    hours, regardless of group size.
    """
    fractions = [Decimal(str(percent)).scaleb(-2) for percent in percents.values()]
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(
            f"percentiles must lie from 0 to 100, got {list(percents.values())}"
        )
    fractions_sql = ", ".join(f"{fraction}D" for fraction in fractions)
    agg_expr = f"percentile({column}, array({fractions_sql}), {weight})"
    # The exact result has no more decimal places than the fraction. Round to that precision
    # before flooring so that floating-point error cannot turn 3420 into 3419.
    return [
        F.expr(
            f"floor(round({agg_expr}[{index}], {-fraction.as_tuple().exponent})) AS {name}"
        )
        for index, (name, fraction) in enumerate(zip(percents, fractions))
    ]


def merge_metrics(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge tables with one row per key into one wide table, with nulls for missing metrics."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    metrics = [name for table in tables for name in table.columns if name not in keys]
    if len(set(metrics)) < len(metrics):
        raise ValueError(f"metric names must differ, got {metrics}")
    return unioned.groupBy(*keys).agg(
        *(F.expr(f"any_value({m}, true) AS {m}") for m in metrics)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based row number in `place`.

    Spark first applies the limit in each map task (for limits up to 1000), so each task shuffles
    only a few rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_per_group(df, keys, order_by, 1).drop("place")
