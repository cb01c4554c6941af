"""Replay an archived feed in batches to backfill an incremental or streaming job."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from bizhours.scratch import new_scratch_path

DEFAULT_NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, order: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by contiguous ranges of the non-null `order` column."""
    return [batch for (batch,) in split_into_aligned_batches([df], order, num_batches)]


def split_into_aligned_batches(
    feeds: Sequence[DataFrame], order: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[list[DataFrame]]:
    """Split feeds at shared boundaries, so each batch covers the same time range in every feed.

    Boundaries are approximate quantiles of `order` over rows at or after the latest feed start.
    """
    order_df = reduce(DataFrame.union, (feed.select(order) for feed in feeds))
    if len(feeds) > 1:
        feed_starts = (feed.agg(F.min(order)).scalar() for feed in feeds)
        order_df = order_df.filter(F.col(order) >= F.greatest(*feed_starts))
    fractions = ", ".join(f"{i / num_batches}D" for i in range(num_batches))
    quantiles_expr = (
        f"CAST(percentile_approx({order}, array({fractions}), 100) AS array<string>)"
    )
    (batch_starts,) = order_df.selectExpr(quantiles_expr).first()
    if batch_starts is None:
        return [list(feeds)] * num_batches
    data_type = order_df.schema[order].dataType
    boundary_filters = [
        F.col(order) >= F.lit(start).cast(data_type) for start in batch_starts[1:]
    ]
    ranges = zip([F.lit(True), *boundary_filters], [*boundary_filters, F.lit(False)])
    return [
        [feed.filter(gte_lower & ~gte_upper) for feed in feeds]
        for gte_lower, gte_upper in ranges
    ]


def replay(
    writer_factory: Callable[..., DataStreamWriter],
    *feeds: DataFrame,
    order: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Run a streaming job over full tables, as if they arrived in batches ordered by `order`.

    `writer_factory` receives one file stream per feed. After each batch lands, the job restarts
    from its checkpoint and processes all available data, as a scheduled job would.
    """
    spark = feeds[0].sparkSession
    landing_dirs = [new_scratch_path(spark, "feed") for _ in feeds]
    writer = None
    for batch_dfs in split_into_aligned_batches(feeds, order, num_batches):
        for batch_df, landing_dir in zip(batch_dfs, landing_dirs):
            batch_df.write.parquet(landing_dir, mode="append")
        # A file stream can only be defined once its source folder exists.
        writer = writer or writer_factory(
            *(
                spark.readStream.schema(feed.schema).parquet(path)
                for feed, path in zip(feeds, landing_dirs)
            )
        )
        writer.trigger(availableNow=True).start().awaitTermination()
