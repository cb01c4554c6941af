"""Shared `foreachBatch` writers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bizhours.scratch import materialize_temporarily

BatchHandler = Callable[[int, DataFrame], None]


def build_batch_writer(
    stream_df: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a checkpointed writer that passes each micro-batch's ID and rows to `handler`."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.foreachBatch(lambda batch_df, batch_id: handler(batch_id, batch_df))


def build_update_writer(
    aggregated_df: DataFrame, folder: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build an update-mode writer that passes each batch's updated groups to `handler`."""

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        # Spark commits a batch's state only if the batch is fully consumed, and `handler` skips
        # a batch that it had already completed before a restart.
        with materialize_temporarily(batch_df) as updated_df:
            handler(batch_id, updated_df)

    return build_batch_writer(aggregated_df, folder, process_batch).outputMode("update")
