"""Helpers to start streaming queries and create a run for each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.plans.run import Run
from quotemill.sources.warehouse import Warehouse

HOURLY = "1 hour"


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_name`` in the warehouse."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{warehouse.root}/checkpoints/{checkpoint_name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def current_stream_id(batch_df: DataFrame) -> str:
    """Return the ID of the query processing ``batch_df``, stable until its checkpoint is reset."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "streaming jobs need PySpark's pinned thread mode, its default"
        )
    return query_id


def foreach_batch_with_run(
    stream_df: DataFrame,
    warehouse: Warehouse,
    handler: Callable[[Run, DataFrame], object],
) -> DataStreamWriter:
    """Call ``handler`` on each micro-batch with a run whose ID is stable across replays.

    The run ID includes the query ID, so batches after a checkpoint reset are not mistaken for
    replays of earlier batches with the same batch IDs.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(Run(warehouse, f"{current_stream_id(batch_df)}-{batch_id}"), batch_df)

    return stream_df.writeStream.foreachBatch(handle_batch)
