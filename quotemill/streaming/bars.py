"""Incrementally update staging, the fact table and the quality log as raw bars arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill import schemas
from quotemill.operators.calendar import date_dimension
from quotemill.operators.cleaning import get_valid_bars
from quotemill.plans.quality_log import recheck_with_batch
from quotemill.plans.run import Run
from quotemill.plans.staging import merge_into_staging, refresh_fact
from quotemill.plans.tables import RAW_BARS
from quotemill.sources.filesystem import new_files_reader
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.triggers import (
    current_stream_id,
    foreach_batch_with_run,
    start,
)


def read_raw_bars_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only Parquet directory of raw bars as a stream."""
    return (
        new_files_reader(spark, files_per_batch)
        .schema(schemas.RAW_BARS)
        .parquet(folder)
    )


def _versions_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/staging/bar_versions"


def start_append(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each valid bar version exactly once. Read the output with ``read_appended_bars``."""
    writer = (
        get_valid_bars(raw)
        .writeStream.format("parquet")
        .option("path", _versions_folder(warehouse))
    )
    return start(writer, warehouse, "append", every)


def read_appended_bars(warehouse: Warehouse) -> DataFrame:
    """Read the bar versions committed by ``start_append``."""
    reader = warehouse.spark.read.schema(schemas.TYPED_BARS)
    return reader.parquet(_versions_folder(warehouse))


def start_upsert(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the staging table. Use either this or ``start_refresh``."""

    def merge_batch(run: Run, batch: DataFrame) -> None:
        merge_into_staging(warehouse, batch, run.id)

    return start(
        foreach_batch_with_run(raw, warehouse, merge_batch), warehouse, "upsert", every
    )


def start_recheck(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """After each micro-batch, rerun and log quality checks on all rows so far for its symbols.

    ``start_refresh`` includes this step, so use only one of the two.
    """

    def recheck_batch(run: Run, batch: DataFrame) -> None:
        recheck_with_batch(run, batch, current_stream_id(batch))

    return start(
        foreach_batch_with_run(raw, warehouse, recheck_batch),
        warehouse,
        "recheck",
        every,
    )


def start_refresh(
    raw: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    calendar: DataFrame | None = None,
) -> StreamingQuery:
    """For each micro-batch, merge into staging, refresh the fact table, then rerun quality checks.

    An interrupted batch is replayed from its first uncommitted write.
    """
    process_batch = partial(_refresh_batch, calendar=calendar)
    return start(
        foreach_batch_with_run(raw, warehouse, process_batch),
        warehouse,
        "refresh",
        every,
    )


def start_raw_table_refresh(
    warehouse: Warehouse,
    every: str | None = None,
    calendar: DataFrame | None = None,
    loads_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``start_refresh``, but reads only committed loads of the warehouse's raw bars table."""

    def process_batch(run: Run, notifications_df: DataFrame) -> None:
        tags = {tag for (tag,) in notifications_df.collect()}
        _refresh_batch(run, warehouse.read_tagged(RAW_BARS, tags), calendar)

    notification_stream = new_files_reader(warehouse.spark, loads_per_batch).text(
        warehouse.announce(RAW_BARS)
    )
    return start(
        foreach_batch_with_run(notification_stream, warehouse, process_batch),
        warehouse,
        "follow_raw",
        every,
    )


def _refresh_batch(run: Run, batch: DataFrame, calendar: DataFrame | None) -> None:
    warehouse = run.warehouse
    date_dim_df = date_dimension(warehouse.spark) if calendar is None else calendar
    changed_df = merge_into_staging(warehouse, batch, run.id)
    refresh_fact(warehouse, changed_df, date_dim_df, run.id)
    recheck_with_batch(run, batch, current_stream_id(batch))
