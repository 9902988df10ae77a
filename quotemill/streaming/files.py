"""Streaming ingestion of files from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.expressions import column_map, aliased_columns
from quotemill.plans.loading import load_files
from quotemill.plans.run import Run
from quotemill.sources.filesystem import new_files_reader
from quotemill.sources.landing import base_name, list_landing
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming.triggers import foreach_batch_with_run, start

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def start_file_load(
    landing_dir: str,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append new files to the raw tables, quarantine invalid lines and record the load history.

    The stream carries only file paths. An empty file triggers a micro-batch but does not appear in
    it, so every batch submits all empty files and relies on the ledger to identify the new ones.
    """
    spark = warehouse.spark
    file_name = base_name("path")

    def load_batch(run: Run, batch_df: DataFrame) -> None:
        arrived_df = batch_df.select(
            *aliased_columns(name=file_name, has_arrived="true")
        ).distinct()
        listing_df = list_landing(spark, landing_dir).withColumns(
            column_map(name=file_name)
        )
        candidates_df = listing_df.join(arrived_df, "name", "left").filter(
            "has_arrived OR size_bytes = 0"
        )
        load_files(run, candidates_df.drop(*arrived_df.columns))

    reader = new_files_reader(spark, files_per_batch).option("pathGlobFilter", "*~*~*")
    paths_df = reader.load(landing_dir, "binaryFile", _BINARY_FILE_SCHEMA).select(
        "path"
    )
    return start(
        foreach_batch_with_run(paths_df, warehouse, load_batch),
        warehouse,
        "file_load",
        trigger_interval,
    )
