"""Input tables: Parquet files and small, manually maintained tables such as the event calendar."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill.schemas import INPUT_TABLES, MARKET_EVENTS
from quotemill.sources.filesystem import glob


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{input_dir}/{name}.parquet")


def read_input_if_present(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame | None:
    """Read an optional input table, or return ``None`` if it does not exist."""
    return (
        read_input(spark, input_dir, name)
        if glob(spark, f"{input_dir}/{name}.parquet")
        else None
    )


def create_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small typed DataFrame from dicts, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def event_calendar(
    spark: SparkSession, events: Iterable[tuple[date, str, str]]
) -> DataFrame:
    """Build the event calendar from ``(date, type, description)`` tuples."""
    columns = ("event_date", "event_type", "description")
    rows = [dict(zip(columns, event, strict=True)) for event in events]
    return create_dataframe(spark, rows, MARKET_EVENTS)
