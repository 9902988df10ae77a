"""Logged ingestion steps for source folders, raw tables and supply exports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from quotemill.functions.expressions import (
    column_map,
    is_one_of,
    label,
    aliased_columns,
)
from quotemill.operators.supply import count_cells
from quotemill.plans import tables
from quotemill.plans.loading import (
    LOADED_FEEDS,
    import_history,
    load_files,
    load_landing,
)
from quotemill.plans.run import OK, WARN, Run, StoredTable
from quotemill.session import run_concurrently
from quotemill.sources.feeds import EXPORT_FEED, MACRO_FEEDS
from quotemill.sources.filesystem import qualify_path
from quotemill.sources.inputs import create_dataframe
from quotemill.sources.landing import (
    SOURCES_SCHEMA,
    inspect_files,
    list_landing,
    list_sources,
    read_pieces,
)
from quotemill.sources.lines import read_numbered_lines
from quotemill.sources.warehouse import Table

_SOURCE_KEY_COLUMNS = ["feed", "source_key"]


def ingest_source(run: Run, path: str, feed: str, source_key: str) -> DataFrame:
    """Ingest a single file or folder. See ``ingest_sources``."""
    spark = run.warehouse.spark
    source = {"feed": feed, "source_key": source_key, "root": qualify_path(spark, path)}
    return ingest_sources(run, create_dataframe(spark, [source], SOURCES_SCHEMA))


def ingest_sources(
    run: Run, sources: DataFrame, feeds: Iterable[str] = LOADED_FEEDS
) -> DataFrame:
    """Load new files from each ``root`` under its feed and source key, regardless of file name.

    Log and return one row per source that has files, with the file count, total size and
    cumulative loaded and rejected record counts. The status is WARN if a source has no loaded
    records. Sources whose feed is not in ``feeds`` are listed but not loaded.
    """
    warehouse = run.warehouse
    step_args = (1, "RAW", "ingest sources")
    with run.step(*step_args):
        load_files(run, list_sources(sources.filter(is_one_of("feed", feeds))))
        sum_exprs = {name: f"sum({name})" for name in ("rows_loaded", "lines_rejected")}
        load_totals = (
            warehouse.read(tables.LOAD_HISTORY)
            .groupBy(*_SOURCE_KEY_COLUMNS)
            .agg(*aliased_columns(**sum_exprs))
        )
        source_counts = (
            list_sources(sources)
            .groupBy(*_SOURCE_KEY_COLUMNS)
            .agg(*aliased_columns(file_count="count(*)", size_bytes="sum(size_bytes)"))
            .join(load_totals, _SOURCE_KEY_COLUMNS, "left")
            .fillna(0, [*sum_exprs])
            .withColumns(
                column_map(status=label(("rows_loaded > 0", OK), otherwise=WARN))
            )
        )
        report = warehouse.replace(tables.SOURCE_COUNTS, source_counts)
        log_columns = aliased_columns(
            object_name="concat(feed, '/', source_key)",
            rows_in="rows_loaded + lines_rejected",
            rows_out="rows_loaded",
            rows_dropped="lines_rejected",
            message="concat(file_count, ' files')",
        )
        run.log(*step_args, report.select(*log_columns, "status"))
    return report


def ingest_landing(
    run: Run,
    landing: str,
    feeds: Iterable[str],
    histories: Mapping[Table, DataFrame | None],
) -> list[StoredTable]:
    """Load new data into the raw tables and log their row counts, warning if a table is empty."""
    with run.step(1, "RAW", "ingest") as step:
        import_tasks = (
            partial(import_history, run, table, df) for table, df in histories.items()
        )
        run_concurrently(run.warehouse.spark, *import_tasks)
        load_landing(run, landing, feeds)
        return [step.count(table) for table in histories]


def ingest_macro(run: Run, landing: str) -> DataFrame:
    """Ingest only the macro files and return the raw macro table."""
    (raw_macro,) = ingest_landing(
        run, landing, MACRO_FEEDS.schemas, {tables.RAW_MACRO: None}
    )
    return raw_macro.rows


def ingest_exports(run: Run, landing: str) -> DataFrame:
    """Overwrite the table of numbered supply export lines, since exports restate all years."""
    with run.step(1, "RAW", "ingest") as step:
        files = inspect_files(list_landing(run.warehouse.spark, landing, [EXPORT_FEED]))
        columns = (
            "file_name",
            *aliased_columns(layout="source_key"),
            "line_no",
            "line_text",
        )
        lines = (
            read_numbered_lines(read_pieces(files)).select(*columns).hint("rebalance")
        )
        return step.store(tables.EXPORT_LINES, count_cells(lines)).rows
