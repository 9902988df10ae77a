"""Load files exactly once into the raw layer shared by all jobs.

Deliveries are deduplicated by feed, source key, file name, stamp and checksum, so touching,
copying or restoring a file does not reload it. A load first records its files in a small ledger,
then writes every table under one tag, with the load history last. The next load uses the ledger to
resume an interrupted one. Files already in the ledger with the same size and modification time
are skipped without being opened.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.expressions import (
    column_map,
    is_one_of,
    aliased_columns,
    ordered_window,
)
from quotemill.plans import tables
from quotemill.plans.run import Run
from quotemill.session import cached, run_concurrently
from quotemill.sources import feeds
from quotemill.sources.feeds import MACRO_FEEDS, PRICE_FEEDS, SHEET_FEED, VENDOR_FEED
from quotemill.sources.landing import (
    FILE_IDENTITY_COLUMNS,
    inspect_files,
    list_landing,
    read_pieces,
)
from quotemill.sources.warehouse import Table, Warehouse

# Write tag for the historical rows that seed a raw table.
HISTORY = "history"

_FILE_LISTING_KEY = ["feed", "source_key", "path", "size_bytes", "modified_at"]
_DELIVERY_KEY = ["feed", "source_key", "file_name", "stamp", "checksum"]


class _LoadTarget(NamedTuple):
    table: Table
    feeds: Collection[str]
    rows_of: Callable[[DataFrame], DataFrame]


_LOAD_TARGETS = (
    _LoadTarget(
        tables.RAW_BARS, PRICE_FEEDS.schemas, partial(feeds.raw_rows, feeds=PRICE_FEEDS)
    ),
    _LoadTarget(
        tables.RAW_MACRO,
        MACRO_FEEDS.schemas,
        partial(feeds.raw_rows, feeds=MACRO_FEEDS),
    ),
    _LoadTarget(tables.VENDOR_BARS, [VENDOR_FEED], feeds.vendor_bars),
    _LoadTarget(tables.SHEET_LINES, [SHEET_FEED], feeds.quote_sheets),
)
LOADED_FEEDS = tuple(feed for target in _LOAD_TARGETS for feed in target.feeds)


def import_history(run: Run, table: Table, rows: DataFrame | None) -> None:
    """Seed a raw table with historical rows. Once it is seeded, further calls are no-ops.

    Missing run ids are filled with the current run's id.
    """
    if rows is not None:
        run.warehouse.append(table, run.claim(rows), HISTORY)


def loaded_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows of a raw table that were loaded from files, excluding imported history."""
    return warehouse.read_tagged(table, {*warehouse.tags(table)} - {HISTORY})


def quarantine(run: Run, records: DataFrame, tag: str | None = None) -> DataFrame:
    """Append the malformed ``records`` to the quarantine table and return them."""
    return _append(run, tables.QUARANTINE, feeds.get_rejected_records(records), tag)


def load_landing(
    run: Run, landing: str, feed_names: Iterable[str] = LOADED_FEEDS
) -> None:
    """Load new files for the given feeds from a landing folder."""
    load_files(run, list_landing(run.warehouse.spark, landing, feed_names))


def load_files(run: Run, file_listing: DataFrame) -> None:
    """Load the new files in ``file_listing``, skipping files from unknown feeds."""
    warehouse = run.warehouse
    candidate_files = file_listing.filter(is_one_of("feed", LOADED_FEEDS))
    if ledger_tags := warehouse.tags(tables.FILE_LEDGER):
        if ledger_tags[-1] not in warehouse.tags(tables.LOAD_HISTORY):
            _execute_load(
                run,
                warehouse.read_tagged(tables.FILE_LEDGER, ledger_tags[-1:]),
                ledger_tags[-1],
            )
        candidate_files = candidate_files.join(
            warehouse.read(tables.FILE_LEDGER), _FILE_LISTING_KEY, "left_anti"
        )
        if candidate_files.isEmpty():
            return

    known_deliveries = (
        warehouse.read(tables.FILE_LEDGER)
        .filter("is_new")
        .selectExpr(*_DELIVERY_KEY, "1 AS known")
    )
    is_first = f"row_number() {ordered_window(', '.join(_DELIVERY_KEY), 'landed_at, path')} = 1"
    ledger_entries = (
        inspect_files(candidate_files)
        .join(known_deliveries, _DELIVERY_KEY, "left")
        .withColumns(column_map(is_new=f"known IS NULL AND {is_first}"))
        .drop("known")
    )
    tag = f"load-{uuid.uuid4().hex}"
    _execute_load(run, warehouse.append(tables.FILE_LEDGER, ledger_entries, tag), tag)


def _append(run: Run, table: Table, rows: DataFrame, tag: str | None) -> DataFrame:
    return run.warehouse.append(table, run.claim(rows).hint("rebalance"), tag)


def _execute_load(run: Run, ledger_entries: DataFrame, tag: str) -> None:
    """Parse the new files once and append to each table that receives records from them."""
    new_files = ledger_entries.filter("is_new")
    with cached(feeds.parse_records(read_pieces(new_files), LOADED_FEEDS)) as records:
        feed_if_valid = records.selectExpr("if(reason IS NULL, feed, NULL)")
        parsed_feeds = {feed for (feed,) in feed_if_valid.distinct().collect()}
        write_tasks = [
            partial(_append, run, table, extract_rows(records), tag)
            for table, target_feeds, extract_rows in _LOAD_TARGETS
            if parsed_feeds.intersection(target_feeds)
        ]
        if None in parsed_feeds:
            write_tasks.append(partial(quarantine, run, records, tag))
        run_concurrently(run.warehouse.spark, *write_tasks)
        run.warehouse.append(
            tables.LOAD_HISTORY, run.claim(_build_load_history(new_files, records)), tag
        )


def _build_load_history(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per file with its loaded and rejected record counts."""
    record_statuses = records.select(
        *FILE_IDENTITY_COLUMNS, *aliased_columns(loaded="reason IS NULL")
    )
    return (
        record_statuses.unionByName(
            files.select(*FILE_IDENTITY_COLUMNS), allowMissingColumns=True
        )
        .groupBy(*FILE_IDENTITY_COLUMNS)
        .agg(
            *aliased_columns(
                rows_loaded="count_if(loaded)", lines_rejected="count_if(NOT loaded)"
            )
        )
    )
