"""Maintain the staging and fact tables through full rebuilds or incremental batches of raw rows.

Both tables are partitioned by trade month, so a batch reads only its own and nearby partitions.
Small batches are written as deltas and merged on read. Bulk loads rewrite the affected partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, aliased_columns, trailing_window
from quotemill.operators.cleaning import BAR_RULES, stage_bars, get_valid_bars
from quotemill.operators.indicators import (
    MOVING_AVERAGE_SIZES,
    compute_changed_facts,
    daily_fact,
)
from quotemill.operators.merging import (
    filter_changed_bars,
    compute_upsert_rows,
    upsert_bars,
)
from quotemill.operators.profiling import count_rows_by_key
from quotemill.operators.spreading import (
    SLICE_COLUMN,
    scanned_bytes,
    repartition_by_month,
    estimate_task_count,
)
from quotemill.plans import tables
from quotemill.schemas import BAR_KEY
from quotemill.session import cached, run_concurrently
from quotemill.sources.warehouse import (
    MONTH_PARTITION_COLUMN,
    Table,
    Warehouse,
    month_number,
)

# A bulk load is at least BULK_BYTES in size and rewrites at most REWRITE_FACTOR times its own size.
BULK_BYTES = 512 * 1024
REWRITE_FACTOR = 8

_SYMBOL_MONTH_KEY = ["symbol", MONTH_PARTITION_COLUMN]

# Persist the change flag with the bars so that a replayed batch can recover the rows it changed.
_STAGED_BARS_WITH_CHANGE_FLAG = replace(
    tables.STAGED_BARS, schema=f"{tables.STAGED_BARS.schema}, is_changed BOOLEAN"
)


def _is_bulk_batch(batch: DataFrame, stored: DataFrame) -> bool:
    return scanned_bytes(batch) * REWRITE_FACTOR >= scanned_bytes(stored)


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        column_map(**{MONTH_PARTITION_COLUMN: month_number("trade_date")})
    )


def _count_bars_per_month(bars: DataFrame) -> DataFrame:
    return (
        _with_month(bars)
        .groupBy(*_SYMBOL_MONTH_KEY)
        .agg(*aliased_columns(bars="count(*)"))
    )


def rebuild_staging(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Create or replace the staging table from all of ``raw``."""
    return warehouse.replace(
        tables.STAGED_BARS, stage_bars(raw, by_month=True), regroup=False
    )


def store_fact(warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Create or replace the fact table from the output of ``daily_fact``.

    Fact rows are twice the size of their bars, so they are written without another shuffle, one
    file per task and month. Only a table small enough for a single task is repartitioned first.
    """
    return warehouse.replace(
        tables.DAILY_FACT, fact, regroup=estimate_task_count(fact) == 1
    )


def rebuild_fact(warehouse: Warehouse, date_dimension: DataFrame) -> DataFrame:
    """Rebuild the fact table from staging, plus the monthly bar counts used by ``refresh_fact``."""
    staged_bars = warehouse.read(tables.STAGED_BARS)
    fact, _ = run_concurrently(
        warehouse.spark,
        lambda: store_fact(warehouse, daily_fact(staged_bars, date_dimension)),
        lambda: warehouse.replace(
            tables.MONTHLY_BAR_COUNTS, _count_bars_per_month(staged_bars)
        ),
    )
    return fact


def report_staging_counts(warehouse: Warehouse) -> DataFrame:
    """Store the number of staged bars per symbol."""
    counts = count_rows_by_key(
        warehouse.read(tables.STAGED_BARS), "symbol", "staging_rows"
    )
    return warehouse.replace(tables.STAGING_COUNTS, counts)


def copy_staging(
    warehouse: Warehouse, target: Table = tables.STAGED_BARS_COPY
) -> DataFrame:
    """Snapshot the staging table for development. Later refreshes do not affect the copy."""
    bars = repartition_by_month(warehouse.read(tables.STAGED_BARS), *BAR_KEY).drop(
        SLICE_COLUMN
    )
    return warehouse.replace(target, bars, regroup=False)


def merge_into_staging(
    warehouse: Warehouse, raw: DataFrame, tag: str | None = None
) -> DataFrame:
    """Upsert raw rows, including late arrivals, into staging and return the new or updated bars.

    Only the batch's month partitions are read. A bulk load overwrites those partitions; otherwise
    only changed bars are written.
    """
    if (
        replayed_bars := warehouse.replaced_months(_STAGED_BARS_WITH_CHANGE_FLAG, tag)
    ) is not None:
        return filter_changed_bars(replayed_bars)
    if scanned_bytes(raw) >= BULK_BYTES and tag not in warehouse.tags(
        tables.STAGED_BARS
    ):
        trade_dates = (
            raw.select("trade_date")
            .distinct()
            .select(*aliased_columns(**BAR_RULES.typed(["trade_date"])))
        )
        stored = warehouse.read_months(tables.STAGED_BARS, _with_month(trade_dates))
        if _is_bulk_batch(raw, stored):
            merged = upsert_bars(stored, get_valid_bars(raw))
            return filter_changed_bars(
                warehouse.replace_months(_STAGED_BARS_WITH_CHANGE_FLAG, merged, tag)
            )

    with cached(stage_bars(raw)) as bars:
        batch_keys = _with_month(bars).select(*BAR_KEY, MONTH_PARTITION_COLUMN)
        stored = warehouse.read(tables.STAGED_BARS, matching=batch_keys)
        return warehouse.upsert(
            tables.STAGED_BARS, compute_upsert_rows(stored, bars), tag
        )


def refresh_fact(
    warehouse: Warehouse,
    changed_bars: DataFrame,
    date_dimension: DataFrame,
    tag: str | None = None,
) -> DataFrame:
    """Incrementally update the fact table for the ``changed_bars`` in staging.

    A changed close affects the moving averages of the next 89 bars, and recomputing them requires
    the previous 89. Monthly bar counts per symbol identify the partitions to read, even for sparse
    data. A bulk load affects most of the table, so it triggers a full rebuild, which is cheaper.
    """
    is_large = scanned_bytes(changed_bars) >= BULK_BYTES
    if is_large and _is_bulk_batch(changed_bars, warehouse.read(tables.STAGED_BARS)):
        return rebuild_fact(warehouse, date_dimension)

    changed_months = _with_month(changed_bars).select(*_SYMBOL_MONTH_KEY).distinct()
    has_counts = warehouse.exists(tables.MONTHLY_BAR_COUNTS)
    bars_to_count = warehouse.read(
        tables.STAGED_BARS, matching=changed_months if has_counts else None
    )
    warehouse.upsert(
        tables.MONTHLY_BAR_COUNTS, _count_bars_per_month(bars_to_count), tag
    )

    bar_counts = warehouse.read(
        tables.MONTHLY_BAR_COUNTS, matching=changed_bars.select("symbol").distinct()
    )
    with cached(
        _find_affected_months(bar_counts, changed_months, max(MOVING_AVERAGE_SIZES) - 1)
    ) as affected_months:
        context_bars = warehouse.read(tables.STAGED_BARS, matching=affected_months)
        return warehouse.upsert(
            tables.DAILY_FACT,
            compute_changed_facts(context_bars, changed_bars, date_dimension),
            tag,
        )


def _find_affected_months(
    bar_counts: DataFrame, changed_months: DataFrame, lookback: int
) -> DataFrame:
    """Return the changed months and any month separated from one by fewer than ``lookback`` bars."""
    asc_window = trailing_window("symbol", MONTH_PARTITION_COLUMN)
    desc_window = trailing_window("symbol", f"{MONTH_PARTITION_COLUMN} DESC")
    distance_columns = column_map(
        since=f"so_far - bars - max(if(is_touched, so_far, NULL)) {asc_window}",
        until=f"min(if(is_touched, so_far - bars, NULL)) {desc_window} - so_far",
    )
    return (
        bar_counts.join(
            changed_months.withColumns(column_map(is_touched="true")),
            _SYMBOL_MONTH_KEY,
            "left",
        )
        .withColumns(column_map(so_far=f"sum(bars) {asc_window}"))
        .withColumns(distance_columns)
        .filter(f"least(since, until) < {lookback}")
        .select(*_SYMBOL_MONTH_KEY)
    )
