"""Sheet intake job: load landed research sheets, then audit, repair and cross-check all sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.expressions import literal, aliased_columns
from quotemill.operators.profiling import count_rows_by_key
from quotemill.plans import tables
from quotemill.plans.feed_audit import audit_stored_feeds
from quotemill.plans.ingestion import ingest_landing
from quotemill.plans.run import Run
from quotemill.sources.feeds import SHEET_FEED

_DELIVERY_COUNTS = {
    "file_count": "count(*)",
    "loaded_rows": "sum(rows_loaded)",
    "lines_rejected": "sum(lines_rejected)",
}


def run_sheet_intake(
    run: Run,
    landing: str,
    pairs: DataFrame,
    sheet_history: DataFrame | None = None,
    bar_history: DataFrame | None = None,
) -> DataFrame:
    """Load, audit and repair sheets, and return load and audit counts per symbol with a sheet.

    A newly landed line supersedes any earlier line for the same date. As in the feed audit job,
    the repaired quotes and the detail rows for each count are stored. A rerun skips files that
    are already loaded.
    """
    warehouse = run.warehouse
    histories = {tables.SHEET_LINES: sheet_history, tables.RAW_BARS: bar_history}
    ingest_landing(run, landing, [SHEET_FEED], histories)
    audit = audit_stored_feeds(warehouse, pairs)
    delivery_counts = (
        warehouse.read(tables.LOAD_HISTORY)
        .filter(f"feed = {literal(SHEET_FEED)}")
        .groupBy(*aliased_columns(symbol="source_key"))
        .agg(*aliased_columns(**_DELIVERY_COUNTS))
    )
    day_counts = count_rows_by_key(
        warehouse.read(tables.SHEET_DAYS), "symbol", "sheet_days"
    )
    issue_columns = ("non_positive_quotes", "rhodium_repairs", "opposite_days")
    return (
        delivery_counts.join(day_counts, "symbol", "full")
        .join(audit.sheet_audit, "symbol", "full")
        .join(audit.scorecard().select("symbol", *issue_columns), "symbol", "left")
        .fillna(0, [*_DELIVERY_COUNTS, "sheet_days"])
    )
