"""Feed audit job: run data quality, price, calendar and cross-source checks on delivered data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.expressions import aliased_columns
from quotemill.operators import sheets as sheet_checks
from quotemill.operators.cleaning import stage_bars
from quotemill.operators.quality import bar_audit_findings
from quotemill.plans import tables
from quotemill.plans.run import replace_tables
from quotemill.schemas import PRICE_COLUMNS
from quotemill.sources.warehouse import Warehouse

_BAR_COUNTS = {
    "bar_days": "count(*)",
    "unknown_volumes": "count_if(trade_volume IS NULL)",
}
_FINDING_COUNTS = {
    "bad_highs": "count_if(finding = 'HIGH_TOO_LOW')",
    "weekend_days": "count_if(finding = 'WEEKEND')",
    "calendar_gaps": "count_if(finding = 'GAP')",
}
_QUOTE_COUNTS = {
    "non_positive_quotes": "sum(non_positive_days)",
    "rhodium_repairs": "sum(zero_days) FILTER (WHERE series = 'rhodium_price')",
}


@dataclass(frozen=True)
class FeedAudit:
    """Audit results: the detail rows for each scorecard count, and the repaired quotes."""

    symbols: DataFrame
    bars: DataFrame
    bar_findings: DataFrame
    sheet_audit: DataFrame
    stale_quotes: DataFrame
    source_agreement: DataFrame
    repaired_quotes: DataFrame

    def scorecard(self) -> DataFrame:
        """Return the audit counts per symbol. Sheet counts are null for symbols with no sheet."""
        agreement_by_symbol = self.source_agreement.groupBy(
            *aliased_columns(symbol="symbol_a")
        )
        summary = self.symbols
        for counts in (
            self.bars.groupBy("symbol").agg(*aliased_columns(**_BAR_COUNTS)),
            self.bar_findings.groupBy("symbol").agg(
                *aliased_columns(**_FINDING_COUNTS)
            ),
            self.sheet_audit.select("symbol", "empty_cells", "duplicate_rows"),
            self.stale_quotes.groupBy("symbol").agg(*aliased_columns(**_QUOTE_COUNTS)),
            agreement_by_symbol.agg(
                *aliased_columns(opposite_days="sum(opposite_days)")
            ),
        ):
            summary = summary.join(counts, "symbol", "left")
        return summary.fillna(0, [*_BAR_COUNTS, *_FINDING_COUNTS])


def run_feed_audit(
    warehouse: Warehouse, raw_bars: DataFrame, sheets: DataFrame, pairs: DataFrame
) -> FeedAudit:
    """Clean the bars and sheets once, run all checks on them and store the results."""
    bars, sheet_days = replace_tables(
        warehouse,
        {
            tables.AUDITED_BARS: stage_bars(
                raw_bars, (*PRICE_COLUMNS, "trade_volume"), by_month=True
            ),
            tables.SHEET_DAYS: sheet_checks.sheet_days(sheets),
        },
    )
    agreement = sheet_checks.cross_source_agreement(sheets, sheet_days, bars, pairs)
    results = replace_tables(
        warehouse,
        {
            tables.BAR_FINDINGS: bar_audit_findings(bars),
            tables.SHEET_AUDIT: sheet_checks.sheet_audit(sheets, sheet_days),
            tables.STALE_QUOTES: sheet_checks.stale_quote_scan(sheet_days),
            tables.SOURCE_AGREEMENT: agreement.join(
                pairs.select("pair_id", "symbol_a"), "pair_id"
            ),
            tables.QUOTES: sheet_checks.unpivot_quotes(sheet_days),
        },
    )
    symbols = raw_bars.select("symbol").union(sheets.select("symbol")).distinct()
    return FeedAudit(symbols, bars, *results)


def audit_stored_feeds(warehouse: Warehouse, pairs: DataFrame) -> FeedAudit:
    """Run ``run_feed_audit`` on the raw bars and sheets stored in the warehouse."""
    raw_bars = warehouse.read(tables.RAW_BARS)
    sheets = warehouse.read(tables.SHEET_LINES)
    return run_feed_audit(warehouse, raw_bars, sheets, pairs)
