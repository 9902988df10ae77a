"""Warehouse table definitions, grouped by layer."""

from dataclasses import replace

from quotemill import schemas
from quotemill.sources.warehouse import MONTH_PARTITION_COLUMN, Table

RAW_BARS = Table("raw", "raw_bars", schema=schemas.RAW_BARS, followed=True)
RAW_MACRO = Table("raw", "raw_macro", schema=schemas.RAW_MACRO, followed=True)
VENDOR_BARS = Table("raw", "vendor_bars", schema=schemas.VENDOR_BARS, followed=True)
SHEET_LINES = Table("raw", "quote_sheets", schema=schemas.SHEET_LINES, followed=True)
EXPORT_LINES = Table("raw", "number_export_lines")

STAGED_BARS = Table(
    "staging", "daily_bars", schemas.BAR_KEY, schemas.STAGED_BARS, "trade_date"
)
STAGED_BARS_COPY = replace(STAGED_BARS, name="daily_bars_dev")
MONTHLY_BAR_COUNTS = Table(
    "staging", "monthly_bar_counts", ("symbol", MONTH_PARTITION_COLUMN)
)

CLOSES = Table("clean", "clean_closes")
OBSERVATIONS = Table("clean", "clean_macro_observations")
MONTHLY_PRICES = Table("clean", "monthly_price_stats")
MONTHLY_MACRO = Table("clean", "monthly_macro_stats")
ANNUAL_SUPPLY = Table("clean", "annual_supply")
MONTHLY_SUPPLY = Table("clean", "monthly_supply")
EVENTS = Table("clean", "event_calendar")
SHEET_DAYS = Table("clean", "sheet_days")
QUOTES = Table("clean", "sheet_quotes_long")

DATE_DIMENSION = Table("analytics", "date_dimension")
DAILY_FACT = Table(
    "analytics", "daily_fact", schemas.BAR_KEY, schemas.DAILY_FACT, "trade_date"
)
PANEL = Table("analytics", "monthly_panel")
SIGNALS = Table("analytics", "market_signals")
REGIME_PROFILE = Table("analytics", "volatility_regime_profile")
SCORECARD = Table("analytics", "hypothesis_scorecard")
RECOMMENDATIONS = Table("analytics", "recommendations")
FEATURES = Table("analytics", "month_features")
STUDIED_CLOSES = Table("analytics", "studied_closes")
ASSET_DAYS = Table("analytics", "asset_days")

RUN_LOG = Table("audit", "run_log", schema=schemas.RUN_LOG)
QUALITY_LOG = Table("audit", "quality_log", schema=schemas.QUALITY_LOG)
QUALITY_COUNTS = Table("audit", "quality_tallies", ("stream_id", "symbol"))
QUARANTINE = Table("audit", "quarantine", schema=schemas.QUARANTINE)
FILE_LEDGER = Table("audit", "file_ledger", schema=schemas.FILE_LEDGER)
SOURCE_COUNTS = Table("audit", "source_counts")
LOAD_HISTORY = Table("audit", "load_history", schema=schemas.LOAD_HISTORY)
STAGING_COUNTS = Table("audit", "staging_counts")
RAW_PROFILE = Table("audit", "profile_raw_bars")
CLEANING_REPORT = Table("audit", "cleaning_report")
SUPPLY_COVERAGE = Table("audit", "supply_coverage")
AUDITED_BARS = Table("audit", "audited_bars")
BAR_FINDINGS = Table("audit", "bar_audit_findings")
SHEET_AUDIT = Table("audit", "sheet_audit")
STALE_QUOTES = Table("audit", "stale_quote_scan")
SOURCE_AGREEMENT = Table("audit", "cross_source_agreement")

TABLES_BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
