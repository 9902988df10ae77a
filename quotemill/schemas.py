"""Column groups and input table schemas."""

from __future__ import annotations

from collections.abc import Iterable

BAR_KEY = ("symbol", "trade_date")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
MARKET_REFERENCE_COLUMNS = (
    "sp500_index",
    "dow_jones_index",
    "usd_index",
    "gold_etf_price",
    "oil_etf_price",
)
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "trade_volume", *MARKET_REFERENCE_COLUMNS)
LINEAGE_COLUMNS = ("loaded_at", "file_name")
BAR_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS)

# Per-series measures. High cardinality, unlike the market reference columns all symbols share.
CORE_MEASURE_COLUMNS = (*PRICE_COLUMNS, "trade_volume", "obs_value")

FACT_INDICATORS = (
    "daily_range",
    "pct_change",
    "ma7_close",
    "ma30_close",
    "ma90_close",
    "prev_day_close",
    "dod_change",
    "volatility_7d",
)

QUOTE_COLUMNS = (
    "silver_price",
    "platinum_price",
    "rhodium_price",
    "miners_close",
    "sp500_close",
    "dow_jones_close",
    "oil_etf_close",
    "usd_index_price",
    "euro_price",
    "oil_future_price",
)
TREND_FLAGS = ("euro_trend", "oil_future_trend")


def _columns_ddl(data_type: str, names: Iterable[str]) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_LINEAGE_DDL = "loaded_at TIMESTAMP_NTZ, file_name STRING"
_LANDED_FILE_DDL = (
    "file_name STRING, landed_at TIMESTAMP_NTZ, feed STRING, source_key STRING"
)

RAW_BARS = f"{_columns_ddl('STRING', (*BAR_KEY, *BAR_VALUE_COLUMNS))}, {_LINEAGE_DDL}, run_id STRING"

RAW_MACRO = (
    f"series STRING, obs_date STRING, obs_value STRING, {_LINEAGE_DDL}, run_id STRING"
)

_TYPED_VALUES_DDL = f"{_columns_ddl('DOUBLE', PRICE_COLUMNS)}, trade_volume BIGINT, {_columns_ddl('DOUBLE', MARKET_REFERENCE_COLUMNS)}"

TYPED_BARS = f"symbol STRING, trade_date DATE, {_TYPED_VALUES_DDL}, {_LINEAGE_DDL}"

# The last two columns are populated by merges and are null after a full rebuild.
STAGED_BARS = f"{TYPED_BARS}, revised_by STRING, merge_action STRING"

DAILY_FACT = (
    "symbol STRING, trade_date DATE, year INT, quarter INT, month INT, month_name STRING, "
    "year_quarter STRING, year_month STRING, is_weekday BOOLEAN, "
    f"{_TYPED_VALUES_DDL}, {_columns_ddl('DOUBLE', FACT_INDICATORS)}"
)

LANDED_FILES = f"{_LANDED_FILE_DDL}, body STRING"

QUOTE_SHEETS = (
    f"symbol STRING, line_no BIGINT, quote_date STRING, {_columns_ddl('DOUBLE', QUOTE_COLUMNS)}, "
    f"{_columns_ddl('INT', TREND_FLAGS)}"
)

SHEET_FILES = "file_name STRING, symbol STRING, landed_at TIMESTAMP_NTZ, body STRING"

# Rows that predate file-based ingestion have a null load time and file name.
SHEET_LINES = f"{QUOTE_SHEETS}, {_LINEAGE_DDL}, run_id STRING"

VENDOR_BARS = (
    f"symbol STRING, trade_date DATE, {_columns_ddl('DOUBLE', PRICE_COLUMNS)}, trade_volume BIGINT, "
    f"{_LINEAGE_DDL}, run_id STRING"
)

SUPPLY_EXPORTS = "file_name STRING, layout STRING, body STRING"

ASSET_PAIRS = (
    "pair_id BIGINT, symbol_a STRING, symbol_b STRING, "
    "dxy_series STRING, vix_series STRING, cpi_series STRING, supply_file STRING"
)

BASKET_MEMBERS = "basket_id BIGINT, symbol STRING"

RUN_LOG = (
    "run_id STRING, run_started TIMESTAMP_NTZ, step_no BIGINT, layer STRING, step_name STRING, "
    "object_name STRING, rows_in BIGINT, rows_out BIGINT, rows_dropped BIGINT, status STRING, "
    "message STRING, logged_at TIMESTAMP_NTZ"
)

QUALITY_LOG = (
    "symbol STRING, check_name STRING, issue_count BIGINT, total_rows BIGINT, "
    "pct_affected DOUBLE, severity STRING, note STRING, run_id STRING, run_at TIMESTAMP_NTZ"
)

QUARANTINE = f"{_LANDED_FILE_DDL}, line_no BIGINT, reason STRING, line_text STRING, run_id STRING"

FILE_CHUNKS = (
    "ARRAY<STRUCT<start: BIGINT, size: BIGINT, first_line: BIGINT, crc: BIGINT>>"
)

FILE_LEDGER = (
    f"{_LANDED_FILE_DDL}, stamp STRING, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, "
    f"checksum STRING, pieces {FILE_CHUNKS}, is_new BOOLEAN"
)

LOAD_HISTORY = (
    f"{_LANDED_FILE_DDL}, rows_loaded BIGINT, lines_rejected BIGINT, run_id STRING"
)

MARKET_EVENTS = "event_date DATE, event_type STRING, description STRING"

ADVICE_RULES = "hypothesis_id STRING, theme STRING, action_if_rejected STRING, action_otherwise STRING"

INPUT_TABLES = {
    "raw_bars": RAW_BARS,
    "raw_macro": RAW_MACRO,
    "landed_files": LANDED_FILES,
    "quote_sheets": QUOTE_SHEETS,
    "sheet_files": SHEET_FILES,
    "supply_exports": SUPPLY_EXPORTS,
    "asset_pairs": ASSET_PAIRS,
    "basket_members": BASKET_MEMBERS,
    "run_log": RUN_LOG,
    "market_events": MARKET_EVENTS,
    "advice_rules": ADVICE_RULES,
}
