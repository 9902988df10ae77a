"""Data quality and pipeline audit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import profiling, quality, resampling, runs, sheets
from quotemill.operators.calendar import date_dimension
from quotemill.operators.cleaning import flag_outliers
from quotemill.operators.supply import upsample_to_monthly
from quotemill.plans import loading, staging, tables, validation
from quotemill.plans.feed_audit import run_feed_audit
from quotemill.plans.quality_log import audit_quality
from quotemill.plans.run import Run, replace_tables
from quotemill.queries.market import MarketData
from quotemill.sources.feeds import parse_records
from quotemill.sources.warehouse import Warehouse


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines with their location and reason so suppliers can resend them."""
    files = MarketData(spark, data_dir).table("landed_files")
    rejected_lines = loading.quarantine(Run(Warehouse(spark)), parse_records(files))
    return rejected_lines.select("file_name", "line_no", "feed", "reason", "line_text")


def dq_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks on each symbol's raw rows and log the results."""
    check_results = audit_quality(
        Run(Warehouse(spark)), MarketData(spark, data_dir).raw_bars
    )
    return check_results.select(*quality.FINDING_COLUMNS)


def profile_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a profile of each symbol's raw rows before cleaning."""
    profile = profiling.profile_raw_bars(MarketData(spark, data_dir).raw_bars)
    return Warehouse(spark).replace(tables.RAW_PROFILE, profile)


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct symbols, files and bars per load month."""
    return profiling.profile_loads(MarketData(spark, data_dir).raw_bars)


def _store_bar_layers(market: MarketData) -> Run:
    """Write the raw, staging and fact tables to a new warehouse and return the run."""
    run = Run(Warehouse(market.spark))
    loading.import_history(run, tables.RAW_BARS, market.raw_bars)
    staging.rebuild_staging(run.warehouse, run.warehouse.read(tables.RAW_BARS))
    staging.rebuild_fact(run.warehouse, date_dimension(market.spark))
    return run


def validate_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, staging and fact layers and reconcile their row counts per symbol."""
    return validation.validate_stored_layers(
        _store_bar_layers(MarketData(spark, data_dir)).warehouse
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, staging, clean and fact tables and return their row counts."""
    market = MarketData(spark, data_dir)
    run = _store_bar_layers(market)
    loading.import_history(run, tables.RAW_MACRO, market.table("raw_macro"))
    loading.import_history(run, tables.SHEET_LINES, market.table("quote_sheets"))
    base_tables = {
        tables.CLOSES: market.closes,
        tables.OBSERVATIONS: market.observations,
        tables.ANNUAL_SUPPLY: market.annual_supply,
        tables.SHEET_DAYS: market.sheet_days,
        tables.EXPORT_LINES: market.export_lines.drop("header"),
        tables.EVENTS: market.table("market_events"),
    }
    closes, observations, annual_supply, sheet_days, *_ = replace_tables(
        run.warehouse, base_tables
    )
    derived_tables = {
        tables.MONTHLY_PRICES: resampling.monthly_price_stats(closes),
        tables.MONTHLY_MACRO: resampling.monthly_macro_stats(observations),
        tables.MONTHLY_SUPPLY: upsample_to_monthly(annual_supply),
        tables.QUOTES: sheets.unpivot_quotes(sheet_days),
    }
    replace_tables(run.warehouse, derived_tables)
    return validation.count_stored_table_rows(run.warehouse)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the rows kept, dropped and flagged while cleaning each dataset."""
    market = MarketData(spark, data_dir)
    report = profiling.cleaning_report(
        raw_bars=market.raw_bars,
        closes=flag_outliers(market.closes),
        raw_macro=market.table("raw_macro"),
        observations=market.observation_dates,
        export_files=market.table("supply_exports"),
        export_lines=market.export_lines,
        supply=market.monthly_supply,
    )
    return Warehouse(spark).replace(tables.CLEANING_REPORT, report)


def bar_audit_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged bars with a high below the open or close, a weekend date, or a preceding gap."""
    bars = MarketData(spark, data_dir).bars("open_price", "high_price", "close_price")
    return quality.bar_audit_findings(bars)


def sheet_quotes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the cleaned and repaired quote sheets to one row per series and day."""
    return sheets.unpivot_quotes(MarketData(spark, data_dir).sheet_days)


def quote_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and missing-value rate of each quote series after repair."""
    quotes = sheet_quotes_long(spark, data_dir)
    return profiling.compute_series_coverage(
        quotes, ["symbol", "series"], "quote_date", "quote_value"
    )


def sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's empty cells, duplicate lines and trend flag accuracy."""
    market = MarketData(spark, data_dir)
    return sheets.sheet_audit(market.table("quote_sheets"), market.sheet_days)


def stale_quote_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every quote column for invalid values and stale (unchanged) quotes."""
    return sheets.stale_quote_scan(MarketData(spark, data_dir).sheet_days)


def describe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every close and quote series."""
    market = MarketData(spark, data_dir)
    return sheets.describe_quotes(
        market.bars("close_price"), sheets.unpivot_quotes(market.sheet_days)
    )


def cross_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the oil fund quotes in leg a's sheet track leg b's closes."""
    market = MarketData(spark, data_dir)
    return sheets.cross_source_agreement(
        market.table("quote_sheets"),
        market.sheet_days,
        market.bars("close_price"),
        market.pairs,
    )


def feed_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feed audit and return one scorecard row per symbol."""
    market = MarketData(spark, data_dir)
    quote_sheets = market.table("quote_sheets")
    return run_feed_audit(
        Warehouse(spark), market.raw_bars, quote_sheets, market.pairs
    ).scorecard()


def latest_run_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged step of the most recent run."""
    return runs.get_latest_run_steps(MarketData(spark, data_dir).table("run_log"))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged run as healthy, warning or failed."""
    return runs.run_health(MarketData(spark, data_dir).table("run_log"))
