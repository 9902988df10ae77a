"""Queries that build the staging, fact and clean layers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.expressions import column_map, literal, aliased_columns
from quotemill.operators import calendar, cleaning, indicators, resampling
from quotemill.operators.merging import compute_snapshot_drift
from quotemill.plans import staging, tables
from quotemill.queries.market import MarketData
from quotemill.schemas import BAR_COLUMNS, LINEAGE_COLUMNS, PRICE_COLUMNS
from quotemill.sources.warehouse import Warehouse

# Rows loaded before this time form the initial load; the rest are incremental changes.
INITIAL_LOAD_END = datetime(2015, 1, 1)


def type_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw bars to typed columns, using null for unparseable values."""
    return cleaning.parse_bars(MarketData(spark, data_dir).raw_bars)


def stage_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table (one valid bar per symbol and day) and its counts per symbol."""
    warehouse = Warehouse(spark)
    staged_bars = staging.rebuild_staging(
        warehouse, MarketData(spark, data_dir).raw_bars
    )
    staging.report_staging_counts(warehouse)
    return staged_bars.select(*BAR_COLUMNS)


def staging_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Return staged bars as of ``cutoff``, by default five minutes before the latest load."""
    raw_as_of = cleaning.filter_as_of(MarketData(spark, data_dir).raw_bars, cutoff)
    return cleaning.stage_bars(
        raw_as_of, (*PRICE_COLUMNS, "trade_volume", *LINEAGE_COLUMNS)
    )


def merge_late_loads(
    spark: SparkSession, data_dir: str, since: datetime = INITIAL_LOAD_END
) -> DataFrame:
    """Stage loads before ``since``, upsert the rest, and return each bar with its merge action."""
    raw_bars = MarketData(spark, data_dir).raw_bars
    warehouse = Warehouse(spark)
    staging.rebuild_staging(warehouse, raw_bars.filter(f"loaded_at < {literal(since)}"))
    staging.merge_into_staging(
        warehouse, raw_bars.filter(f"loaded_at >= {literal(since)}")
    )
    action_columns = aliased_columns(merge_action="coalesce(merge_action, 'KEPT')")
    return warehouse.read(tables.STAGED_BARS).select(*BAR_COLUMNS, *action_columns)


def staging_snapshot_drift(
    spark: SparkSession, data_dir: str, copied_at: datetime = INITIAL_LOAD_END
) -> DataFrame:
    """Snapshot staging as of ``copied_at``, rebuild the original, and report drift per symbol."""
    raw_bars = MarketData(spark, data_dir).raw_bars
    warehouse = Warehouse(spark)
    staging.rebuild_staging(
        warehouse, raw_bars.filter(f"loaded_at < {literal(copied_at)}")
    )
    snapshot = staging.copy_staging(warehouse)
    return compute_snapshot_drift(
        staging.rebuild_staging(warehouse, raw_bars), snapshot
    )


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: bars with calendar columns, changes, moving averages and volatility."""
    bars = cleaning.stage_bars(MarketData(spark, data_dir).raw_bars, by_month=True)
    fact = indicators.daily_fact(bars, calendar.date_dimension(spark))
    return staging.store_fact(Warehouse(spark), fact)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with the number of symbols traded each day."""
    date_dim = Warehouse(spark).replace(
        tables.DATE_DIMENSION, calendar.date_dimension(spark)
    )
    return calendar.trading_calendar(date_dim, MarketData(spark, data_dir).bars())


def clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one close per symbol and day with an outlier flag; return closes as decimals."""
    closes = cleaning.flag_outliers(
        cleaning.clean_closes(MarketData(spark, data_dir).raw_bars)
    )
    stored_closes = Warehouse(spark).replace(tables.CLOSES, closes)
    return stored_closes.withColumns(
        column_map(close_price="CAST(close_price AS DECIMAL(14, 4))")
    )


def clean_macro_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest parseable revision per macro series and date, cast to decimal."""
    observations = MarketData(spark, data_dir).observations
    return observations.withColumns(
        column_map(obs_value="CAST(obs_value AS DECIMAL(14, 4))")
    )


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean close, relative volatility and total volume per symbol and month."""
    raw_bars = MarketData(spark, data_dir).raw_bars
    closes = cleaning.clean_closes(raw_bars, ["close_price", "trade_volume"])
    metric_columns = ("trading_days", "avg_close", "volatility", "total_volume")
    return resampling.monthly_price_stats(closes).select(
        "symbol", "month_start", *metric_columns
    )


def monthly_macro_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every macro series resampled to monthly frequency."""
    return Warehouse(spark).replace(
        tables.MONTHLY_MACRO, MarketData(spark, data_dir).monthly_macro
    )
