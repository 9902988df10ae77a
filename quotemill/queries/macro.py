"""Queries for each pair's monthly panel, market signals and downstream reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import hypotheses, panel, reports
from quotemill.plans import monthly, tables
from quotemill.plans.run import Run
from quotemill.queries.layers import monthly_price_stats
from quotemill.queries.market import MarketData
from quotemill.sources.warehouse import Warehouse, publish


def pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pair's prices, DXY and VIX cover the same months."""
    market = MarketData(spark, data_dir)
    return panel.pair_overlap(
        market.pairs, market.close_dates, market.observation_dates
    )


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel of both legs, macro series and production per pair and month."""
    market = MarketData(spark, data_dir)
    prices = monthly_price_stats(spark, data_dir)
    return monthly.build_panel(
        Run(Warehouse(spark)),
        market.pairs,
        prices,
        market.monthly_macro,
        market.monthly_supply,
    )


def market_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each pair's monthly returns, macro changes, regime and rolling correlations."""
    signals = MarketData(spark, data_dir).signals
    level_columns = ("a_avg", "b_avg", "dxy", "cpi", "vix", "in_overlap_window")
    return publish(
        "market_signals",
        signals.select(*panel.PAIR_MONTH_KEY, *level_columns, *panel.SIGNAL_COLUMNS),
    )


def volatility_regime_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both legs' mean monthly returns in the low, medium and high volatility regimes."""
    profile = panel.compute_regime_profile(MarketData(spark, data_dir).macro_panel)
    return Warehouse(spark).replace(tables.REGIME_PROFILE, profile)


def correlation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's 12-month rolling correlation variability and full-period correlations."""
    return panel.correlation_stability(MarketData(spark, data_dir).leg_returns)


def rolling_level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair's monthly mean prices over every complete 12-month rolling window."""
    return panel.rolling_level_correlation(MarketData(spark, data_dir).leg_returns)


def monthly_return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each leg's monthly returns into 25 bins, using the same range for both legs."""
    market = MarketData(spark, data_dir)
    return panel.monthly_return_histogram(market.leg_returns, market.pairs)


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write recommendations based on each pair's hypothesis test results."""
    market = MarketData(spark, data_dir)
    scorecard = hypotheses.scorecard(market.pairs, market.signals, market.annual_panel)
    return monthly.generate_recommendations(
        Run(Warehouse(spark)), scorecard, market.table("advice_rules")
    )


def executive_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a 14-line brief per pair: period, latest metrics, findings and recommendations."""
    market = MarketData(spark, data_dir)
    scorecard = hypotheses.scorecard(market.pairs, market.signals, market.annual_panel)
    recommendations_df = reports.build_recommendations(
        scorecard, market.table("advice_rules")
    )
    return publish(
        "executive_brief",
        reports.executive_brief(market.pairs, market.signals, recommendations_df),
    )


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset for the monthly dashboard."""
    market = MarketData(spark, data_dir)
    panel_df = panel.monthly_panel(
        market.pairs, market.monthly_prices, market.monthly_macro, market.monthly_supply
    )
    dashboard_df = reports.executive_dashboard(
        panel.market_signals(panel_df), market.table("market_events")
    )
    return publish("executive_dashboard", dashboard_df)
