"""Per-symbol price, volume and risk reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import indicators, resampling, risk, summaries, volume
from quotemill.queries.market import MarketData
from quotemill.sources.warehouse import publish


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time high, low, mean and dispersion of each symbol's close."""
    return summaries.price_summary(MarketData(spark, data_dir).bars("close_price"))


def extreme_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every date on which a symbol closed at its all-time high or low."""
    return summaries.extreme_dates(MarketData(spark, data_dir).bars("close_price"))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, volume and trading days per symbol and month."""
    return summaries.monthly_summary(
        MarketData(spark, data_dir).bars("close_price", "trade_volume")
    )


def quarterly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and range of the close per quarter, flagging the crash years."""
    return summaries.quarterly_summary(MarketData(spark, data_dir).bars("close_price"))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's annual performance summary."""
    bars = MarketData(spark, data_dir).bars("close_price", "trade_volume")
    return publish("annual_summary", summaries.annual_summary(bars))


def year_end_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's year-over-year return from year-end closes."""
    return summaries.year_end_returns(MarketData(spark, data_dir).bars("close_price"))


def return_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical return by calendar month."""
    return summaries.return_seasonality(MarketData(spark, data_dir).bars("close_price"))


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's 15 largest intraday moves exceeding 2%."""
    return indicators.largest_moves(
        indicators.with_day_over_day(MarketData(spark, data_dir).moves())
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when the 7-bar moving average crosses the 30-bar moving average."""
    bars = MarketData(spark, data_dir).bars("close_price")
    return indicators.ma_crossovers(bars)


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown of each close from its running maximum."""
    return indicators.compute_drawdowns(MarketData(spark, data_dir).bars("close_price"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with unusually high or low volume."""
    return volume.volume_anomalies(MarketData(spark, data_dir).moves("trade_volume"))


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top ten days by volume among its high-volume anomalies."""
    return volume.top_volume_days(MarketData(spark, data_dir).moves("trade_volume"))


def smoothed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 21-bar moving average of volume alongside the close."""
    return volume.smoothed_volume(
        MarketData(spark, data_dir).bars("close_price", "trade_volume")
    )


def crash_volume_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean volume before and during the 2014 crash."""
    return volume.volume_shift(MarketData(spark, data_dir).bars("trade_volume"))


def volume_bucket_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of price moves on the top 5% of days by volume with all other days."""
    return volume.volume_bucket_moves(MarketData(spark, data_dir).moves("trade_volume"))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, frequency of large moves and maximum drawdown."""
    return risk.risk_profile(MarketData(spark, data_dir).moves())


def yearly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and annualized volatility per symbol and year."""
    return risk.yearly_volatility(MarketData(spark, data_dir).moves())


def volatility_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether high-volatility days tend to follow one another."""
    return risk.volatility_clustering(MarketData(spark, data_dir).moves())


def volatility_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each symbol's intra-month volatility."""
    return resampling.compute_volatility_box_stats(
        MarketData(spark, data_dir).monthly_prices
    )


def dollar_level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol's price level is negatively correlated with the dollar index."""
    return risk.level_correlation(
        MarketData(spark, data_dir).bars("close_price", "usd_index")
    )


def dollar_link_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently daily returns move inversely to the dollar over rolling six-month windows."""
    return risk.link_stability(
        MarketData(spark, data_dir).bars("close_price", "usd_index")
    )


def safe_haven_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each symbol rises on the S&P 500's worst 5% of days."""
    return risk.safe_haven_test(MarketData(spark, data_dir).moves("sp500_index"))


def approx_move_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and tail quantiles of all symbols' daily moves per year."""
    return risk.move_quantiles(MarketData(spark, data_dir).moves())
