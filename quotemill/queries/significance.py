"""Hypothesis tests on each pair's monthly and annual returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import hypotheses
from quotemill.operators.inference import fit_regression_band
from quotemill.operators.panel import PAIR_MONTH_KEY
from quotemill.plans.monthly import score_hypotheses
from quotemill.plans.run import Run
from quotemill.queries.market import MarketData
from quotemill.sources.warehouse import Warehouse


def _run_single_test(
    market: MarketData, hypothesis: hypotheses.Hypothesis
) -> DataFrame:
    input_df = market.annual_panel if hypothesis.grain == "annual" else market.signals
    results = hypotheses.run_tests(
        market.pairs, [hypothesis], **{hypothesis.grain: input_df}
    )
    return results.drop("hypothesis_id")


def dollar_direction_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether leg a's return differs between months when the dollar fell and other months."""
    return _run_single_test(MarketData(spark, data_dir), hypotheses.DOLLAR_DIRECTION)


def inflation_split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether leg a's return differs between high- and low-inflation months."""
    return _run_single_test(MarketData(spark, data_dir), hypotheses.INFLATION_LEVEL)


def supply_split_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether leg b's return differs between years of falling and rising production."""
    return _run_single_test(MarketData(spark, data_dir), hypotheses.SUPPLY_DIRECTION)


def stress_regime_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether leg a's return differs between high- and low-stress months."""
    return _run_single_test(MarketData(spark, data_dir), hypotheses.STRESS_REGIME)


def macro_slope_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the regression slopes of leg a's return on VIX changes and on DXY changes."""
    market = MarketData(spark, data_dir)
    slope_hypotheses = [hypotheses.STRESS_SLOPE, hypotheses.DOLLAR_SLOPE]
    return hypotheses.run_tests(
        market.pairs, slope_hypotheses, monthly=market.signals
    ).drop("n_b")


def hypothesis_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results and statistical power of all six tests for each pair."""
    market = MarketData(spark, data_dir)
    run = Run(Warehouse(spark))
    scorecard = score_hypotheses(run, market.pairs, market.signals, market.annual_panel)
    return scorecard.drop("hypothesis", "test", "group_a", "group_b")


def welch_student_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the inflation and supply tests with p-values that are valid for small samples."""
    market = MarketData(spark, data_dir)
    return hypotheses.run_small_sample_tests(
        market.pairs, monthly=market.signals, annual=market.annual_panel
    )


def return_link_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the monthly returns of each pair's legs are linearly correlated."""
    market = MarketData(spark, data_dir)
    return hypotheses.run_return_correlation_test(market.pairs, market.leg_returns)


def inflation_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress leg a's return on inflation per pair and return the fit with its standard error."""
    x, y = "inflation_yoy_pct", "a_return_pct"
    return fit_regression_band(
        MarketData(spark, data_dir).signals.select(*PAIR_MONTH_KEY, x, y),
        "pair_id",
        y,
        x,
    )
