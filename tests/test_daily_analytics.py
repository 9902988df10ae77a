"""Tests for per-symbol indicators, summaries and risk metrics against hand-computed values."""

from quotemill.operators import calendar, indicators
from quotemill.operators.cleaning import stage_bars
from tests.support import (
    closes,
    day,
    make_df,
    make_raw_bar,
    raw_bars,
    collect_sorted_tuples,
)

MOVES_SCHEMA = (
    "symbol STRING, trade_date DATE, close_price DOUBLE, trade_volume BIGINT, "
    "pct_change DOUBLE, sp500_index DOUBLE"
)


def column(df, column_name):
    return [value for _, value in collect_sorted_tuples(df, "trade_date", column_name)]


def test_moving_averages_use_partial_windows_at_series_start(spark):
    averages_df = indicators.with_moving_averages(
        closes(spark, A=[10, None, 20, 30]), [2, 7]
    )
    assert column(averages_df, "ma7_close") == [10, 15, 20]
    assert column(averages_df, "ma2_close") == [10, 15, 25]


def test_daily_range_and_pct_change(spark):
    schema = (
        "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE"
    )
    bars_df = make_df(
        spark, schema, [(100.0, 103.005, 99.0, 102.0), (0.0, 2.0, 1.0, 1.0)]
    )
    metrics_df = indicators.with_daily_range(indicators.with_pct_change(bars_df))
    assert collect_sorted_tuples(metrics_df, "daily_range", "pct_change") == [
        (1.0, None),
        (4.01, 2.0),
    ]


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    bars_df = closes(
        spark, JUMP=[10] * 7 + [20, 20], FLAT=[33.3333] * 100, DROP=[0.3] * 7 + [0.1]
    )
    crossovers_df = indicators.ma_crossovers(indicators.with_moving_averages(bars_df))
    assert collect_sorted_tuples(crossovers_df, "symbol", "trade_date", "signal") == [
        ("DROP", day(7), "DEATH_CROSS (bearish)"),
        ("JUMP", day(7), "GOLDEN_CROSS (bullish)"),
    ]


def test_changed_bar_recomputes_facts_over_longest_moving_average_window(spark):
    bars_df = stage_bars(
        raw_bars(spark, [make_raw_bar(day(2 * n), 10 + n) for n in range(200)])
    )
    keys = [("GOLD", day(20)), ("GOLD", day(396))]
    changed_keys_df = make_df(spark, "symbol STRING, trade_date DATE", keys)
    facts_df = indicators.compute_changed_facts(
        bars_df, changed_keys_df, calendar.date_dimension(spark)
    )
    assert column(facts_df, "close_price") == [
        10 + n for n in (*range(10, 100), 198, 199)
    ]


def test_drawdown_is_measured_from_running_peak(spark):
    drawdown_df = indicators.compute_drawdowns(closes(spark, A=[100, 120, 90, 130]))
    assert column(drawdown_df, "drawdown_pct") == [0, 0, -25, 0]


def test_calendar_join_preserves_rows_outside_date_dimension(spark):
    date_dim_df = calendar.date_dimension(spark, day(1), day(5))
    enriched_df = calendar.with_calendar(
        closes(spark, A=[1, 1, None, None, None, 1]), date_dim_df
    )
    assert column(enriched_df, "is_weekday") == [None, True, False]
    assert column(enriched_df, "year_quarter") == [None, "2015-Q1", "2015-Q1"]
