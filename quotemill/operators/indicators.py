"""Per-bar indicators and the daily fact table.

Windows count bars, not calendar days. All of them are partitioned by symbol and ordered by
date, so any combination of these operators costs one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.exact import (
    TICKS_PER_UNIT,
    price_difference,
    round_price,
    round_ratio,
    round_return_pct,
    to_ticks,
)
from quotemill.functions.expressions import (
    column_map,
    label,
    aliased_columns,
    ordered_window,
    trailing_window,
)
from quotemill.operators.calendar import FACT_CALENDAR_COLUMNS, with_calendar
from quotemill.operators.ranking import get_top_rows
from quotemill.operators.spreading import repartition_by_key
from quotemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, FACT_INDICATORS

DAILY_WINDOW = ordered_window(*BAR_KEY)
PREVIOUS_CLOSE = f"lag(close_price) {DAILY_WINDOW}"
RUNNING_PEAK = f"max(close_price) {trailing_window(*BAR_KEY)}"

MOVING_AVERAGE_SIZES = (7, 30, 90)
FACT_COLUMNS = (*BAR_KEY, *FACT_CALENDAR_COLUMNS, *BAR_VALUE_COLUMNS, *FACT_INDICATORS)


def with_pct_change(bars: DataFrame) -> DataFrame:
    """Add ``pct_change``: the percent change from open to close, rounded to four decimals."""
    return bars.withColumns(
        column_map(pct_change=round_return_pct("close_price", "open_price", 4))
    )


def with_daily_range(bars: DataFrame) -> DataFrame:
    """Add ``daily_range``: high minus low, rounded to two decimals."""
    price_range = price_difference("high_price", "low_price")
    return bars.withColumns(column_map(daily_range=round_price(price_range, 2)))


def with_day_over_day(bars: DataFrame) -> DataFrame:
    """Add ``prev_day_close`` and the day-over-day ``dod_change``; both are null on the first bar."""
    return bars.withColumns(column_map(prev_day_close=PREVIOUS_CLOSE)).withColumns(
        column_map(dod_change=price_difference("close_price", "prev_day_close"))
    )


def with_rolling_volatility(bars: DataFrame, size: int = 7) -> DataFrame:
    """Add ``volatility_<size>d``: the sample standard deviation of the last ``size`` closes."""
    stddev = f"stddev_samp({to_ticks('close_price')}) {trailing_window(*BAR_KEY, size)} / {TICKS_PER_UNIT}"
    return bars.withColumns(column_map(**{f"volatility_{size}d": stddev}))


def _with_window_totals(bars: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Add ``_ticks<size>`` and ``_bars<size>``: the rolling sum and count of closes.

    Spark recomputes a sliding frame for every row. Subtracting two running totals costs the
    same for any window size, and is exact in integer ticks.
    """
    running_totals = column_map(
        _total=f"sum(CAST({to_ticks('close_price')} AS BIGINT)) {trailing_window(*BAR_KEY)}",
        _bars=f"row_number() {DAILY_WINDOW}",
    )
    sums = {
        f"_ticks{size}": f"_total - lag(_total, {size}, 0) {DAILY_WINDOW}"
        for size in sizes
    }
    counts = {f"_bars{size}": f"least(_bars, {size})" for size in sizes}
    return bars.withColumns(running_totals).withColumns(column_map(**sums, **counts))


def with_moving_averages(
    bars: DataFrame, sizes: Sequence[int] = MOVING_AVERAGE_SIZES
) -> DataFrame:
    """Add ``ma<size>_close`` for each size, using partial windows at the start of a series."""
    averages = {
        f"ma{n}_close": f"_ticks{n} / (_bars{n} * {TICKS_PER_UNIT})" for n in sizes
    }
    passthrough_columns = [name for name in bars.columns if name not in averages]
    return _with_window_totals(bars, sizes).select(
        *passthrough_columns, *aliased_columns(**averages)
    )


def _enrich_bars(bars: DataFrame, date_dim: DataFrame) -> DataFrame:
    return (
        bars.transform(with_rolling_volatility)
        .transform(with_day_over_day)
        .transform(with_moving_averages)
        .transform(with_daily_range)
        .transform(with_pct_change)
        .transform(with_calendar, date_dim)
    )


def daily_fact(bars: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Enrich staged bars with calendar columns and all indicators, dropping lineage columns."""
    partitioned_df = repartition_by_key(
        bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS), "symbol"
    )
    return _enrich_bars(partitioned_df, date_dim).select(*FACT_COLUMNS)


def compute_changed_facts(
    bars: DataFrame, changed_bars: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Return the ``daily_fact`` rows whose windows include any of the ``changed_bars``."""
    change_flags_df = changed_bars.select(*BAR_KEY, *aliased_columns(_changed="true"))
    change_counts_df = bars.join(change_flags_df, list(BAR_KEY), "left").withColumns(
        column_map(_changes=f"count(_changed) {trailing_window(*BAR_KEY)}")
    )
    is_affected = (
        f"_changes > lag(_changes, {max(MOVING_AVERAGE_SIZES)}, 0) {DAILY_WINDOW}"
    )
    fact_df = _enrich_bars(change_counts_df, date_dim).withColumns(
        column_map(_in_reach=is_affected)
    )
    return fact_df.filter("_in_reach").select(*FACT_COLUMNS)


def ma_crossovers(
    bars: DataFrame, fast_size: int = 7, slow_size: int = 30
) -> DataFrame:
    """Return bars where the fast moving average of the close crosses above or below the slow one."""
    ma_diff_sign = f"signum(_ticks{fast_size} * _bars{slow_size} - _ticks{slow_size} * _bars{fast_size})"
    signal = label(
        ("side > 0 AND side_before <= 0", "GOLDEN_CROSS (bullish)"),
        ("side < 0 AND side_before >= 0", "DEATH_CROSS (bearish)"),
    )
    averages = {
        f"ma{size}": round_ratio(f"_ticks{size}", f"_bars{size} * {TICKS_PER_UNIT}", 2)
        for size in (fast_size, slow_size)
    }
    return (
        _with_window_totals(bars, (fast_size, slow_size))
        .withColumns(
            column_map(
                side=ma_diff_sign, side_before=f"lag({ma_diff_sign}) {DAILY_WINDOW}"
            )
        )
        .select(*BAR_KEY, "close_price", *aliased_columns(**averages, signal=signal))
        .filter("signal IS NOT NULL")
    )


def compute_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each close's percent drawdown from the running peak."""
    return bars.select(
        *BAR_KEY, "close_price", *aliased_columns(running_peak=RUNNING_PEAK)
    ).withColumns(
        column_map(drawdown_pct=round_return_pct("close_price", "running_peak", 2))
    )


def largest_moves(
    fact_df: DataFrame, top_n: int = 15, threshold_pct: float = 2.0
) -> DataFrame:
    """Return each symbol's largest absolute open-to-close moves above ``threshold_pct``.

    Ties are broken by earliest date.
    """
    moves_df = fact_df.filter(f"abs(pct_change) > {threshold_pct}")
    ranked_df = get_top_rows(
        moves_df, "symbol", "abs(pct_change) DESC, trade_date", top_n, "move_rank"
    )
    metric_columns = ("close_price", "prev_day_close", "dod_change", "pct_change")
    return ranked_df.select("symbol", "move_rank", "trade_date", *metric_columns)
