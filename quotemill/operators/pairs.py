"""Daily comparisons of the two legs of each pair.

``pairs`` has one row per comparison: ``pair_id``, ``symbol_a`` and ``symbol_b``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.exact import (
    round_mean_price,
    round_mean_volume,
    round_ratio,
    round_statistic,
    to_ticks,
)
from quotemill.functions.expressions import (
    column_map,
    label,
    aliased_columns,
    ordered_window,
    explode_structs,
    struct,
)
from quotemill.functions.statistics import (
    TRADING_DAYS_PER_YEAR,
    correlation,
    correlation_swing,
    round_for_comparison,
)
from quotemill.operators.calendar import with_calendar
from quotemill.operators.ranking import get_top_rows
from quotemill.operators.rolling import correlate_returns
from quotemill.operators.spreading import fan_out_join, repartition_by_key

PAIR_DAY_KEY = ("pair_id", "trade_date")
PAIR_DAY_WINDOW = ordered_window(*PAIR_DAY_KEY)

# A pair has at most a row or two per day, so this bounds task size for any number of pairs.
PAIRS_PER_TASK = 256

# Inclusive year ranges before and during the price slump.
ERAS = ((2011, 2013), (2014, 2016))

_CHART_VALUES = {
    "close": "close_price",
    "ma30": "ma30_close",
    "pct_change": "pct_change",
}
_CHART_COLUMNS = [f"{leg}_{name}" for name in _CHART_VALUES for leg in "ab"]
_CLOSE_RATIO = round_ratio(to_ticks("a_close"), to_ticks("b_close"), 2)


def repartition_by_pair(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Repartition daily rows by ``pair_id``. Triggers a count of ``pairs`` to size the tasks."""
    return repartition_by_key(
        days, "pair_id", tasks=math.ceil(pairs.count() / PAIRS_PER_TASK)
    )


def as_leg(rows: DataFrame, leg: str, **values: str) -> DataFrame:
    """Project daily rows as leg ``a`` or ``b``, aliasing each value to ``<leg>_<keyword>``."""
    columns = {f"{leg}_{name}": value for name, value in values.items()}
    return rows.select(
        "trade_date", *aliased_columns(**{f"symbol_{leg}": "symbol"}, **columns)
    )


def join_legs(
    leg_a: DataFrame, leg_b: DataFrame, pairs: DataFrame, how: str
) -> DataFrame:
    """Join leg b to each pair and row of ``leg_a``, which should be the smaller side.

    Leg b is joined on symbol and date, which avoids skew when many pairs share a symbol.
    """
    pair_symbols_df = pairs.select("pair_id", "symbol_a", "symbol_b")
    pair_days_df = fan_out_join(leg_a, pair_symbols_df, ["symbol_a"], "trade_date")
    return pair_days_df.join(leg_b, ["trade_date", "symbol_b"], how).drop(
        "symbol_a", "symbol_b"
    )


def pair_days(
    rows: DataFrame, pairs: DataFrame, how: str, combine: str = "max", **values: str
) -> DataFrame:
    """Pivot the ``values`` of both legs into ``a_<keyword>`` and ``b_<keyword>`` columns.

    Returns one row per pair and date present in leg a (``left``) or in both legs (``inner``). The
    input is scanned once and the output is partitioned by pair, so downstream steps need no
    further shuffle. Multiple values for a leg and date are aggregated with the ``combine`` function.
    """
    legs = explode_structs(
        struct(is_a=str(leg == "a"), symbol=f"symbol_{leg}") for leg in "ab"
    )
    pivot_exprs = {
        f"{leg}_{name}": f"{combine}(if({condition}, {value}, NULL))"
        for name, value in values.items()
        for leg, condition in {"a": "is_a", "b": "NOT is_a"}.items()
    }
    joined_df = fan_out_join(
        rows, pairs.select("pair_id", legs), ["symbol"], "trade_date"
    )
    return (
        repartition_by_pair(joined_df, pairs)
        .groupBy(*PAIR_DAY_KEY)
        .agg(
            *aliased_columns(
                has_a="bool_or(is_a)", has_b="bool_or(NOT is_a)", **pivot_exprs
            )
        )
        .filter({"left": "has_a", "inner": "has_a AND has_b"}[how])
        .select(*PAIR_DAY_KEY, *pivot_exprs)
    )


def daily_pair_view(
    fact_df: DataFrame, pairs: DataFrame, date_dim: DataFrame
) -> DataFrame:
    """Return both legs' close, 30-bar average, percent change and price ratio on leg a's dates."""
    period_columns = ("year", "year_month")
    pair_days_df = with_calendar(
        pair_days(fact_df, pairs, "left", **_CHART_VALUES), date_dim, period_columns
    )
    return pair_days_df.select(
        *PAIR_DAY_KEY,
        *period_columns,
        *_CHART_COLUMNS,
        *aliased_columns(close_ratio=_CLOSE_RATIO),
    )


def get_recent_pair_days(
    fact_df: DataFrame, pairs: DataFrame, num_days: int = 90
) -> DataFrame:
    """Return the latest ``num_days`` days of ``daily_pair_view``, filtering before the join."""
    recent_df = get_top_rows(fact_df, "symbol", "trade_date DESC", num_days, "recency")
    leg_a = as_leg(recent_df, "a", recency="recency", **_CHART_VALUES)
    return join_legs(
        leg_a, as_leg(fact_df, "b", **_CHART_VALUES), pairs, "left"
    ).select(
        *PAIR_DAY_KEY,
        *aliased_columns(recency="a_recency"),
        *_CHART_COLUMNS,
        *aliased_columns(close_ratio=_CLOSE_RATIO),
    )


def compare_pairs_by_year(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute both legs' mean price and volume per year, using only leg a's trading days."""
    return (
        pair_days(bars, pairs, "left", close="close_price", volume="trade_volume")
        .groupBy("pair_id", *aliased_columns(year="year(trade_date)"))
        .agg(
            *aliased_columns(
                a_avg_price=round_mean_price("a_close", 2),
                b_avg_price=round_mean_price("b_close", 2),
                a_avg_volume=round_mean_volume("a_volume"),
                b_avg_volume=round_mean_volume("b_volume"),
            )
        )
    )


def yearly_pair_correlation(fact_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute price and daily return correlations per pair and year, and classify the latter."""
    relationship = label(
        (f"{round_for_comparison('moves')} > 0.5", "STRONG POSITIVE"),
        (f"{round_for_comparison('moves')} > 0.2", "MODERATE POSITIVE"),
        (f"{round_for_comparison('moves')} < -0.2", "NEGATIVE"),
        otherwise="WEAK / NONE",
    )
    return (
        pair_days(fact_df, pairs, "inner", close="close_price", move="pct_change")
        .groupBy("pair_id", *aliased_columns(year="year(trade_date)"))
        .agg(
            *aliased_columns(
                paired_days="count(*)",
                levels=correlation("a_close", "b_close"),
                moves=correlation("a_move", "b_move"),
            )
        )
        .select(
            "pair_id",
            "year",
            "paired_days",
            *aliased_columns(
                price_correlation=round_statistic("levels", 3),
                return_correlation=round_statistic("moves", 3),
                relationship=relationship,
            ),
        )
    )


def era_correlation(
    bars: DataFrame, pairs: DataFrame, eras: Sequence[tuple[int, int]] = ERAS
) -> DataFrame:
    """Compute the correlation of closes per inclusive year range, and over all ``other`` days."""
    era_cases = [
        (f"year(trade_date) BETWEEN {start} AND {end}", f"{start}-{end}")
        for start, end in eras
    ]
    return (
        pair_days(bars, pairs, "inner", close="close_price")
        .groupBy("pair_id", *aliased_columns(era=label(*era_cases, otherwise="other")))
        .agg(
            *aliased_columns(
                paired_days="count(*)", correlation=correlation("a_close", "b_close")
            )
        )
        .withColumns(column_map(correlation=round_statistic("correlation", 3)))
    )


def rolling_return_correlation(
    bars: DataFrame, pairs: DataFrame, size: int = TRADING_DAYS_PER_YEAR // 2
) -> DataFrame:
    """Compute the correlation of the last ``size`` close-to-close returns, for full windows only.

    The legs are aligned by date first, so both returns always span the same days.
    """
    closes_df = pair_days(bars, pairs, "inner", close="close_price")
    return correlate_returns(closes_df, "pair_id", "a_close", "b_close", size)


def summarize_rolling_correlation(rolling_df: DataFrame) -> DataFrame:
    """Summarize the range of each pair's rolling correlation and how often it is negative."""
    return rolling_df.groupBy("pair_id").agg(
        *aliased_columns(**correlation_swing("correlation"))
    )
