"""The monthly cross-asset panel of each pair, and the signals derived from it.

A pair references six series: two legs, a dollar index, a stress index, consumer prices and a
supply file. Rather than chain six joins, all monthly series are unioned into one long-format
table, joined once to the series names that the pairs reference, and pivoted. The result is
partitioned by pair, and every downstream window and test reuses that partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.dates import month_start
from quotemill.functions.exact import (
    TICKS_PER_UNIT,
    price_difference,
    return_pct,
    round_statistic,
    to_ticks,
)
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    label,
    literal,
    aliased_columns,
    ordered_window,
    explode_structs,
    struct,
    trailing_window,
)
from quotemill.functions.statistics import (
    NOISE_TOLERANCE,
    change_pct,
    correlation,
    correlation_swing,
    pearson,
    rolling_moments,
)
from quotemill.operators.baskets import return_histogram
from quotemill.operators.pairs import pair_days
from quotemill.operators.profiling import count_rows_by_key
from quotemill.operators.spreading import fan_out_join, repartition_by_key
from quotemill.operators.supply import ANNUAL_GRANULARITY

PAIR_MONTH_KEY = ("pair_id", "month_start")
MONTHS_PER_YEAR = 12

# A pair has at most six rows per month, so this bounds task size for any number of pairs.
PANELS_PER_TASK = 1024

# The columns that ``market_signals`` adds to the panel.
SIGNAL_COLUMNS = (
    "a_return_pct",
    "b_return_pct",
    "dxy_change_pct",
    "vix_change",
    "inflation_yoy_pct",
    "vix_regime",
    "corr_ab_12m",
    "corr_dxy_12m",
    "corr_vix_12m",
)

_MONTHLY_WINDOW = ordered_window(*PAIR_MONTH_KEY)

# For each kind of series: its key column, and the pair columns that reference that key.
_KEY_COLUMN_BY_KIND = {"price": "symbol", "macro": "series", "supply": "file_name"}
_PAIR_COLUMNS_BY_KIND = {
    "price": ("symbol_a", "symbol_b"),
    "macro": ("dxy_series", "cpi_series", "vix_series"),
    "supply": ("supply_file",),
}

# Maps each panel column to the role of its source series and the monthly metric to read.
_PANEL_COLUMNS = {
    "a_avg": ("symbol_a", "avg_close"),
    "a_volatility": ("symbol_a", "volatility"),
    "a_volume": ("symbol_a", "total_volume"),
    "b_avg": ("symbol_b", "avg_close"),
    "b_volatility": ("symbol_b", "volatility"),
    "b_volume": ("symbol_b", "total_volume"),
    "dxy": ("dxy_series", "mean_value"),
    "cpi": ("cpi_series", "closing_value"),
    "vix": ("vix_series", "mean_value"),
    "vix_vol_of_vol": ("vix_series", "sd_value"),
    "vix_high": ("vix_series", "high_value"),
    "vix_low": ("vix_series", "low_value"),
    "production": ("supply_file", "production"),
}


def _build_pair_months(
    pairs: DataFrame,
    column_sources: Mapping[str, tuple[str, str]],
    **series: DataFrame | None,
) -> DataFrame:
    """Pivot ``series``, keyed by kind, to one row per pair and month with data in any of them."""
    dfs_by_kind = {kind: df for kind, df in series.items() if df is not None}
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.withColumns(
                column_map(kind=literal(kind), name=_KEY_COLUMN_BY_KIND[kind])
            )
            for kind, df in dfs_by_kind.items()
        ),
    )
    kind_by_role = {
        role: kind for kind in dfs_by_kind for role in _PAIR_COLUMNS_BY_KIND[kind]
    }
    series_refs = (
        struct(kind=literal(kind_by_role[role]), name=role, role=literal(role))
        for role in kind_by_role
    )
    pivot_exprs = {
        column: (
            f"max(if(role = '{role}', {metric}, NULL))"
            if role in kind_by_role
            else "double(NULL)"
        )
        for column, (role, metric) in column_sources.items()
    }
    joined_df = fan_out_join(
        union_df,
        pairs.select("pair_id", explode_structs(series_refs)),
        ["kind", "name"],
    )
    partitioned_df = repartition_by_key(
        joined_df, "pair_id", tasks=math.ceil(pairs.count() / PANELS_PER_TASK)
    )
    return partitioned_df.groupBy(*PAIR_MONTH_KEY).agg(*aliased_columns(**pivot_exprs))


def monthly_panel(
    pairs: DataFrame,
    prices: DataFrame,
    macro: DataFrame | None = None,
    supply: DataFrame | None = None,
) -> DataFrame:
    """Build one row per pair and month with prices for both legs, plus any macro and supply data.

    Missing macro or supply values are null and are not forward-filled. A month is
    ``in_overlap_window`` when the dollar index and the stress index are both present.
    """
    flags = column_map(
        granularity=label(("production IS NOT NULL", ANNUAL_GRANULARITY)),
        in_overlap_window="dxy IS NOT NULL AND vix IS NOT NULL",
    )
    pair_months_df = _build_pair_months(
        pairs, _PANEL_COLUMNS, price=prices, macro=macro, supply=supply
    )
    return pair_months_df.filter("a_avg IS NOT NULL AND b_avg IS NOT NULL").withColumns(
        flags
    )


def compute_month_overlap(
    pairs: DataFrame, prices: DataFrame, macro: DataFrame
) -> DataFrame:
    """Count the months each pair's legs share, and how many of them each index covers.

    ``overlap_floor`` is the latest start month across both legs and both indices. Only the key
    and month columns of ``prices`` and ``macro`` are read.
    """
    roles = {"a": "symbol_a", "b": "symbol_b", "dxy": "dxy_series", "vix": "vix_series"}
    column_sources = {name: (role, "month_start") for name, role in roles.items()}
    has_all_series = " AND ".join(f"count({name}) > 0" for name in roles)
    latest_start = f"greatest({', '.join(f'min({name})' for name in roles)})"
    coverage_df = (
        _build_pair_months(pairs, column_sources, price=prices, macro=macro)
        .groupBy("pair_id")
        .agg(
            *aliased_columns(
                price_months="count(a, b)",
                first_month="min(a) FILTER (WHERE a = b)",
                last_month="max(a) FILTER (WHERE a = b)",
                dxy_months="count(a, b, dxy)",
                vix_months="count(a, b, vix)",
                overlap_floor=f"if({has_all_series}, {latest_start}, NULL)",
            )
        )
    )
    return pairs.select("pair_id").join(coverage_df, "pair_id", "left").fillna(0)


def pair_overlap(
    pairs: DataFrame, closes: DataFrame, observations: DataFrame
) -> DataFrame:
    """Run ``compute_month_overlap`` on the dates of daily rows, and count the days both legs share.

    Each month's days are encoded as a bitmask, so a pair needs one row per month, not per day.
    """
    day_masks_df = closes.groupBy(
        "symbol", *aliased_columns(month_start=month_start("trade_date"))
    ).agg(*aliased_columns(days="bit_or(shiftleft(1L, day(trade_date)))"))
    month_overlap_df = compute_month_overlap(
        pairs,
        day_masks_df.drop("days"),
        observations.select(
            "series", *aliased_columns(month_start=month_start("obs_date"))
        ).distinct(),
    )
    dated_masks_df = day_masks_df.withColumnRenamed("month_start", "trade_date")
    leg_masks_df = pair_days(
        dated_masks_df, pairs, "inner", combine="bit_or", days="days"
    )
    shared_days_df = leg_masks_df.groupBy("pair_id").agg(
        *aliased_columns(shared_days="sum(bit_count(a_days & b_days))")
    )
    overlap_df = month_overlap_df.join(shared_days_df, "pair_id", "left").fillna(
        {"shared_days": 0}
    )
    return overlap_df.select("pair_id", "shared_days", *month_overlap_df.columns[1:])


def find_low_overlap_pairs(
    panel: DataFrame, pairs: DataFrame, months: int
) -> DataFrame:
    """Return the pairs with fewer than ``months`` months in the overlap window, or with none."""
    month_counts_df = count_rows_by_key(
        panel.filter("in_overlap_window"), "pair_id", "months"
    )
    return pairs.join(
        month_counts_df.filter(f"months >= {months}"), "pair_id", "left_anti"
    )


def with_leg_returns(panel: DataFrame) -> DataFrame:
    """Add each leg's percent change in mean price since the pair's previous row."""
    lag_columns = column_map(
        **{f"_{leg}": f"lag({leg}_avg) {_MONTHLY_WINDOW}" for leg in "ab"}
    )
    return_columns = column_map(
        **{f"{leg}_return_pct": change_pct(f"{leg}_avg", f"_{leg}") for leg in "ab"}
    )
    return panel.withColumns(lag_columns).withColumns(return_columns).drop(*lag_columns)


def _with_correlations(
    panel: DataFrame, window: str, counts: str, **partners: str
) -> DataFrame:
    """Add leg a's correlation with each of ``partners``; null unless the ``counts`` condition holds.

    Spark re-aggregates the window frame for every reference to a moment, so each moment is
    computed as a column first.
    """
    moments, correlations = {}, {}
    for name, other_column in partners.items():
        required_moments = rolling_moments("a_avg", other_column, window)
        moments |= required_moments
        correlations[name] = f"if({counts}, {pearson(*required_moments)}, NULL)"
    return (
        panel.withColumns(column_map(**moments))
        .withColumns(column_map(**correlations))
        .drop(*moments)
    )


def market_signals(
    panel: DataFrame, calm_threshold: float = 17, stressed_threshold: float = 25
) -> DataFrame:
    """Add returns, macro changes, the stress regime and 12-month correlations to the panel.

    Lags count a pair's rows, not calendar months. Correlations use price levels and cover the
    overlap window only. A month without a stress index is ``neutral``.
    """
    lag_columns = column_map(
        _dxy=f"lag(dxy) {_MONTHLY_WINDOW}",
        _vix=f"lag(vix) {_MONTHLY_WINDOW}",
        _cpi=f"lag(cpi, {MONTHS_PER_YEAR}) {_MONTHLY_WINDOW}",
    )
    macro_columns = column_map(
        dxy_change_pct=change_pct("dxy", "_dxy"),
        vix_change="vix - _vix",
        inflation_yoy_pct=return_pct("cpi", "_cpi"),
        vix_regime=label(
            (f"vix >= {stressed_threshold}", "stressed"),
            (f"vix < {calm_threshold}", "calm"),
            otherwise="neutral",
        ),
    )
    window_12m = trailing_window(
        "pair_id, in_overlap_window", "month_start", MONTHS_PER_YEAR
    )
    correlation_inputs = {
        "corr_ab_12m": "b_avg",
        "corr_dxy_12m": "dxy",
        "corr_vix_12m": "vix",
    }
    return (
        with_leg_returns(panel.withColumns(lag_columns))
        .withColumns(macro_columns)
        .drop(*lag_columns)
        .transform(
            _with_correlations, window_12m, "in_overlap_window", **correlation_inputs
        )
    )


def compute_regime_profile(
    panel: DataFrame, low_threshold: float = 15, high_threshold: float = 25
) -> DataFrame:
    """Compute both legs' mean returns for overlap months of low, medium and high market stress.

    Returns are computed between overlap months, so they can differ from those in ``market_signals``.
    """
    vix_band = label(
        (f"vix < {low_threshold}", "LOW"),
        (f"vix > {high_threshold}", "HIGH"),
        otherwise="MEDIUM",
    )
    avg_sources = {
        "avg_vix": "vix",
        "avg_vol_of_vol": "vix_vol_of_vol",
        "avg_a_return_pct": "a_return_pct",
        "avg_b_return_pct": "b_return_pct",
    }
    agg_exprs = {
        name: round_statistic(f"avg({column})", 2)
        for name, column in avg_sources.items()
    }
    return (
        with_leg_returns(panel.filter("in_overlap_window"))
        .groupBy("pair_id", *aliased_columns(vix_band=vix_band))
        .agg(*aliased_columns(months="count(*)", **agg_exprs))
    )


def with_level_correlation(panel: DataFrame, size: int = MONTHS_PER_YEAR) -> DataFrame:
    """Add the legs' ``correlation`` over the pair's last ``size`` rows; null for partial windows."""
    is_full_window = f"row_number() {_MONTHLY_WINDOW} >= {size}"
    return _with_correlations(
        panel,
        trailing_window(*PAIR_MONTH_KEY, size),
        is_full_window,
        correlation="b_avg",
    )


def rolling_level_correlation(
    panel: DataFrame, size: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Return the legs' ``correlation`` per full window of ``size`` rows; null if a leg is constant."""
    row_number_column = column_map(row=f"row_number() {_MONTHLY_WINDOW}")
    numbered_df = with_level_correlation(panel, size).withColumns(row_number_column)
    return numbered_df.filter(f"row >= {size}").select(*PAIR_MONTH_KEY, "correlation")


def correlation_stability(signals: DataFrame, size: int = MONTHS_PER_YEAR) -> DataFrame:
    """Summarize the range of the ``size``-row rolling correlation, with full-period correlations."""
    agg_columns = aliased_columns(
        **correlation_swing("correlation"),
        level_corr=correlation("a_avg", "b_avg"),
        return_corr=correlation("a_return_pct", "b_return_pct", NOISE_TOLERANCE),
    )
    return with_level_correlation(signals, size).groupBy("pair_id").agg(*agg_columns)


def monthly_return_histogram(
    signals: DataFrame, pairs: DataFrame, num_bins: int = 25
) -> DataFrame:
    """Count each ``leg``'s monthly returns in shared bins, treating the pair as a two-symbol basket."""
    basket_key = aliased_columns(basket_id="pair_id")
    legs = explode_structs(struct(symbol=literal(leg)) for leg in "ab")
    returns = explode_structs(
        struct(symbol=literal(leg), return_pct=f"{leg}_return_pct") for leg in "ab"
    )
    histogram_df = return_histogram(
        signals.select(*basket_key, returns), pairs.select(*basket_key, legs), num_bins
    )
    rename_map = {"basket_id": "pair_id", "symbol": "leg", "return_days": "months"}
    return histogram_df.withColumnsRenamed(rename_map)


def annual_supply_panel(
    pairs: DataFrame, prices: DataFrame, annual: DataFrame
) -> DataFrame:
    """Join leg b's annual mean close to production, for years with both, and add their changes.

    The annual mean of daily closes is derived from the monthly ``prices``, which avoids a second
    scan of the daily data. Changes are relative to the pair's previous row, even across gaps.
    """
    weighted_avg = f"sum({to_ticks('avg_close * trading_days')}) / (sum(trading_days) * {TICKS_PER_UNIT})"
    # Compute the year once, so the join's null filter is not pushed down and ``prices`` can be reused.
    with_year_df = prices.select("*", pushdown_barrier(obs_year="year(month_start)"))
    yearly_df = with_year_df.groupBy(
        *aliased_columns(symbol_b="symbol"), "obs_year"
    ).agg(*aliased_columns(b_avg=weighted_avg))
    yearly_window = ordered_window("pair_id", "obs_year")
    return (
        fan_out_join(
            yearly_df, pairs.select("pair_id", "symbol_b", "supply_file"), ["symbol_b"]
        )
        .join(
            annual.withColumnRenamed("file_name", "supply_file"),
            ["supply_file", "obs_year"],
        )
        .withColumns(
            column_map(
                _price=f"lag(b_avg) {yearly_window}",
                _output=f"lag(production) {yearly_window}",
            )
        )
        .select(
            "pair_id",
            "obs_year",
            "b_avg",
            "production",
            *aliased_columns(
                b_return_pct=change_pct("b_avg", "_price"),
                production_change=price_difference("production", "_output"),
            ),
        )
    )
