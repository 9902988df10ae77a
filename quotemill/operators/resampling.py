"""Resample daily closes and macro observations to calendar months."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.dates import month_start
from quotemill.functions.exact import checked_sum, mean_price
from quotemill.functions.expressions import (
    column_map,
    aliased_columns,
    partition_window,
)
from quotemill.functions.statistics import quartiles, standard_deviation


def monthly_price_stats(closes: DataFrame) -> DataFrame:
    """Compute each symbol's monthly mean close, volatility (coefficient of variation) and volume."""
    mean_close = mean_price("close_price")
    volume = (
        "trade_volume" if "trade_volume" in closes.columns else "CAST(NULL AS BIGINT)"
    )
    return closes.groupBy(
        "symbol", *aliased_columns(month_start=month_start("trade_date"))
    ).agg(
        *aliased_columns(
            avg_close=mean_close,
            trading_days="count(close_price)",
            volatility=f"{standard_deviation('close_price')} / {mean_close}",
            total_volume=checked_sum(volume),
        )
    )


def monthly_macro_stats(observations: DataFrame) -> DataFrame:
    """Compute the monthly mean, last value, standard deviation, high and low of each macro series."""
    return observations.groupBy(
        "series", *aliased_columns(month_start=month_start("obs_date"))
    ).agg(
        *aliased_columns(
            obs_days="count(*)",
            mean_value=mean_price("obs_value"),
            closing_value="max_by(obs_value, obs_date)",
            sd_value=standard_deviation("obs_value"),
            high_value="max(obs_value)",
            low_value="min(obs_value)",
        )
    )


def compute_volatility_box_stats(
    prices: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute box plot statistics for each symbol's monthly volatility.

    The whiskers end at the most extreme values within ``iqr_multiplier`` interquartile ranges
    of the box.
    """
    margin = f"{iqr_multiplier} * (box[2] - box[0])"
    is_inlier = f"volatility BETWEEN box[0] - {margin} AND box[2] + {margin}"
    return (
        prices.filter("volatility IS NOT NULL")
        .withColumns(
            column_map(box=f"{quartiles('volatility')} {partition_window('symbol')}")
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                months="count(*)",
                mean_volatility="avg(volatility)",
                q1="min(box[0])",
                median="min(box[1])",
                q3="min(box[2])",
                whisker_low=f"min(if({is_inlier}, volatility, NULL))",
                whisker_high=f"max(if({is_inlier}, volatility, NULL))",
                outlier_months=f"count_if(NOT {is_inlier})",
            )
        )
    )
