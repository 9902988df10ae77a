"""Aggregates that return null for undefined statistics, instead of an error or numerical noise.

Spark's ``corr`` raises on a constant column in ANSI mode, and the variance of a constant column
can be slightly above zero after partial aggregates are merged. Constant columns are therefore
detected by comparing their minimum and maximum.
"""

from __future__ import annotations

from quotemill.functions.exact import round_statistic

TRADING_DAYS_PER_YEAR = 252

# Absolute tolerance for comparing values computed from other inexact doubles.
NOISE_TOLERANCE = 1e-11


def change_pct(value: str, base: str) -> str:
    """Compute the percentage change between two arbitrary doubles; null for a zero base."""
    return f"(try_divide(100 * ({value} - {base}), {base}) + 0D)"


def round_for_comparison(value: str) -> str:
    """Round to 12 decimal places so floating-point error does not affect threshold comparisons."""
    return f"(rint({value} * 1e12) / 1e12)"


def has_variation(value: str, tolerance: float = 0.0, window: str = "") -> str:
    """Aggregate: check whether the non-null values differ by more than ``tolerance``."""
    return f"(max({value}) {window} - min({value}) {window} > {tolerance!r}D)"


def standard_deviation(value: str, tolerance: float = 0.0) -> str:
    """Aggregate: compute the sample stddev; null for a single value, exactly 0 if constant."""
    return f"(stddev_samp({value}) * if({has_variation(value, tolerance)}, 1, 0))"


def annualise(daily_stddev: str) -> str:
    """Annualise the standard deviation of daily returns."""
    return f"({daily_stddev} * sqrt({TRADING_DAYS_PER_YEAR}))"


def volatility_metrics(daily_return: str) -> dict[str, str]:
    """Build aggregates for daily and annualised volatility, rounded for reporting."""
    stddev = standard_deviation(daily_return)
    return {
        "daily_vol_pct": round_statistic(stddev, 3),
        "annualised_vol_pct": round_statistic(annualise(stddev), 1),
    }


def _has_paired_variation(value: str, other: str, tolerance: float) -> str:
    return has_variation(f"if({other} IS NULL, NULL, {value})", tolerance)


def pearson(cov_xy: str, var_x: str, var_y: str) -> str:
    """Compute Pearson's r from a covariance and two variances; null if either variance is zero."""
    r = f"try_divide({cov_xy}, sqrt({var_x} * {var_y}))"
    return f"if({var_x} * {var_y} > 0, greatest(-1D, least(1D, {r})), NULL)"


def correlation(x: str, y: str, tolerance: float = 0.0) -> str:
    """Aggregate: compute Pearson's r over non-null pairs; null if either column is constant."""
    both_vary = f"{_has_paired_variation(x, y, tolerance)} AND {_has_paired_variation(y, x, tolerance)}"
    r = pearson(f"regr_sxy({y}, {x})", f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})")
    return f"if({both_vary}, {r}, NULL)"


def rolling_moments(x: str, y: str, window: str) -> dict[str, str]:
    """Build the covariance and variance columns for ``pearson`` over a short window.

    ``x`` and ``y`` must be null on the same rows. Each frame is aggregated in a single pass with
    no partial merges, so a constant column has exactly zero variance and needs no extra check.
    """
    return {
        f"_xy_{x}_{y}": f"covar_pop({x}, {y}) {window}",
        f"_xx_{x}": f"var_pop({x}) {window}",
        f"_yy_{y}": f"var_pop({y}) {window}",
    }


def correlation_swing(r: str) -> dict[str, str]:
    """Build aggregates for the count, mean, range and negative share of rolling correlations."""
    return {
        "windows": f"count({r})",
        "mean_corr": f"avg({r})",
        "min_corr": f"min({r})",
        "max_corr": f"max({r})",
        "negative_share": f"try_divide(count_if({round_for_comparison(r)} < 0), count({r}))",
    }


def slope(y: str, x: str, tolerance: float = 0.0) -> str:
    """Aggregate: compute the least-squares slope of ``y`` on ``x``; null if ``x`` is constant."""
    ratio = f"try_divide(regr_sxy({y}, {x}), regr_sxx({y}, {x}))"
    return f"if({_has_paired_variation(x, y, tolerance)}, {ratio}, NULL)"


def quartiles(value: str) -> str:
    """Aggregate: compute an array of the three exact, linearly interpolated quartiles."""
    return f"percentile({value}, array(0.25D, 0.5D, 0.75D))"
