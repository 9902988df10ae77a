"""Significance tests and linear regression, computed for many samples at once.

Each test is a single aggregation by the group key. An undefined test has a null statistic and
does not reject the null hypothesis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.distributions import normal_p_value, student_p_value
from quotemill.functions.exact import round_statistic
from quotemill.functions.expressions import (
    column_map,
    label,
    aliased_columns,
    partition_window,
)
from quotemill.functions.statistics import (
    NOISE_TOLERANCE,
    correlation,
    slope,
    standard_deviation,
    has_variation,
)

SIGNIFICANCE_LEVEL = 0.05
REJECTED = "REJECT H0"
NOT_REJECTED = "fail to reject H0"

_IS_SIGNIFICANT = f"p < {SIGNIFICANCE_LEVEL}"
_PERFECT_FIT = "1 - r * r < 1e-12"
_WELCH = {
    "effect": "mean_a - mean_b",
    "t": "try_divide(mean_a - mean_b, sqrt(error_a + error_b))",
}
_WELCH_DEGREES_OF_FREEDOM = """try_divide(
    pow(error_a + error_b, 2),
    try_divide(pow(error_a, 2), n_a - 1) + try_divide(pow(error_b, 2), n_b - 1))"""
_SLOPE_T = f"if(n < 3 OR {_PERFECT_FIT}, NULL, r * sqrt(try_divide(n - 2, 1 - r * r)))"


def _group_moments(value: str, is_group_a: str) -> dict[str, str]:
    moments = {}
    for group, condition in {
        "a": f"({is_group_a})",
        "b": f"NOT ({is_group_a})",
    }.items():
        values = f"if({condition}, {value}, NULL)"
        stddev = standard_deviation(values, NOISE_TOLERANCE)
        moments[f"n_{group}"] = f"count({values})"
        moments[f"mean_{group}"] = f"avg({values})"
        moments[f"error_{group}"] = f"try_divide(pow({stddev}, 2), count({values}))"
    return moments


def _regression_moments(y: str, x: str) -> dict[str, str]:
    return {
        "n": f"count({x}, {y})",
        "slope": slope(y, x, NOISE_TOLERANCE),
        "r": correlation(x, y, NOISE_TOLERANCE),
    }


def run_z_tests(
    samples: DataFrame,
    key: Sequence[str],
    response: str,
    factor: str,
    is_two_sample: str,
) -> DataFrame:
    """Test the effect of ``factor`` on ``response``, with p-values from the normal distribution.

    For keys where the condition ``is_two_sample`` holds, run Welch's test of the rows with
    factor 1 (group a) against those with 0 (group b); an empty group has a null size. For other
    keys, test the least-squares slope on ``n_a`` rows. Both tests run in a single pass.
    """
    welch_exprs = {"n_a": "nullif(n_a, 0)", "n_b": "nullif(n_b, 0)", **_WELCH}
    slope_exprs = {"n_a": "n", "n_b": "NULL", "effect": "slope", "t": _SLOPE_T}
    test_exprs = {
        name: f"if({is_two_sample}, {welch_exprs[name]}, {slope_exprs[name]})"
        for name in welch_exprs
    }
    return (
        samples.groupBy(*key)
        .agg(
            *aliased_columns(
                **_group_moments(response, f"{factor} = 1"),
                **_regression_moments(response, factor),
            )
        )
        .select(*key, *aliased_columns(**test_exprs))
        .withColumns(column_map(p=normal_p_value("t")))
        .select(
            *key,
            "n_a",
            "n_b",
            *aliased_columns(
                effect=round_statistic("effect", 4),
                test_statistic=round_statistic("t", 4),
                p_value=round_statistic("p", 4),
                verdict_95=label((_IS_SIGNIFICANT, REJECTED), otherwise=NOT_REJECTED),
            ),
        )
    )


def run_welch_t_test(
    samples: DataFrame, key: Sequence[str], value: str, is_group_a: str
) -> DataFrame:
    """Run Welch's test using Student's t-distribution, which is also valid for small samples.

    The condition ``is_group_a`` is true for group a, false for group b and null for excluded rows.
    """
    verdict = label(
        ("t IS NULL", "not defined"),
        (_IS_SIGNIFICANT, REJECTED),
        otherwise=NOT_REJECTED,
    )
    return (
        samples.groupBy(*key)
        .agg(*aliased_columns(**_group_moments(value, is_group_a)))
        .withColumns(column_map(**_WELCH, freedom=_WELCH_DEGREES_OF_FREEDOM))
        .withColumns(column_map(p=student_p_value("t", "freedom")))
        .select(
            *key,
            "n_a",
            "n_b",
            *aliased_columns(
                effect="if(t IS NULL, NULL, effect)",
                test_statistic="t",
                degrees_of_freedom="freedom",
                p_value=round_statistic("p", 4),
                verdict=verdict,
            ),
        )
    )


def run_pearson_test(
    samples: DataFrame, key: Sequence[str], y: str, x: str
) -> DataFrame:
    """Test the Pearson correlation using the t-distribution; a perfect fit has a p-value of 0."""
    p_value = f"if(n >= 3 AND {_PERFECT_FIT}, 0D, {student_p_value('t', 'n - 2')})"
    return (
        samples.groupBy(*key)
        .agg(*aliased_columns(**_regression_moments(y, x)))
        .withColumns(column_map(t=_SLOPE_T))
        .withColumns(column_map(p=p_value))
        .select(
            *key,
            "n",
            *aliased_columns(
                correlation=round_statistic("r", 3),
                slope=round_statistic("slope", 4),
                p_value=round_statistic("p", 4),
                verdict=label((_IS_SIGNIFICANT, "linked"), otherwise="not linked"),
            ),
        )
    )


def fit_regression_band(samples: DataFrame, key: str, y: str, x: str) -> DataFrame:
    """Fit a regression line per key and add each row's ``fitted`` value and its ``std_error``.

    Rows with a missing ``x`` or ``y`` are dropped.
    """
    window = partition_window(key)
    sxx = f"regr_sxx({y}, {x}) {window}"
    regression_columns = column_map(
        _n=f"count(*) {window}",
        _offset=f"{x} - avg({x}) {window}",
        _mean=f"avg({y}) {window}",
        _sxy=f"regr_sxy({y}, {x}) {window}",
        _sxx=f"if({has_variation(x, NOISE_TOLERANCE, window)}, {sxx}, NULL)",
    )
    residual_variance = f"try_divide(sum(pow({y} - fitted, 2)) {window}, _n - 2)"
    leverage = "1 / _n + try_divide(_offset * _offset, _sxx)"
    return (
        samples.dropna(subset=[x, y])
        .withColumns(regression_columns)
        .withColumns(column_map(fitted="_mean + try_divide(_sxy, _sxx) * _offset"))
        .withColumns(column_map(std_error=f"sqrt({residual_variance} * ({leverage}))"))
        .drop(*regression_columns)
    )
