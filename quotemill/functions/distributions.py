"""Tail probabilities of the normal and Student's t distributions, which Spark SQL lacks."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quotemill.functions.expressions import literal

# The constants p and b1 to b5 of Abramowitz and Stegun, formula 26.2.17 (error below 7.5e-8).
NORMAL_TAIL_SCALE = 0.2316419
NORMAL_TAIL_COEFFICIENTS = (
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)

_SERIES_TERMS = 250
_GAMMA_SHIFT = 24
_FAR_TAIL_THRESHOLD = 8


def _normal_tail(z: str) -> str:
    base = f"(1 + {literal(NORMAL_TAIL_SCALE)} * abs({z}))"
    polynomial = " + ".join(
        f"{literal(coefficient)} * pow({base}, -{power})"
        for power, coefficient in enumerate(NORMAL_TAIL_COEFFICIENTS, start=1)
    )
    return f"(exp(-pow({z}, 2) / 2) / sqrt(2 * pi()) * ({polynomial}))"


def normal_cdf(z: str) -> str:
    """Compute the standard normal cumulative distribution function at ``z``."""
    return f"abs(if({z} < 0, 0, 1) - {_normal_tail(z)})"


def normal_p_value(statistic: str) -> str:
    """Compute the two-sided p-value of a standard normal statistic."""
    return f"(2 * {_normal_tail(statistic)})"


def _half_step_gamma_ratio(z: str) -> str:
    """Compute Gamma(z + 1/2) / Gamma(z) by shifted Stirling's series and downward recurrence."""
    shifted = f"({z} + {_GAMMA_SHIFT})"
    correction = f"-1 / (8 * {shifted}) + 1 / (192 * pow({shifted}, 3)) - 1 / (640 * pow({shifted}, 5))"
    return f"""aggregate(
        sequence(0, {_GAMMA_SHIFT - 1}),
        sqrt({shifted}) * exp({correction}),
        (_ratio, _step) -> _ratio * ({z} + _step) / ({z} + _step + 0.5D))"""


def _beta_series(x: str, a: str, b: str) -> str:
    """Compute the incomplete beta function by its power series (Abramowitz and Stegun, 26.5.4)."""
    series = f"""aggregate(
        sequence({_SERIES_TERMS}, 0, -1),
        1D,
        (_sum, _term) -> 1 + _sum * {x} * ({a} + {b} + _term) / ({a} + 1 + _term))"""
    return f"(pow({x}, {a}) * pow(1 - {x}, {b}) / {a} * {series})"


def student_p_value(statistic: str, dof: str) -> str:
    """Compute the two-sided p-value of a t statistic with ``dof`` degrees of freedom.

    ``dof`` must be positive and may be fractional. The series is summed for the tails or for the
    centre, whichever converges faster. The absolute error is about 1e-12.
    """
    t_squared = f"pow({statistic}, 2)"
    half_dof = f"(({dof}) / 2D)"
    scale = f"{_half_step_gamma_ratio(half_dof)} / sqrt(pi())"
    tails = _beta_series(f"(({dof}) / ({dof} + {t_squared}))", half_dof, "0.5D")
    centre = _beta_series(f"({t_squared} / ({dof} + {t_squared}))", "0.5D", half_dof)
    return f"""CASE
        WHEN ({statistic}) IS NULL OR NOT coalesce({dof} > 0, false) THEN NULL
        WHEN {t_squared} >= least({dof}, {_FAR_TAIL_THRESHOLD**2}) THEN {scale} * {tails}
        ELSE greatest(0D, 1 - {scale} * {centre})
    END"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``normal_cdf``, ``normal_p_value`` and ``student_p_value`` as SQL functions."""
    for signature, body in {
        "normal_cdf(z DOUBLE)": normal_cdf("z"),
        "normal_p_value(z DOUBLE)": normal_p_value("z"),
        "student_p_value(t DOUBLE, freedom DOUBLE)": student_p_value("t", "freedom"),
    }.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS DOUBLE RETURN {body}"
        )
