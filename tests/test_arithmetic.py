"""Tests for exact rounding, statistics on degenerate inputs and tail probabilities."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quotemill.functions import exact, statistics
from quotemill.functions.distributions import (
    normal_cdf,
    normal_p_value,
    register_sql_functions,
    student_p_value,
)
from tests.by_hand import student_t_p_value
from tests.support import evaluate_expression, make_df


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    units = math.floor(abs(value) * 10**digits + Fraction(1, 2))
    return (-units if value < 0 else units) / 10**digits


def test_rounded_returns_match_exact_fractions(spark):
    rng = random.Random(1)
    bases = [800, 1600, 3200, 12_800, 40_000, 999_999, 123_456_789]
    ticks = [(rng.randint(1, 3 * base), base) for base in bases for _ in range(1500)]
    rows = [(price / 1e4, base / 1e4) for price, base in ticks]
    exact_returns = [Fraction(100 * (price - base), base) for price, base in ticks]
    for digits in (1, 2, 4):
        expression = exact.round_return_pct("p", "b", digits)
        actual = evaluate_expression(spark, expression, "p DOUBLE, b DOUBLE", rows)
        assert actual == [
            round_half_away_from_zero(pct, digits) for pct in exact_returns
        ]
    half_even = evaluate_expression(
        spark, exact.round_return_pct("p", "b", 1, True), "p DOUBLE, b DOUBLE", rows
    )
    assert half_even == [float(round(pct, 1)) for pct in exact_returns]


def test_rounding_is_exact_across_full_price_range(spark):
    rng = random.Random(2)
    random_ticks = [
        rng.randrange(1, 10**digits) for digits in range(1, 15) for _ in range(200)
    ]
    boundary_ticks = [
        ticks // 100 * 100 + offset for ticks in random_ticks for offset in (49, 50)
    ]
    ticks = [
        (price, rng.choice([price + 1, *random_ticks[-600:]]))
        for price in random_ticks + boundary_ticks
    ]
    rows = [(price / 1e4, base / 1e4) for price, base in ticks]
    expected = {
        exact.round_price("p", 2): [
            round_half_away_from_zero(Fraction(p, 10**4), 2) for p, _ in ticks
        ],
        exact.round_return_pct("p", "b", 4): [
            round_half_away_from_zero(Fraction(100 * (price - base), base), 4)
            for price, base in ticks
        ],
    }
    for expression, values in expected.items():
        assert (
            evaluate_expression(spark, expression, "p DOUBLE, b DOUBLE", rows) == values
        )

    prices = [
        (i, (mean + step) / 1e4)
        for i, mean in enumerate(boundary_ticks)
        for step in (-1, 1)
    ]
    repeated_df = make_df(spark, "at INT, p DOUBLE", prices).selectExpr(
        "*", "explode(sequence(1, 100))"
    )
    means = (
        repeated_df.groupBy("at")
        .agg(F.expr(exact.round_mean_price("p", 2)))
        .sort("at")
        .collect()
    )
    assert [mean for _, mean in means] == [
        round_half_away_from_zero(Fraction(t, 10**4), 2) for t in boundary_ticks
    ]


def test_rounds_half_away_from_zero_without_negative_zero(spark):
    rows = [(1.005,), (-1.005,), (2.675,), (1.0049,), (-0.001,), (None,)]
    for expression in (exact.round_price("x", 2), exact.round_statistic("x", 2)):
        actual = evaluate_expression(spark, expression, "x DOUBLE", rows)
        assert list(map(repr, actual)) == [
            "1.01",
            "-1.01",
            "2.68",
            "1.0",
            "0.0",
            "None",
        ]


def test_equal_returns_produce_identical_doubles(spark):
    rows = [(110.25, 105.0), (105.0, 100.0), (0.0021, 0.002), (1.0, 0.0)]
    actual = evaluate_expression(
        spark, exact.return_pct("p", "b"), "p DOUBLE, b DOUBLE", rows
    )
    assert actual == [5.0, 5.0, 5.0, None]


def test_means_are_exact(spark):
    large_volume = 10**18 - 2
    df = make_df(
        spark,
        "x DOUBLE, v BIGINT",
        [(0.1, large_volume), (0.2, large_volume + 1), (-0.3, None)] * 7,
    )
    means = df.selectExpr(exact.mean_price("x"), exact.round_mean_volume("v")).first()
    assert tuple(means) == (0.0, large_volume + 1)


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = (
        spark.range(1000)
        .selectExpr("0.1D AS flat", "double(id) AS rising")
        .repartition(7)
    )
    actual = df.selectExpr(
        statistics.standard_deviation("flat"),
        statistics.correlation("flat", "rising"),
        statistics.slope("rising", "flat"),
        statistics.correlation("rising", "-rising"),
    ).first()
    assert tuple(actual) == (0.0, None, None, pytest.approx(-1))


def test_correlation_ignores_rows_with_nulls(spark):
    df = make_df(spark, "x DOUBLE, y DOUBLE", [(1.0, 1.0), (1.0, 2.0), (5.0, None)])
    assert df.selectExpr(statistics.correlation("x", "y")).first()[0] is None


def test_normal_approximation_is_within_error_bound(spark):
    z_scores = [(z / 8,) for z in range(-60, 61)]
    expected_cdf = [math.erfc(-z / math.sqrt(2)) / 2 for (z,) in z_scores]
    assert evaluate_expression(
        spark, normal_cdf("z"), "z DOUBLE", z_scores
    ) == pytest.approx(expected_cdf, abs=7.5e-8)
    p_values = evaluate_expression(
        spark, normal_p_value("z"), "z DOUBLE", [(0.0,), (-1.96,), (2.5,), (None,)]
    )
    assert p_values == pytest.approx([1.0, 0.05, 0.0124, None], abs=5e-5)


def test_student_p_values_match_closed_forms_and_integration(spark):
    expression = student_p_value("t", "freedom")
    schema = "t DOUBLE, freedom DOUBLE"
    closed_form = [
        1 - 2 * math.atan(2.5) / math.pi,
        1 - 2.5 / math.sqrt(2 + 2.5**2),
        None,
        None,
    ]
    rows = [(2.5, 1.0), (-2.5, 2.0), (None, 3.0), (1.0, 0.0)]
    assert evaluate_expression(spark, expression, schema, rows) == pytest.approx(
        closed_form, abs=1e-11
    )

    t_values = (0.0, 0.01, 0.9, 1.0, 2.0, 5.0, 7.9, 8.1, 40.0, 1e6)
    grid = [(t, dof) for t in t_values for dof in (1.0, 1.3, 4.5, 30.0, 108.0, 1e5)]
    integrated = [student_t_p_value(t, dof) for t, dof in grid]
    assert evaluate_expression(spark, expression, schema, grid) == pytest.approx(
        integrated, abs=1e-7
    )


def test_distribution_functions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    actual = spark.sql(
        "SELECT normal_cdf(0), normal_p_value(1), student_p_value(2.5, 2)"
    ).first()
    assert list(actual) == pytest.approx([0.5, 0.3173, 0.1296], abs=5e-5)
