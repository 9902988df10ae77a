"""Tests for the monthly panel, significance tests and downstream reports."""

from datetime import date

import numpy as np
import pytest

from quotemill import schemas
from quotemill.operators import hypotheses, inference, panel, reports, resampling
from quotemill.queries import significance
from quotemill.queries.statements import load_standalone_sql
from tests.by_hand import student_t_p_value, welch_t_test
from tests.support import make_df, run_duckdb_sql, sample_folder, collect_sorted_tuples

SAMPLES_SCHEMA = "name STRING, response DOUBLE, factor DOUBLE"


def make_monthly_rows(**series):
    return [
        (name, date(2015, month, 9), float(value))
        for name, values in series.items()
        for month, value in enumerate(values, start=1)
        if value is not None
    ]


@pytest.fixture(scope="module")
def market(spark):
    bars = make_monthly_rows(A=[10, 20, 30, None, 60, 66], B=[1] * 6)
    observations = make_monthly_rows(
        D=[None, 90, 90, 1, 99, 99], V=[14, 15, 17, 1, 25, None]
    )
    pairs = [
        (1, "A", "B", "D", "V", None, None),
        (2, "A", "B", "UNKNOWN", None, None, None),
    ]
    return (
        make_df(
            spark,
            schemas.ASSET_PAIRS,
            [*pairs, (3, "A", "UNKNOWN", "D", "V", None, None)],
        ),
        resampling.monthly_price_stats(
            make_df(spark, "symbol STRING, trade_date DATE, close_price DOUBLE", bars)
        ),
        resampling.monthly_macro_stats(
            make_df(
                spark, "series STRING, obs_date DATE, obs_value DOUBLE", observations
            )
        ),
    )


def test_signals_use_row_based_windows_and_treat_null_vix_as_neutral(market):
    signals_df = panel.market_signals(panel.monthly_panel(*market)).where("pair_id = 1")
    columns = (
        "a_avg",
        "a_return_pct",
        "dxy_change_pct",
        "vix_regime",
        "in_overlap_window",
    )
    assert collect_sorted_tuples(signals_df, *columns, "corr_ab_12m") == [
        (10.0, None, None, "calm", False, None),
        (20.0, 100.0, None, "calm", True, None),
        (30.0, 50.0, 0.0, "neutral", True, None),
        (60.0, 100.0, 10.0, "stressed", True, None),
        (66.0, 10.0, 0.0, "neutral", False, None),
    ]


def test_medium_regime_bounds_are_inclusive(market):
    profile_df = panel.compute_regime_profile(panel.monthly_panel(*market))
    assert collect_sorted_tuples(profile_df) == [
        (1, "MEDIUM", 3, 19.0, None, 75.0, 0.0)
    ]


def test_overlap_is_reported_for_every_pair(market):
    overlap_df = panel.compute_month_overlap(*market).drop("first_month", "last_month")
    assert collect_sorted_tuples(overlap_df) == [
        (1, 5, 4, 4, date(2015, 2, 1)),
        (2, 5, 0, 0, None),
        (3, 0, 0, 0, None),
    ]


def test_welch_handles_empty_single_and_constant_groups(spark):
    groups = {
        "constant": ([0.1] * 3, [0.3] * 3),
        "empty": ([1, 2], []),
        "single": ([1], [4, 5]),
        "usual": ([1, 2, 3], [4, 5, 6]),
    }
    rows = [
        (name, float(value), factor)
        for name, (a, b) in groups.items()
        for factor, values in ((1.0, a), (0.0, b), (None, [99]))
        for value in values
    ]
    samples_df = make_df(spark, SAMPLES_SCHEMA, rows)
    assert collect_sorted_tuples(
        inference.run_z_tests(samples_df, ["name"], "response", "factor", "true")
    ) == [
        ("constant", 3, 3, -0.2, None, None, "fail to reject H0"),
        ("empty", 2, None, None, None, None, "fail to reject H0"),
        ("single", 1, 2, -3.5, None, None, "fail to reject H0"),
        ("usual", 3, 3, -3.0, -3.6742, 0.0002, "REJECT H0"),
    ]
    t_test_df = inference.run_welch_t_test(
        samples_df, ["name"], "response", "factor = 1"
    )
    assert collect_sorted_tuples(
        t_test_df, "name", "n_b", "effect", "p_value", "verdict"
    ) == [
        ("constant", 3, None, None, "not defined"),
        ("empty", 0, None, None, "not defined"),
        ("single", 2, None, None, "not defined"),
        ("usual", 3, -3.0, 0.0213, "REJECT H0"),
    ]


def test_regression_and_correlation_handle_degenerate_samples(spark):
    points = {
        "flat": [(1, 5), (2, 5), (3, 5)],
        "perfect": [(0.3, 0.1), (0.6, 0.2), (2.1, 0.7)],
        "short": [(1, 1), (3, 2)],
    }
    rows = [(name, float(y), float(x)) for name in points for y, x in points[name]]
    samples_df = make_df(spark, SAMPLES_SCHEMA, rows)
    slopes_df = inference.run_z_tests(
        samples_df, ["name"], "response", "factor", "false"
    )
    assert collect_sorted_tuples(
        slopes_df, "name", "n_a", "effect", "test_statistic"
    ) == [
        ("flat", 3, None, None),
        ("perfect", 3, 3.0, None),
        ("short", 2, 2.0, None),
    ]
    correlations_df = inference.run_pearson_test(
        samples_df, ["name"], "response", "factor"
    )
    assert collect_sorted_tuples(
        correlations_df, "name", "correlation", "p_value", "verdict"
    ) == [
        ("flat", None, None, "not linked"),
        ("perfect", 1.0, 0.0, "linked"),
        ("short", 1.0, None, "not linked"),
    ]


def test_confidence_depends_on_verdict_and_power(spark):
    schema = "pair_id BIGINT, hypothesis_id STRING, n_a BIGINT, n_b BIGINT, verdict_95 STRING"
    rows = [
        (1, "H1", 14, 99, "REJECT H0"),
        (1, "H2", 99, 15, "fail to reject H0"),
        (1, "H3", None, None, "fail to reject H0"),
        (1, "H5", 30, None, "REJECT H0"),
    ]
    scored_df = hypotheses.score_results(
        make_df(spark, schema, rows).selectExpr("*", "0D AS p_value")
    )
    rules_df = make_df(
        spark,
        schemas.ADVICE_RULES,
        [(h, "", "act", "wait") for h in ("H1", "H2", "H3")],
    )
    recommendations_df = reports.build_recommendations(scored_df, rules_df).selectExpr(
        "rec_id", "power_flag", "confidence", "recommended_action", "finding IS NULL"
    )
    assert collect_sorted_tuples(recommendations_df) == [
        (1, "VERY LOW POWER", "MODERATE (underpowered)", "act", False),
        (2, "LOW POWER", "LOW (no significant effect)", "wait", False),
        (3, "VERY LOW POWER", "LOW (no significant effect)", "wait", True),
        (5, "ADEQUATE", "HIGH", None, False),
    ]


def test_welch_t_tests_match_reference_implementation(spark):
    data_dir = sample_folder("sf0.01")
    samples_pdf = run_duckdb_sql(
        load_standalone_sql("split_samples"), data_dir
    ).to_pandas()
    results = significance.welch_student_tests(spark, data_dir).collect()
    assert len(results) == 2 * run_duckdb_sql("FROM asset_pairs", data_dir).num_rows
    assert any(row.p_value is not None for row in results)
    for row in results:
        group_pdf = samples_pdf.query(
            "pair_id == @row.pair_id and hypothesis_id == @row.hypothesis_id"
        )
        a = group_pdf.y[group_pdf.in_a].to_numpy()
        b = group_pdf.y[~group_pdf.in_a].to_numpy()
        assert (row.n_a, row.n_b) == (len(a), len(b))
        if min(len(a), len(b)) < 2 or np.ptp(a) + np.ptp(b) == 0:
            assert (row.effect, row.degrees_of_freedom, row.verdict) == (
                None,
                None,
                "not defined",
            )
            continue
        statistic, dof = welch_t_test(a, b)
        assert (row.test_statistic, row.degrees_of_freedom) == pytest.approx(
            (statistic, dof)
        )
        assert row.p_value == pytest.approx(
            student_t_p_value(statistic, dof), abs=5.01e-5
        )


def test_return_correlation_tests_match_reference_implementation(spark):
    data_dir = sample_folder("sf0.01")
    signals_pdf = run_duckdb_sql(
        load_standalone_sql("market_signals"), data_dir
    ).to_pandas()
    returns_pdf = signals_pdf[["pair_id", "a_return_pct", "b_return_pct"]].dropna()
    results = significance.return_link_test(spark, data_dir).collect()
    assert len(results) == run_duckdb_sql("FROM asset_pairs", data_dir).num_rows
    assert {row.verdict for row in results} == {"linked", "not linked"}
    for row in results:
        _, a, b = returns_pdf[returns_pdf.pair_id == row.pair_id].to_numpy().T
        assert row.months == len(a)
        if len(a) < 3 or not np.ptp(a) * np.ptp(b):
            assert row.p_value is None
            continue
        r, dof = np.corrcoef(a, b)[0, 1], len(a) - 2
        p = student_t_p_value(r * np.sqrt(dof / max(1 - r * r, 1e-30)), dof)
        assert row.correlation == pytest.approx(r, abs=5.01e-4)
        assert (row.slope, row.p_value) == pytest.approx(
            (np.polyfit(b, a, 1)[0], p), abs=5.01e-5
        )
