"""Tests for clustering, PCA and approximate aggregates against slow reference implementations."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pandas as pd
import pytest

from quotemill.operators import clustering, features
from quotemill.queries import audits, patterns, significance, symbols
from quotemill.queries.statements import load_standalone_sql
from tests.by_hand import best_k_means_cost, principal_components, squared_distances
from tests.support import (
    make_df,
    raw_bars,
    run_duckdb_sql,
    sample_folder,
    collect_sorted_tuples,
)

KEY_COLUMNS = ["pair_id", "month_start"]
SCORE_COLUMNS = list(features.Z_SCORE_COLUMNS)


@pytest.fixture(scope="module")
def data_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def months(data_dir):
    return run_duckdb_sql(load_standalone_sql("month_features"), data_dir).to_pandas()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the queries under test and return pandas DataFrames keyed by query function."""
    queries = (
        patterns.month_clusters,
        patterns.cluster_profiles,
        patterns.month_components,
        patterns.pair_month_clusters,
        patterns.pair_cluster_profiles,
        patterns.pair_month_components,
        patterns.monthly_study_run,
        significance.welch_student_tests,
        significance.return_link_test,
    )
    with ThreadPoolExecutor(4) as pool:
        frames = pool.map(lambda query: to_pandas(query(spark, data_dir)), queries)
    return dict(zip(queries, frames, strict=True))


def to_pandas(df):
    return df.toArrow().to_pandas()


def make_scores_df(spark, points):
    schema = "pair_id BIGINT, month_start DATE, " + ", ".join(
        f"{name} DOUBLE" for name in SCORE_COLUMNS
    )
    rows = [
        (1, date(1000 + i, 1, 1), *map(float, point)) for i, point in enumerate(points)
    ]
    return make_df(spark, schema, rows)


def test_global_clustering_cost_is_close_to_reference_kmeans(results, data_dir, months):
    actual = results[patterns.month_clusters].merge(months, on=KEY_COLUMNS)
    assert len(actual) == len(months)
    assert actual.distance_sq.sum() <= 1.02 * best_k_means_cost(
        months[SCORE_COLUMNS].to_numpy()
    )

    profiles = results[patterns.cluster_profiles].sort_values("cluster_id")
    signals = run_duckdb_sql(
        load_standalone_sql("market_signals"), data_dir
    ).to_pandas()
    clusters = actual.merge(signals, on=KEY_COLUMNS).groupby("cluster_id")
    assert list(profiles.cluster_id) == [0, 1, 2]
    assert list(profiles.months) == list(clusters.size())
    for name in ("a_return_pct", "b_return_pct", "inflation_yoy_pct"):
        np.testing.assert_allclose(profiles[name], clusters[name].mean(), atol=0.00501)


def test_synthetic_clusters_are_recovered_regardless_of_partitioning(spark):
    true_labels = np.repeat([0, 1, 2], [4000, 900, 30])
    points = (
        9 * np.eye(5)[true_labels]
        + np.random.default_rng(4).normal(size=(len(true_labels), 5)) / 9
    )
    scores_df = make_scores_df(spark, points)
    centroids = clustering.fit_centres(scores_df)
    np.testing.assert_allclose(
        clustering.fit_centres(scores_df.repartition(5)), centroids, atol=1e-8
    )

    actual = to_pandas(clustering.assign_clusters(scores_df, centroids)).sort_values(
        "month_start"
    )
    assert (
        len(set(zip(true_labels, actual.cluster_id, strict=True)))
        == actual.cluster_id.nunique()
        == 3
    )
    np.testing.assert_allclose(
        actual.distance_sq, squared_distances(points, centroids).min(axis=1)
    )


def test_initial_centroids_are_drawn_from_all_rows(spark):
    scores_df = make_scores_df(spark, [[0] * 5] * 3000 + [[0.001] * 5, [0.002] * 5])
    clustered = clustering.assign_clusters(scores_df, clustering.fit_centres(scores_df))
    assert collect_sorted_tuples(clustered.groupBy("cluster_id").count(), "count") == [
        (1,),
        (1,),
        (3000,),
    ]


def test_models_handle_empty_input_and_identical_rows(spark):
    for count in (0, 3):
        scores_df = make_scores_df(spark, [[0] * 5] * count)
        global_clusters = clustering.assign_clusters(
            scores_df, clustering.fit_centres(scores_df)
        )
        for clustered in (global_clusters, clustering.cluster_per_pair(scores_df)):
            assert (
                collect_sorted_tuples(clustered, "cluster_id", "distance_sq")
                == [(0, 0.0)] * count
            )
        for projected in (
            features.project_global_pca(scores_df),
            features.project_pca_per_pair(scores_df),
        ):
            assert (
                collect_sorted_tuples(projected, *features.PCA_COLUMNS)
                == [(None,) * 4] * count
            )


def test_per_pair_kmeans_converges_for_each_pair(results, months):
    actual = results[patterns.pair_month_clusters].merge(months, on=KEY_COLUMNS)
    assert len(actual) == len(months)
    reference_cost = 0.0
    for _, pair_pdf in actual.sort_values(KEY_COLUMNS).groupby("pair_id"):
        points = pair_pdf[SCORE_COLUMNS].to_numpy()
        labels = pair_pdf.cluster_id.to_numpy()
        assert list(pd.unique(labels)) == [0, 1, 2][: len(np.unique(points, axis=0))]
        distances = squared_distances(
            points, pair_pdf.groupby("cluster_id")[SCORE_COLUMNS].mean()
        )
        np.testing.assert_allclose(
            pair_pdf.distance_sq, distances[range(len(pair_pdf)), labels], atol=1e-8
        )
        np.testing.assert_allclose(
            pair_pdf.distance_sq, distances.min(axis=1), atol=1e-6
        )
        reference_cost += best_k_means_cost(points)
    assert actual.distance_sq.sum() <= 1.02 * reference_cost

    profiles = results[patterns.pair_cluster_profiles].set_index(
        ["pair_id", "cluster_id"]
    )
    assert dict(profiles.months) == dict(
        actual.groupby(["pair_id", "cluster_id"]).size()
    )


def assert_pca_matches_reference(pdf):
    coordinates, variance_ratios = principal_components(pdf[SCORE_COLUMNS].to_numpy())
    np.testing.assert_allclose(pdf[["pc1", "pc2"]], coordinates, atol=1e-7)
    np.testing.assert_allclose(
        pdf[["pc1_ratio", "pc2_ratio"]], [variance_ratios] * len(pdf), atol=1e-9
    )


def test_global_pca_matches_svd(results, months):
    actual = results[patterns.month_components].merge(months, on=KEY_COLUMNS)
    assert len(actual) == len(months)
    assert_pca_matches_reference(actual)


def test_per_pair_pca_matches_svd(spark):
    points = np.random.default_rng(6).normal(size=(40, 5)) * [1, 5, 2, 0, 3] + 7
    assert_pca_matches_reference(
        to_pandas(features.project_pca_per_pair(make_scores_df(spark, points)))
    )


def test_monthly_study_matches_individual_queries(results, data_dir):
    def run_reference_sql(name):
        return run_duckdb_sql(load_standalone_sql(name), data_dir).to_pandas()

    panel = (
        run_reference_sql("monthly_panel").sort_values(KEY_COLUMNS).groupby("pair_id")
    )
    p_values = results[significance.welch_student_tests].pivot(
        index="pair_id", columns="hypothesis_id", values="p_value"
    )
    components = results[patterns.pair_month_components].groupby("pair_id")
    clusters = results[patterns.pair_month_clusters].groupby(["pair_id", "cluster_id"])
    expected = {
        **run_reference_sql("pair_overlap").set_index("pair_id")[
            ["price_months", "dxy_months", "vix_months"]
        ],
        "a_change_pct": 100 * (panel.a_avg.last() / panel.a_avg.first() - 1),
        "b_change_pct": 100 * (panel.b_avg.last() / panel.b_avg.first() - 1),
        "a_mean_volatility": panel.a_volatility.mean(),
        "b_mean_volatility": panel.b_volatility.mean(),
        **run_reference_sql("correlation_stability").set_index("pair_id")[
            ["level_corr", "return_corr"]
        ],
        "inflation_p": p_values.H2,
        "supply_p": p_values.H3,
        "link_verdict": results[significance.return_link_test]
        .set_index("pair_id")
        .verdict,
        **components[["pc1_ratio", "pc2_ratio"]].first(),
        "largest_cluster_months": clusters.size().groupby("pair_id").max(),
    }
    pd.testing.assert_frame_equal(
        results[patterns.monthly_study_run].set_index("pair_id").sort_index(),
        pd.DataFrame(expected, index=panel.size().index),
        check_dtype=False,
        rtol=1e-9,
        atol=1e-9,
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('month', loaded_at)::DATE, count(*), count(DISTINCT symbol),
            count(DISTINCT file_name),
            count(DISTINCT (symbol, trade_date)) FILTER (trade_date IS NOT NULL)
        FROM raw_bars GROUP BY 1 ORDER BY 1"""
    exact_rows = [
        tuple(row.values()) for row in run_duckdb_sql(exact_sql, data_dir).to_pylist()
    ]
    approx_rows = collect_sorted_tuples(audits.approx_load_profile(spark, data_dir))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_move_quantiles_are_within_rank_error(spark):
    data_dir = sample_folder("sf0.1")
    moves_sql = f"""
        SELECT year(trade_date) AS year, list(pct_change ORDER BY pct_change) AS moves
        FROM ({load_standalone_sql('daily_fact')}) WHERE pct_change IS NOT NULL GROUP BY 1 ORDER BY 1"""
    approx_rows = collect_sorted_tuples(symbols.approx_move_quantiles(spark, data_dir))
    for approx_row, exact_row in zip(
        approx_rows, run_duckdb_sql(moves_sql, data_dir).to_pylist(), strict=True
    ):
        count = len(exact_row["moves"])
        assert approx_row[:2] == (exact_row["year"], count)
        for quantile, value in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), approx_row[2:], strict=True
        ):
            ranks = 1 + np.flatnonzero(
                np.isclose(exact_row["moves"], value, rtol=0, atol=1e-9)
            )
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1
