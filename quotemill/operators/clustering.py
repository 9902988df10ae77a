"""k-means clustering of monthly features, with one global model or one model per pair.

MLlib fits one run at a time and seeds it per partition, so ten runs would scan the data
hundreds of times and the labels would depend on the file layout. Here each scan updates all
runs together, and initialization is independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.exact import round_statistic
from quotemill.functions.expressions import column_map, literal, aliased_columns
from quotemill.operators.features import (
    FEATURES,
    FEATURE_VECTOR,
    Z_SCORE_COLUMNS,
    apply_per_pair,
)
from quotemill.operators.kernels import cluster_months, cluster_totals, seed_candidates

MAX_ITERATIONS = 300


def _squared_distance(centre: Iterable[float]) -> str:
    diffs = (
        f"({z_col} - {literal(coord)})"
        for z_col, coord in zip(Z_SCORE_COLUMNS, centre, strict=True)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _init_kmeans_plus_plus(
    points_df: DataFrame, n_clusters: int, n_init: int
) -> np.ndarray:
    """Run k-means++ over all rows, one scan per cluster. Stop early if distinct points run out."""
    centres = np.zeros((n_init, 0, len(Z_SCORE_COLUMNS)))
    for _ in range(n_clusters):
        candidates_df = points_df.mapInArrow(
            partial(seed_candidates, centres=centres),
            "start BIGINT, pace DOUBLE, point ARRAY<DOUBLE>",
        )
        selected_df = (
            candidates_df.filter("pace > 0")
            .groupBy("start")
            .agg(F.expr("max(struct(pace, point))"))
        )
        if len(selected_rows := sorted(selected_df.collect())) < n_init:
            break
        centres = np.hstack(
            [centres, [[candidate.point] for _, candidate in selected_rows]]
        )
    return centres


def fit_centres(
    features: DataFrame,
    n_clusters: int = 3,
    n_init: int = 10,
    seed: int = 42,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Return the centres of the best of ``n_init`` k-means runs, each seeded and fit on all rows.

    Each scan performs one Lloyd iteration for every unconverged run and collects only per-cluster
    sums. A run converges once updating its centres would reduce its cost by at most the fraction
    ``tolerance``. Raises ``RuntimeError`` if any run has not converged after ``MAX_ITERATIONS``.
    """
    row_hash = f"xxhash64({seed}, pair_id, month_start)"
    points_df = features.select(*aliased_columns(point=FEATURE_VECTOR, luck=row_hash))
    centres = _init_kmeans_plus_plus(points_df, n_clusters, n_init)
    if not centres.size:
        return np.zeros((1, len(Z_SCORE_COLUMNS)))
    costs = np.zeros(n_init)
    active_runs = np.arange(n_init)
    for _ in range(MAX_ITERATIONS):
        totals = _compute_cluster_totals(
            points_df.select("point"), centres[active_runs]
        )
        sizes = totals[:, :, :1]
        cost = totals[:, :, 1].sum(axis=1)
        sums = totals[:, :, 2:]
        means = np.where(
            sizes > 0, sums / sizes.clip(min=1), centres[active_runs]
        ).round(9)
        improvement = (sizes * (means - centres[active_runs].round(9)) ** 2).sum(
            axis=(1, 2)
        )
        costs[active_runs] = np.where(sizes.all(axis=(1, 2)), cost, np.inf)
        active_runs = active_runs[improvement > tolerance * cost]
        means = means[improvement > tolerance * cost]
        if not len(active_runs):
            return centres[np.argmax(costs <= costs.min() * (1 + 1e-9))]
        centres[active_runs] = means
    raise RuntimeError(f"k-means has not settled after {MAX_ITERATIONS} scans")


def _compute_cluster_totals(points_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    partial_sums_df = points_df.mapInArrow(
        partial(cluster_totals, centres=centres), "place BIGINT, total DOUBLE"
    )
    totals = sorted(partial_sums_df.groupBy("place").sum("total").collect())
    return np.reshape([total for _, total in totals], (*centres.shape[:2], -1))


def assign_clusters(features: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the squared distance, ``distance_sq``."""
    distances = f"array({', '.join(map(_squared_distance, centres))})"
    assignment_cols = column_map(
        cluster_id="CAST(array_position(_distances, array_min(_distances)) - 1 AS INT)",
        distance_sq="array_min(_distances)",
    )
    distances_df = features.withColumns(column_map(_distances=distances))
    return distances_df.withColumns(assignment_cols).drop("_distances")


def cluster_per_pair(
    features: DataFrame, n_clusters: int = 3, n_init: int = 10, seed: int = 42
) -> DataFrame:
    """Fit a separate k-means model for each pair and add ``cluster_id`` and ``distance_sq``.

    Clusters are numbered by their earliest month. A pair with too few points gets fewer clusters.
    """
    return apply_per_pair(
        features,
        lambda table: cluster_months(table, n_clusters, n_init, seed),
        "cluster_id INT, distance_sq DOUBLE",
    )


def profile_clusters(clustered_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each cluster's size and feature means, in original units and without imputation."""
    mean_exprs = {
        raw_col: round_statistic(f"avg({raw_col})", 2) for raw_col in FEATURES.values()
    }
    return clustered_df.groupBy(*group_cols, "cluster_id").agg(
        *aliased_columns(months="count(*)", **mean_exprs)
    )
