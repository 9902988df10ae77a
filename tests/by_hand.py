"""Naive reference implementations of the numerical methods, used to verify the library."""

from __future__ import annotations

import math

import numpy as np


def student_t_p_value(statistic: float, dof: float, steps: int = 200_000) -> float:
    """Return the two-sided Student's t p-value by integrating the density over an angle."""
    limit = math.atan(abs(statistic) / math.sqrt(dof))
    angles = (np.arange(steps) + 0.5) * limit / steps
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return 1 - 2 * scale * limit * float(np.mean(np.cos(angles) ** (dof - 1)))


def welch_t_test(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Return Welch's t-statistic and its degrees of freedom."""
    squared_errors = np.array([a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)])
    dof = (
        squared_errors.sum() ** 2 / (squared_errors**2 / [len(a) - 1, len(b) - 1]).sum()
    )
    return (a.mean() - b.mean()) / math.sqrt(squared_errors.sum()), dof


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centre."""
    return ((points[:, None] - np.asarray(centres)) ** 2).sum(axis=2)


def best_k_means_cost(
    points: np.ndarray, num_clusters: int = 3, num_restarts: int = 10
) -> float:
    """Return the lowest cost over several k-means++ restarts, each run to convergence."""
    rng, costs = np.random.default_rng(0), []
    num_clusters = min(num_clusters, len(np.unique(points, axis=0)))
    for _ in range(num_restarts):
        centres = [rng.choice(points)]
        while len(centres) < num_clusters:
            weights = squared_distances(points, centres).min(axis=1)
            centres.append(rng.choice(points, p=weights / weights.sum()))
        labels, previous = squared_distances(points, centres).argmin(axis=1), None
        while not np.array_equal(labels, previous):
            centres = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
            labels, previous = squared_distances(points, centres).argmin(axis=1), labels
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def principal_components(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two PCA scores of each point and the explained variance ratios, via SVD."""
    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    components = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    return (
        centred @ np.transpose(components),
        (singular_values**2 / (singular_values**2).sum())[:2],
    )
