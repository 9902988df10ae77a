"""Bounded sampling and top-k selection, with results that are independent of partitioning."""

from __future__ import annotations

import math
from itertools import groupby, islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(df: DataFrame, size: int, max_labels: int) -> dict[Any, list]:
    """Sample up to ``size`` distinct ``item`` values by hash for each non-null ``label``.

    A first pass counts each label's items, so only about twice the sample size is collected.
    Raises ``ValueError`` if there are more than ``max_labels`` labels.
    """
    hashed_df = df.dropna().selectExpr("label", "xxhash64(item) AS draw", "item")
    counts = (
        hashed_df.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .take(max_labels + 1)
    )
    if len(counts) > max_labels:
        raise ValueError(
            f"the training rows have more than {max_labels} different labels"
        )
    if not counts:
        return {}

    fractions = {label: (2 * size + 32) / n_items for label, n_items in counts}
    fraction = F.map_from_arrays(F.lit([*fractions]), F.lit([*fractions.values()]))[
        F.col("label")
    ]
    sampled = sorted(
        hashed_df.filter(F.expr("draw / pow(2, 64) + 0.5") <= fraction)
        .distinct()
        .collect()
    )
    by_label = groupby(sampled, key=lambda row: row.label)
    return {
        label: [row.item for row in islice(group, size)] for label, group in by_label
    }


def most_frequent_keys(counts_df: DataFrame, limit: int) -> np.ndarray:
    """Return up to ``limit`` hashes, most frequent first, from a materialised ``key``/``n`` table.

    The cut-off is computed from a histogram of the counts, which has fewer than
    ``sqrt(2 * sum(n))`` rows. Keys that tie across the cut-off are all excluded.
    """
    min_count, total_keys = math.inf, 0
    for count, n_keys in sorted(counts_df.groupBy("n").count().collect(), reverse=True):
        total_keys += n_keys
        if total_keys > limit:
            break
        min_count = count
    top_keys = counts_df.filter(F.col("n") >= min_count).toArrow()
    ranked = top_keys.sort_by([("n", "descending"), ("key", "ascending")])
    return ranked["key"].to_numpy().view(np.uint64)
