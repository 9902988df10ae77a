"""Standardized monthly features for each pair, and their PCA projections."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotemill.functions.expressions import (
    column_map,
    literal,
    aliased_columns,
    partition_window,
)
from quotemill.functions.statistics import NOISE_TOLERANCE, has_variation
from quotemill.operators.kernels import principal_axes, project_months
from quotemill.operators.panel import PAIR_MONTH_KEY

# Maps each z-score column to its source signal column.
FEATURES = {
    "z_a_return": "a_return_pct",
    "z_b_return": "b_return_pct",
    "z_a_volatility": "a_volatility",
    "z_b_volatility": "b_volatility",
    "z_inflation": "inflation_yoy_pct",
}
Z_SCORE_COLUMNS = tuple(FEATURES)
FEATURE_VECTOR = f"array({', '.join(Z_SCORE_COLUMNS)})"
PCA_COLUMNS = ("pc1", "pc2", "pc1_ratio", "pc2_ratio")

# Symmetric entries use identical aggregate expressions, so Spark computes each only once.
_COVARIANCE = "array({})".format(
    ", ".join(
        f"covar_pop({min(x, y)}, {max(x, y)})"
        for x in Z_SCORE_COLUMNS
        for y in Z_SCORE_COLUMNS
    )
)


def _zero_if_tiny(value: str) -> str:
    return f"if(abs({value}) >= 1e-9, {value}, 0D)"


def month_features(signals: DataFrame) -> DataFrame:
    """Return the five raw features and their z-scores for months where both returns are non-null.

    Within each pair, nulls are imputed with the median, and z-scores use the population standard
    deviation. A constant or all-null feature gets a z-score of 0.
    """
    pair_window = partition_window("pair_id")
    imputed_exprs = {
        z_col: f"coalesce({raw_col}, median({raw_col}) {pair_window})"
        for z_col, raw_col in FEATURES.items()
    }
    z_score_exprs = {
        z_col: f"if({has_variation(z_col, NOISE_TOLERANCE, pair_window)}, "
        f"try_divide({z_col} - avg({z_col}) {pair_window}, stddev_pop({z_col}) {pair_window}), 0D)"
        for z_col in Z_SCORE_COLUMNS
    }
    return (
        signals.filter("a_return_pct IS NOT NULL AND b_return_pct IS NOT NULL")
        .select(*PAIR_MONTH_KEY, *FEATURES.values(), *aliased_columns(**imputed_exprs))
        .withColumns(column_map(**z_score_exprs))
        .withColumns(
            column_map(**{z_col: _zero_if_tiny(z_col) for z_col in Z_SCORE_COLUMNS})
        )
    )


def project_global_pca(features: DataFrame) -> DataFrame:
    """Project all months onto the first two principal components, fit across all pairs.

    ``features`` should be materialized, as it is scanned twice: once for the 5x5 covariance matrix
    and once to project. Each component's largest loading is positive. All PCA columns are null if
    no z-score varies.
    """
    means_sql = ", ".join(f"avg({z_col})" for z_col in Z_SCORE_COLUMNS)
    means, covariance = features.selectExpr(f"array({means_sql})", _COVARIANCE).first()
    pca_exprs = dict.fromkeys(PCA_COLUMNS, "double(NULL)")
    if any(covariance):
        components, variance_ratios = principal_axes(
            np.reshape(covariance, (len(Z_SCORE_COLUMNS), -1))
        )
        for name, component, variance_ratio in zip(
            ("pc1", "pc2"), components, variance_ratios, strict=True
        ):
            projection = " + ".join(
                f"({z_col} - {literal(mean)}) * {literal(loading)}"
                for z_col, mean, loading in zip(
                    Z_SCORE_COLUMNS, means, component, strict=True
                )
            )
            pca_exprs[name] = _zero_if_tiny(projection)
            pca_exprs[f"{name}_ratio"] = literal(variance_ratio)
    return features.select(*PAIR_MONTH_KEY, *aliased_columns(**pca_exprs))


def apply_per_pair(
    features: DataFrame, fit_fn: Callable, added_columns_ddl: str
) -> DataFrame:
    """Apply ``fit_fn`` to each pair's Arrow table to append the columns in ``added_columns_ddl``."""
    schema = StructType([*features.schema, *StructType.fromDDL(added_columns_ddl)])
    return (
        features.withColumns(column_map(point=FEATURE_VECTOR))
        .groupBy("pair_id")
        .applyInArrow(fit_fn, schema)
    )


def project_pca_per_pair(features: DataFrame) -> DataFrame:
    """Add the same PCA columns as ``project_global_pca``, fitting a separate PCA for each pair."""
    added_columns_ddl = ", ".join(f"{name} DOUBLE" for name in PCA_COLUMNS)
    return apply_per_pair(features, project_months, added_columns_ddl)
