"""Queries for monthly features, clustering, PCA and the end-to-end study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import clustering, features
from quotemill.operators.panel import PAIR_MONTH_KEY
from quotemill.plans import tables
from quotemill.plans.study import run_study
from quotemill.queries.market import MarketData
from quotemill.sources.warehouse import Warehouse


def _materialize_features(market: MarketData) -> DataFrame:
    """Materialize the features, since model fitting scans them more than once."""
    return Warehouse(market.spark).replace(
        tables.FEATURES, features.month_features(market.signals)
    )


def _cluster_months(market: MarketData) -> DataFrame:
    features_df = _materialize_features(market)
    return clustering.assign_clusters(features_df, clustering.fit_centres(features_df))


def month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five imputed and standardized features per pair and month."""
    features_df = features.month_features(MarketData(spark, data_dir).signals)
    return features_df.select(*PAIR_MONTH_KEY, *features.Z_SCORE_COLUMNS)


def month_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair's months to three global clusters fitted across all pairs."""
    return _cluster_months(MarketData(spark, data_dir)).select(
        *PAIR_MONTH_KEY, "cluster_id", "distance_sq"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each global cluster."""
    return clustering.profile_clusters(_cluster_months(MarketData(spark, data_dir)))


def pair_month_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pair's months to three clusters fitted per pair."""
    clustered_df = clustering.cluster_per_pair(month_features(spark, data_dir))
    return clustered_df.drop(*features.Z_SCORE_COLUMNS)


def pair_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and feature means of each per-pair cluster."""
    features_df = features.month_features(MarketData(spark, data_dir).signals)
    return clustering.profile_clusters(
        clustering.cluster_per_pair(features_df), "pair_id"
    )


def month_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly features onto two principal components fitted across all pairs."""
    return features.project_global_pca(
        _materialize_features(MarketData(spark, data_dir))
    )


def pair_month_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly features onto two principal components fitted per pair."""
    return features.project_pca_per_pair(month_features(spark, data_dir)).drop(
        *features.Z_SCORE_COLUMNS
    )


def monthly_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly study and return one row of findings per pair."""
    market = MarketData(spark, data_dir)
    raw_macro = market.table("raw_macro")
    exports = market.table("supply_exports")
    return run_study(
        Warehouse(spark), market.raw_bars, raw_macro, exports, market.pairs
    ).findings()
