"""Join rows with per-key aggregates when the join key may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _hide_partitioning(df: DataFrame) -> DataFrame:
    return df.selectExpr("inline(array(struct(*)))")


def skew_join_totals(
    df: DataFrame, totals_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with an aggregate on the same key, letting hot keys be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and nothing downstream relies on its partitioning. Spark would reuse the aggregate's
    partitioning, so partitioning is hidden before and after the join, at the cost of an extra
    shuffle of the totals.
    """
    build_side = _hide_partitioning(totals_df).hint("shuffle_hash")
    return _hide_partitioning(df.join(build_side, key, how))
