"""Window ranking: top-N selection, deduplication and percentile flags per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, ordered_window, partition_window


def get_top_rows(
    df: DataFrame, key: str, order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by the SQL ordering ``order_by``, numbered in ``rank_col``."""
    ranked = df.withColumns(
        column_map(**{rank_col: f"row_number() {ordered_window(key, order_by)}"})
    )
    return ranked.filter(f"{rank_col} <= {n}")


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_cols`` descending, with nulls last.

    Spark applies the limit in each map task first (a partial ``WindowGroupLimit``), so each task
    shuffles at most one row per key, however many versions the key has.
    """
    order_by = ", ".join(f"{column} DESC NULLS LAST" for column in order_cols)
    return get_top_rows(df, ", ".join(key), order_by, 1, "_rank").drop("_rank")


def flag_tail(
    df: DataFrame, key: str, order_by: str, percent: int, flag_col: str
) -> DataFrame:
    """Flag the rows of each key at or before the interpolated ``percent`` percentile in sort order.

    A value qualifies exactly when the number of values strictly before it does not exceed the
    percentile's position, so comparing ranks is enough and no interpolation is needed.
    """
    preceding_count = f"(rank() {ordered_window(key, order_by)} - 1L)"
    last_position = f"(count(*) {partition_window(key, order_by)} - 1)"
    return df.withColumns(
        column_map(
            **{flag_col: f"100 * {preceding_count} <= {percent} * {last_position}"}
        )
    )
