"""Repartitioning and skew handling for work that Spark would otherwise run in too few tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, aliased_columns

# Far below Spark's broadcast threshold, because size estimates use compressed file sizes and
# ignore rows produced by generators such as explode.
BROADCAST_LINKS_BYTES = 512 * 1024
LINKS_PER_SHARD = 32
SHARDED_SERIES = 20_000

# Compressed input size per task: about a million bars, which take a few hundred MB to sort.
BYTES_PER_TASK = 16 * 1024 * 1024
TASKS_PER_SLICE = 8
SLICE_COLUMN = "_slice"

# Cap the task count, since the size of a checkpointed join can be greatly overestimated.
# A higher spark.sql.shuffle.partitions setting raises the cap.
MAX_TASKS = 10_000

# The size Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def scanned_bytes(rows: DataFrame) -> int:
    """Sum the known source sizes of ``rows`` from plan statistics, without reading any data."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count that gives each task about ``BYTES_PER_TASK`` of source data."""
    task_limit = max(
        MAX_TASKS, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return min(task_limit, max(1, math.ceil(scanned_bytes(rows) / BYTES_PER_TASK)))


def is_large(rows: DataFrame, tasks: int | None = None) -> bool:
    """Return whether ``rows`` needs more tasks than there are cores, which Spark would not allocate."""
    tasks = estimate_task_count(rows) if tasks is None else tasks
    return tasks > rows.sparkSession.sparkContext.defaultParallelism


def repartition_by_key(
    rows: DataFrame, *key: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with input size to keep tasks small.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, a fraction of the memory a
    sort needs, and never exceeds the session's initial partition count. It therefore chooses the
    count only for small tables.
    """
    tasks = estimate_task_count(rows) if tasks is None else tasks
    return (
        rows.repartition(tasks, *key)
        if is_large(rows, tasks)
        else rows.repartition(*key)
    )


def repartition_by_month(rows: DataFrame, series: str, day: str) -> DataFrame:
    """Add and repartition by ``SLICE_COLUMN``, which combines the month with a hash bucket of the series.

    Grouping by a key that includes this column, or writing by month, needs no further shuffle.
    Rows from the same load stay adjacent, so they compress well. There are enough buckets per month
    to parallelize a table that contains only one month.
    """
    tasks = estimate_task_count(rows)
    num_slices = math.ceil(tasks / TASKS_PER_SLICE)
    slice_id = f"(year({day}) * 12L + month({day})) * {num_slices} + pmod(xxhash64({series}), {num_slices})"
    # Double the task count: so few keys hash unevenly, and the largest partition gets about twice its share.
    return repartition_by_key(
        rows.withColumns(column_map(**{SLICE_COLUMN: slice_id})),
        SLICE_COLUMN,
        tasks=2 * tasks,
    )


def fan_out_join(
    series: DataFrame, links: DataFrame, on: Sequence[str], day: str | None = None
) -> DataFrame:
    """Inner join ``series`` to ``links``, replicating each series per link while avoiding skew.

    A benchmark such as gold can appear in a third of all pairs. A plain join would produce all
    output for that hot key in one task, and AQE would not detect the skew because the task's input
    is small. A small ``links`` table is broadcast; a larger one uses a salted join. Pass ``day`` to
    repartition a daily series by date before the broadcast join, unless it is already partitioned
    that way.
    """
    if _estimate_size_bytes(links) > BROADCAST_LINKS_BYTES:
        return _salted_join(series, links, list(on))
    partitioned = series.repartition(day, *on) if day else series
    return partitioned.join(links.hint("broadcast"), list(on))


def _salted_join(series: DataFrame, links: DataFrame, on: list[str]) -> DataFrame:
    """Join by salting links into shards of about ``LINKS_PER_SHARD`` and replicating series per shard.

    Shard counts are broadcast only for the ``SHARDED_SERIES`` most frequent join keys. Every other
    key uses a single shard, which holds at most about ``1 / SHARDED_SERIES`` of the links.
    """
    links = links.filter(" AND ".join(f"{column} IS NOT NULL" for column in on))
    hot_keys = (
        links.groupBy(*on)
        .agg(
            *aliased_columns(_shards=f"CAST(ceil(count(*) / {LINKS_PER_SHARD}) AS INT)")
        )
        .filter("_shards > 1")
        .sort("_shards", *on, ascending=False)
        .limit(SHARDED_SERIES)
        .hint("broadcast")
    )
    num_shards = "coalesce(_shards, 1)"
    salted_links = links.join(hot_keys, on, "left").withColumns(
        column_map(_shard=f"pmod(hash({', '.join(links.columns)}), {num_shards})")
    )
    replicated_series = series.join(hot_keys, on, "left").withColumns(
        column_map(_shard=f"explode(sequence(0, {num_shards} - 1))")
    )
    return replicated_series.join(
        salted_links.hint("shuffle_hash"), [*on, "_shard"]
    ).drop("_shard", "_shards")
