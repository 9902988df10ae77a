"""Tests for shared operator utilities: skew joins, sampling, blocks and intermediate tables."""

from pathlib import Path

import pyarrow as pa
import pytest

from quotemill.llm.support.blocks import iter_sorted_groups, iter_text_blocks
from quotemill.llm.support.sampling import most_frequent_keys, sample_per_label
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.support.skew import skew_join_totals
from tests.support import make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_across_tasks(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "8k")
    skewed_df = session.range(90_000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = skew_join_totals(
        skewed_df, skewed_df.groupBy("key").count(), "key", how
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in partition_sizes) == 90_000
    assert max(size for _, size in partition_sizes) < 9_000


def test_sample_per_label_limits_sample_size_and_label_count(spark):
    df = spark.range(5_000).selectExpr("nullif(least(id, 3), 0) AS label", "id AS item")
    sample = sample_per_label(df, size=50, max_labels=3)
    assert {label: len({*items}) for label, items in sample.items()} == {
        1: 1,
        2: 1,
        3: 50,
    }
    with pytest.raises(ValueError, match="more than 2"):
        sample_per_label(df, size=50, max_labels=2)


def test_most_frequent_keys_excludes_ties_at_cutoff(spark):
    counts_df = make_df(spark, "key LONG, n LONG", [(1, 2), (2, 9), (3, 2), (4, 5)])
    assert [most_frequent_keys(counts_df, limit).tolist() for limit in (3, 4)] == [
        [2, 4],
        [2, 4, 1, 3],
    ]


def test_blocks_do_not_split_texts_and_groups_span_batches():
    texts = pa.array(["ab", None, "a long text", "c", "d"])
    assert [block for _, block in iter_text_blocks(texts, 4)] == [
        ["ab", ""],
        ["a long text"],
        ["c", "d"],
    ]
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, ["key"])
    ] == [[1], [2] * 3, [3]]


def test_scratch_directory_deletes_only_its_own_files(spark):
    retained_df = ScratchDirectory(spark).keep(spark.range(3), "kept")
    with ScratchDirectory(spark) as scratch:
        temp_file = Path(
            scratch.keep(retained_df, "passing").inputFiles()[0].removeprefix("file://")
        )
        assert temp_file.exists()
    assert (temp_file.exists(), retained_df.count()) == (False, 3)
