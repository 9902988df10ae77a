"""Tests for warehouse table writes, compaction and scratch directory selection."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotemill.session import new_scratch_dir, run_concurrently
from quotemill.sources import warehouse as storage
from quotemill.sources.warehouse import Table, Warehouse
from tests.support import make_df, collect_sorted_tuples

LOG_TABLE = Table("test", "log")
PRICES_TABLE = Table("test", "prices", key=("name",))


@pytest.fixture
def rows(spark):
    return lambda **values: make_df(spark, "name STRING, value INT", values.items())


def test_replace_and_append(spark, warehouse, rows):
    with pytest.raises(FileNotFoundError):
        warehouse.read(LOG_TABLE)
    warehouse.append(LOG_TABLE, rows(a=1))
    snapshot_df = warehouse.read(LOG_TABLE)
    warehouse.replace(LOG_TABLE, snapshot_df.selectExpr("name", "value + 1 AS value"))
    warehouse.append(LOG_TABLE, rows(a=2))

    assert collect_sorted_tuples(Warehouse(spark, warehouse.root).read(LOG_TABLE)) == [
        ("a", 2),
        ("a", 2),
    ]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]
    assert [Path(folder).name[:8] for folder in warehouse.superseded(LOG_TABLE)] == [
        "00000001"
    ]


def test_failed_write_leaves_table_unchanged(warehouse, rows):
    warehouse.replace(LOG_TABLE, rows(a=1))
    failing_df = warehouse.read(LOG_TABLE).selectExpr(
        "name", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.replace(LOG_TABLE, failing_df)
    assert collect_sorted_tuples(warehouse.read(LOG_TABLE)) == [("a", 1)]


def test_tagged_write_is_idempotent(warehouse, rows):
    warehouse.append(LOG_TABLE, rows(a=1), "batch-1")
    assert collect_sorted_tuples(warehouse.append(LOG_TABLE, rows(a=9), "batch-1")) == [
        ("a", 1)
    ]
    warehouse.append(LOG_TABLE, rows(a=2), "batch-11")
    assert collect_sorted_tuples(warehouse.read(LOG_TABLE)) == [("a", 1), ("a", 2)]
    with pytest.raises(ValueError, match="folder name"):
        warehouse.append(LOG_TABLE, rows(a=3), "../elsewhere")


def test_upserts_replace_by_key_and_are_compacted(warehouse, rows, monkeypatch):
    monkeypatch.setattr(storage, "PARTS_BEFORE_FOLDING", 2)
    for updates_df in (rows(a=1, b=1, c=1), rows(b=9, d=2), rows(b=None)):
        warehouse.upsert(PRICES_TABLE, updates_df)
    assert collect_sorted_tuples(warehouse.read(PRICES_TABLE)) == [
        ("a", 1),
        ("b", None),
        ("c", 1),
        ("d", 2),
    ]
    keys_df = rows(a=0, b=0).select("name")
    assert collect_sorted_tuples(warehouse.read(PRICES_TABLE, matching=keys_df)) == [
        ("a", 1),
        ("b", None),
    ]

    warehouse.upsert(PRICES_TABLE, rows(c=4))
    assert collect_sorted_tuples(warehouse.read(PRICES_TABLE)) == [
        ("a", 1),
        ("b", None),
        ("c", 4),
        ("d", 2),
    ]
    assert len(warehouse.superseded(PRICES_TABLE)) == 3
    with pytest.raises(ValueError, match="no key"):
        warehouse.upsert(LOG_TABLE, rows(a=1))


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "PARTS_BEFORE_FOLDING", 2)
    schema, (january, march) = "day DATE, value INT", (
        date(2015, 1, 9),
        date(2015, 3, 9),
    )
    table = Table("test", "days", ("day",), schema, by_month_of="day")
    warehouse.replace(table, make_df(spark, schema, [(january, 0), (march, 0)]))
    for value in (1, 2, 3):
        updates = [(march, value), (date(2015, 3, value), value)]
        warehouse.upsert(table, make_df(spark, schema, updates))

    stored_df = warehouse.read(table)
    assert [value for _, value in collect_sorted_tuples(stored_df)] == [0, 1, 2, 3, 3]
    active_partitions = {
        (f.parts[-3][7:13], f.parts[-2][-2:]) for f in map(Path, stored_df.inputFiles())
    }
    assert active_partitions == {("1-full", "01"), ("4-fold", "03"), ("5-part", "03")}
    superseded_dirs = [Path(folder).name[:13] for folder in warehouse.superseded(table)]
    assert superseded_dirs == ["month_no=2015", "00000002-part", "00000003-part"]


def test_compaction_preserves_all_rows_of_append_only_table(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(storage, "PARTS_BEFORE_FOLDING", 2)
    for _ in range(4):
        warehouse.append(LOG_TABLE, rows(a=1))
    assert collect_sorted_tuples(warehouse.read(LOG_TABLE)) == [("a", 1)] * 4
    assert len(warehouse.read(LOG_TABLE).inputFiles()) == 2


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert new_scratch_dir(spark) != new_scratch_dir(spark)
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir
    cluster_session = SimpleNamespace(
        sparkContext=None, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert new_scratch_dir(cluster_session).startswith("hdfs:///work/quotemill-")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "quick") == [
        3,
        "quick",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, spark.range(3).count)
