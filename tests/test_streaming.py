"""Incremental jobs must match a full rebuild regardless of batching, failures and replays."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quotemill.operators.calendar import date_dimension
from quotemill.operators.cleaning import stage_bars, get_valid_bars
from quotemill.operators.indicators import daily_fact
from quotemill.operators.merging import PRESERVED_ON_UPDATE
from quotemill.operators.quality import RECHECKS, run_quality_checks
from quotemill.plans import loading, quality_log, staging, tables
from quotemill.plans.quality_log import get_latest_findings
from quotemill.schemas import BAR_COLUMNS, BAR_KEY, MARKET_REFERENCE_COLUMNS
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import bars, triggers
from quotemill.streaming.files import start_file_load
from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    day,
    make_raw_bar,
    raw_bars,
    fail_once_after,
    collect_sorted_tuples,
)


class RawBarSource:
    """A file source of random raw bar batches, including late, tied and invalid versions."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.pick = random.Random(8).choice

    def deliver(self):
        pick = self.pick
        rows = [
            make_raw_bar(
                pick([None, *map(day, range(120))]),
                pick([-1, 10, 11.5, 12.25]),
                symbol=pick(["GOLD", "OIL"]),
                trade_volume=pick([None, 1, 2]),
                usd_index=pick(range(100)),
                loaded_at=LOAD_TIME + timedelta(days=pick([0, 900])),
                file_name=pick(["a", "b", "c"]),
            )
            for _ in range(300)
        ]
        raw_bars(self.spark, rows).write.mode("append").parquet(self.folder)

    def catch_up(self, start_query, warehouse):
        """Run a streaming query as if from a new process and return its non-empty batch count."""
        stream_df = bars.read_raw_bars_stream(
            self.spark, self.folder, files_per_batch=1
        )
        query = start_query(stream_df, Warehouse(self.spark, warehouse.root))
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    @property
    def everything(self):
        return self.spark.read.parquet(self.folder)


@pytest.fixture
def arrivals(spark, tmp_path):
    return RawBarSource(spark, tmp_path / "raw")


def test_valid_versions_are_appended_exactly_once(arrivals, warehouse):
    for _ in range(2):
        arrivals.deliver()
        assert arrivals.catch_up(bars.start_append, warehouse) == 1
    assert arrivals.catch_up(bars.start_append, warehouse) == 0
    assert_same_rows(
        bars.read_appended_bars(warehouse), get_valid_bars(arrivals.everything)
    )


def test_upserted_prices_match_full_rebuild(arrivals, warehouse):
    for _ in range(4):
        arrivals.deliver()
    assert arrivals.catch_up(bars.start_upsert, warehouse) == 4

    stored_df = warehouse.read(tables.STAGED_BARS).select(*BAR_COLUMNS)
    rebuilt_df = stage_bars(arrivals.everything)
    assert_same_rows(
        stored_df.drop(*PRESERVED_ON_UPDATE), rebuilt_df.drop(*PRESERVED_ON_UPDATE)
    )
    preserved_columns = (*BAR_KEY, *PRESERVED_ON_UPDATE)
    assert set(collect_sorted_tuples(stored_df, *preserved_columns)) <= set(
        collect_sorted_tuples(get_valid_bars(arrivals.everything), *preserved_columns)
    )


def test_replayed_recheck_does_not_double_count_rows(arrivals, warehouse, monkeypatch):
    arrivals.deliver()
    arrivals.catch_up(bars.start_recheck, warehouse)
    arrivals.deliver()
    fail_once_after(monkeypatch, quality_log, "findings_of")
    with pytest.raises(StreamingQueryException, match="stopped"):
        arrivals.catch_up(bars.start_recheck, warehouse)
    arrivals.deliver()
    arrivals.catch_up(bars.start_recheck, warehouse)

    expected_df = run_quality_checks(arrivals.everything, RECHECKS)
    assert_same_rows(
        get_latest_findings(warehouse).select(*expected_df.columns), expected_df
    )
    assert warehouse.read(tables.QUALITY_LOG).count() == 3 * expected_df.count()


def test_new_checkpoint_resets_recheck_counts(arrivals, warehouse, monkeypatch):
    def start_with_new_checkpoint(writer, warehouse, name, every):
        return triggers.start(writer, warehouse, f"{name}_afresh", every)

    arrivals.deliver()
    arrivals.catch_up(bars.start_recheck, warehouse)
    monkeypatch.setattr(bars, "start", start_with_new_checkpoint)
    assert arrivals.catch_up(bars.start_recheck, warehouse) == 1

    expected_df = run_quality_checks(arrivals.everything, RECHECKS)
    assert_same_rows(
        get_latest_findings(warehouse).select(*expected_df.columns), expected_df
    )
    assert warehouse.read(tables.QUALITY_LOG).count() == 2 * expected_df.count()


def test_refresh_recovers_from_failure_after_any_step(
    spark, arrivals, warehouse, monkeypatch
):
    for step in ("recheck_with_batch", "merge_into_staging", "refresh_fact"):
        arrivals.deliver()
        fail_once_after(monkeypatch, bars, step)
        with pytest.raises(StreamingQueryException, match="stopped"):
            arrivals.catch_up(bars.start_refresh, warehouse)
        arrivals.catch_up(bars.start_refresh, warehouse)

    rebuilt_df = daily_fact(stage_bars(arrivals.everything), date_dimension(spark))
    assert_same_rows(
        warehouse.read(tables.DAILY_FACT).drop(*MARKET_REFERENCE_COLUMNS),
        rebuilt_df.drop(*MARKET_REFERENCE_COLUMNS),
    )
    expected_df = run_quality_checks(arrivals.everything, RECHECKS)
    assert_same_rows(
        get_latest_findings(warehouse).select(*expected_df.columns), expected_df
    )
    assert warehouse.read(tables.QUALITY_LOG).count() == 3 * expected_df.count()


def test_files_are_loaded_exactly_once_across_restarts(warehouse, landing, monkeypatch):
    body = "header\n2015-01-05,1,2,1,2,3\nshort\n"
    (landing / "plain~GOLD~a.csv").write_text(body)
    (landing / "macro~CPI~header.csv").write_text("header\n")
    (landing / "unknown~GOLD~ignored.csv").write_text(body)
    fail_once_after(monkeypatch, loading, "quarantine")
    with pytest.raises(StreamingQueryException, match="stopped"):
        start_file_load(str(landing), warehouse).awaitTermination()
    (landing / "wide~GOLD~empty.csv").touch()
    start_file_load(str(landing), warehouse).awaitTermination()
    backdated_file = landing / "plain~GOLD~copy.csv"
    backdated_file.write_text(body)
    os.utime(backdated_file, (LOAD_TIME.timestamp(), LOAD_TIME.timestamp()))
    start_file_load(str(landing), warehouse).awaitTermination()

    history_df = warehouse.read(tables.LOAD_HISTORY)
    assert collect_sorted_tuples(
        history_df, "file_name", "rows_loaded", "lines_rejected"
    ) == [
        ("a.csv", 1, 1),
        ("copy.csv", 1, 1),
        ("empty.csv", 0, 0),
        ("header.csv", 0, 0),
    ]
    for table in (tables.RAW_BARS, tables.QUARANTINE):
        assert collect_sorted_tuples(warehouse.read(table), "file_name") == [
            ("a.csv",),
            ("copy.csv",),
        ]


def test_refresh_ignores_uncommitted_raw_write(spark, warehouse):
    raw_df = raw_bars(spark, [make_raw_bar(day(offset), 10) for offset in range(3)])
    uncommitted_dir = Path(warehouse.folder(tables.RAW_BARS), "00000001-part-load")
    raw_df.write.parquet(str(uncommitted_dir))
    (uncommitted_dir / "_SUCCESS").unlink()
    bars.start_raw_table_refresh(warehouse).awaitTermination()
    assert not warehouse.exists(tables.STAGED_BARS)

    warehouse.append(tables.RAW_BARS, raw_df, "load")
    for _ in range(2):
        bars.start_raw_table_refresh(warehouse).awaitTermination()
    assert collect_sorted_tuples(warehouse.read(tables.QUALITY_LOG), "total_rows") == [
        (3,),
        (3,),
    ]


@pytest.fixture
def months_read(warehouse, monkeypatch):
    """Record which month partitions of the staging table are scanned."""
    months, original_scan = set(), warehouse._scan

    def scan_spy(table, paths):
        if table == tables.STAGED_BARS:
            months.update(int(path[-6:]) for path in paths if "month_no=" in path)
        return original_scan(table, paths)

    monkeypatch.setattr(warehouse, "_scan", scan_spy)
    return months


def test_late_bar_scans_only_partitions_within_window_range(
    spark, warehouse, months_read
):
    dense_bars = [make_raw_bar(day(offset), 10 + offset % 7) for offset in range(700)]
    sparse_bars = [
        make_raw_bar(day(9 * step), 20 + step % 5, symbol="THIN")
        for step in range(-100, 140)
    ]
    date_dim_df = date_dimension(spark)
    staging.rebuild_staging(warehouse, raw_bars(spark, dense_bars + sparse_bars))
    staging.rebuild_fact(warehouse, date_dim_df)

    correction = make_raw_bar("2016-01-15", 99, loaded_at=LOAD_TIME + timedelta(days=1))
    months_read.clear()
    changed_df = staging.merge_into_staging(warehouse, raw_bars(spark, [correction]))
    assert months_read == {201601}
    assert staging.refresh_fact(warehouse, changed_df, date_dim_df).count() == 90
    assert months_read == {201510, 201511, 201512, 201601, 201602, 201603, 201604}

    late_bars = [
        make_raw_bar(day(4), 77, symbol="THIN"),
        make_raw_bar(day(-1), 5),
        make_raw_bar(day(700), 6),
    ]
    changed_df = staging.merge_into_staging(warehouse, raw_bars(spark, late_bars))
    assert (
        staging.refresh_fact(warehouse, changed_df, date_dim_df).count() == 90 + 90 + 1
    )
    all_bars_df = stage_bars(
        raw_bars(spark, [*dense_bars, *sparse_bars, correction, *late_bars])
    )
    assert_same_rows(
        warehouse.read(tables.DAILY_FACT), daily_fact(all_bars_df, date_dim_df)
    )
