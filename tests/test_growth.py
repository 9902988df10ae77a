"""Scalability tests: task count must grow with input size, with no unnecessary shuffles."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quotemill.operators import cleaning, pairs, panel, profiling, spreading
from quotemill.operators.calendar import date_dimension, with_calendar
from quotemill.operators.indicators import daily_fact
from quotemill.plans import staging, tables
from quotemill.queries import audits, layers, macro, symbols
from quotemill.queries.statements import load_standalone_sql
from quotemill.sources.warehouse import Warehouse
from tests import support
from tests.support import (
    LOAD_TIME,
    assert_same_rows,
    day,
    get_physical_plan,
    make_raw_bar,
    raw_bars,
    collect_sorted_tuples,
)


def find_shuffles(df):
    return re.findall(r"(?<!Broadcast)Exchange (.*)", get_physical_plan(df))


def get_fixed_partition_counts(df, key):
    """Return the partition counts of the shuffles on ``key`` that AQE cannot coalesce."""
    pattern = rf"hashpartitioning\({key}#\w+, (\d+)\), REPARTITION_BY_NUM"
    return [int(count) for count in re.findall(pattern, get_physical_plan(df))]


def get_shuffle_row_counts(df):
    """Execute ``df`` and return the rows written by each shuffle. AQE must be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@pytest.fixture
def static(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.fixture
def raw(spark):
    symbol_days = [
        (symbol, offset) for symbol in ("GOLD", "OIL") for offset in range(70)
    ]
    return raw_bars(
        spark,
        [make_raw_bar(day(n), 10 + n % 7, symbol=symbol) for symbol, n in symbol_days],
    )


@pytest.fixture
def sample():
    return support.sample_folder("sf0.001")


@pytest.fixture
def large(spark, monkeypatch):
    """Patch the scan size so every table needs more tasks than cores; return the task count."""
    tasks = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(
        spreading, "scanned_bytes", lambda _: tasks * spreading.BYTES_PER_TASK
    )
    return tasks


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the DataFrame passed to each month-partitioned write."""
    captured_dfs = []
    writer_cls = type(spark.range(0).write)
    original_partition_by = writer_cls.partitionBy

    def spy(self, *columns):
        captured_dfs.append(self._df)
        return original_partition_by(self, *columns)

    monkeypatch.setattr(writer_cls, "partitionBy", spy)
    return captured_dfs


def test_staging_is_written_with_zstd_after_one_shuffle(warehouse, raw, written):
    staged = staging.rebuild_staging(warehouse, raw)
    assert [len(find_shuffles(df)) for df in written] == [1]
    footers = [
        pq.read_metadata(path.removeprefix("file://")) for path in staged.inputFiles()
    ]
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 3
    assert_same_rows(
        staged.drop("revised_by", "merge_action"), cleaning.stage_bars(raw)
    )


@pytest.fixture
def late(spark):
    later, earlier = (LOAD_TIME + timedelta(days=days) for days in (1, -1))
    rows = [
        make_raw_bar(
            day(30),
            50,
            loaded_at=later,
            file_name="b.csv",
            usd_index=7,
            trade_volume=None,
        ),
        make_raw_bar(day(30), 40, loaded_at=later, file_name="b.csv"),
        make_raw_bar(day(31), 60, loaded_at=earlier),
        make_raw_bar(day(32), -1, loaded_at=later),
        make_raw_bar(day(100), 70, usd_index=8),
        make_raw_bar(None, 80),
    ]
    return raw_bars(spark, rows)


def test_bulk_refresh_needs_no_merge_on_read(spark, warehouse, raw, late, monkeypatch):
    monkeypatch.setattr(staging, "BULK_BYTES", 0)
    monkeypatch.setattr(staging, "REWRITE_FACTOR", 10**6)
    date_dim = date_dimension(spark)
    for tag, batch in {"first": raw, "second": late}.items():
        changed = staging.merge_into_staging(warehouse, batch, tag)
        staging.refresh_fact(warehouse, changed, date_dim, tag)

    fact = warehouse.read(tables.DAILY_FACT)
    assert "Join" not in get_physical_plan(fact) + get_physical_plan(
        warehouse.read(tables.STAGED_BARS)
    )
    rebuilt = daily_fact(cleaning.stage_bars(raw.union(late)), date_dim)
    assert_same_rows(fact.drop("usd_index"), rebuilt.drop("usd_index"))


def test_bulk_and_small_merges_match_and_are_idempotent(
    spark, tmp_path, raw, late, monkeypatch
):
    monkeypatch.setattr(staging, "REWRITE_FACTOR", 10**6)
    results = []
    for thresholds in ((0, 10**9), (10**9, 0)):
        root = str(tmp_path / str(thresholds[0]))
        staging.rebuild_staging(Warehouse(spark, root), raw)
        for threshold in thresholds:
            monkeypatch.setattr(staging, "BULK_BYTES", threshold)
            changed = staging.merge_into_staging(Warehouse(spark, root), late, "late")
            assert collect_sorted_tuples(
                changed, "close_price", "usd_index", "revised_by", "merge_action"
            ) == [
                (50.0, None, "b.csv", "UPDATED"),
                (70.0, 8.0, None, "INSERTED"),
            ]
        results.append(Warehouse(spark, root).read(tables.STAGED_BARS))
    assert_same_rows(*results)


def test_cleaning_report_counts_months_without_count_distinct(spark, large):
    closes = support.closes(spark, GOLD=[1, 2, *[None] * 340, 3, *[None] * 22, 4])
    flagged = cleaning.flag_outliers(closes)
    series = closes.selectExpr("symbol AS series", "trade_date AS obs_date")
    files = closes.selectExpr("symbol AS file_name", "trade_date AS month_start")
    report = profiling.cleaning_report(
        raw_bars=closes,
        closes=flagged,
        raw_macro=series,
        observations=series,
        export_files=files,
        export_lines=files,
        supply=files,
    )
    assert "count(distinct" not in get_physical_plan(report)
    assert get_fixed_partition_counts(flagged, "symbol") == [large]
    assert (
        collect_sorted_tuples(report, "clean_rows", "clean_months", "last_date")
        == [(4, 3, day(365))] * 3
    )


def test_layer_audit_avoids_sort_aggregate_and_is_null_safe(spark):
    def make_staged_bars(*volumes):
        rows = [
            make_raw_bar(day(n), 10, trade_volume=volume)
            for n, volume in enumerate(volumes)
        ]
        return cleaning.parse_bars(raw_bars(spark, rows))

    bars = make_staged_bars(1, None, None, 4, 5, 6)
    fact = make_staged_bars(1, None, 3, None, 9).selectExpr(
        "*", "1D AS ma7_close", "1D AS ma30_close"
    )
    audit = profiling.audit_layers(bars, bars, fact)
    assert "SortAggregate" not in get_physical_plan(audit)
    assert collect_sorted_tuples(
        audit, "missing_facts", "orphan_facts", "stale_facts"
    ) == [(1, 0, 3)]


def test_large_fact_table_is_written_without_extra_shuffle(
    spark, warehouse, raw, large, written
):
    staging.rebuild_staging(warehouse, raw)
    fact = staging.rebuild_fact(warehouse, date_dimension(spark))
    assert (
        len(find_shuffles(written[-1])),
        get_fixed_partition_counts(written[-1], "symbol"),
    ) == (1, [large])
    assert_same_rows(fact, daily_fact(cleaning.stage_bars(raw), date_dimension(spark)))
    february = spark.sql("SELECT 201502 AS month_no")
    assert warehouse.read(tables.DAILY_FACT, matching=february).count() == 2 * 28


def test_calendar_join_does_not_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    days = session.range(9).selectExpr(
        "date_add(DATE '2015-01-01', int(id)) AS trade_date"
    )
    assert find_shuffles(with_calendar(days, date_dimension(session))) == []


def test_clean_closes_keeps_each_symbol_month_in_one_partition(raw, large):
    closes = cleaning.clean_closes(raw)
    partition_ids = closes.selectExpr(
        "symbol", "month(trade_date)", "spark_partition_id()"
    )
    assert get_fixed_partition_counts(closes, spreading.SLICE_COLUMN) == [2 * large]
    assert len(set(collect_sorted_tuples(partition_ids))) == 2 * 3


def test_scanned_bytes_reports_streaming_micro_batch_size(spark, tmp_path, raw):
    folder, sizes = str(tmp_path / "raw"), []
    raw.write.parquet(folder)
    writer = spark.readStream.schema(raw.schema).parquet(folder).writeStream
    writer = writer.foreachBatch(
        lambda batch, _: sizes.append(spreading.scanned_bytes(batch))
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sizes == [
        sum(file.stat().st_size for file in tmp_path.glob("raw/*.parquet"))
    ]


def test_bulk_merge_uses_one_shuffle_sized_by_input(
    spark, sample, large, written, monkeypatch
):
    monkeypatch.setattr(staging, "BULK_BYTES", 0)
    monkeypatch.setattr(staging, "REWRITE_FACTOR", 10**6)
    merged = layers.merge_late_loads(spark, sample)
    assert len(find_shuffles(written[-1])) == 1
    assert get_fixed_partition_counts(written[-1], spreading.SLICE_COLUMN) == [
        2 * large
    ]
    assert_same_rows(
        merged, support.run_duckdb_sql(load_standalone_sql("merge_late_loads"), sample)
    )


def test_validate_layers_uses_one_shuffle_per_layer(
    spark, tmp_path, raw, large, written
):
    raw.write.parquet(str(tmp_path / "raw_bars.parquet"))
    counts = audits.validate_layers(spark, str(tmp_path))
    assert [len(find_shuffles(df)) for df in written] == [1, 1]
    assert (
        collect_sorted_tuples(counts, "raw_rows", "staging_rows", "fact_rows")
        == [(70, 70, 70)] * 2
    )


@pytest.mark.parametrize("tasks", [1000, 6000])
def test_rolling_correlation_partitions_scale_with_pair_count(spark, tasks):
    ids = spark.range(tasks * pairs.PAIRS_PER_TASK)
    asset_pairs = ids.selectExpr(
        "id AS pair_id", "'GOLD' AS symbol_a", "'OIL' AS symbol_b"
    )
    correlations = pairs.rolling_return_correlation(
        support.closes(spark, GOLD=[1], OIL=[2]), asset_pairs
    )
    assert get_fixed_partition_counts(correlations, "pair_id") == [tasks]


def test_staging_partitions_scale_with_input_without_pre_shuffle_sort(
    spark, tmp_path, raw, monkeypatch
):
    folder = str(tmp_path / "raw")
    raw.write.parquet(folder)
    raw_df = spark.read.parquet(folder)
    monkeypatch.setattr(
        spreading, "BYTES_PER_TASK", spreading.scanned_bytes(raw_df) / 256
    )
    baseline, doubled = (
        cleaning.stage_bars(df, by_month=True) for df in (raw_df, raw_df.union(raw_df))
    )
    (tasks,) = get_fixed_partition_counts(baseline, spreading.SLICE_COLUMN)
    assert get_fixed_partition_counts(doubled, spreading.SLICE_COLUMN) == [2 * tasks]
    assert "Sort" not in get_physical_plan(doubled).rpartition("Exchange")[2]


def test_initial_and_refreshed_staging_partitions_scale_with_input(
    spark, tmp_path, raw, large, written
):
    raw.write.parquet(str(tmp_path / "raw_bars.parquet"))
    drift = layers.staging_snapshot_drift(
        spark, str(tmp_path), LOAD_TIME + timedelta(days=1)
    )
    initial, _, refreshed = (
        get_fixed_partition_counts(df, spreading.SLICE_COLUMN) for df in written
    )
    assert initial == refreshed == [2 * large]
    assert (
        collect_sorted_tuples(drift, "copy_rows", "current_rows", "changed_closes")
        == [(70, 70, 0)] * 2
    )


def test_dollar_level_correlation_has_no_pre_shuffle_sort(spark, sample):
    plan = get_physical_plan(symbols.dollar_level_correlation(spark, sample))
    assert "Sort" not in plan.rpartition("Exchange")[2]


def test_pair_overlap_partitions_scale_with_pair_count(spark, sample, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 1 / 256)
    pair_count = spark.read.parquet(f"{sample}/asset_pairs.parquet").count()
    assert get_fixed_partition_counts(macro.pair_overlap(spark, sample), "pair_id") == [
        256 * pair_count
    ]


def test_daily_fact_is_built_from_raw_bars_in_two_shuffles(
    spark, tmp_path, raw, large, written
):
    raw.write.parquet(str(tmp_path / "raw_bars.parquet"))
    fact = layers.daily_fact(spark, str(tmp_path))
    assert [len(find_shuffles(df)) for df in written] == [2]
    assert_same_rows(fact, daily_fact(cleaning.stage_bars(raw), date_dimension(spark)))


def test_raw_profile_shuffles_one_row_per_symbol_month(static, tmp_path, raw):
    raw.union(raw).coalesce(1).write.parquet(str(tmp_path / "raw"))
    profile = profiling.profile_raw_bars(static.read.parquet(str(tmp_path / "raw")))
    assert max(get_shuffle_row_counts(profile)) == 2 * 3
    assert (
        collect_sorted_tuples(profile, "total_rows", "distinct_dates")
        == [(140, 70)] * 2
    )


def test_raw_profile_counts_each_date_string_as_distinct(spark):
    # Synthetic date strings, including the malformed ones.
    date_strings = [
        "4/3/2015",
        "04/3/2015",
        "04/03/2015",
        " 4/3/2015",
        "39/3/2015",
        "40/3/2015",
    ]
    date_strings += [
        "0/3/2015",
        "00/3/2015",
        "/3/2015",
        "3/14/2015",
        "2015-03-04",
        "2015-03-4",
    ]
    date_strings += [
        "2015-3-04",
        "2015-03-04\n",
        "2015-03",
        "2015-03-",
        "2015-03-0",
        "4",
        "4/",
        "/",
        "",
    ]
    rows = [make_raw_bar(text, 1) for text in (*date_strings, *date_strings, None)]
    profile = profiling.profile_raw_bars(
        raw_bars(spark, [*rows, make_raw_bar(None, "x", symbol="OIL")])
    )
    assert collect_sorted_tuples(profile) == [
        ("GOLD", len(rows), len(date_strings), 0, 0, day(58), day(68)),
        ("OIL", 1, 0, 0, 1, None, None),
    ]


def test_raw_prices_are_written_without_dictionary_encoding(warehouse, raw):
    (path,) = warehouse.append(tables.RAW_BARS, raw).inputFiles()
    columns = (
        pq.read_metadata(path.removeprefix("file://")).row_group(0).to_dict()["columns"]
    )
    has_dictionary = {
        column["path_in_schema"]: column["has_dictionary_page"] for column in columns
    }
    assert (has_dictionary["symbol"], has_dictionary["close_price"]) == (True, False)


def test_market_signals_compute_each_variance_once_and_scale_partitions(
    spark, sample, monkeypatch
):
    plan = get_physical_plan(macro.market_signals(spark, sample))
    assert len(re.findall(r"var_pop\(", plan)) == 7
    monkeypatch.setattr(panel, "PANELS_PER_TASK", 1 / 256)
    pair_count = spark.read.parquet(f"{sample}/asset_pairs.parquet").count()
    assert get_fixed_partition_counts(
        macro.market_signals(spark, sample), "pair_id"
    ) == [256 * pair_count]


def test_snapshot_copy_and_comparison_partitions_scale_with_input(
    spark, tmp_path, raw, late, large, written
):
    new_bars = raw_bars(
        spark, [make_raw_bar(day(101), 5, loaded_at=LOAD_TIME + timedelta(days=1))]
    )
    raw.union(late).union(new_bars).write.parquet(str(tmp_path / "raw_bars.parquet"))
    drift = layers.staging_snapshot_drift(
        spark, str(tmp_path), LOAD_TIME + timedelta(hours=1)
    )
    assert (
        len(find_shuffles(written[1])),
        get_fixed_partition_counts(written[1], spreading.SLICE_COLUMN),
    ) == (1, [2 * large])
    bar_key_shuffles = [
        shuffle for shuffle in find_shuffles(drift) if "trade_date" in shuffle
    ]
    assert [
        f" {2 * large}), REPARTITION_BY_NUM" in shuffle for shuffle in bar_key_shuffles
    ] == [True, True]
    assert collect_sorted_tuples(drift) == [
        ("GOLD", 71, 72, 1, 1),
        ("OIL", 70, 70, 0, 0),
    ]


def test_pair_overlap_shuffles_one_row_per_leg_and_month(static):
    closes = support.closes(
        static, GOLD=[1] * 90, OIL=[1, None] * 45, TIN=[None, 1] * 45
    )
    series = closes.selectExpr("symbol AS series", "trade_date AS obs_date")
    asset_pairs = static.range(20).selectExpr(
        "id AS pair_id",
        "if(id < 10, 'GOLD', 'TIN') AS symbol_a",
        "'OIL' AS symbol_b",
        *(f"'NONE' AS {index}_series" for index in ("dxy", "cpi", "vix")),
    )
    overlap = panel.pair_overlap(asset_pairs, closes, series)
    assert max(get_shuffle_row_counts(overlap)) == 20 * 2 * 4
    assert (
        collect_sorted_tuples(overlap, "shared_days", "price_months")
        == [(0, 4)] * 10 + [(45, 4)] * 10
    )
