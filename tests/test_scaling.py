"""Tests that query plans scale under key skew."""

import re

import pytest

from quotemill.operators import spreading
from quotemill.operators.calendar import date_dimension
from quotemill.operators.cleaning import stage_bars
from quotemill.operators.indicators import daily_fact
from quotemill.operators.quality import run_quality_checks
from quotemill.plans.tables import DAILY_FACT
from quotemill.queries.catalog import available_queries
from quotemill.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    make_raw_bar,
    raw_bars,
    run_duckdb_sql,
    sample_folder,
)

# Every query that joins series to pairs or baskets.
CROSS_SERIES_QUERIES = {
    name: query
    for name, query in available_queries().items()
    if query.__module__.endswith(("comparisons", "macro", "significance", "patterns"))
    or name in ("annual_supply_panel", "cross_source_agreement", "feed_audit_run")
}


@pytest.fixture
def raw_sample(spark):
    return read_input(spark, sample_folder("sf0.01"), "raw_bars")


def plan_below_first_shuffle(plan):
    return plan.rsplit("Exchange hashpartitioning", 1)[1]


def test_staging_deduplicates_map_side_before_shuffle(raw_sample):
    map_side_plan = plan_below_first_shuffle(get_physical_plan(stage_bars(raw_sample)))
    assert re.search(r"WindowGroupLimit .* Partial", map_side_plan)


def test_staging_prunes_unused_columns_and_parses_once(raw_sample):
    plan = get_physical_plan(stage_bars(raw_sample, ["close_price"]))
    assert not [
        name for name in ("open_price", "trade_volume", "usd_index") if name in plan
    ]
    assert len(re.findall(r"try_cast\(close_price#\d+ as decimal", plan)) == 1


def test_all_indicators_share_one_shuffle_and_one_sort(spark, raw_sample):
    plan = get_physical_plan(daily_fact(stage_bars(raw_sample), date_dimension(spark)))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol", plan)) == 1
    assert len(re.findall(r"Sort \[symbol", plan)) == 1


def test_facts_outside_date_dimension_are_partitioned_by_month(spark, warehouse):
    raw_df = raw_bars(
        spark, [make_raw_bar(f"{year}-06-01", 1) for year in (2015, 2024, 2025)]
    )
    fact_df = daily_fact(stage_bars(raw_df), date_dimension(spark))
    stored_df = warehouse.replace(DAILY_FACT, fact_df)
    assert_same_rows(stored_df, fact_df)
    assert len(stored_df.inputFiles()) == 3
    june_df = warehouse.read(
        DAILY_FACT, matching=spark.sql("SELECT 202406 AS month_no")
    )
    assert (len(june_df.inputFiles()), june_df.count()) == (1, 1)


def test_all_quality_checks_share_one_scan(raw_sample):
    plan = get_physical_plan(run_quality_checks(raw_sample))
    assert plan.count("FileScan") == 1
    assert "partial_count" in plan_below_first_shuffle(plan)


@pytest.mark.parametrize(("broadcast_bytes", "sharded"), [(10**9, 0), (0, 1), (0, 100)])
def test_fan_out_join_balances_skewed_key(spark, monkeypatch, broadcast_bytes, sharded):
    monkeypatch.setattr(spreading, "BROADCAST_LINKS_BYTES", broadcast_bytes)
    monkeypatch.setattr(spreading, "SHARDED_SERIES", sharded)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    series_df = session.range(900, numPartitions=1).selectExpr(
        "id % 30 AS symbol", "id AS bar"
    )
    links_df = session.range(6000).selectExpr(
        "if(id < 3000, 0, id % 31) AS symbol", "id AS link"
    )
    joined_df = spreading.fan_out_join(series_df, links_df, ["symbol"], "bar")

    assert_same_rows(joined_df, series_df.join(links_df, "symbol"))
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
