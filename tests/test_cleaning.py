"""Tests for deduplicating daily bars, merging corrections and auditing raw rows."""

import dataclasses
import random
from datetime import date, timedelta

import pytest

from quotemill import schemas
from quotemill.functions.parsing import parse_date
from quotemill.operators import cleaning, profiling, quality
from quotemill.operators.merging import compute_snapshot_drift
from quotemill.plans import staging, tables
from quotemill.plans.quality_log import (
    audit_quality,
    get_latest_findings,
    recheck_quality,
)
from quotemill.plans.run import Run
from tests.support import (
    LOAD_TIME,
    MONDAY,
    closes,
    day,
    make_df,
    make_raw_bar,
    raw_bars,
    collect_sorted_tuples,
)


def load_time_plus(seconds):
    return LOAD_TIME + timedelta(seconds=seconds)


def test_invalid_correction_does_not_replace_valid_bar(spark):
    rows = [
        make_raw_bar("2015-01-05", 10),
        make_raw_bar("5/1/2015", 11, loaded_at=load_time_plus(1)),
        make_raw_bar("2015-01-05", -1, loaded_at=load_time_plus(2)),
        make_raw_bar(
            "2015-01-05", 12, low_price=5, high_price=4, loaded_at=load_time_plus(3)
        ),
        make_raw_bar("2015-01-05", 13, symbol="gold"),
    ]
    staged_df = cleaning.stage_bars(raw_bars(spark, rows), ["close_price"])
    assert collect_sorted_tuples(staged_df) == [
        ("GOLD", MONDAY, 11.0),
        ("gold", MONDAY, 13.0),
    ]


def test_deduplication_breaks_ties_by_greatest_file_name_then_values(spark):
    rows = [
        make_raw_bar(day(0), 9, file_name="b.csv"),
        make_raw_bar(day(0), 10, file_name="Z.csv"),
        make_raw_bar(day(1), 9),
        make_raw_bar(day(1), 10, open_price=None, trade_volume=999),
        make_raw_bar(day(1), 10, open_price=-1, trade_volume="1K"),
    ]
    staged_df = cleaning.stage_bars(raw_bars(spark, rows * 2))
    assert collect_sorted_tuples(
        staged_df, "close_price", "open_price", "trade_volume"
    ) == [
        (9.0, 9.0, 100),
        (10.0, -1.0, 1000),
    ]


def test_column_pruning_does_not_affect_deduplication(spark):
    choice = random.Random(3).choice
    value_columns = (
        "open_price",
        "trade_volume",
        "sp500_index",
        "usd_index",
        "oil_etf_price",
    )
    rows = [
        make_raw_bar(
            day(choice(range(30))),
            choice([1, 2]),
            **{name: choice([None, 1, 2]) for name in value_columns}
        )
        for _ in range(900)
    ]
    raw_df = raw_bars(spark, rows).repartition(5)
    full_rows = cleaning.stage_bars(raw_df).collect()
    for columns in ([], ["trade_volume"], ["usd_index", "file_name"]):
        expected = [
            tuple(row[name] for name in (*schemas.BAR_KEY, *columns))
            for row in full_rows
        ]
        assert collect_sorted_tuples(cleaning.stage_bars(raw_df, columns)) == sorted(
            expected
        )


def test_clean_closes_skips_range_check_and_accepts_thousands_separators(spark):
    raw_df = raw_bars(
        spark,
        [make_raw_bar(day(0), 10, low_price=None), make_raw_bar(day(1), "1,234.5")],
    )
    assert cleaning.stage_bars(raw_df).isEmpty()
    assert collect_sorted_tuples(cleaning.clean_closes(raw_df), "close_price") == [
        (10.0,),
        (1234.5,),
    ]


def test_rules_support_custom_month_first_date_parser(spark):
    parsers = {**cleaning.BAR_RULES.parsers}
    parsers["trade_date"] = lambda text: parse_date(text, ["month/day/year"])
    rules = dataclasses.replace(cleaning.BAR_RULES, parsers=parsers)
    valid_df = cleaning.current_rows(
        raw_bars(spark, [make_raw_bar("03/04/2015", 1)]), rules, []
    )
    assert collect_sorted_tuples(valid_df) == [("GOLD", date(2015, 3, 4))]


def test_outliers_are_flagged_but_not_dropped(spark):
    closes_df = closes(spark, SPIKE=[10, 11] * 10 + [500], FLAT=[0.1] * 9, LONE=[7])
    flagged_df = cleaning.flag_outliers(closes_df)
    assert collect_sorted_tuples(flagged_df.groupBy("is_outlier").count()) == [
        (False, 30),
        (True, 1),
    ]
    assert collect_sorted_tuples(flagged_df.filter("is_outlier"), "close_price") == [
        (500.0,)
    ]


def test_clean_observations_keeps_latest_parseable_revision(spark):
    rows = [
        ("RATE", "2015-01-05", "0.5", LOAD_TIME, "a", None),
        ("RATE", " 2015-1-5", "-0.25", load_time_plus(1), "a", None),
        ("RATE", "2015-01-05", ".", load_time_plus(2), "a", None),
        ("RATE", "6/1/2015", "1", LOAD_TIME, "a", None),
    ]
    observations_df = cleaning.clean_observations(
        make_df(spark, schemas.RAW_MACRO, rows)
    )
    assert collect_sorted_tuples(observations_df) == [("RATE", MONDAY, -0.25)]


def test_raw_layer_supports_point_in_time_reads(spark):
    raw_df = raw_bars(
        spark,
        [make_raw_bar(MONDAY, n, loaded_at=load_time_plus(n)) for n in (1, 2, 3, 302)],
    )
    assert collect_sorted_tuples(cleaning.filter_as_of(raw_df), "close_price") == [
        ("1",),
        ("2",),
    ]
    assert collect_sorted_tuples(
        cleaning.filter_as_of(raw_df, load_time_plus(1)), "close_price"
    ) == [("1",)]


def test_merge_updates_prices_but_preserves_companion_columns_and_file_name(
    spark, warehouse
):
    initial_rows = [make_raw_bar(day(0), 10, usd_index=90), make_raw_bar(day(1), 20)]
    overrides = {
        "loaded_at": load_time_plus(5),
        "file_name": "m.csv",
        "usd_index": 95,
        "trade_volume": None,
    }
    changes_df = raw_bars(
        spark,
        [make_raw_bar(day(0), 11, **overrides), make_raw_bar(day(2), 30, **overrides)],
    )
    superseded_df = raw_bars(
        spark,
        [make_raw_bar(day(0), 99, loaded_at=load_time_plus(5), file_name="b.csv")],
    )
    staging.rebuild_staging(warehouse, raw_bars(spark, initial_rows))

    assert staging.merge_into_staging(warehouse, changes_df).count() == 2
    assert staging.merge_into_staging(
        warehouse, changes_df.union(superseded_df)
    ).isEmpty()

    columns = ("close_price", "trade_volume", "usd_index", "file_name", "merge_action")
    assert collect_sorted_tuples(warehouse.read(tables.STAGED_BARS), *columns) == [
        (11.0, None, 90.0, "a.csv", "UPDATED"),
        (20.0, 100, None, "a.csv", None),
        (30.0, None, 95.0, "m.csv", "INSERTED"),
    ]


def test_staging_snapshot_is_unchanged_by_rebuild(spark, warehouse):
    initial_rows = [make_raw_bar(day(0), 10), make_raw_bar(day(1), 20)]
    new_rows = [
        make_raw_bar(day(1), 21, loaded_at=load_time_plus(1)),
        make_raw_bar(day(0), 5, symbol="OIL"),
    ]
    staging.rebuild_staging(warehouse, raw_bars(spark, initial_rows))
    staging.copy_staging(warehouse)
    current_df = staging.rebuild_staging(
        warehouse, raw_bars(spark, initial_rows + new_rows)
    )
    drift_df = compute_snapshot_drift(
        current_df, warehouse.read(tables.STAGED_BARS_COPY)
    )
    assert collect_sorted_tuples(drift_df) == [
        ("GOLD", 2, 2, 0, 1),
        ("OIL", 0, 1, 1, 0),
    ]


def test_duplicate_dates_are_counted_on_raw_strings(spark):
    raw_df = raw_bars(
        spark,
        [make_raw_bar(raw_date, 1) for raw_date in ("a", "a", "a", "a ", None, None)],
    )
    findings_df = quality.run_quality_checks(raw_df).filter("issue_count > 0")
    assert collect_sorted_tuples(
        findings_df, "check_name", "issue_count", "pct_affected", "severity"
    ) == [
        ("DUPLICATE_DATES", 3, 50.0, "HIGH"),
        ("NULL_OR_BLANK_DATE", 2, 33.33, "HIGH"),
    ]


def test_range_violation_is_severe_only_when_low_exceeds_high(spark):
    rows = [
        make_raw_bar(MONDAY, 12, symbol="MILD", low_price=None, high_price=11),
        make_raw_bar(MONDAY, 10, symbol="SEVERE", low_price=11, high_price=9),
        make_raw_bar(MONDAY, "halted", symbol="UNREADABLE"),
    ]
    findings_df = quality.run_quality_checks(
        raw_bars(spark, rows), [quality.RANGE_VIOLATIONS]
    )
    assert collect_sorted_tuples(findings_df, "symbol", "issue_count", "severity") == [
        ("MILD", 1, "LOW"),
        ("SEVERE", 1, "HIGH"),
        ("UNREADABLE", 0, "LOW"),
    ]


def test_rejects_duplicate_checks_on_multiple_columns(spark):
    checks = [
        quality.DUPLICATE_DATES,
        quality.QualityCheck("FILES", "", repeats_of="file_name"),
    ]
    with pytest.raises(ValueError, match="only one"):
        quality.run_quality_checks(raw_bars(spark, []), checks)


def test_quality_log_retains_previous_runs(spark, warehouse):
    audit_quality(
        Run(warehouse, "one", LOAD_TIME), raw_bars(spark, [make_raw_bar(None, 1)] * 2)
    )
    recheck_quality(
        Run(warehouse, "two", load_time_plus(1)),
        raw_bars(spark, [make_raw_bar(MONDAY, 0)]),
    )
    log_df = warehouse.read(tables.QUALITY_LOG)
    assert collect_sorted_tuples(log_df.groupBy("run_id").count()) == [
        ("one", 6),
        ("two", 2),
    ]
    assert collect_sorted_tuples(
        get_latest_findings(warehouse).groupBy("run_id").count()
    ) == [("one", 4), ("two", 2)]


def test_only_gaps_over_five_days_are_reported(spark):
    rows = [
        make_raw_bar(day(0), 10),
        make_raw_bar(day(5), 10),
        make_raw_bar(day(11), 10, high_price=9),
    ]
    findings_df = quality.bar_audit_findings(cleaning.stage_bars(raw_bars(spark, rows)))
    assert collect_sorted_tuples(
        findings_df, "finding", "day_name", "previous_date", "gap_days"
    ) == [
        ("GAP", "Friday", day(5), 6),
        ("HIGH_TOO_LOW", "Friday", None, None),
        ("WEEKEND", "Saturday", None, None),
    ]


def test_empty_table_has_zero_row_count(spark):
    layer_tables = {
        ("raw", "bars"): closes(spark, A=[1, 2]),
        ("clean", "bars"): closes(spark),
    }
    assert collect_sorted_tuples(profiling.count_table_rows(layer_tables)) == [
        ("clean", "bars", 0),
        ("raw", "bars", 2),
    ]
