"""Tests for series alignment, rolling correlations, baskets and event windows."""

from datetime import date

import numpy as np
import pytest

from quotemill import schemas
from quotemill.operators import pairs
from quotemill.operators.events import compute_event_impact, aggregate_events_by_month
from quotemill.sources.inputs import event_calendar
from tests.support import closes, day, make_df, collect_sorted_tuples

PAIRS_SCHEMA = "pair_id BIGINT, symbol_a STRING, symbol_b STRING"


def test_pair_legs_are_joined_on_leg_a_dates(spark):
    bars = closes(spark, A=[1, 2, None], B=[None, 20, 30])
    asset_pairs = make_df(
        spark, PAIRS_SCHEMA, [(1, "A", "B"), (2, "B", "B"), (3, "UNKNOWN", "B")]
    )
    matched_rows = [
        (1, day(1), 2.0, 20.0),
        (2, day(1), 20.0, 20.0),
        (2, day(2), 30.0, 30.0),
    ]
    assert (
        collect_sorted_tuples(
            pairs.pair_days(bars, asset_pairs, "inner", close="close_price")
        )
        == matched_rows
    )
    left_joined = pairs.pair_days(bars, asset_pairs, "left", close="close_price")
    assert collect_sorted_tuples(left_joined) == [(1, day(0), 1.0, None), *matched_rows]


def test_event_date_is_included_in_before_and_after_windows(spark):
    close_by_offset = {-31: 1, -30: 10, 0: 20, 30: 30, 31: 1}
    bars = closes(
        spark,
        A=[close_by_offset.get(offset) for offset in range(-31, 32)],
        B=range(1, 64),
    )
    events = event_calendar(
        spark, [(day(31), "SUPPLY", "cut")] * 2 + [(None, None, None)]
    )
    impact = compute_event_impact(
        bars, make_df(spark, PAIRS_SCHEMA, [(1, "A", "B"), (2, "UNKNOWN", "B")]), events
    )
    assert collect_sorted_tuples(impact.drop("event_date", "event_type")) == [
        (1, None, None, None, None, None),
        (1, "cut", 15.0, 25.0, 17.0, 47.0),
        (2, None, None, None, None, None),
        (2, "cut", None, None, None, None),
    ]


def test_monthly_events_are_concatenated_in_sorted_order(spark):
    entries = [
        (day(3), "", "a"),
        (day(1), "", "c"),
        (day(1), "", "Z"),
        (day(1), "", "c"),
    ]
    events = event_calendar(spark, [*entries, (day(0), "", None)])
    assert collect_sorted_tuples(aggregate_events_by_month(events)) == [
        (date(2015, 1, 1), "Z; c; c; a")
    ]
