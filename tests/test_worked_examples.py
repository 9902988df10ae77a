"""End-to-end query tests on small inputs with hand-computed expected results."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.operators import features, inference, pairs, resampling
from quotemill.queries.catalog import available_queries
from tests.support import day, make_df, make_raw_bar, collect_sorted_tuples

GOLD_OIL_PAIRS = [{"pair_id": 1, "symbol_a": "GOLD", "symbol_b": "OIL"}]
YEAR_BOUNDARY_BARS = [
    make_raw_bar("2013-12-31", 3, trade_volume=None),
    make_raw_bar("2014-01-01", 8, trade_volume=5),
    make_raw_bar("2014-01-31", 1.005, trade_volume=8),
    make_raw_bar("2014-12-31", 8.0004, trade_volume=None),
]


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query over the given input rows.

    asset_pairs defaults to GOLD_OIL_PAIRS; all other input tables default to empty.
    """

    def run_query(name, raw_bars=(), **other_tables):
        rows_by_table = {
            "raw_bars": raw_bars,
            "asset_pairs": GOLD_OIL_PAIRS,
            **other_tables,
        }
        for table, schema in schemas.INPUT_TABLES.items():
            arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
            arrow_table = pa.Table.from_pylist(
                [*rows_by_table.get(table, ())], arrow_schema
            )
            pq.write_table(arrow_table, tmp_path / f"{table}.parquet")
        return available_queries()[name](spark, str(tmp_path))

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def month(offset):
    return date(2012 + offset // 12, 1 + offset % 12, 1)


def moves(*pct_changes, symbol="GOLD"):
    """Build bars on consecutive days that open at 100 and close at the given percent changes."""
    closes = enumerate(100 + change for change in pct_changes)
    return [
        make_raw_bar(day(i), close, open_price=100, symbol=symbol)
        for i, close in closes
    ]


def make_quote_sheet_rows(**columns):
    lines = (
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    )
    return [
        {"symbol": "GOLD", "line_no": i, "quote_date": str(day(i)), **line}
        for i, line in enumerate(lines)
    ]


def test_annual_summary(ask):
    assert collect_sorted_tuples(ask("annual_summary", YEAR_BOUNDARY_BARS)) == [
        ("GOLD", 2013, 1, 3.0, 3.0, 3.0, None, 3.0, 3.0, 0.0),
        ("GOLD", 2014, 3, 1.01, 8.0, 5.67, 13, 8.0, 8.0004, 0.01),
    ]


def test_annual_summary_raises_on_volume_overflow(ask):
    high_volume_bars = [
        make_raw_bar(day(i), 1, trade_volume=10**18 - 1) for i in range(10)
    ]
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        ask("annual_summary", high_volume_bars).collect()


def test_price_summary(ask):
    extreme_prices = ("9999999999.0049", "9999999999.0051")
    high_price_bars = [
        make_raw_bar(day(i), extreme_prices[i % 2], symbol="DEAR") for i in range(1000)
    ]
    bars = [
        *YEAR_BOUNDARY_BARS,
        *high_price_bars,
        make_raw_bar(day(0), 2.675, symbol="ONE"),
    ]
    assert collect_sorted_tuples(ask("price_summary", bars)) == [
        ("DEAR", 1000, 9999999999.0051, 9999999999.0049, 9999999999.01, 0.0),
        ("GOLD", 4, 8.0004, 1.005, 5.0, 3.56),
        ("ONE", 1, 2.675, 2.675, 2.68, None),
    ]


def test_monthly_summary(ask):
    assert collect_sorted_tuples(ask("monthly_summary", YEAR_BOUNDARY_BARS)) == [
        ("GOLD", "2013-12", 2013, "Dec", 1, 3.0, 3.0, 3.0, None),
        ("GOLD", "2014-01", 2014, "Jan", 2, 4.5, 8.0, 1.01, 7),
        ("GOLD", "2014-12", 2014, "Dec", 1, 8.0, 8.0, 8.0, None),
    ]


def test_quarterly_summary(ask):
    assert collect_sorted_tuples(ask("quarterly_summary", YEAR_BOUNDARY_BARS)) == [
        ("GOLD", "2013-Q4", 1, 3.0, 3.0, 3.0, False),
        ("GOLD", "2014-Q1", 2, 4.5, 1.01, 8.0, True),
        ("GOLD", "2014-Q4", 1, 8.0, 8.0, 8.0, True),
    ]


def test_crossover_averages_round_half_up_at_high_prices(ask):
    bars = [make_raw_bar(day(i), 200_000.04 if i == 7 else 200_000) for i in range(8)]
    assert collect_sorted_tuples(
        ask("ma_crossovers", bars), "trade_date", "ma7", "ma30"
    ) == [(day(7), 200_000.01, 200_000.01)]


def test_return_seasonality(ask):
    closes = {"2013-12-31": 100, "2014-01-02": 110, "2014-03-01": 55, "2015-01-31": 66}
    result_df = ask(
        "return_seasonality", [make_raw_bar(*close) for close in closes.items()]
    )
    assert collect_sorted_tuples(result_df) == [
        ("GOLD", 1, 2, 15 * 21),
        ("GOLD", 3, 1, -50 * 21),
    ]


def test_largest_moves(ask):
    actual = collect_sorted_tuples(ask("largest_moves", moves(2, -2, -9, 9, *[3] * 20)))
    assert actual[:2] == [
        ("GOLD", 1, day(2), 91.0, 98.0, -7.0, -9.0),
        ("GOLD", 2, day(3), 109.0, 91.0, 18.0, 9.0),
    ]
    assert [row[1:3] for row in actual[2:]] == [
        (rank, day(rank + 1)) for rank in range(3, 16)
    ]


def test_top_volume_days(ask):
    volumes = [0] * 88 + [100] * 11 + [101, None]
    bars = [
        make_raw_bar(day(i), 1, trade_volume=volume) for i, volume in enumerate(volumes)
    ]
    actual = collect_sorted_tuples(
        ask("top_volume_days", bars), "volume_rank", "trade_date", "volume_zscore"
    )
    assert actual == [
        (1, day(99), 2.72),
        *((rank, day(86 + rank), 2.69) for rank in range(2, 11)),
    ]


def test_smoothed_volume(ask):
    volumes = [21_000, None, *[0] * 20, 42_000]
    bars = [
        make_raw_bar(day(i), 1, trade_volume=volume) for i, volume in enumerate(volumes)
    ]
    actual = collect_sorted_tuples(
        ask("smoothed_volume", bars), "trade_date", "smooth_volume_k"
    )
    assert [mean for _, mean in actual] == [None] * 20 + [1.0, 2.0]


def test_crash_volume_shift(ask):
    volumes = {"2014-06-30": 10, "2014-10-01": 10, "2016-03-31": 20}
    volumes |= {"2014-07-01": 999, "2016-04-01": 999}
    bars = [
        make_raw_bar(trade_date, 1, trade_volume=volume)
        for trade_date, volume in volumes.items()
    ]
    bars += [
        make_raw_bar(trade_date, 1, trade_volume=0, symbol="IDLE")
        for trade_date in volumes
    ]
    assert collect_sorted_tuples(ask("crash_volume_shift", bars)) == [
        ("GOLD", 10, 15, 0.5),
        ("IDLE", 0, 0, None),
    ]


def test_risk_profile(ask):
    bars = [*moves(2, 5, -1), make_raw_bar(day(0), 7, open_price=0, symbol="SHUT")]
    assert collect_sorted_tuples(ask("risk_profile", bars)) == [
        ("GOLD", 3, 3.0, 47.6, 1, 33.3, -5.7),
        ("SHUT", 0, None, None, 0, None, 0.0),
    ]


def test_yearly_volatility(ask):
    bars = [
        *moves(2, 5, -1),
        make_raw_bar("2014-12-31", 1),
        make_raw_bar("2016-01-01", 1, open_price=0),
    ]
    assert collect_sorted_tuples(ask("yearly_volatility", bars)) == [
        ("GOLD", 2014, 1, None, None),
        ("GOLD", 2015, 3, 3.0, 47.6),
    ]


def test_volatility_box_stats(spark):
    rows = [
        ("GOLD", value) for value in (0.5, 1.0, 4.0, 4.5, 5.0, 5.5, 6.0, 9.0, 9.5, None)
    ]
    volatility_df = make_df(spark, "symbol STRING, volatility DOUBLE", rows)
    assert collect_sorted_tuples(
        resampling.compute_volatility_box_stats(volatility_df)
    ) == [("GOLD", 9, 5, 4, 5, 6, 1, 9, 2)]


def test_dollar_level_correlation(ask):
    usd_index_by_symbol = {
        "AGAINST": (3, 2, 1),
        "FLAT": (1, 1, None),
        "HALF": (3, 1, 2),
        "NONE": [None] * 3,
    }
    bars = [
        make_raw_bar(day(i), i + 1, symbol=symbol, usd_index=usd_index)
        for symbol, values in usd_index_by_symbol.items()
        for i, usd_index in enumerate(values)
    ]
    assert collect_sorted_tuples(ask("dollar_level_correlation", bars)) == [
        ("AGAINST", 3, -1.0, "STRONG INVERSE"),
        ("FLAT", 2, None, "NO INVERSE RELATIONSHIP"),
        ("HALF", 3, -0.5, "MILD INVERSE"),
    ]


def test_dollar_link_stability(ask):
    bars = [make_raw_bar(day(i), 1 + i % 2, usd_index=2 - i % 2) for i in range(128)]
    result_df = ask(
        "dollar_link_stability", [*bars, make_raw_bar(day(128), 1, usd_index=0)]
    )
    assert collect_sorted_tuples(
        result_df, "windows", "mean_corr", "negative_share"
    ) == approx_rows((2, -1, 1))


def test_validate_layers(ask):
    bars = [*YEAR_BOUNDARY_BARS * 2, make_raw_bar(day(0), -1, symbol="DUD")]
    assert collect_sorted_tuples(ask("validate_layers", bars)) == [
        ("DUD", 1, 0, 0, None, None, 0, 0, 0, 0, 0),
        ("GOLD", 8, 4, 4, date(2013, 12, 31), date(2014, 12, 31), 0, 0, 2, 0, 0),
    ]


def test_quote_coverage(ask):
    result_df = ask(
        "quote_coverage",
        quote_sheets=make_quote_sheet_rows(rhodium_price=[0, 5, math.nan]),
    )
    assert collect_sorted_tuples(
        result_df.where("series IN ('rhodium_price', 'silver_price')")
    ) == [
        ("GOLD", "rhodium_price", 3, day(1), day(1), 2, 66.67),
        ("GOLD", "silver_price", 3, None, None, 3, 100.0),
    ]


def test_stale_quote_scan(ask):
    result_df = ask(
        "stale_quote_scan",
        quote_sheets=make_quote_sheet_rows(euro_price=[0, 0, -1, None, None, -1]),
    )
    assert result_df.count() == 10
    assert collect_sorted_tuples(result_df.where("series = 'euro_price'")) == [
        ("GOLD", "euro_price", 6, 4, 2, 1, 0.2)
    ]


def test_describe_quotes(ask):
    quotes = make_quote_sheet_rows(euro_price=[7, 1, None, 1, 3], rhodium_price=[0] * 5)
    assert collect_sorted_tuples(
        ask("describe_quotes", moves(0), quote_sheets=quotes)
    ) == approx_rows(
        ("GOLD", "close_price", 1, 100, None, 100, 100, 100, 100, 100),
        ("GOLD", "euro_price", 4, 3, 8**0.5, 1, 1, 2, 4, 7),
    )


def test_rolling_correlation_summary(spark):
    rows = [(1, -0.5), (1, 0.0), (1, 0.5), (1, 1.0), (1, None), (2, None)]
    rolling_df = make_df(spark, "pair_id LONG, correlation DOUBLE", rows)
    summary_df = pairs.summarize_rolling_correlation(rolling_df)
    assert collect_sorted_tuples(summary_df) == [
        (1, 4, 0.25, -0.5, 1.0, 0.25),
        (2, 0, None, None, None, None),
    ]


def test_rolling_level_correlation_is_null_for_constant_window(ask):
    bars = [make_raw_bar(month(i), 1 + i // 12) for i in range(13)]
    bars += [make_raw_bar(month(i), 5 - i // 12, symbol="OIL") for i in range(13)]
    result_df = ask("rolling_level_correlation", bars)
    assert collect_sorted_tuples(result_df) == [
        (1, month(11), None),
        (1, month(12), pytest.approx(-1)),
    ]


def test_monthly_return_histogram(ask):
    closes = {"GOLD": [100, 100, 125], "OIL": [100, 110, 121]}
    bars = [
        make_raw_bar(month(i), c, symbol=s)
        for s in closes
        for i, c in enumerate(closes[s])
    ]
    actual = collect_sorted_tuples(
        ask("monthly_return_histogram", bars), "leg", "bin_no", "months", "range_high"
    )
    assert actual == [("a", 1, 1, 25), ("a", 25, 1, 25), ("b", 11, 2, 25)]


def test_supply_coverage(ask):
    body = "region,2011,2012,2013,2014\nWorld,1.1,--,1,NA\n"
    exports = [{"file_name": "a.csv", "layout": "across", "body": body}]
    assert collect_sorted_tuples(ask("supply_coverage", supply_exports=exports)) == [
        ("a.csv", 2011, 2013, 2, 1.1)
    ]


def test_executive_dashboard(ask):
    closes = {"2012-01-01": 9, "2012-01-02": 10, "2012-01-03": 11, "2012-02-01": 12}
    bars = [
        make_raw_bar(*close, symbol=s)
        for close in closes.items()
        for s in ("GOLD", "OIL")
    ]
    events = [(31, "a"), (1, "b"), (1, "Z"), (1, "b"), (1, None)]
    event_rows = [
        {"event_date": date(2012, 1, day_of_month), "description": text}
        for day_of_month, text in events
    ]
    result_df = ask("executive_dashboard", bars, market_events=event_rows)
    assert collect_sorted_tuples(
        result_df, "a_avg", "a_return_pct", "b_vol_pct", "dxy", "event_in_month"
    ) == approx_rows((10, None, 10, None, "Z; b; b; a"), (12, 20, None, None, None))


def test_fit_regression_band(spark):
    points = [(1, 0, 0), (1, 1, 3), (1, 2, 0), (1, None, 9), (2, 1, 1), (2, 1, 2)]
    band_df = inference.fit_regression_band(
        make_df(spark, "key INT, x DOUBLE, y DOUBLE", points), "key", "y", "x"
    )
    assert collect_sorted_tuples(
        band_df, "key", "x", "fitted", "std_error"
    ) == approx_rows(
        (1, 0, 1, 5**0.5),
        (1, 1, 1, 2**0.5),
        (1, 2, 1, 5**0.5),
        *[(2, 1, None, None)] * 2,
    )


def test_trading_calendar(ask):
    bars = [
        make_raw_bar("2012-09-30", 1, symbol=symbol)
        for symbol in ("GOLD", "GOLD", "OIL")
    ]
    actual = collect_sorted_tuples(ask("trading_calendar", bars))
    assert len(actual) == 3287
    assert actual[0][:9] == (date(2011, 1, 1), 2011, 1, 1, "Jan", 1, 6, "Sat", 52)
    assert actual[638][6:] == (0, "Sun", 39, "2012-Q3", "2012-09", False, True, True, 2)


def test_monthly_features(spark):
    values = [
        (1, 5, 0, None, 0),
        (3, 5, None, None, 0),
        (1, 5, 4, None, 4),
        (3, 5, None, None, 4),
    ]
    rows = [
        (1, month(i), *signals)
        for i, signals in enumerate([*values, (None, 9, 9, 9, 9)])
    ]
    signals_ddl = ", ".join(f"{name} DOUBLE" for name in features.FEATURES.values())
    result_df = features.month_features(
        make_df(spark, f"pair_id INT, month_start DATE, {signals_ddl}", rows)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "month_start", *features.Z_SCORE_COLUMNS
        )
    ] == approx_rows(
        (-1, 0, -(2**0.5), 0, -1),
        (1, 0, 0, 0, -1),
        (-1, 0, 2**0.5, 0, 1),
        (1, 0, 0, 0, 1),
    )
