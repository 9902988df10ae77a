"""Tests for quote sheets and ragged supply exports. Malformed lines are synthetic."""

from datetime import date

from quotemill import schemas
from quotemill.operators import sheets, supply
from quotemill.sources.inputs import create_dataframe
from quotemill.sources.lines import read_numbered_lines
from tests.support import closes, make_df, collect_sorted_tuples


def make_quote_sheet_df(spark, *lines):
    rows = [
        {"symbol": "GOLD", "line_no": line_no, **line}
        for line_no, line in enumerate(lines)
    ]
    return create_dataframe(spark, rows, schemas.QUOTE_SHEETS)


def make_export_lines_df(spark, layout, **lines_by_file):
    rows = [(name, layout, "\r\n".join(lines)) for name, lines in lines_by_file.items()]
    return read_numbered_lines(make_df(spark, schemas.SUPPLY_EXPORTS, rows))


def test_keeps_last_line_per_day_and_nulls_zero_only_for_rhodium(spark):
    restated_prices = {
        "rhodium_price": 0.0,
        "euro_price": 0.0,
        "silver_price": float("nan"),
    }
    lines_df = make_quote_sheet_df(
        spark,
        {"quote_date": "05/01/2015", "silver_price": 1.0, "platinum_price": 2.0},
        {"quote_date": "5/1/2015", **restated_prices},
        {"quote_date": "holiday", "silver_price": 3.0},
    )
    quotes_df = sheets.unpivot_quotes(sheets.sheet_days(lines_df))
    assert dict(collect_sorted_tuples(quotes_df, "series", "quote_value")) == {
        **dict.fromkeys(schemas.QUOTE_COLUMNS),
        "euro_price": 0.0,
    }


def test_trend_flags_are_checked_in_date_order(spark):
    days = [(8, 3.0, None), (7, None, 0), (6, 2.0, 1), (5, 1.0, 1), (5, 1.0, 1)]
    lines_df = make_quote_sheet_df(
        spark,
        *(
            {"quote_date": f"{d}/1/2015", "euro_price": p, "euro_trend": trend}
            for d, p, trend in days
        ),
    )
    audit_df = sheets.sheet_audit(lines_df, sheets.sheet_days(lines_df))
    assert collect_sorted_tuples(audit_df) == [("GOLD", 5, 52, 1, 2 / 3, 0.0)]


def test_exact_one_percent_change_is_not_counted_as_opposite_move(spark):
    quotes = {5: 50.0, 6: 50.5, 7: 0.0, 8: 55.0}
    quote_rows = (
        {"quote_date": f"{d}/1/2015", "oil_etf_close": quotes[d]} for d in quotes
    )
    lines_df = make_quote_sheet_df(spark, *quote_rows)
    pair_rows = [(1, "GOLD", "OIL"), (2, "GOLD", "UNKNOWN"), (3, "OIL", "OIL")]
    pairs_df = make_df(
        spark, "pair_id BIGINT, symbol_a STRING, symbol_b STRING", pair_rows
    )
    bars_df = closes(spark, OIL=[100, 90, 500, 80])
    agreement_df = sheets.cross_source_agreement(
        lines_df, sheets.sheet_days(lines_df), bars_df, pairs_df
    )
    assert collect_sorted_tuples(agreement_df.drop("correlation")) == [
        (1, 2, 1),
        (2, 0, 0),
    ]


def test_across_layout_uses_line_with_most_years_as_header(spark):
    lines_df = make_export_lines_df(
        spark,
        "across",
        usual=[
            "World report,2019",
            "name,2019,2020,2021",
            "World,10.5,--",
            ',"1,200",,"WORLD"',
        ],
        labelled=[
            "a,2019",
            "5,1,Norway,world",
            '"World, total","1,200.5"',
            "world,7",
            'world,"9',
        ],
        no_years=["name,first", "World,1"],
    )
    production_df = supply.extract_annual_production(lines_df)
    assert collect_sorted_tuples(production_df) == [
        ("labelled", 2019, 1200.5),
        ("usual", 2019, 1200.0),
    ]


def test_pairs_layout_reads_only_last_world_line(spark):
    title_lines = ["title"] * 4
    lines_df = make_export_lines_df(
        spark,
        "pairs",
        usual=[
            *title_lines,
            "World,u,2000,1",
            "World,u,2019,10.5,2020,NA,2019,2021,2022",
        ],
        too_early=[*title_lines, "World,u,2000,1"],
    )
    assert collect_sorted_tuples(supply.extract_annual_production(lines_df)) == [
        ("usual", 2019, 2021.0)
    ]


def test_down_layout_reads_named_column_after_frequency_line(spark):
    header = 'Series Name,Other,"Output, World"'
    lines_df = make_export_lines_df(
        spark,
        "down",
        usual=[
            header,
            "2018,1,1",
            "Frequency,A,A",
            '2019,1,"1,200.5"',
            "2020,1",
            "2019,2,3",
        ],
        too_late=[header, *["note"] * 9, "Frequency,A,A", "2019,1,2"],
        other_series=["Series Name,Other", "Frequency,A", "2019,1"],
    )
    assert collect_sorted_tuples(supply.extract_production_readings(lines_df)) == [
        ("usual", 4, 2019, 1200.5),
        ("usual", 6, 2019, 3.0),
    ]
    other_series_df = supply.extract_annual_production(
        lines_df, [supply.named_column_layout("Other")]
    )
    assert collect_sorted_tuples(other_series_df.filter("obs_year = 2019")) == [
        ("other_series", 2019, 1.0),
        ("usual", 2019, 2.0),
    ]


def test_monthly_upsampling_repeats_annual_value_and_preserves_gaps(spark):
    schema = "file_name STRING, obs_year INT, production DOUBLE"
    monthly_df = supply.upsample_to_monthly(
        make_df(spark, schema, [("f", 2011, 6.0), ("f", 2013, 6.0)])
    )
    expected = [
        (date(year, month, 1), 6.0) for year in (2011, 2013) for month in range(1, 13)
    ]
    assert collect_sorted_tuples(monthly_df, "month_start", "production") == expected
