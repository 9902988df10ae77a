"""Clean, reshape and audit wide-format research sheets of related quotes.

A sheet can contain several rows for the same date. Deduplication keeps the last one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.exact import return_pct
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    literal,
    aliased_columns,
    ordered_window,
    explode_structs,
    struct,
)
from quotemill.functions.parsing import null_if_not_finite, parse_date
from quotemill.functions.statistics import (
    NOISE_TOLERANCE,
    change_pct,
    correlation,
    round_for_comparison,
)
from quotemill.operators.baskets import correlation_matrix
from quotemill.operators.pairs import PAIR_DAY_WINDOW, as_leg, join_legs
from quotemill.operators.profiling import describe_values
from quotemill.operators.ranking import get_latest_rows
from quotemill.schemas import LINEAGE_COLUMNS, QUOTE_COLUMNS, TREND_FLAGS

# Quote columns in which vendors use zero as a sentinel for missing values.
ZERO_AS_NULL_COLUMNS = ("rhodium_price",)

# Maps each agreement metric to the vendor's trend flag and the price column it describes.
TREND_FLAG_COLUMNS = {
    "euro_agreement": ("euro_trend", "euro_price"),
    "oil_agreement": ("oil_future_trend", "oil_future_price"),
}

_DAILY_WINDOW = ordered_window("symbol", "quote_date")
_FINITE_QUOTES = {column: null_if_not_finite(column) for column in QUOTE_COLUMNS}


def sheet_days(sheets: DataFrame) -> DataFrame:
    """Keep the latest row per symbol and parseable date, replacing NaN and infinities with null.

    Rows are ordered by load time and file name, where available, then by line number. Rows with
    null lineage values count as the oldest.
    """
    order_cols = [
        *(column for column in LINEAGE_COLUMNS if column in sheets.columns),
        "line_no",
    ]
    parsed = sheets.select(
        "symbol",
        *order_cols,
        *QUOTE_COLUMNS,
        *TREND_FLAGS,
        pushdown_barrier(quote_date=parse_date("quote_date")),
    ).filter("quote_date IS NOT NULL")
    deduplicated = get_latest_rows(parsed, ["quote_date", "symbol"], order_cols)
    return deduplicated.select(
        "symbol", "quote_date", *aliased_columns(**_FINITE_QUOTES), *TREND_FLAGS
    )


def unpivot_quotes(
    daily_quotes: DataFrame, zero_as_null_cols: Sequence[str] = ZERO_AS_NULL_COLUMNS
) -> DataFrame:
    """Unpivot to one row per symbol, date and quote column, replacing sentinel zeros with null."""
    cleaned = daily_quotes.withColumns(
        column_map(**{c: f"nullif({c}, 0D)" for c in zero_as_null_cols})
    )
    return cleaned.unpivot(
        ["symbol", "quote_date"], list(QUOTE_COLUMNS), "series", "quote_value"
    )


def profile_sheets(sheets: DataFrame) -> DataFrame:
    """Count the rows, empty cells and exact duplicate rows in each sheet."""
    cells = ("nullif(quote_date, '')", *QUOTE_COLUMNS, *TREND_FLAGS)
    null_count = " + ".join(f"CAST({cell} IS NULL AS INT)" for cell in cells)
    return (
        sheets.withColumns(column_map(**_FINITE_QUOTES))
        .groupBy("symbol", "quote_date", *QUOTE_COLUMNS, *TREND_FLAGS)
        .agg(*aliased_columns(copies="count(*)"))
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                total_rows="sum(copies)",
                empty_cells=f"sum(copies * ({null_count}))",
                duplicate_rows="sum(copies - 1)",
            )
        )
    )


def compute_trend_agreement(daily_quotes: DataFrame) -> DataFrame:
    """Compute, per sheet, the fraction of days on which each trend flag matches whether the price rose.

    The first day is excluded because it has no previous price.
    """
    match_exprs = {
        metric: f"{flag_col} <=> if({price_col} > lag({price_col}) {_DAILY_WINDOW}, 1, 0)"
        for metric, (flag_col, price_col) in TREND_FLAG_COLUMNS.items()
    }
    return (
        daily_quotes.select(
            "symbol",
            *aliased_columns(day_no=f"row_number() {_DAILY_WINDOW}", **match_exprs),
        )
        .filter("day_no > 1")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                **{metric: f"count_if({metric}) / count(*)" for metric in match_exprs}
            )
        )
    )


def sheet_audit(sheets: DataFrame, daily_quotes: DataFrame) -> DataFrame:
    """Join the results of ``profile_sheets`` and ``compute_trend_agreement`` on symbol."""
    return profile_sheets(sheets).join(
        compute_trend_agreement(daily_quotes), "symbol", "left"
    )


def stale_quote_scan(daily_quotes: DataFrame) -> DataFrame:
    """Count the days with non-positive, zero or unchanged values per sheet and quote column."""
    lag_structs = {
        column: f"named_struct('today', {column}, 'before', lag({column}) {_DAILY_WINDOW})"
        for column in QUOTE_COLUMNS
    }
    unchanged_count = "count_if(quote.today = quote.before)"
    return (
        daily_quotes.select("symbol", *aliased_columns(**lag_structs))
        .unpivot("symbol", list(QUOTE_COLUMNS), "series", "quote")
        .groupBy("symbol", "series")
        .agg(
            *aliased_columns(
                sheet_days="count(*)",
                non_positive_days="count_if(quote.today <= 0)",
                zero_days="count_if(quote.today = 0)",
                unchanged_days=unchanged_count,
                unchanged_share=f"try_divide({unchanged_count}, count(*) - 1)",
            )
        )
    )


def describe_quotes(bars: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute summary statistics per close and quote series. An unusual range suggests a unit error."""
    closes = bars.select(
        "symbol", *aliased_columns(series="'close_price'", quote_value="close_price")
    )
    combined = closes.unionByName(quotes.drop("quote_date"))
    return describe_values(combined, ["symbol", "series"], "quote_value")


def compute_sheet_correlations(daily_quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each sheet's correlation matrix of daily returns for its symbol's close and its quotes.

    Rhodium is excluded because it is mostly stale and often missing. Only days on which all other
    series are positive are used.
    """
    series_cols = [
        "close_price",
        *(name for name in QUOTE_COLUMNS if name not in ZERO_AS_NULL_COLUMNS),
    ]
    closes = bars.select(
        "symbol", *aliased_columns(quote_date="trade_date"), "close_price"
    )
    return_exprs = {
        name: change_pct(name, f"lag({name}) {_DAILY_WINDOW}") for name in series_cols
    }
    returns = (
        daily_quotes.join(closes, ["quote_date", "symbol"])
        .filter(" AND ".join(f"{name} > 0" for name in series_cols))
        .select(
            *aliased_columns(
                basket_id="symbol", trade_date="quote_date", **return_exprs
            )
        )
        .unpivot(["basket_id", "trade_date"], series_cols, "symbol", "return_pct")
    )
    members = daily_quotes.select(*aliased_columns(basket_id="symbol")).distinct()
    members = members.select(
        "basket_id",
        explode_structs(struct(symbol=literal(name)) for name in series_cols),
    )
    rename_map = {"basket_id": "symbol", "symbol_a": "series_a", "symbol_b": "series_b"}
    return correlation_matrix(returns, members).withColumnsRenamed(rename_map)


def cross_source_agreement(
    sheets: DataFrame,
    daily_quotes: DataFrame,
    bars: DataFrame,
    pairs: DataFrame,
    quote_col: str = "oil_etf_close",
    threshold_pct: float = 1.0,
) -> DataFrame:
    """Measure how closely a quote in leg a's sheet tracks the closes of leg b.

    For each pair whose leg a has a sheet, return the correlation of the two sources' returns on
    their shared dates, and the number of days on which both moved more than ``threshold_pct`` in
    opposite directions.
    """
    valid_quotes = daily_quotes.filter(f"{quote_col} > 0").withColumnRenamed(
        "quote_date", "trade_date"
    )
    legs = as_leg(valid_quotes, "a", value=quote_col), as_leg(
        bars, "b", value="close_price"
    )
    lag_exprs = {f"{leg}_before": f"lag({leg}_value) {PAIR_DAY_WINDOW}" for leg in "ab"}
    return_cols = column_map(
        a=change_pct("a_value", "a_before"), b=return_pct("b_value", "b_before")
    )
    is_opposite_move = f"a * b < 0 AND least(abs({round_for_comparison('a')}), abs(b)) > {threshold_pct}"
    agreement_stats = (
        join_legs(*legs, pairs, "inner")
        .withColumns(column_map(**lag_exprs))
        .withColumns(return_cols)
        .groupBy("pair_id")
        .agg(
            *aliased_columns(
                days_compared="count(*) - 1",
                correlation=correlation("a", "b", NOISE_TOLERANCE),
                opposite_days=f"count_if({is_opposite_move})",
            )
        )
    )
    sheet_symbols = sheets.select(*aliased_columns(symbol_a="symbol")).distinct()
    return (
        pairs.join(sheet_symbols, "symbol_a", "left_semi")
        .select("pair_id")
        .join(agreement_stats, "pair_id", "left")
        .fillna(0, ["days_compared", "opposite_days"])
    )
