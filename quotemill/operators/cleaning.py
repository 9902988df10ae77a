"""Parse, validate and deduplicate raw text into one typed row per series and day.

Validation runs before deduplication, so an invalid correction never replaces a valid
row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.exact import to_ticks
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    literal,
    aliased_columns,
    partition_window,
)
from quotemill.functions.parsing import (
    ISO_DATE,
    parse_date,
    parse_number,
    parse_volume,
    strip_commas,
)
from quotemill.functions.statistics import round_for_comparison
from quotemill.operators.ranking import get_latest_rows
from quotemill.operators.spreading import (
    SLICE_COLUMN,
    repartition_by_key,
    repartition_by_month,
)
from quotemill.schemas import (
    BAR_VALUE_COLUMNS,
    MARKET_REFERENCE_COLUMNS,
    LINEAGE_COLUMNS,
    PRICE_COLUMNS,
)

# Deduplication order: keep the version of a bar that sorts highest on these columns.
BAR_RANKING = (
    *LINEAGE_COLUMNS,
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "trade_volume",
    *MARKET_REFERENCE_COLUMNS,
)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for parsing, validating and deduplicating one type of raw table.

    ``valid`` is a SQL predicate on the parsed ``checked`` columns; a row also needs a parseable
    ``day``. Use ``dataclasses.replace`` to adapt a rule set, e.g. for a feed with month-first dates.
    """

    series: str
    day: str
    parsers: Mapping[str, Callable[[str], str]]
    checked: tuple[str, ...]
    valid: str
    ranking: tuple[str, ...]

    def typed(self, columns: Sequence[str]) -> dict[str, str]:
        """Map each column to its parsing expression, or to itself if it has no parser."""
        return {name: self.parsers.get(name, str)(name) for name in columns}


BAR_RULES = CleaningRules(
    series="symbol",
    day="trade_date",
    parsers={
        "trade_date": parse_date,
        "trade_volume": parse_volume,
        **dict.fromkeys((*PRICE_COLUMNS, *MARKET_REFERENCE_COLUMNS), parse_number),
    },
    checked=("close_price", "low_price", "high_price"),
    valid="close_price > 0 AND low_price <= high_price",
    ranking=BAR_RANKING,
)

CLOSE_RULES = CleaningRules(
    series="symbol",
    day="trade_date",
    parsers={
        "trade_date": parse_date,
        "close_price": lambda text: parse_number(strip_commas(text)),
        "trade_volume": parse_volume,
    },
    checked=("close_price",),
    valid="close_price > 0",
    ranking=(*LINEAGE_COLUMNS, "close_price", "trade_volume"),
)

OBSERVATION_RULES = CleaningRules(
    series="series",
    day="obs_date",
    parsers={
        "obs_date": lambda text: parse_date(text, [ISO_DATE]),
        "obs_value": parse_number,
    },
    checked=("obs_value",),
    valid="obs_value IS NOT NULL",
    ranking=(*LINEAGE_COLUMNS, "obs_value"),
)


def get_valid_rows(
    raw_df: DataFrame, rules: CleaningRules, columns: Sequence[str]
) -> DataFrame:
    """Return the series, day and parsed ``columns`` of all valid rows, without deduplicating."""
    checked_exprs = rules.typed([rules.day, *rules.checked])
    unchecked_exprs = rules.typed(
        [name for name in columns if name not in checked_exprs]
    )
    output_exprs = {name: unchecked_exprs.get(name, name) for name in columns}
    return (
        raw_df.select(rules.series, *unchecked_exprs, pushdown_barrier(**checked_exprs))
        .filter(f"{rules.day} IS NOT NULL AND ({rules.valid})")
        .select(rules.series, rules.day, *aliased_columns(**output_exprs))
    )


def current_rows(
    raw_df: DataFrame,
    rules: CleaningRules,
    columns: Sequence[str],
    by_month: bool = False,
) -> DataFrame:
    """Return ``columns`` from the latest valid row for each series and day.

    Tie-breakers after the last requested column cannot change the result, so they are neither
    read nor shuffled. By default, each scan task sorts and deduplicates its rows before the shuffle.
    ``by_month`` instead shuffles all rows unsorted and co-locates them by series and month, which
    suits wide rows and rows that are later written or aggregated by month.
    """
    order_cols = rules.ranking[: 1 + max(map(rules.ranking.index, columns), default=-1)]
    valid_df = get_valid_rows(raw_df, rules, order_cols)
    if by_month:
        valid_df = repartition_by_month(valid_df, rules.series, rules.day)
        key_cols = [rules.series, rules.day, SLICE_COLUMN]
    else:
        # With the date first, the sort mostly compares fixed-width prefixes instead of strings.
        key_cols = [rules.day, rules.series]
    latest_df = (
        get_latest_rows(valid_df, key_cols, order_cols)
        if order_cols
        else valid_df.select(*key_cols).distinct()
    )
    return latest_df.select(rules.series, rules.day, *columns)


def parse_bars(raw_df: DataFrame) -> DataFrame:
    """Parse raw bars into typed columns. Unparseable values become null."""
    return raw_df.select(
        "symbol",
        *aliased_columns(**BAR_RULES.typed(["trade_date", *BAR_VALUE_COLUMNS])),
        *LINEAGE_COLUMNS,
    )


def get_valid_bars(raw_df: DataFrame) -> DataFrame:
    """Return all parsed bar versions with a valid date, a positive close and low <= high."""
    return get_valid_rows(raw_df, BAR_RULES, (*BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS))


def stage_bars(
    raw_df: DataFrame,
    columns: Sequence[str] = (*BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS),
    by_month: bool = False,
) -> DataFrame:
    """Return the latest valid bar per symbol and day. Selecting fewer ``columns`` is cheaper."""
    return current_rows(raw_df, BAR_RULES, columns, by_month)


def filter_as_of(
    raw_df: DataFrame, cutoff: datetime | None = None, lookback_seconds: int = 300
) -> DataFrame:
    """Keep rows loaded by ``cutoff``, which defaults to ``lookback_seconds`` before the latest load.

    The raw layer is append-only, so cleaning these rows rebuilds a point-in-time snapshot.
    """
    if cutoff is not None:
        return raw_df.filter(f"loaded_at <= {literal(cutoff)}")
    default_cutoff = raw_df.selectExpr(
        f"max(loaded_at) - INTERVAL {lookback_seconds} SECONDS"
    ).scalar()
    return raw_df.filter(F.col("loaded_at") <= default_cutoff)


def clean_closes(
    raw_df: DataFrame,
    columns: Sequence[str] = ("close_price", "trade_volume", "file_name"),
) -> DataFrame:
    """Return the latest positive close per symbol and day. Unlike staging, ignore high and low."""
    return current_rows(raw_df, CLOSE_RULES, columns, by_month=True)


def flag_outliers(closes: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Add ``is_outlier`` based on each close's absolute z-score per symbol. No rows are dropped."""
    close = to_ticks("close_price")
    symbol_window = partition_window("symbol")
    abs_z_score = f"try_divide(abs({close} - avg({close}) {symbol_window}), stddev_samp({close}) {symbol_window})"
    return repartition_by_key(closes, "symbol").withColumns(
        column_map(
            is_outlier=f"coalesce({round_for_comparison(abs_z_score)} > {z_threshold}, false)"
        )
    )


def clean_observations(
    raw_df: DataFrame, columns: Sequence[str] = ("obs_value",)
) -> DataFrame:
    """Return the latest parseable revision per macro series and date. Values <= 0 are valid."""
    return current_rows(raw_df, OBSERVATION_RULES, columns, by_month=True)
