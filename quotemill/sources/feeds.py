"""CSV feed schemas, and parsing of feed lines into valid or rejected records.

Line 1 of a file is the header and every later non-empty line is a record. Only a record's
structure is validated, never its values. Malformed records are quarantined and the load continues.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from quotemill.functions.delimited import has_unclosed_quote, split_fields
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    is_one_of,
    label,
    literal,
    aliased_columns,
)
from quotemill.functions.parsing import null_if_token, parse_number
from quotemill.operators.cleaning import BAR_RULES
from quotemill.schemas import (
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    QUOTE_COLUMNS,
    TREND_FLAGS,
)
from quotemill.sources.landing import inspect_files, list_landing, read_pieces
from quotemill.sources.lines import read_numbered_lines


def _string_schema(*fields: str) -> StructType:
    return StructType([StructField(field, StringType()) for field in fields])


@dataclass(frozen=True)
class PositionalFeeds:
    """The feeds of one raw table. Fields map to columns by position, ignoring the header."""

    key: str
    schemas: Mapping[str, StructType]
    null_tokens: tuple[str, ...]


# Null tokens are the placeholders each type of supplier uses for missing values.
PRICE_FEEDS = PositionalFeeds(
    key="symbol",
    schemas={
        "plain": _string_schema("trade_date", *PRICE_COLUMNS, "trade_volume"),
        "wide": _string_schema("trade_date", *BAR_VALUE_COLUMNS),
    },
    null_tokens=("", "NULL", "null", "N/A", "n/a", "NaN"),
)
MACRO_FEEDS = PositionalFeeds(
    key="series",
    schemas={"macro": _string_schema("obs_date", "obs_value")},
    null_tokens=("", ".", "NA", "N/A", "null", "NULL"),
)
POSITIONAL_SCHEMAS = {**PRICE_FEEDS.schemas, **MACRO_FEEDS.schemas}

VENDOR_FEED = "vendor"
SHEET_FEED = "sheet"

# Supply exports land under this feed, with their layout as the source key.
EXPORT_FEED = "export"

# Accepted vendor header aliases for each column, in order of preference.
VENDOR_HEADERS = {
    "trade_date": ("Date",),
    "open_price": ("Open",),
    "high_price": ("High",),
    "low_price": ("Low",),
    "close_price": ("Close", "Price"),
    "trade_volume": ("Volume", "Vol."),
}
SHEET_HEADERS = {name: (name,) for name in ("quote_date", *QUOTE_COLUMNS, *TREND_FLAGS)}
SHEET_NULL_TOKENS = MACRO_FEEDS.null_tokens


def parse_records(
    files_df: DataFrame, feeds: Sequence[str] = (*POSITIONAL_SCHEMAS, VENDOR_FEED)
) -> DataFrame:
    """Split the given feeds' records into ``cells``, setting ``reason`` on malformed ones."""
    count_cases = (
        f"WHEN {literal(feed)} THEN {len(schema)}"
        for feed, schema in POSITIONAL_SCHEMAS.items()
    )
    expected_count = f"CASE feed {' '.join(count_cases)} ELSE size(header) END"
    reason = label(
        ("line_text IS NULL", "FILE_CHANGED"),
        (has_unclosed_quote("line_text"), "OPEN_QUOTE"),
        (f"size(cells) < {expected_count}", "TOO_FEW_FIELDS"),
        (f"size(cells) > {expected_count}", "TOO_MANY_FIELDS"),
    )
    return (
        read_numbered_lines(files_df.filter(is_one_of("feed", feeds)))
        .filter("line_no > 1 AND line_text <> '' OR line_text IS NULL")
        .select("*", pushdown_barrier(cells=split_fields("line_text")))
        .withColumns(column_map(reason=reason))
    )


def read_records(spark: SparkSession, landing_dir: str, *feeds: str) -> DataFrame:
    """Read the given feeds' files from a landing directory and apply ``parse_records``."""
    return parse_records(
        read_pieces(inspect_files(list_landing(spark, landing_dir, feeds))), feeds
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return malformed records with their location and reason, so the supplier can resend them."""
    return records.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "feed", "reason", "line_text", "source_key", "landed_at"
    )


def raw_rows(records: DataFrame, feeds: PositionalFeeds) -> DataFrame:
    """Return the well-formed records of ``feeds`` as raw strings, with lineage columns."""
    cases_by_column: dict[str, list[str]] = {}
    for feed, schema in feeds.schemas.items():
        for index, name in enumerate(schema.names):
            cases_by_column.setdefault(name, []).append(
                f"WHEN {literal(feed)} THEN get(cells, {index})"
            )
    cell_exprs = {
        name: f"CASE feed {' '.join(cases)} END"
        for name, cases in cases_by_column.items()
    }
    value_exprs = {
        name: null_if_token(expr, feeds.null_tokens)
        for name, expr in cell_exprs.items()
    }
    return records.filter(
        f"{is_one_of('feed', feeds.schemas)} AND reason IS NULL"
    ).select(
        *aliased_columns(
            **{feeds.key: "source_key"}, **value_exprs, loaded_at="landed_at"
        ),
        "file_name",
    )


def _select_by_header(
    records: DataFrame, feed: str, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Map a feed's well-formed records to string columns by header. Missing columns are null."""

    def build_cell_expr(aliases: Sequence[str]) -> str:
        positions = ", ".join(
            f"nullif(array_position(header, {literal(alias)}), 0)" for alias in aliases
        )
        return f"get(cells, CAST(coalesce({positions}) AS INT) - 1)"

    cell_exprs = {
        column: build_cell_expr(aliases) for column, aliases in headers.items()
    }
    lineage_columns = aliased_columns(symbol="source_key", loaded_at="landed_at")
    return records.filter(f"feed = {literal(feed)} AND reason IS NULL").select(
        "file_name", "line_no", *lineage_columns, pushdown_barrier(**cell_exprs)
    )


def vendor_bars(
    records: DataFrame, headers: Mapping[str, Sequence[str]] = VENDOR_HEADERS
) -> DataFrame:
    """Return well-formed vendor records as typed bars, mapping columns by each file's header."""
    typed_columns = aliased_columns(**BAR_RULES.typed(list(headers)))
    bars_df = _select_by_header(records, VENDOR_FEED, headers)
    return bars_df.select("file_name", "symbol", *typed_columns, "loaded_at")


def quote_sheets(
    records: DataFrame, headers: Mapping[str, Sequence[str]] = SHEET_HEADERS
) -> DataFrame:
    """Return well-formed research sheet records, mapping columns by each file's header.

    The date remains a string. Quotes are plain numbers of any sign, and flags are 0, 1 or null.
    """
    number_exprs = {
        column: parse_number(column) for column in (*QUOTE_COLUMNS, *TREND_FLAGS)
    }
    flag_exprs = {
        flag: f"CASE {number_exprs[flag]} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
        for flag in TREND_FLAGS
    }
    typed_columns = aliased_columns(
        quote_date=null_if_token("quote_date", SHEET_NULL_TOKENS),
        **number_exprs | flag_exprs,
    )
    lines_df = _select_by_header(records, SHEET_FEED, {**SHEET_HEADERS, **headers})
    return lines_df.select(
        "file_name", "line_no", "symbol", *typed_columns, "loaded_at"
    )
