"""Extract annual world production from semi-structured text exports.

The input has one row per line: ``file_name``, ``layout``, ``line_no`` and ``line_text``. Every
layout is parsed in two steps. First, a per-file aggregation finds the *anchors*: reference points
such as the header line. Then each line is joined to its file's anchors to extract (year, amount)
pairs. Neither step needs to collect a whole file in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.delimited import has_unclosed_quote, split_fields
from quotemill.functions.exact import round_mean_price
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    is_one_of,
    literal,
    aliased_columns,
)
from quotemill.functions.parsing import parse_number, strip_commas

ANNUAL_GRANULARITY = "ANNUAL_FFILL"

_YEAR_PATTERN = literal(r"^[1-9][0-9]{3}\z")
_NUMERIC_PATTERN = literal(r"^-?[0-9][0-9.,]*+\z")
_CELLS = f"if({has_unclosed_quote('line_text')}, array(), {split_fields('line_text')})"


@dataclass(frozen=True)
class ExportLayout:
    """Parsing rules for one export file layout.

    ``anchors`` maps column names to SQL aggregates over a file's lines. ``readings`` is a SQL
    expression over a line's ``cells`` and the anchors that returns an array of unparsed
    ``(year, amount)`` structs, or null.
    """

    name: str
    anchors: Mapping[str, str]
    readings: str


def _contains_ignore_case(expr: str, substring: str) -> str:
    return f"{expr} RLIKE " + literal(rf"(?i)\Q{substring}\E")


def _reading_struct(year: str, amount: str) -> str:
    return f"named_struct('year', {year}, 'amount', {amount})"


def years_across_layout(region: str = "world") -> ExportLayout:
    """Build a wide layout: the header is the line with the most years, followed by rows labelled by region."""
    year_count = f"size(filter(cells, cell -> cell RLIKE {_YEAR_PATTERN}))"
    row_label = f"get(filter(cells, cell -> cell <> '' AND cell NOT RLIKE {_NUMERIC_PATTERN}), 0)"
    readings = f"zip_with(header.cells, cells, (above, cell) -> {_reading_struct('above', 'cell')})"
    is_region_row = (
        f"line_no > header.line_no AND {_contains_ignore_case(row_label, region)}"
    )
    return ExportLayout(
        "across",
        {"header": f"max_by(struct(line_no, cells), struct({year_count}, -line_no))"},
        f"if({is_region_row}, {readings}, NULL)",
    )


def year_value_pairs_layout(
    region: str = "world", first_data_line: int = 6
) -> ExportLayout:
    """Build a layout where years and amounts alternate on the last line naming the region, below the titles."""
    adjacent_pairs = f"transform(cells, (cell, place) -> {_reading_struct('cell', 'get(cells, place + 1)')})"
    readings = f"filter({adjacent_pairs}, (couple, place) -> place % 2 = 0)"
    return ExportLayout(
        "pairs",
        {
            "region_line": f"max(if({_contains_ignore_case('line_text', region)}, line_no, NULL))"
        },
        f"if(line_no = region_line AND line_no >= {first_data_line}, {readings}, NULL)",
    )


def named_column_layout(
    series: str = "Output, World", max_header_lines: int = 10
) -> ExportLayout:
    """Build a layout with one named column per series and one row per year below the frequency line."""

    def last_header_value(title: str, value_expr: str) -> str:
        is_header = (
            f"line_no <= {max_header_lines} AND get(cells, 0) = {literal(title)}"
        )
        return f"max_by({value_expr}, if({is_header}, line_no, NULL))"

    series_index = f"CAST(array_position(cells, {literal(series)}) AS INT) - 1"
    reading = _reading_struct("get(cells, 0)", "get(cells, series_place)")
    return ExportLayout(
        "down",
        {
            "series_place": last_header_value("Series Name", series_index),
            "frequency_line": last_header_value("Frequency", "line_no"),
        },
        f"if(line_no > frequency_line, array({reading}), NULL)",
    )


WORLD_LAYOUTS = (
    years_across_layout(),
    year_value_pairs_layout(),
    named_column_layout(),
)


def count_cells(lines: DataFrame) -> DataFrame:
    """Add ``cell_count``, which is 1 for an empty line and 0 for a line with an unclosed quote."""
    return lines.withColumns(column_map(cell_count=f"size({_CELLS})"))


def extract_production_readings(
    lines: DataFrame, layouts: Sequence[ExportLayout] = WORLD_LAYOUTS
) -> DataFrame:
    """Extract every valid (year, amount) pair and its line number from files in the given layouts."""
    split_lines = lines.filter(
        is_one_of("layout", [layout.name for layout in layouts])
    ).select(
        "file_name", "layout", "line_no", "line_text", pushdown_barrier(cells=_CELLS)
    )
    anchor_exprs = {
        name: f"{aggregate} FILTER (WHERE layout = {literal(layout.name)})"
        for layout in layouts
        for name, aggregate in layout.anchors.items()
    }
    anchors = split_lines.groupBy("file_name").agg(*aliased_columns(**anchor_exprs))
    when_clauses = " ".join(
        f"WHEN {literal(layout.name)} THEN {layout.readings}" for layout in layouts
    )
    parsed_cols = aliased_columns(
        obs_year=f"if(year RLIKE {_YEAR_PATTERN}, try_cast(year AS INT), NULL)",
        production=parse_number(strip_commas("amount")),
    )
    return (
        split_lines.join(anchors, "file_name")
        .selectExpr("file_name", "line_no", f"inline(CASE layout {when_clauses} END)")
        .select("file_name", "line_no", *parsed_cols)
        .dropna(subset=["obs_year", "production"])
    )


def extract_annual_production(
    lines: DataFrame, layouts: Sequence[ExportLayout] = WORLD_LAYOUTS
) -> DataFrame:
    """Return one production value per file and year, taking the maximum if there are several."""
    readings = extract_production_readings(lines, layouts)
    return readings.groupBy("file_name", "obs_year").agg(
        *aliased_columns(production="max(production)")
    )


def upsample_to_monthly(annual: DataFrame) -> DataFrame:
    """Repeat each annual value, which is a rate, for all twelve months. Missing years are not filled."""
    return annual.withColumns(column_map(month="explode(sequence(1, 12))")).select(
        "file_name",
        *aliased_columns(month_start="make_date(obs_year, month, 1)"),
        "production",
        *aliased_columns(granularity=literal(ANNUAL_GRANULARITY)),
    )


def supply_coverage(annual: DataFrame) -> DataFrame:
    """Return each file's first and last year, year count and mean production."""
    return annual.groupBy("file_name").agg(
        *aliased_columns(
            first_year="min(obs_year)",
            last_year="max(obs_year)",
            years="count(*)",
            mean_production=round_mean_price("production", 1),
        )
    )
