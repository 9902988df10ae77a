"""Split files into numbered lines. Lines end at LF or CRLF, even inside quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.delimited import (
    first_line,
    split_fields,
    split_lines,
    strip_byte_order_mark,
)
from quotemill.functions.expressions import column_map


def read_numbered_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line: file columns, ``header``, 1-based ``line_no`` and ``line_text``.

    ``header`` holds the fields of the file's first line. Each input row is either a whole file with
    its ``body`` or a chunk from ``read_pieces``. A null body produces a single null line.
    """
    if "first_line" not in files_df.columns:
        files_df = files_df.withColumns(column_map(first_line="1L", top="body"))
    passthrough_columns = files_df.drop("first_line", "top", "body").columns
    explode_expr = f"posexplode(nvl2(body, {split_lines('body')}, array(NULL))) AS (place, line_text)"
    return (
        files_df.withColumns(
            column_map(header=split_fields(strip_byte_order_mark(first_line("top"))))
        )
        .selectExpr(*passthrough_columns, "header", "first_line", explode_expr)
        .selectExpr(
            *passthrough_columns, "header", "first_line + place AS line_no", "line_text"
        )
    )
