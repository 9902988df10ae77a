"""SQL expressions for splitting CSV text into lines and fields.

Spark's CSV reader cannot report line numbers, explain why a line is malformed or read rows with
varying field counts, so files are split with these expressions instead.
"""

from __future__ import annotations

from quotemill.functions.expressions import literal

_LINE_END = literal(r"\r?\n")
_FINAL_LINE_END = literal(r"\r?\n\z")
_FINAL_CARRIAGE_RETURN = literal(r"\r\z")
_BYTE_ORDER_MARK = literal(r"^\x{FEFF}")
_CSV_FIELD_PATTERN = literal(r',((?:[^,"]++|"[^"]*+"?+)*+)')
_QUOTED_FIELD_PATTERN = literal(r'(?s)^"(.*)"\z')


def split_lines(text: str) -> str:
    """Split text on LF or CRLF line endings. Returns null for an empty string."""
    lines = f"split(regexp_replace({text}, {_FINAL_LINE_END}, ''), {_LINE_END})"
    return f"if({text} = '', NULL, {lines})"


def strip_byte_order_mark(line: str) -> str:
    """Remove the leading byte order mark (BOM) that some editors add to the first line."""
    return f"regexp_replace({line}, {_BYTE_ORDER_MARK}, '')"


def first_line(text: str) -> str:
    """Extract the first line of the text."""
    return f"regexp_replace(substring_index({text}, char(10), 1), {_FINAL_CARRIAGE_RETURN}, '')"


def has_unclosed_quote(line: str) -> str:
    """Check whether a line contains an odd number of double quotes."""
    return (
        f"""((octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1)"""
    )


def split_fields(line: str) -> str:
    """Split on unquoted commas, then trim each field and strip its enclosing quotes."""
    fields = f"regexp_extract_all(concat(',', {line}), {_CSV_FIELD_PATTERN}, 1)"
    cleaned = f"transform({fields}, cell -> regexp_replace(trim(cell), {_QUOTED_FIELD_PATTERN}, '$1'))"
    needs_cleaning = f"""contains({line}, '"') OR contains({line}, ' ')"""
    return f"if({needs_cleaning}, {cleaned}, split({line}, ','))"
