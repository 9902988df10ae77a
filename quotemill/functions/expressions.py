"""Helpers for using SQL strings with the DataFrame API: aliases, literals, labels and windows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, aliased by keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression with the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def explode_structs(structs: Iterable[str]) -> Column:
    """Build a generator for ``select`` that explodes each input row into one row per struct."""
    return F.expr(f"inline(array({', '.join(structs)}))")


def pushdown_barrier(**expressions: str) -> Column:
    """Wrap columns in a generator for ``select`` so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    parse every string two or three times. It does not push the filter below a generator.
    """
    return explode_structs([struct(**expressions)])


def literal(value: str | float | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` values."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the given strings."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def label(*rules: tuple[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression from ``(condition, text)`` rules. Null conditions do not match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(text)}" for condition, text in rules
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def partition_window(partition_by: str, order_by: str | None = None) -> str:
    """Build a whole-partition window. Set ``order_by`` to share a pass with ordered windows."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"OVER (PARTITION BY {partition_by}{f' ORDER BY {order_by} {frame}' if order_by else ''})"


def ordered_window(partition_by: str, order_by: str) -> str:
    """Build an ordered window for ``lag`` and the ranking functions."""
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def trailing_window(partition_by: str, order_by: str, size: int | None = None) -> str:
    """Build a window of ``size`` rows ending at the current row; cumulative by default."""
    start = "UNBOUNDED" if size is None else size - 1
    return (
        f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS {start} PRECEDING)"
    )
