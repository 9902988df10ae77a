"""SQL expressions for calendar periods and their labels."""

from __future__ import annotations


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def year_month(day: str) -> str:
    """Format a date as a month label, such as ``2011-01``."""
    return f"substring(CAST({day} AS STRING), 1, 7)"


def year_quarter(day: str) -> str:
    """Format a date as a quarter label, such as ``2011-Q1``."""
    return f"concat(substring(CAST({day} AS STRING), 1, 4), '-Q', CAST(quarter({day}) AS STRING))"


def is_weekend(day: str) -> str:
    """Check whether a date is a Saturday or a Sunday."""
    return f"(weekday({day}) >= 5)"
