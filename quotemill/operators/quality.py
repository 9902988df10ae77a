"""Data quality checks for raw bars and anomaly detection for staged bars.

Checks only report issues. They never modify rows or fail a job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.dates import is_weekend
from quotemill.functions.exact import round_ratio
from quotemill.functions.expressions import (
    column_map,
    label,
    literal,
    aliased_columns,
    explode_structs,
    struct,
)
from quotemill.functions.parsing import parse_number
from quotemill.operators.indicators import DAILY_WINDOW
from quotemill.schemas import BAR_KEY


@dataclass(frozen=True)
class QualityCheck:
    """A data quality check on the raw layer.

    ``faulty`` is a SQL predicate that matches failing rows. It can reference the raw columns and
    the parsed prices ``open``, ``high``, ``low`` and ``close``. Alternatively, ``repeats_of`` names
    a column to check for duplicates: every row after the first with the same raw value is an issue.
    The check reports ``severity`` if it finds any issue or, when the ``severe`` predicate is set,
    only if a row matches that predicate.
    """

    name: str
    note: str
    severity: str = "HIGH"
    faulty: str = "false"
    severe: str | None = None
    repeats_of: str | None = None

    @property
    def issues_column(self) -> str:
        return f"{self.name.lower()}_issues"

    @property
    def severe_column(self) -> str:
        return f"{self.name.lower()}_severe" if self.severe else self.issues_column


ROW_COUNT = QualityCheck("TOTAL_ROW_COUNT", "Size of the raw layer, as a baseline")
BLANK_DATES = QualityCheck(
    "NULL_OR_BLANK_DATE",
    "Rows without a date cannot be staged",
    faulty="coalesce(trim(trade_date), '') = ''",
)
DUPLICATE_DATES = QualityCheck(
    "DUPLICATE_DATES",
    "Staging keeps only the latest version of a day",
    repeats_of="trade_date",
)
NULL_FIELDS = QualityCheck(
    "NULL_PRICE_OR_VOLUME",
    "The close or the volume was not delivered",
    severity="MEDIUM",
    faulty="close_price IS NULL OR trade_volume IS NULL",
)
NON_POSITIVE_CLOSES = QualityCheck(
    "NON_POSITIVE_CLOSE_PRICE",
    "A close of zero or less is not staged",
    faulty="close <= 0",
)
RANGE_VIOLATIONS = QualityCheck(
    "OHLC_LOGIC_VIOLATION",
    "The open and the close should lie between the low and the high",
    faulty="low > high OR greatest(open, close) > high OR least(open, close) < low",
    severe="low > high",
)

ALL_CHECKS = (
    ROW_COUNT,
    BLANK_DATES,
    DUPLICATE_DATES,
    NULL_FIELDS,
    NON_POSITIVE_CLOSES,
    RANGE_VIOLATIONS,
)
RECHECKS = (BLANK_DATES, NON_POSITIVE_CLOSES)

FINDING_COLUMNS = (
    "symbol",
    "check_name",
    "issue_count",
    "total_rows",
    "pct_affected",
    "severity",
)


def count_issues(
    raw: DataFrame, checks: Sequence[QualityCheck] = ALL_CHECKS
) -> DataFrame:
    """Count the issues for all ``checks`` in a single scan, returning one row per symbol."""
    count_exprs = {"total_rows": "count(*)"}
    for check in checks:
        issue_count = (
            "count(*) - 1" if check.repeats_of else f"count_if({check.faulty})"
        )
        count_exprs[check.issues_column] = issue_count
        if check.severe:
            count_exprs[check.severe_column] = f"count_if({check.severe})"
    duplicate_keys = {check.repeats_of for check in checks if check.repeats_of}
    if len(duplicate_keys) > 1:
        raise ValueError(
            f"one scan can count the repeats of only one of {sorted(duplicate_keys)}"
        )
    prices = {
        name: parse_number(f"{name}_price") for name in ("open", "high", "low", "close")
    }
    counts = (
        raw.withColumns(column_map(**prices))
        .groupBy("symbol", *duplicate_keys)
        .agg(*aliased_columns(**count_exprs))
    )
    if not duplicate_keys:
        return counts
    return counts.groupBy("symbol").agg(
        *aliased_columns(**{name: f"sum({name})" for name in count_exprs})
    )


def add_previous_counts(counts: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Add ``previous_counts`` to ``counts``, returning only the symbols in ``counts``."""
    count_cols = (name for name in counts.columns if name != "symbol")
    totals = {
        name: f"added.{name} + coalesce(earlier.{name}, 0)" for name in count_cols
    }
    joined = counts.alias("added").join(
        previous_counts.alias("earlier"), "symbol", "left"
    )
    return joined.select("symbol", *aliased_columns(**totals))


def findings_of(
    counts: DataFrame, checks: Sequence[QualityCheck] = ALL_CHECKS
) -> DataFrame:
    """Unpivot issue counts into one finding per symbol and check, with a severity and a note."""
    findings = [
        struct(
            check_name=literal(check.name),
            issue_count=check.issues_column,
            total_rows="total_rows",
            pct_affected=round_ratio(f"100 * {check.issues_column}", "total_rows", 2),
            severity=label(
                (f"{check.severe_column} > 0", check.severity), otherwise="LOW"
            ),
            note=literal(check.note),
        )
        for check in checks
    ]
    return counts.select("symbol", explode_structs(findings))


def run_quality_checks(
    raw: DataFrame, checks: Sequence[QualityCheck] = ALL_CHECKS
) -> DataFrame:
    """Run ``checks`` on each symbol's raw rows, including duplicates."""
    return findings_of(count_issues(raw, checks), checks)


def bar_audit_findings(bars: DataFrame, max_gap_days: int = 5) -> DataFrame:
    """Find staged bars with a high below the open or close, a weekend date, or a preceding date gap."""
    anomaly_rules = {
        "HIGH_TOO_LOW": "high_price < greatest(open_price, close_price)",
        "WEEKEND": is_weekend("trade_date"),
        "GAP": f"datediff(trade_date, day_before) > {max_gap_days}",
    }
    candidates = (
        struct(finding=literal(name), applies=condition)
        for name, condition in anomaly_rules.items()
    )
    return (
        bars.withColumns(column_map(day_before=f"lag(trade_date) {DAILY_WINDOW}"))
        .select("*", explode_structs(candidates))
        .filter("applies")
        .select(
            *BAR_KEY,
            "finding",
            *aliased_columns(day_name="date_format(trade_date, 'EEEE')"),
            "open_price",
            "high_price",
            "close_price",
            *aliased_columns(
                previous_date="if(finding = 'GAP', day_before, NULL)",
                gap_days="if(finding = 'GAP', datediff(trade_date, day_before), NULL)",
            ),
        )
    )
