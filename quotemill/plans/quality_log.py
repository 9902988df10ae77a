"""Append-only log of the findings from every data quality audit of the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, literal
from quotemill.operators.quality import (
    ALL_CHECKS,
    RECHECKS,
    QualityCheck,
    add_previous_counts,
    findings_of,
    run_quality_checks,
    count_issues,
)
from quotemill.operators.ranking import get_latest_rows
from quotemill.plans.run import Run
from quotemill.plans.tables import QUALITY_LOG, QUALITY_COUNTS
from quotemill.sources.warehouse import Warehouse


def log_findings(run: Run, findings: DataFrame, tag: str | None = None) -> DataFrame:
    """Append findings to the quality log with the run's id and start time."""
    return run.warehouse.append(QUALITY_LOG, run.stamp(findings), tag)


def audit_quality(
    run: Run, raw: DataFrame, checks: Sequence[QualityCheck] = ALL_CHECKS
) -> DataFrame:
    """Run ``checks`` on the raw layer, log the findings and return the new log rows."""
    return log_findings(run, run_quality_checks(raw, checks))


def recheck_quality(run: Run, raw: DataFrame) -> DataFrame:
    """Run and log only the checks for blank dates and non-positive closes."""
    return audit_quality(run, raw, RECHECKS)


def recheck_with_batch(run: Run, batch: DataFrame, stream_id: str) -> DataFrame:
    """Log a stream's cumulative recheck results for the symbols in a batch, once per run id.

    Only the current batch is scanned; counts for earlier batches come from a running totals table.
    Totals are tracked per stream, so a stream that restarts from scratch also counts from zero.
    """
    warehouse = run.warehouse
    issue_counts = count_issues(batch, RECHECKS)
    if warehouse.exists(QUALITY_COUNTS):
        previous_counts = warehouse.read(QUALITY_COUNTS).filter(
            f"stream_id = {literal(stream_id)}"
        )
        issue_counts = add_previous_counts(issue_counts, previous_counts)
    issue_counts = issue_counts.withColumns(column_map(stream_id=literal(stream_id)))
    running_totals = warehouse.upsert(QUALITY_COUNTS, issue_counts, run.id)
    return log_findings(run, findings_of(running_totals, RECHECKS), run.id)


def get_latest_findings(warehouse: Warehouse) -> DataFrame:
    """Return the latest log entry for each symbol and check."""
    quality_log = warehouse.read(QUALITY_LOG)
    return get_latest_rows(
        quality_log, ["symbol", "check_name"], ["run_at", "total_rows"]
    )
