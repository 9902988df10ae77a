"""Queries over the run log. Rows with a null run id are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.expressions import column_map, label, aliased_columns


def _is_latest_run(run_log: DataFrame) -> Column:
    latest_run = run_log.filter("run_id IS NOT NULL").selectExpr(
        "max(struct(logged_at, run_id)).run_id"
    )
    return F.col("run_id") == latest_run.scalar()


def get_latest_run_steps(run_log: DataFrame) -> DataFrame:
    """Return all rows of the most recently logged run, breaking ties by the highest run id."""
    return run_log.filter(_is_latest_run(run_log)).drop("run_started")


def run_health(run_log: DataFrame) -> DataFrame:
    """Derive each run's status from its worst step, and flag the most recently logged run."""
    status = label(
        ("stages_fail > 0", "FAIL"), ("stages_warn > 0", "WARN"), otherwise="HEALTHY"
    )
    return (
        run_log.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            *aliased_columns(
                stages_logged="count(*)",
                stages_ok="count_if(status = 'OK')",
                stages_warn="count_if(status = 'WARN')",
                stages_fail="count_if(status = 'FAIL')",
                finished_at="max(logged_at)",
            )
        )
        .withColumns(
            {**column_map(run_status=status), "is_latest": _is_latest_run(run_log)}
        )
    )
