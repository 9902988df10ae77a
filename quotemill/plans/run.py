"""Job run context: the run id, the warehouse and step-level run logging."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation

from quotemill.functions.expressions import column_map, literal, aliased_columns
from quotemill.plans.tables import RUN_LOG
from quotemill.session import run_concurrently
from quotemill.sources.inputs import create_dataframe
from quotemill.sources.warehouse import Table, Warehouse

OK, WARN, FAIL = "OK", "WARN", "FAIL"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def replace_tables(
    warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Overwrite tables concurrently. The tables must not depend on one another."""
    write_tasks = (
        partial(warehouse.replace, table, df) for table, df in dfs_by_table.items()
    )
    return run_concurrently(warehouse.spark, *write_tasks)


@dataclass
class RunLogEntry:
    """Run log entry for one object. It can be updated until its step ends."""

    object_name: str
    status: str = FAIL
    message: str = ""
    rows_in: int | None = None
    rows_out: int | None = None
    rows_dropped: int | None = None

    def record(self, row_count: int) -> None:
        """Record the output row count and set the status to OK, or WARN if the count is zero."""
        self.rows_out, self.status, self.message = (
            row_count,
            OK if row_count else WARN,
            f"{row_count} rows stored",
        )


@dataclass(frozen=True)
class StoredTable:
    """A table written by a step, with its row count metrics and run log entry."""

    rows: DataFrame
    counts: Mapping[str, int]
    entry: RunLogEntry

    @property
    def count(self) -> int:
        return self.counts["rows"]


@dataclass
class Step:
    """A running pipeline step that collects run log entries."""

    warehouse: Warehouse
    entries: list[RunLogEntry] = field(default_factory=list)

    def store(
        self, table: Table, df: DataFrame, logged: bool = True, **count_conditions: str
    ) -> StoredTable:
        """Overwrite a table. Its log status is OK if it has rows, and WARN otherwise.

        The total row count and a count for each of ``count_conditions`` are collected on write.
        """
        entry = RunLogEntry(table.name)
        if logged:
            self.entries.append(entry)
        observation = Observation()
        count_exprs = {
            name: f"count_if({condition})"
            for name, condition in count_conditions.items()
        }
        observed_df = df.observe(
            observation, *aliased_columns(rows="count(*)", **count_exprs)
        )
        stored = StoredTable(
            self.warehouse.replace(table, observed_df), observation.get, entry
        )
        entry.record(stored.count)
        return stored

    def count(self, table: Table) -> StoredTable:
        """Count the rows of an existing table and log it the same way as ``store``."""
        df = self.warehouse.read(table)
        stored = StoredTable(df, {"rows": df.count()}, RunLogEntry(table.name))
        stored.entry.record(stored.count)
        self.entries.append(stored.entry)
        return stored


@dataclass(frozen=True)
class Run:
    """A single job execution. All of its log entries and audit rows share one run id."""

    warehouse: Warehouse
    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: datetime = field(default_factory=_utc_now)

    def claim(self, df: DataFrame) -> DataFrame:
        """Fill missing ``run_id`` values with this run's id, adding the column if needed."""
        existing_run_id = "run_id" if "run_id" in df.columns else "NULL"
        return df.withColumns(
            column_map(run_id=f"coalesce({existing_run_id}, {literal(self.id)})")
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this run's id and start time as the audit columns ``run_id`` and ``run_at``."""
        return df.withColumns(
            column_map(run_id=literal(self.id), run_at=literal(self.started))
        )

    @contextmanager
    def step(self, step_no: int, layer: str, name: str) -> Iterator[Step]:
        """Run a step and append its entries to the run log. On error, log FAIL and re-raise."""
        step = Step(self.warehouse)
        try:
            yield step
        except Exception as error:
            if all(entry.status != FAIL for entry in step.entries):
                step.entries.append(RunLogEntry(name))
            for entry in step.entries:
                if entry.status == FAIL:
                    entry.message = f"{type(error).__name__}: {error}"
            raise
        finally:
            if step.entries:
                entry_dicts = [*map(vars, step.entries)]
                entries = create_dataframe(
                    self.warehouse.spark, entry_dicts, RUN_LOG.schema
                )
                self.log(step_no, layer, name, entries)

    def log(self, step_no: int, layer: str, name: str, entries: DataFrame) -> None:
        """Append rows with the ``RunLogEntry`` columns to the run log as a step of this run."""
        metadata_columns = column_map(
            run_id=literal(self.id),
            run_started=literal(self.started),
            step_no=f"{step_no}L",
            layer=literal(layer),
            step_name=literal(name),
            logged_at=literal(_utc_now()),
        )
        self.warehouse.append(RUN_LOG, entries.withColumns(metadata_columns))

    def logged(self) -> DataFrame:
        """Return the run log entries for this run."""
        return self.warehouse.read(RUN_LOG).filter(f"run_id = {literal(self.id)}")
