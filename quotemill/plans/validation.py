"""On-demand, read-only validation of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.operators import profiling
from quotemill.plans import tables
from quotemill.sources.warehouse import Warehouse

_BAR_LAYERS = (tables.RAW_BARS, tables.STAGED_BARS, tables.DAILY_FACT)


def validate_stored_layers(warehouse: Warehouse) -> DataFrame:
    """Return raw, staging and fact row counts and fact null counts per symbol."""
    return profiling.validate_layers(*map(warehouse.read, _BAR_LAYERS))


def audit_stored_layers(warehouse: Warehouse) -> DataFrame:
    """Report, per symbol, whether and how the fact table is out of sync with staging."""
    return profiling.audit_layers(*map(warehouse.read, _BAR_LAYERS))


def count_stored_table_rows(warehouse: Warehouse) -> DataFrame:
    """Count the rows in every existing table, always including the three bar layers."""
    tables_to_count = (
        t
        for t in tables.TABLES_BY_NAME.values()
        if t in _BAR_LAYERS or warehouse.exists(t)
    )
    return profiling.count_table_rows(
        {(t.layer, t.name): warehouse.read(t) for t in tables_to_count}
    )
