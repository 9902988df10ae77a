"""Upsert late-arriving bars and corrections into a staging table, and compare it to a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.expressions import (
    column_map,
    aliased_columns,
    ordered_window,
    struct,
)
from quotemill.operators.cleaning import BAR_RANKING
from quotemill.operators.spreading import (
    SLICE_COLUMN,
    repartition_by_key,
    repartition_by_month,
    estimate_task_count,
)
from quotemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MARKET_REFERENCE_COLUMNS,
    LINEAGE_COLUMNS,
)

# These columns keep their originally inserted values when a bar is updated.
PRESERVED_ON_UPDATE = (*MARKET_REFERENCE_COLUMNS, "file_name")

_NULL_MERGE_COLUMNS = dict.fromkeys(
    ("revised_by", "merge_action"), "CAST(NULL AS STRING)"
)


def _ranking_struct(side: str, file_name: str) -> str:
    fields = {
        name: f"{side}.{name}"
        for name in BAR_RANKING
        if name not in MARKET_REFERENCE_COLUMNS
    }
    return struct(**{**fields, "file_name": file_name})


def _match_stored_and_incoming(
    stored_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return the ``stored`` bar and top-ranked ``incoming`` version for each key in either input.

    A single window does both the ranking and the matching, and leaves the rows partitioned by month.
    """
    union_df = stored_df.withColumns(column_map(_is_stored="true")).unionByName(
        changes_df.select(
            *BAR_COLUMNS, *aliased_columns(_is_stored="false", **_NULL_MERGE_COLUMNS)
        ),
        allowMissingColumns=True,
    )
    order_by = ", ".join(
        f"{name} DESC NULLS LAST" for name in ("_is_stored", *BAR_RANKING)
    )
    window = ordered_window(", ".join((*BAR_KEY, SLICE_COLUMN)), order_by)
    version_fields = ", ".join((*BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS))
    window_columns = column_map(
        _place=f"row_number() {window}",
        _next=f"lead(struct({version_fields})) {window}",
    )
    version_structs = aliased_columns(
        stored=f"if(_is_stored, struct({version_fields}, {', '.join(_NULL_MERGE_COLUMNS)}), NULL)",
        incoming=f"if(_is_stored, _next, struct({version_fields}))",
    )
    deduplicated_df = (
        repartition_by_month(union_df, *BAR_KEY)
        .withColumns(window_columns)
        .filter("_place = 1")
    )
    return deduplicated_df.select(*BAR_KEY, *version_structs)


def upsert_bars(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert the changes and return all bars, flagging inserts and updates with ``is_changed``.

    The top-ranked version of a key in ``changes_df`` updates a stored bar only if it outranks the
    version the stored prices came from, so merges are idempotent and order-independent. Because
    ``file_name`` is preserved on update, that version's source file is recorded in ``revised_by``.
    """
    is_new = "stored.loaded_at IS NULL"
    incoming_rank = _ranking_struct("incoming", "incoming.file_name")
    stored_rank = _ranking_struct(
        "stored", "coalesce(stored.revised_by, stored.file_name)"
    )
    upsert_exprs = {
        name: f"incoming.{name}" for name in (*BAR_VALUE_COLUMNS, *LINEAGE_COLUMNS)
    }
    for name in PRESERVED_ON_UPDATE:
        upsert_exprs[name] = f"if({is_new}, incoming.{name}, stored.{name})"
    upsert_exprs["revised_by"] = f"if({is_new}, NULL, incoming.file_name)"
    upsert_exprs["merge_action"] = f"if({is_new}, 'INSERTED', 'UPDATED')"
    is_changed = (
        f"incoming IS NOT NULL AND ({is_new} OR {incoming_rank} > {stored_rank})"
    )
    merged_exprs = {
        name: f"if(is_changed, {expr}, stored.{name})"
        for name, expr in upsert_exprs.items()
    }
    return (
        _match_stored_and_incoming(stored_df, changes_df)
        .withColumns(column_map(is_changed=is_changed))
        .select(*BAR_KEY, *aliased_columns(**merged_exprs), "is_changed")
    )


def filter_changed_bars(merged_df: DataFrame) -> DataFrame:
    """Filter the output of ``upsert_bars`` to inserted and updated rows."""
    return merged_df.filter("is_changed").drop("is_changed")


def compute_upsert_rows(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the rows a merge must write: complete new bars, and stored bars with updated prices."""
    return filter_changed_bars(upsert_bars(stored_df, changes_df))


def compute_snapshot_drift(current_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Count the bars added or changed since the snapshot, for each symbol in ``current_df``."""
    snapshot_closes_df = snapshot_df.select(
        *BAR_KEY, *aliased_columns(copied_close="close_price")
    )
    num_tasks = estimate_task_count(current_df) + estimate_task_count(snapshot_df)
    return (
        repartition_by_key(current_df, *BAR_KEY, tasks=num_tasks)
        .join(
            repartition_by_key(snapshot_closes_df, *BAR_KEY, tasks=num_tasks),
            list(BAR_KEY),
            "full",
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                copy_rows="count(copied_close)",
                current_rows="count(close_price)",
                added_rows="count_if(copied_close IS NULL)",
                changed_closes="count_if(copied_close <> close_price)",
            )
        )
        .filter("current_rows > 0")
    )
