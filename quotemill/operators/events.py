"""Aggregate market events and measure their price impact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.dates import month_start
from quotemill.functions.exact import mean_price
from quotemill.functions.expressions import column_map, literal, aliased_columns
from quotemill.operators.pairs import pair_days

EVENT_COLUMNS = ("event_date", "event_type", "description")


def aggregate_events_by_month(events: DataFrame, separator: str = "; ") -> DataFrame:
    """Concatenate each month's event descriptions, ordered by date and then by description."""
    listagg_expr = (
        f"listagg(description, {literal(separator)}) "
        "WITHIN GROUP (ORDER BY event_date, description)"
    )
    return events.groupBy(*aliased_columns(month_start=month_start("event_date"))).agg(
        *aliased_columns(event_in_month=listagg_expr)
    )


def _build_impact_keys(pairs: DataFrame, events: DataFrame) -> DataFrame:
    """Cross join pairs and events by salting the pairs and replicating the events per bucket."""
    n_buckets = pairs.sparkSession.sparkContext.defaultParallelism
    salted_df = pairs.select(
        "pair_id", *aliased_columns(_slice=f"pmod(hash(pair_id), {n_buckets})")
    )
    distinct_events_df = events.select(*EVENT_COLUMNS).distinct()
    replicated_df = distinct_events_df.withColumns(
        column_map(_slice=f"explode(sequence(0, {n_buckets - 1}))")
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), "_slice").drop("_slice")


def compute_event_impact(
    closes: DataFrame, pairs: DataFrame, events: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each leg's mean close over ``window_days`` calendar days before and after each event.

    Both windows include the event date, and leg b only counts on dates where leg a has a close.
    Every pair has a row for every event, with nulls where there are no prices. Each event is
    exploded into the dates in its windows, which turns the range join into an equi-join.
    """
    window_dates_df = (
        events.select("event_date")
        .distinct()
        .withColumns(
            column_map(days_since=f"explode(sequence({-window_days}, {window_days}))")
        )
        .withColumns(column_map(trade_date="date_add(event_date, days_since)"))
    )
    mean_exprs = {
        f"{leg}_avg_{period}": mean_price(f"if({condition}, {leg}_close, NULL)")
        for leg in "ab"
        for period, condition in {
            "before": "days_since <= 0",
            "after": "days_since >= 0",
        }.items()
    }
    window_closes_df = closes.join(
        window_dates_df.select("trade_date"), "trade_date", "left_semi"
    )
    impact_df = (
        pair_days(window_closes_df, pairs, "left", close="close_price")
        .join(window_dates_df, "trade_date")
        .groupBy("pair_id", "event_date")
        .agg(*aliased_columns(**mean_exprs))
    )
    return (
        _build_impact_keys(pairs, events)
        .join(impact_df, ["pair_id", "event_date"], "left")
        .select("pair_id", *EVENT_COLUMNS, *mean_exprs)
    )
