"""Raw layer profiling and cross-layer reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.dates import month_start
from quotemill.functions.exact import round_ratio
from quotemill.functions.expressions import (
    pushdown_barrier,
    column_map,
    label,
    literal,
    aliased_columns,
    ordered_window,
    partition_window,
)
from quotemill.functions.statistics import standard_deviation
from quotemill.operators.cleaning import CLOSE_RULES
from quotemill.operators.spreading import SLICE_COLUMN, repartition_by_month
from quotemill.schemas import BAR_KEY, PRICE_COLUMNS

# Fact columns checked for nulls during layer validation, keyed by output column name.
CRITICAL_COLUMNS = {
    "null_close": "close_price",
    "null_date": "trade_date",
    "null_volume": "trade_volume",
    "null_ma7": "ma7_close",
    "null_ma30": "ma30_close",
}

_DAY_FIRST_PATTERN = literal("^[0-3]?[0-9]/")
_DAY_LAST_PATTERN = literal(r"^[0-9]++-[0-9]++-[0-3]?[0-9]\z")


def count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the row count per key in column ``count_col``."""
    return df.groupBy(key).agg(*aliased_columns(**{count_col: "count(*)"}))


def count_table_rows(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count the rows of each table, keyed by layer and name. Empty tables report 0."""
    counts = (
        df.select(
            *aliased_columns(
                layer=literal(layer), table_name=literal(name), row_count="count(*)"
            )
        )
        for (layer, name), df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def compute_series_coverage(
    df: DataFrame, key: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Return each series' row count, date range of non-null values, and null count and percentage."""
    null_count = f"count_if({value_col} IS NULL)"
    return df.groupBy(*key).agg(
        *aliased_columns(
            days="count(*)",
            first_date=f"min({date_col}) FILTER (WHERE {value_col} IS NOT NULL)",
            last_date=f"max({date_col}) FILTER (WHERE {value_col} IS NOT NULL)",
            missing_days=null_count,
            missing_pct=round_ratio(f"100 * {null_count}", "count(*)", 2),
        )
    )


def _encode_day_bit(raw: DataFrame) -> DataFrame:
    """Losslessly encode each date string as a day bitmask (``_bit``) and a remainder (``_rest``).

    ``4`` and ``04`` map to different bits. Strings in an unrecognized format are kept whole in
    ``_rest`` and use a reserved bit.
    """
    day_digits = f"""CASE
        WHEN contains(trade_date, '/')
            THEN if(trade_date RLIKE {_DAY_FIRST_PATTERN}, substring_index(trade_date, '/', 1), NULL)
        WHEN trade_date RLIKE {_DAY_LAST_PATTERN} THEN substring_index(trade_date, '-', -1)
    END"""
    remainder = """CASE
        WHEN _digits IS NULL THEN trade_date
        WHEN contains(trade_date, '/') THEN substring(trade_date, length(_digits) + 1)
        ELSE substring_index(trade_date, '-', 2)
    END"""
    day_bit = "shiftleft(1L, coalesce(int(_digits) + 10 * length(_digits), 0))"
    return raw.withColumns(column_map(_digits=day_digits)).withColumns(
        column_map(_rest=remainder, _bit=day_bit)
    )


def profile_raw_bars(raw: DataFrame) -> DataFrame:
    """Profile raw bars per symbol: row count, distinct date strings, date range and unusable closes.

    Each month's date strings are aggregated into a bitmap, so the shuffle carries one row per
    month instead of one per day.
    """
    parsed_date, parsed_close = CLOSE_RULES.typed(
        ["trade_date", "close_price"]
    ).values()
    counts = aliased_columns(
        delivered="count(*)", closes="count(close_price)", readable="count(_close)"
    )
    return (
        _encode_day_bit(raw)
        .select(
            "symbol",
            "close_price",
            "_rest",
            "_bit",
            pushdown_barrier(_day=parsed_date, _close=parsed_close),
        )
        .groupBy("symbol", "_rest")
        .agg(
            *counts,
            *aliased_columns(
                texts="bit_or(_bit)", earliest="min(_day)", latest="max(_day)"
            ),
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                total_rows="sum(delivered)",
                distinct_dates="sum(if(_rest IS NULL, 0, bit_count(texts)))",
                missing_close="sum(delivered - closes)",
                unparseable_prices="sum(closes - readable)",
                earliest_date="min(earliest)",
                latest_date="max(latest)",
            )
        )
    )


def profile_loads(raw: DataFrame, precision: int = 14) -> DataFrame:
    """Return the row count and approximate distinct symbols, files and bars per load month.

    Each task emits one HyperLogLog sketch of ``2 ** precision`` buckets per month and metric,
    whereas exact counts would shuffle every distinct value. The default precision has a relative
    error of about 0.8%.
    """

    def approx_distinct(*columns: str) -> str:
        all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        key_hash = f"if({all_not_null}, xxhash64({', '.join(columns)}), NULL)"
        return f"hll_sketch_estimate(hll_sketch_agg({key_hash}, {precision}))"

    return raw.groupBy(
        *aliased_columns(load_month=month_start("CAST(loaded_at AS DATE)"))
    ).agg(
        *aliased_columns(
            total_rows="count(*)",
            distinct_symbols=approx_distinct("symbol"),
            distinct_files=approx_distinct("file_name"),
            distinct_bars=approx_distinct("symbol", "trade_date"),
        )
    )


def describe_values(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per series, ignoring nulls.

    Quartiles are linearly interpolated between adjacent sorted values. Sorting is several times
    cheaper than ``percentile``, which keeps a map of every value.
    """
    partition_by = ", ".join(key)
    position_cols = column_map(
        _place=f"row_number() {ordered_window(partition_by, value_col)} - 1",
        _last=f"count(*) {partition_window(partition_by, value_col)} - 1",
    )

    def quantile(probability: float) -> str:
        return f"sum({value_col} * greatest(0D, 1 - abs(_place - {literal(probability)} * _last)))"

    return (
        df.filter(f"{value_col} IS NOT NULL")
        .withColumns(position_cols)
        .groupBy(*key)
        .agg(
            *aliased_columns(
                value_count="count(*)",
                mean_value=f"avg({value_col})",
                sd_value=standard_deviation(value_col),
                min_value=f"min({value_col})",
                q1=quantile(0.25),
                median=quantile(0.5),
                q3=quantile(0.75),
                max_value=f"max({value_col})",
            )
        )
    )


def validate_layers(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each raw symbol's row count per layer, fact date range and critical null counts."""
    null_counts = {
        name: f"count_if({column} IS NULL)" for name, column in CRITICAL_COLUMNS.items()
    }
    fact_stats = fact.groupBy("symbol").agg(
        *aliased_columns(
            fact_rows="count(*)",
            earliest="min(trade_date)",
            latest="max(trade_date)",
            **null_counts,
        )
    )
    return (
        count_rows_by_key(raw, "symbol", "raw_rows")
        .join(count_rows_by_key(staging, "symbol", "staging_rows"), "symbol", "left")
        .join(fact_stats, "symbol", "left")
        .fillna(0, ["staging_rows", "fact_rows", *null_counts])
    )


def audit_layers(raw: DataFrame, staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Reconcile the layers per symbol: row counts, and missing, orphaned and stale facts.

    Symbols from any layer are included. A fact is stale if its prices or volume differ from
    the staged bar.
    """
    value_cols = (*PRICE_COLUMNS, "trade_volume")
    is_incomplete = " OR ".join(
        f"{column} IS NULL" for column in CRITICAL_COLUMNS.values()
    )
    combined = staging.select(
        *BAR_KEY, *value_cols, *aliased_columns(is_fact="false", incomplete="false")
    ).union(
        fact.select(
            *BAR_KEY,
            *value_cols,
            *aliased_columns(is_fact="true", incomplete=is_incomplete),
        )
    )
    diff_conditions = (
        f"min({c}) <> max({c}) OR count({c}) NOT IN (0, count(*))" for c in value_cols
    )
    by_day = repartition_by_month(combined, *BAR_KEY).groupBy(*BAR_KEY, SLICE_COLUMN)
    daily_stats = by_day.agg(
        *aliased_columns(
            bars="count_if(NOT is_fact)",
            facts="count_if(is_fact)",
            incomplete="count_if(incomplete)",
            differs=" OR ".join(diff_conditions),
        )
    )
    row_counts = {"staging_rows": "sum(bars)", "fact_rows": "sum(facts)"}
    date_range = {
        "earliest": "min(trade_date) FILTER (WHERE facts > 0)",
        "latest": "max(trade_date) FILTER (WHERE facts > 0)",
    }
    mismatch_counts = {
        "missing_facts": "count_if(facts = 0)",
        "orphan_facts": "count_if(bars = 0)",
        "stale_facts": "count_if(bars > 0 AND facts > 0 AND differs)",
    }
    metrics = aliased_columns(
        **row_counts,
        **date_range,
        incomplete_facts="sum(incomplete)",
        **mismatch_counts,
    )
    is_reconciled = f"staging_rows = fact_rows AND {' + '.join(mismatch_counts)} = 0"
    return (
        count_rows_by_key(raw, "symbol", "raw_rows")
        .join(daily_stats.groupBy("symbol").agg(*metrics), "symbol", "full")
        .fillna(0)
        .withColumns(
            column_map(status=label((is_reconciled, "OK"), otherwise="MISMATCH"))
        )
    )


def _summarize_cleaning(
    kind: str,
    raw_counts: DataFrame,
    cleaned: DataFrame,
    key: str,
    date_col: str,
    outlier_condition: str = "false",
    same_grain: bool = True,
) -> DataFrame:
    # Track each year's distinct months in a bitmap, so no task holds an entry for every month.
    yearly_stats = cleaned.groupBy(
        key, *aliased_columns(_year=f"year({date_col})")
    ).agg(
        *aliased_columns(
            days="count(*)",
            months=f"bit_or(shiftleft(1, month({date_col})))",
            outliers=f"count_if({outlier_condition})",
            first_date=f"min({date_col})",
            last_date=f"max({date_col})",
        )
    )
    clean_stats = yearly_stats.groupBy(key).agg(
        *aliased_columns(
            clean_rows="sum(days)",
            clean_months="sum(bit_count(months))",
            flagged_outliers="sum(outliers)",
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )
    dropped_count = "raw_rows - clean_rows" if same_grain else "CAST(NULL AS BIGINT)"
    return (
        raw_counts.join(clean_stats, key, "left")
        .fillna(0)
        .select(
            *aliased_columns(kind=literal(kind), dataset=key),
            "raw_rows",
            "clean_rows",
            "clean_months",
            *aliased_columns(dropped_rows=dropped_count),
            "flagged_outliers",
            "first_date",
            "last_date",
        )
    )


def cleaning_report(
    *,
    raw_bars: DataFrame,
    closes: DataFrame,
    raw_macro: DataFrame,
    observations: DataFrame,
    export_files: DataFrame,
    export_lines: DataFrame,
    supply: DataFrame,
) -> DataFrame:
    """Report the rows kept, dropped and flagged by cleaning per symbol, macro series and supply export.

    ``closes`` must include outlier flags. ``export_files`` is needed because empty exports have no
    rows in ``export_lines``. Supply changes grain from lines to months, so its ``dropped_rows``
    is null.
    """
    files = export_files.select("file_name").distinct()
    line_counts = files.join(
        count_rows_by_key(export_lines, "file_name", "raw_rows"), "file_name", "left"
    )
    bar_counts = count_rows_by_key(raw_bars, "symbol", "raw_rows")
    macro_counts = count_rows_by_key(raw_macro, "series", "raw_rows")
    price_summary = _summarize_cleaning(
        "price", bar_counts, closes, "symbol", "trade_date", "is_outlier"
    )
    macro_summary = _summarize_cleaning(
        "macro", macro_counts, observations, "series", "obs_date"
    )
    supply_summary = _summarize_cleaning(
        "supply", line_counts, supply, "file_name", "month_start", same_grain=False
    )
    return price_summary.unionByName(macro_summary).unionByName(supply_summary)
