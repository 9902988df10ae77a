"""Load the shared raw layer once, then run the refresh, audit, monthly and study jobs on it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.expressions import column_map, aliased_columns
from quotemill.operators.profiling import count_rows_by_key
from quotemill.plans import tables
from quotemill.plans.feed_audit import FeedAudit, audit_stored_feeds
from quotemill.plans.loading import import_history, load_landing, loaded_rows
from quotemill.plans.monthly import MonthlyInputs, run_monthly
from quotemill.plans.quality_log import get_latest_findings
from quotemill.plans.run import Run
from quotemill.plans.study import Study, run_study_on_stored_data
from quotemill.session import run_concurrently
from quotemill.sources.warehouse import Table, Warehouse
from quotemill.streaming.bars import start_raw_table_refresh


def run_platform(
    run: Run,
    inputs: MonthlyInputs,
    exports: DataFrame,
    sheet_history: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Run all jobs and return their summary metrics, one row per symbol or macro series.

    The refresh is incremental and processes only raw rows added since its last run. If the landing
    folder has no new files, no raw rows are added or copied and the result is unchanged.
    """
    warehouse, pairs = run.warehouse, inputs.pairs
    with run.step(1, "RAW", "load"):
        import_history(run, tables.RAW_BARS, inputs.bar_history)
        import_history(run, tables.RAW_MACRO, inputs.macro_history)
        import_history(run, tables.SHEET_LINES, sheet_history)
        load_landing(run, inputs.landing)

    def run_monthly_then_study() -> Study:
        """Run the two jobs sequentially because they overwrite some of the same tables."""
        run_monthly(run, inputs)
        return run_study_on_stored_data(warehouse, exports, pairs)

    _, audit, study = run_concurrently(
        warehouse.spark,
        lambda: start_raw_table_refresh(
            warehouse, calendar=calendar
        ).awaitTermination(),
        lambda: audit_stored_feeds(warehouse, pairs),
        run_monthly_then_study,
    )
    return _build_overview(warehouse, audit, study, pairs)


def _build_overview(
    warehouse: Warehouse, audit: FeedAudit, study: Study, pairs: DataFrame
) -> DataFrame:
    def count_dataset_rows(kind: str, key: str, table: Table) -> DataFrame:
        cleaning_report = warehouse.read(tables.CLEANING_REPORT).filter(
            f"kind = '{kind}'"
        )
        return (
            count_rows_by_key(warehouse.read(table), key, "raw_rows")
            .join(
                count_rows_by_key(loaded_rows(warehouse, table), key, "loaded_rows"),
                key,
                "left",
            )
            .join(
                cleaning_report.selectExpr(f"dataset AS {key}", "clean_rows"),
                key,
                "left",
            )
            .fillna(0, ["loaded_rows"])
            .withColumns(column_map(kind=f"'{kind}'", dataset=key))
        )

    def aggregate_by_leg_a(df: DataFrame, **agg_exprs: str) -> DataFrame:
        with_symbol = df.join(
            pairs.select("pair_id", *aliased_columns(symbol="symbol_a")), "pair_id"
        )
        return with_symbol.groupBy("symbol").agg(*aliased_columns(**agg_exprs))

    blank_date_findings = get_latest_findings(warehouse).filter(
        "check_name = 'NULL_OR_BLANK_DATE'"
    )
    facts_by_symbol = warehouse.read(tables.DAILY_FACT).groupBy("symbol")
    prices = count_dataset_rows("price", "symbol", tables.RAW_BARS)
    for metrics in (
        blank_date_findings.select(
            "symbol", *aliased_columns(blank_dates="issue_count")
        ),
        facts_by_symbol.agg(
            *aliased_columns(fact_rows="count(*)", mean_ma90="avg(ma90_close)")
        ),
        audit.scorecard().select("symbol", "calendar_gaps"),
        aggregate_by_leg_a(warehouse.read(tables.PANEL), mean_dxy="avg(dxy)"),
        aggregate_by_leg_a(study.correlations(), max_level_corr="max(level_corr)"),
    ):
        prices = prices.join(metrics, "symbol", "left")
    prices = prices.fillna(0, ["blank_dates", "fact_rows", "calendar_gaps"]).drop(
        "symbol"
    )
    macro = count_dataset_rows("macro", "series", tables.RAW_MACRO).drop("series")
    overview = prices.unionByName(macro, allowMissingColumns=True)
    return overview.select("kind", "dataset", *overview.drop("kind", "dataset").columns)
