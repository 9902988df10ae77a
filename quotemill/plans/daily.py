"""The daily job: from landed price files to the fact table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.expressions import aliased_columns
from quotemill.operators import pairs as pair_reports
from quotemill.operators.calendar import date_dimension
from quotemill.operators.indicators import compute_drawdowns, ma_crossovers
from quotemill.operators.profiling import count_rows_by_key
from quotemill.operators.risk import yearly_volatility
from quotemill.operators.summaries import annual_summary
from quotemill.operators.volume import volume_anomalies
from quotemill.plans import tables
from quotemill.plans.loading import import_history, load_landing, loaded_rows
from quotemill.plans.quality_log import audit_quality
from quotemill.plans.run import Run
from quotemill.plans.staging import rebuild_fact, rebuild_staging
from quotemill.plans.validation import validate_stored_layers
from quotemill.session import run_concurrently
from quotemill.sources.feeds import PRICE_FEEDS
from quotemill.sources.warehouse import publish


def publish_daily_reports(
    fact: DataFrame, pairs: DataFrame, dimension: DataFrame
) -> dict[str, DataFrame]:
    """Publish the standard reports as views over a fact table; returns them by name."""
    reports = {
        "annual_summary": annual_summary(fact),
        "volume_anomalies": volume_anomalies(fact),
        "yearly_volatility": yearly_volatility(fact),
        "ma_crossovers": ma_crossovers(fact),
        "drawdown_series": compute_drawdowns(fact),
        "daily_pair_view": pair_reports.daily_pair_view(fact, pairs, dimension),
        "era_correlation": pair_reports.era_correlation(fact, pairs),
        "yearly_pair_correlation": pair_reports.yearly_pair_correlation(fact, pairs),
    }
    return {name: publish(name, report) for name, report in reports.items()}


def run_daily(
    run: Run,
    landing: str,
    pairs: DataFrame,
    history: DataFrame | None = None,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Load, audit, stage, enrich, publish and validate; returns what is stored per symbol.

    ``history`` is the raw bars that the raw table starts out with, and ``calendar`` replaces the
    default date dimension. Running the job again loads no file twice and gives the same result.
    """
    warehouse = run.warehouse
    import_history(run, tables.RAW_BARS, history)
    load_landing(run, landing, PRICE_FEEDS.schemas)
    raw = warehouse.read(tables.RAW_BARS)
    if calendar is None:
        calendar = date_dimension(warehouse.spark)
    findings, _, dimension = run_concurrently(
        warehouse.spark,
        lambda: audit_quality(run, raw),
        lambda: rebuild_staging(warehouse, raw),
        lambda: warehouse.replace(tables.DATE_DIMENSION, calendar),
    )
    fact = rebuild_fact(warehouse, dimension)
    reports = publish_daily_reports(fact, pairs, dimension)
    validation = publish("validate_layers", validate_stored_layers(warehouse))
    loaded = loaded_rows(warehouse, tables.RAW_BARS)
    return _build_run_summary(validation, loaded, findings, fact, reports, pairs)


def _build_run_summary(
    validation: DataFrame,
    loaded: DataFrame,
    findings: DataFrame,
    fact: DataFrame,
    reports: dict[str, DataFrame],
    pairs: DataFrame,
) -> DataFrame:
    leaders = pairs.select("pair_id", *aliased_columns(symbol="symbol_a"))
    latest = aliased_columns(
        last_close="max_by(close_price, trade_date)",
        last_ma90="max_by(ma90_close, trade_date)",
    )
    counted = {
        "loaded_rows": loaded,
        "high_checks": findings.filter("severity = 'HIGH'"),
        "crossovers": reports["ma_crossovers"],
        "pair_days": reports["daily_pair_view"].join(leaders, "pair_id"),
    }
    summary = validation.join(fact.groupBy("symbol").agg(*latest), "symbol", "left")
    for name, rows in counted.items():
        summary = summary.join(
            count_rows_by_key(rows, "symbol", name), "symbol", "left"
        )
    return summary.fillna(0, list(counted)).select(
        "symbol",
        "raw_rows",
        "loaded_rows",
        "high_checks",
        "fact_rows",
        *aliased_columns(first_date="earliest", last_date="latest"),
        "last_close",
        "last_ma90",
        "crossovers",
        "pair_days",
    )
