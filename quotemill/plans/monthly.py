"""Monthly pipeline: hypothesis tests, recommendations and executive reports.

The inputs are price, macro and supply files. Each numbered step is a separate function that writes
and logs its tables. Step 1 is in ``quotemill.plans.ingestion``. Intermediate work between steps is
logged only on failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.operators import (
    cleaning,
    hypotheses,
    panel,
    profiling,
    reports,
    resampling,
    supply,
)
from quotemill.operators.events import compute_event_impact
from quotemill.operators.inference import REJECTED
from quotemill.operators.runs import get_latest_run_steps, run_health
from quotemill.operators.spreading import repartition_by_key
from quotemill.plans import tables
from quotemill.plans.ingestion import ingest_exports, ingest_landing
from quotemill.plans.run import OK, WARN, Run, StoredTable, replace_tables
from quotemill.session import run_concurrently
from quotemill.sources.feeds import EXPORT_FEED, POSITIONAL_SCHEMAS
from quotemill.sources.landing import list_landing
from quotemill.sources.warehouse import Warehouse, publish

MIN_OVERLAP_MONTHS = 24


@dataclass(frozen=True)
class MonthlyInputs:
    """Inputs to the monthly job. ``bar_history`` and ``macro_history`` seed the raw tables."""

    landing: str
    pairs: DataFrame
    events: DataFrame
    rules: DataFrame
    bar_history: DataFrame | None = None
    macro_history: DataFrame | None = None


def build_supply(
    run: Run, export_lines: DataFrame, log_rows_in: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Step 2: extract world production and return the annual and monthly supply tables.

    This step upsamples annual rows to monthly, so ``rows_in`` is logged only if ``log_rows_in`` is
    set. Next to the cleaning steps, the counts could be misread as rows retained by a filter.
    """
    warehouse = run.warehouse
    with run.step(2, "CLEAN", "reshape supply") as step:
        annual = step.store(
            tables.ANNUAL_SUPPLY,
            supply.extract_annual_production(export_lines),
            logged=False,
        )
        monthly, _ = run_concurrently(
            warehouse.spark,
            lambda: step.store(
                tables.MONTHLY_SUPPLY, supply.upsample_to_monthly(annual.rows)
            ),
            lambda: warehouse.replace(
                tables.SUPPLY_COVERAGE, supply.supply_coverage(annual.rows)
            ),
        )
        monthly.entry.rows_in = annual.count if log_rows_in else None
        monthly.entry.message = (
            f"{annual.count} annual rows in, {monthly.count} monthly rows out"
        )
    return annual.rows, monthly.rows


def profile_raw(run: Run, raw_bars: DataFrame) -> DataFrame:
    """Step 3: profile the raw bars. The profile is informational, so its status is always OK."""
    with run.step(3, "RAW", "profile") as step:
        profile = step.store(tables.RAW_PROFILE, profiling.profile_raw_bars(raw_bars))
        profile.entry.status = OK
    return profile.rows


def clean(
    run: Run, raw_bars: StoredTable, raw_macro: StoredTable
) -> tuple[DataFrame, DataFrame]:
    """Step 4: clean and return the closes (with outlier flags) and the macro observations."""
    with run.step(4, "CLEAN", "clean") as step:
        flagged_closes = cleaning.flag_outliers(cleaning.clean_closes(raw_bars.rows))
        closes, observations = run_concurrently(
            run.warehouse.spark,
            lambda: step.store(tables.CLOSES, flagged_closes),
            lambda: step.store(
                tables.OBSERVATIONS, cleaning.clean_observations(raw_macro.rows)
            ),
        )
        for raw, cleaned in ((raw_bars, closes), (raw_macro, observations)):
            cleaned.entry.rows_in = raw.count
            cleaned.entry.rows_dropped = raw.count - cleaned.count
    return closes.rows, observations.rows


def resample_and_report(run: Run, inputs: MonthlyInputs) -> tuple[DataFrame, DataFrame]:
    """After step 4: store the events and cleaning report, and return monthly prices and macro."""
    warehouse = run.warehouse
    with run.step(4, "CLEAN", "resample and report"):
        closes = warehouse.read(tables.CLOSES)
        observations = warehouse.read(tables.OBSERVATIONS)
        report = profiling.cleaning_report(
            raw_bars=warehouse.read(tables.RAW_BARS),
            closes=closes,
            raw_macro=warehouse.read(tables.RAW_MACRO),
            observations=observations,
            export_files=list_landing(warehouse.spark, inputs.landing, [EXPORT_FEED]),
            export_lines=warehouse.read(tables.EXPORT_LINES),
            supply=warehouse.read(tables.MONTHLY_SUPPLY),
        )
        dfs_by_table = {
            tables.MONTHLY_PRICES: resampling.monthly_price_stats(closes),
            tables.MONTHLY_MACRO: resampling.monthly_macro_stats(observations),
            tables.EVENTS: inputs.events,
            tables.CLEANING_REPORT: report,
        }
        prices, macro, *_ = replace_tables(warehouse, dfs_by_table)
    return prices, macro


def build_panel(
    run: Run,
    pairs: DataFrame,
    prices: DataFrame,
    macro: DataFrame,
    monthly_supply: DataFrame,
) -> DataFrame:
    """Step 5: build the monthly panel, warning if any pair has too few overlapping months."""
    with run.step(5, "ANALYTICS", "panel") as step:
        stored_panel = step.store(
            tables.PANEL, panel.monthly_panel(pairs, prices, macro, monthly_supply)
        )
        if low_overlap_count := panel.find_low_overlap_pairs(
            stored_panel.rows, pairs, MIN_OVERLAP_MONTHS
        ).count():
            stored_panel.entry.status = WARN
            stored_panel.entry.message = f"{low_overlap_count} pairs overlap in fewer than {MIN_OVERLAP_MONTHS} months"
    return stored_panel.rows


def build_signals(run: Run, monthly_panel: DataFrame) -> DataFrame:
    """Step 5, continued: compute and publish the market signals."""
    with run.step(5, "ANALYTICS", "signals") as step:
        partitioned_panel = repartition_by_key(monthly_panel, "pair_id")
        signals = step.store(tables.SIGNALS, panel.market_signals(partitioned_panel))
    return publish("market_signals", signals.rows)


def profile_regimes(run: Run, monthly_panel: DataFrame) -> DataFrame:
    """Step 6: compare returns across market stress regimes."""
    with run.step(6, "ANALYTICS", "regimes") as step:
        return step.store(
            tables.REGIME_PROFILE, panel.compute_regime_profile(monthly_panel)
        ).rows


def score_hypotheses(
    run: Run, pairs: DataFrame, signals: DataFrame, annual_panel: DataFrame
) -> DataFrame:
    """Step 7: test every hypothesis for every pair, warning if any result is missing."""
    with run.step(7, "TEST", "hypothesis tests") as step:
        results = step.store(
            tables.SCORECARD,
            hypotheses.scorecard(pairs, signals, annual_panel),
            rejected=f"verdict_95 = '{REJECTED}'",
            weak=f"power_flag <> '{hypotheses.ADEQUATE}'",
        )
        is_complete = results.count == len(hypotheses.HYPOTHESES) * pairs.count()
        results.entry.status = OK if is_complete else WARN
        results.entry.message = (
            "{rejected} of {rows} tests reject; {weak} lack power".format_map(
                results.counts
            )
        )
    return results.rows


def generate_recommendations(
    run: Run, scorecard: DataFrame, rules: DataFrame
) -> DataFrame:
    """Step 8: generate recommendations from the hypothesis test results."""
    with run.step(8, "ANALYTICS", "recommendations") as step:
        recommendations = reports.build_recommendations(scorecard, rules)
        stored = step.store(
            tables.RECOMMENDATIONS, recommendations, confident="confidence = 'HIGH'"
        )
        stored.entry.message = f"{stored.counts['confident']} high-confidence actions"
    return stored.rows


def publish_monthly_reports(
    warehouse: Warehouse, pairs: DataFrame
) -> dict[str, DataFrame]:
    """Publish the executive views over the monthly tables and return them by name."""
    read = warehouse.read
    signals = read(tables.SIGNALS)
    events = read(tables.EVENTS)
    run_log = read(tables.RUN_LOG)
    views = {
        "event_impact": compute_event_impact(read(tables.CLOSES), pairs, events),
        "executive_dashboard": reports.executive_dashboard(signals, events),
        "executive_brief": reports.executive_brief(
            pairs, signals, read(tables.RECOMMENDATIONS)
        ),
        "latest_run_steps": get_latest_run_steps(run_log),
        "run_health": run_health(run_log),
    }
    return {name: publish(name, view) for name, view in views.items()}


def run_monthly(run: Run, inputs: MonthlyInputs) -> DataFrame:
    """Run all steps, publish the executive views and return this run's log entries.

    A rerun loads only new files into the raw tables, overwrites the derived tables and appends
    to the run log.
    """
    warehouse = run.warehouse
    landing = inputs.landing
    pairs = inputs.pairs
    histories = {
        tables.RAW_BARS: inputs.bar_history,
        tables.RAW_MACRO: inputs.macro_history,
    }
    raw_bars, raw_macro = ingest_landing(run, landing, POSITIONAL_SCHEMAS, histories)
    annual_supply, monthly_supply = build_supply(run, ingest_exports(run, landing))
    profile_raw(run, raw_bars.rows)
    clean(run, raw_bars, raw_macro)
    prices, macro = resample_and_report(run, inputs)
    monthly_panel = build_panel(run, pairs, prices, macro, monthly_supply)
    signals = build_signals(run, monthly_panel)
    profile_regimes(run, monthly_panel)
    annual_panel = panel.annual_supply_panel(pairs, prices, annual_supply)
    generate_recommendations(
        run, score_hypotheses(run, pairs, signals, annual_panel), inputs.rules
    )
    with run.step(9, "ANALYTICS", "publish"):
        publish_monthly_reports(warehouse, pairs)
    return run.logged()
