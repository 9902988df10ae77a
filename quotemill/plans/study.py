"""Monthly analysis per pair: coverage, trends, correlation, clustering and hypothesis tests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.expressions import aliased_columns
from quotemill.functions.statistics import change_pct
from quotemill.operators import cleaning, panel, resampling, supply
from quotemill.operators.clustering import cluster_per_pair
from quotemill.operators.features import month_features, project_pca_per_pair
from quotemill.operators.hypotheses import (
    INFLATION_LEVEL,
    SUPPLY_DIRECTION,
    run_return_correlation_test,
    run_small_sample_tests,
)
from quotemill.operators.profiling import cleaning_report
from quotemill.plans import tables
from quotemill.plans.run import replace_tables
from quotemill.sources.lines import read_numbered_lines
from quotemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Study:
    """Output DataFrames of a study. ``findings`` summarizes them in one row per pair."""

    cleaning_report: DataFrame
    coverage: DataFrame
    signals: DataFrame
    month_groups: DataFrame
    group_tests: DataFrame
    link_tests: DataFrame

    def without_macro_overlap(self) -> DataFrame:
        """Return pairs that have no overlapping months with DXY or none with VIX."""
        return self.coverage.filter("dxy_months = 0 OR vix_months = 0")

    def correlations(self) -> DataFrame:
        """Return each pair's level and return correlations and rolling correlation stability."""
        return panel.correlation_stability(self.signals)

    def findings(self) -> DataFrame:
        """Return one summary row per pair whose legs share a month, with or without macro data."""
        change_exprs = {
            f"{leg}_change_pct": change_pct(
                f"max_by({leg}_avg, month_start)", f"min_by({leg}_avg, month_start)"
            )
            for leg in "ab"
        }
        volatility_exprs = {
            f"{leg}_mean_volatility": f"avg({leg}_volatility)" for leg in "ab"
        }
        trends = self.signals.groupBy("pair_id").agg(
            *aliased_columns(**change_exprs, **volatility_exprs)
        )
        hypotheses_by_column = {
            "inflation_p": INFLATION_LEVEL,
            "supply_p": SUPPLY_DIRECTION,
        }
        p_value_exprs = {
            name: f"max(p_value) FILTER (WHERE hypothesis_id = '{hypothesis.id}')"
            for name, hypothesis in hypotheses_by_column.items()
        }
        by_cluster = self.month_groups.groupBy(
            "pair_id", "pc1_ratio", "pc2_ratio", "cluster_id"
        )
        sizes_by_pair = by_cluster.agg(*aliased_columns(size="count(*)")).groupBy(
            "pair_id", "pc1_ratio", "pc2_ratio"
        )
        month_counts = self.coverage.select(
            "pair_id", "price_months", "dxy_months", "vix_months"
        )
        summary = month_counts.join(trends, "pair_id")
        for metrics in (
            self.correlations().select("pair_id", "level_corr", "return_corr"),
            self.group_tests.groupBy("pair_id").agg(*aliased_columns(**p_value_exprs)),
            self.link_tests.select("pair_id", *aliased_columns(link_verdict="verdict")),
            sizes_by_pair.agg(*aliased_columns(largest_cluster_months="max(size)")),
        ):
            summary = summary.join(metrics, "pair_id", "left")
        return summary


def run_study(
    warehouse: Warehouse,
    raw_bars: DataFrame,
    raw_macro: DataFrame,
    exports: DataFrame,
    pairs: DataFrame,
) -> Study:
    """Materialize the cleaned inputs and signals once, then define the downstream analyses."""
    export_lines = read_numbered_lines(exports)
    closes, observations, annual_supply = replace_tables(
        warehouse,
        {
            tables.CLOSES: cleaning.flag_outliers(cleaning.clean_closes(raw_bars)),
            tables.OBSERVATIONS: cleaning.clean_observations(raw_macro),
            tables.ANNUAL_SUPPLY: supply.extract_annual_production(export_lines),
        },
    )
    prices = resampling.monthly_price_stats(closes)
    macro = resampling.monthly_macro_stats(observations)
    monthly_supply = supply.upsample_to_monthly(annual_supply)
    report = cleaning_report(
        raw_bars=raw_bars,
        closes=closes,
        raw_macro=raw_macro,
        observations=observations,
        export_files=exports,
        export_lines=export_lines,
        supply=monthly_supply,
    )
    signals = panel.market_signals(
        panel.monthly_panel(pairs, prices, macro, monthly_supply)
    )
    report, signals = replace_tables(
        warehouse, {tables.CLEANING_REPORT: report, tables.SIGNALS: signals}
    )
    annual_panel = panel.annual_supply_panel(pairs, prices, annual_supply)
    return Study(
        cleaning_report=report,
        coverage=panel.compute_month_overlap(pairs, prices, macro),
        signals=signals,
        month_groups=project_pca_per_pair(cluster_per_pair(month_features(signals))),
        group_tests=run_small_sample_tests(pairs, monthly=signals, annual=annual_panel),
        link_tests=run_return_correlation_test(pairs, signals),
    )


def run_study_on_stored_data(
    warehouse: Warehouse, exports: DataFrame, pairs: DataFrame
) -> Study:
    """Call ``run_study`` on the raw bars and macro series stored in the warehouse."""
    raw_bars = warehouse.read(tables.RAW_BARS)
    raw_macro = warehouse.read(tables.RAW_MACRO)
    return run_study(warehouse, raw_bars, raw_macro, exports, pairs)
