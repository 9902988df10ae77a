"""Queries for world production data parsed from the supply exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import supply
from quotemill.plans.monthly import build_supply
from quotemill.plans.run import Run
from quotemill.queries.market import MarketData
from quotemill.sources.warehouse import Warehouse


def supply_years_across(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract annual production from wide-format exports with years in the header row."""
    return supply.extract_annual_production(
        MarketData(spark, data_dir).export_lines, [supply.years_across_layout()]
    )


def supply_year_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract annual production from exports with alternating year and value fields."""
    lines = MarketData(spark, data_dir).export_lines
    return supply.extract_annual_production(lines, [supply.year_value_pairs_layout()])


def supply_named_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract row-level production readings from exports with one column per series."""
    return supply.extract_production_readings(
        MarketData(spark, data_dir).export_lines, [supply.named_column_layout()]
    )


def monthly_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write annual and upsampled monthly production for all layouts; return the monthly table."""
    lines = MarketData(spark, data_dir).export_lines
    _, monthly_df = build_supply(Run(Warehouse(spark)), lines, log_rows_in=True)
    return monthly_df


def supply_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year coverage and mean production of each export."""
    return supply.supply_coverage(MarketData(spark, data_dir).annual_supply)


def annual_supply_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leg b's annual mean price and production per pair, with the changes in both."""
    return MarketData(spark, data_dir).annual_panel
