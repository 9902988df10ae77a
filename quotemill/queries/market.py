"""DataFrames shared by the queries, derived lazily from a directory of input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import cleaning, panel, resampling, supply
from quotemill.operators.indicators import with_pct_change
from quotemill.operators.sheets import sheet_days
from quotemill.operators.spreading import is_large
from quotemill.schemas import MARKET_REFERENCE_COLUMNS
from quotemill.sources.inputs import read_input
from quotemill.sources.lines import read_numbered_lines


@dataclass(frozen=True)
class MarketData:
    """Access to the input tables in ``data_dir`` and their common transformations."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, name)

    def bars(self, *columns: str) -> DataFrame:
        """Return the staged bars, projected to the key and the given columns."""
        # Without by_month, each scan task sorts its entire input split. That is too expensive for
        # large tables and for market reference columns, which rank after all price columns.
        by_month = is_large(self.raw_bars) or any(
            column in MARKET_REFERENCE_COLUMNS for column in columns
        )
        return cleaning.stage_bars(self.raw_bars, columns, by_month)

    def moves(self, *columns: str) -> DataFrame:
        """Return the staged bars with the close, ``pct_change`` and the given columns."""
        return with_pct_change(self.bars("open_price", "close_price", *columns))

    @cached_property
    def raw_bars(self) -> DataFrame:
        return self.table("raw_bars")

    @cached_property
    def pairs(self) -> DataFrame:
        return self.table("asset_pairs")

    @cached_property
    def sheet_days(self) -> DataFrame:
        return sheet_days(self.table("quote_sheets"))

    @cached_property
    def closes(self) -> DataFrame:
        return cleaning.clean_closes(self.raw_bars, ["close_price"])

    @cached_property
    def observations(self) -> DataFrame:
        return cleaning.clean_observations(self.table("raw_macro"))

    @cached_property
    def close_dates(self) -> DataFrame:
        """The key columns of ``closes``, which can be deduplicated without ranking versions."""
        return cleaning.clean_closes(self.raw_bars, columns=())

    @cached_property
    def observation_dates(self) -> DataFrame:
        return cleaning.clean_observations(self.table("raw_macro"), columns=())

    @cached_property
    def export_lines(self) -> DataFrame:
        return read_numbered_lines(self.table("supply_exports"))

    @cached_property
    def annual_supply(self) -> DataFrame:
        return supply.extract_annual_production(self.export_lines)

    @cached_property
    def monthly_supply(self) -> DataFrame:
        return supply.upsample_to_monthly(self.annual_supply)

    @cached_property
    def monthly_prices(self) -> DataFrame:
        return resampling.monthly_price_stats(self.closes)

    @cached_property
    def monthly_macro(self) -> DataFrame:
        return resampling.monthly_macro_stats(self.observations)

    @cached_property
    def leg_returns(self) -> DataFrame:
        """Monthly mean prices and returns for both legs, computed without macro data."""
        return panel.with_leg_returns(
            panel.monthly_panel(self.pairs, self.monthly_prices)
        )

    @cached_property
    def macro_panel(self) -> DataFrame:
        """The monthly panel without volume or production data."""
        return panel.monthly_panel(self.pairs, self.monthly_prices, self.monthly_macro)

    @cached_property
    def signals(self) -> DataFrame:
        return panel.market_signals(self.macro_panel)

    @cached_property
    def annual_panel(self) -> DataFrame:
        return panel.annual_supply_panel(
            self.pairs, self.monthly_prices, self.annual_supply
        )
