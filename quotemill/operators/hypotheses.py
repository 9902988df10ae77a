"""Predefined hypotheses about each pair, and the scorecard of their test results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.expressions import (
    column_map,
    label,
    literal,
    explode_structs,
    struct,
    partition_window,
)
from quotemill.functions.statistics import NOISE_TOLERANCE
from quotemill.operators.inference import (
    REJECTED,
    run_pearson_test,
    run_z_tests,
    run_welch_t_test,
)

TEST_KEY = ("pair_id", "hypothesis_id")
ADEQUATE = "ADEQUATE"


@dataclass(frozen=True)
class Hypothesis:
    """A claim that ``response`` depends on ``factor``, both SQL expressions at the same grain.

    The monthly grain uses the market signals and the annual grain uses the supply panel. If
    ``groups`` is set, the factor is a condition that is true for the first group and false for
    the second, and the group means are compared. Otherwise the factor is numeric and the
    regression slope is tested. The factor is evaluated only over rows with a non-null response.
    """

    id: str
    claim: str
    response: str
    factor: str
    groups: tuple[str, str] | None = None
    grain: str = "monthly"


DOLLAR_DIRECTION = Hypothesis(
    "H1",
    "Leg a returns differ between months of a falling dollar and the rest",
    response="a_return_pct",
    factor="dxy_change_pct < 0",
    groups=("dollar fell", "dollar held or rose"),
)
INFLATION_LEVEL = Hypothesis(
    "H2",
    "Leg a returns differ between months of high and low inflation",
    response="a_return_pct",
    factor=f"inflation_yoy_pct >= avg(inflation_yoy_pct) {partition_window('pair_id')} - {NOISE_TOLERANCE}",
    groups=("inflation at or above its mean", "inflation below its mean"),
)
SUPPLY_DIRECTION = Hypothesis(
    "H3",
    "Leg b returns differ between years of falling and rising production",
    response="b_return_pct",
    factor="nullif(production_change, 0) < 0",
    groups=("production fell", "production rose"),
    grain="annual",
)
STRESS_REGIME = Hypothesis(
    "H4",
    "Leg a returns differ between stressed and calm months",
    response="a_return_pct",
    factor="nullif(vix_regime, 'neutral') = 'stressed'",
    groups=("stressed", "calm"),
)
STRESS_SLOPE = Hypothesis(
    "H5",
    "Leg a returns follow changes in the stress index",
    "a_return_pct",
    "vix_change",
)
DOLLAR_SLOPE = Hypothesis(
    "H6",
    "Leg a returns follow changes in the dollar index",
    "a_return_pct",
    "dxy_change_pct",
)

HYPOTHESES = (
    DOLLAR_DIRECTION,
    INFLATION_LEVEL,
    SUPPLY_DIRECTION,
    STRESS_REGIME,
    STRESS_SLOPE,
    DOLLAR_SLOPE,
)


def _build_samples(
    pairs: DataFrame,
    hypotheses: Sequence[Hypothesis],
    dfs_by_grain: dict[str, DataFrame],
) -> DataFrame:
    """Build (pair, hypothesis, response, factor) rows.

    A null placeholder row per pair and hypothesis keeps pairs without data in the results.
    """
    null_values = {"response": "NULL", "factor": "NULL"}
    placeholders = (
        struct(hypothesis_id=literal(h.id), **null_values) for h in hypotheses
    )
    sample_dfs = [pairs.select("pair_id", explode_structs(placeholders))]
    for grain, response in dict.fromkeys((h.grain, h.response) for h in hypotheses):
        factors = {
            h.id: h.factor
            for h in hypotheses
            if (h.grain, h.response) == (grain, response)
        }
        observed_df = (
            dfs_by_grain[grain]
            .filter(f"{response} IS NOT NULL")
            .withColumns(column_map(**factors))
        )
        sample_structs = (
            struct(
                hypothesis_id=literal(name),
                response=response,
                factor=f"double(`{name}`)",
            )
            for name in factors
        )
        sample_dfs.append(
            observed_df.select("pair_id", explode_structs(sample_structs))
        )
    return reduce(DataFrame.unionByName, sample_dfs)


def run_tests(
    pairs: DataFrame, hypotheses: Sequence[Hypothesis], **dfs_by_grain: DataFrame
) -> DataFrame:
    """Test ``hypotheses`` for every pair, using the ``monthly`` or ``annual`` input each needs."""
    is_two_sample = " OR ".join(
        f"hypothesis_id = {literal(h.id)}" for h in hypotheses if h.groups
    )
    samples = _build_samples(pairs, hypotheses, dfs_by_grain)
    return run_z_tests(
        samples, TEST_KEY, "response", "factor", is_two_sample or "false"
    )


def run_small_sample_tests(
    pairs: DataFrame,
    hypotheses: Sequence[Hypothesis] = (INFLATION_LEVEL, SUPPLY_DIRECTION),
    **dfs_by_grain: DataFrame,
) -> DataFrame:
    """Test two-sample ``hypotheses`` using the t-distribution instead of the normal distribution."""
    samples = _build_samples(pairs, hypotheses, dfs_by_grain)
    return run_welch_t_test(samples, TEST_KEY, "response", "factor = 1")


def run_return_correlation_test(pairs: DataFrame, signals: DataFrame) -> DataFrame:
    """Test whether the monthly returns of each pair's legs are linearly correlated."""
    return_columns = ("a_return_pct", "b_return_pct")
    samples = signals.select("pair_id", *return_columns).unionByName(
        pairs.select("pair_id"), allowMissingColumns=True
    )
    return run_pearson_test(samples, ["pair_id"], *return_columns).withColumnRenamed(
        "n", "months"
    )


def score_results(
    results: DataFrame,
    hypotheses: Sequence[Hypothesis] = HYPOTHESES,
    adequate_power_min_n: int = 30,
    low_power_min_n: int = 15,
) -> DataFrame:
    """Add hypothesis metadata, a statistical power flag and a one-line summary to each result."""

    def lookup(get_value: Callable[[Hypothesis], str | None]) -> str:
        return label(
            *((f"hypothesis_id = {literal(h.id)}", get_value(h)) for h in hypotheses)
        )

    metadata_columns = column_map(
        hypothesis=lookup(lambda h: h.claim),
        test=lookup(
            lambda h: "Welch's test of two means" if h.groups else "least-squares slope"
        ),
        group_a=lookup(
            lambda h: h.groups[0] if h.groups else f"{h.response} on {h.factor}"
        ),
        group_b=lookup(lambda h: h.groups[1] if h.groups else None),
        grain=lookup(lambda h: h.grain),
        min_n="least(n_a, n_b)",
    )
    outcome = label(
        (f"verdict_95 = '{REJECTED}'", "The effect is significant"),
        otherwise="The effect is not significant",
    )
    caveat = label(
        ("grain = 'annual'", "; annual data is sparse, so use caution"), otherwise=""
    )
    score_columns = column_map(
        power_flag=label(
            (f"min_n >= {adequate_power_min_n}", ADEQUATE),
            (f"min_n >= {low_power_min_n}", "LOW POWER"),
            otherwise="VERY LOW POWER",
        ),
        readout=f"concat({outcome}, ' at the 5% level (n = ', string(min_n), ')', {caveat}, '.')",
    )
    return results.withColumns(metadata_columns).withColumns(score_columns)


def scorecard(
    pairs: DataFrame, signals: DataFrame, annual_panel: DataFrame
) -> DataFrame:
    """Test and score all six predefined hypotheses for every pair."""
    return score_results(
        run_tests(pairs, HYPOTHESES, monthly=signals, annual=annual_panel)
    )
