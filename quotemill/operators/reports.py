"""Executive reports: recommendations, the brief and the dashboard feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quotemill.functions.exact import round_statistic
from quotemill.functions.expressions import (
    column_map,
    label,
    literal,
    aliased_columns,
    explode_structs,
    struct,
)
from quotemill.operators.events import aggregate_events_by_month
from quotemill.operators.hypotheses import ADEQUATE, HYPOTHESES
from quotemill.operators.inference import REJECTED
from quotemill.operators.panel import PAIR_MONTH_KEY

BRIEF_SECTIONS = ("CONTEXT", "KPI", "FINDING", "RECOMMENDATION")

_BRIEF_FIELDS = (
    "first_month",
    "last_month",
    "months",
    "a_price",
    "b_price",
    "vix_regime",
    "inflation_yoy_pct",
    "theme",
    "confidence",
    "recommended_action",
)


def build_recommendations(scorecard: DataFrame, rules: DataFrame) -> DataFrame:
    """Build one recommendation per pair and hypothesis, based on the verdict, not the effect's sign."""
    is_rejected = f"verdict_95 = '{REJECTED}'"
    hypothesis_ids = ", ".join(literal(hypothesis.id) for hypothesis in HYPOTHESES)
    confidence = label(
        (f"{is_rejected} AND power_flag = '{ADEQUATE}'", "HIGH"),
        (is_rejected, "MODERATE (underpowered)"),
        otherwise="LOW (no significant effect)",
    )
    return scorecard.join(rules, "hypothesis_id", "left").select(
        "pair_id",
        *aliased_columns(
            rec_id=f"CAST(array_position(array({hypothesis_ids}), hypothesis_id) AS INT)",
            evidence="hypothesis_id",
            theme="theme",
            finding="readout",
            confidence=confidence,
            recommended_action=f"if({is_rejected}, action_if_rejected, action_otherwise)",
        ),
        "power_flag",
        "p_value",
    )


def _brief_line_struct(
    section: str, rec_id: str, *included_fields: str, detail: str
) -> str:
    fields = {
        name: name if name in included_fields else "NULL" for name in _BRIEF_FIELDS
    }
    section_order = str(BRIEF_SECTIONS.index(section) + 1)
    return struct(
        ord=section_order,
        rec_id=rec_id,
        section=literal(section),
        **fields,
        detail=detail,
    )


def _format_sentence(template: str, *values: str) -> str:
    format_args = ", ".join(
        f"coalesce(CAST({value} AS STRING), 'n/a')" for value in values
    )
    return f"format_string({literal(template)}, {format_args})"


def executive_brief(
    pairs: DataFrame, signals: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Build each pair's brief: period covered, latest KPIs, and a finding and action per hypothesis."""
    overview = signals.groupBy("pair_id").agg(
        *aliased_columns(
            first_month="min(month_start)",
            last_month="max(month_start)",
            months="count(*)",
            a_price="round(max_by(a_avg, month_start))",
            b_price="round(max_by(b_avg, month_start))",
            vix_regime="max_by(vix_regime, month_start)",
            inflation_yoy_pct=round_statistic(
                "max_by(inflation_yoy_pct, month_start)", 1
            ),
        )
    )
    period_cols = ("months", "first_month", "last_month")
    context_detail = _format_sentence(
        "Both legs have prices in %s months, from %s to %s.", *period_cols
    )
    kpi_detail = _format_sentence(
        "Latest month: leg a at %s, leg b at %s, market regime %s, yearly inflation (%%) %s.",
        "CAST(a_price AS BIGINT)",
        "CAST(b_price AS BIGINT)",
        "vix_regime",
        "CAST(inflation_yoy_pct AS DECIMAL(20, 1))",
    )
    header_lines = [
        _brief_line_struct("CONTEXT", "0", *period_cols, detail=context_detail),
        _brief_line_struct(
            "KPI",
            "0",
            "a_price",
            "b_price",
            "vix_regime",
            "inflation_yoy_pct",
            detail=kpi_detail,
        ),
    ]
    action_col = "recommended_action"
    body_lines = [
        _brief_line_struct("FINDING", "rec_id", "theme", detail="finding"),
        _brief_line_struct(
            "RECOMMENDATION",
            "rec_id",
            "theme",
            "confidence",
            action_col,
            detail=action_col,
        ),
    ]
    return (
        pairs.select("pair_id")
        .join(overview, "pair_id", "left")
        .withColumns(column_map(months="coalesce(months, 0)"))
        .select("pair_id", explode_structs(header_lines))
        .unionByName(recommendations.select("pair_id", explode_structs(body_lines)))
    )


def executive_dashboard(signals: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per pair and month with the dashboard metrics and that month's events."""
    return signals.join(
        aggregate_events_by_month(events), "month_start", "left"
    ).select(
        *PAIR_MONTH_KEY,
        "a_avg",
        "b_avg",
        "a_return_pct",
        "b_return_pct",
        *aliased_columns(
            a_vol_pct="100 * a_volatility", b_vol_pct="100 * b_volatility"
        ),
        "dxy",
        "inflation_yoy_pct",
        "vix",
        "vix_regime",
        "vix_change",
        "vix_vol_of_vol",
        "production",
        "granularity",
        "corr_ab_12m",
        "corr_dxy_12m",
        "corr_vix_12m",
        "event_in_month",
    )
