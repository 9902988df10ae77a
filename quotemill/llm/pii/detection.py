"""Detect and redact personal data (PII). Neither operation requires a shuffle.

Patterns match PII with a fixed format. The skip-chain model adds PII that depends on context:
names, numbers without a country code or a valid check digit, and all other mentions of them in the
same text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.pii.examples import generate_synthetic_examples
from quotemill.llm.pii.graph import FeatureGraph, build_graph
from quotemill.llm.pii.patterns import Span, pattern_spans, reading_order
from quotemill.llm.pii.skip_chain import LABELS, SkipChainModel, fit_skip_chain
from quotemill.llm.support.blocks import Columns, make_text_udf
from quotemill.llm.support.documents import compute_text_columns, alias_other_columns

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
MIN_PROBABILITY = 0.7


def fit_pii_model(
    examples: Iterable[tuple[str, Sequence[Span]]], max_examples: int = 5_000
) -> SkipChainModel:
    """Train on the first ``max_examples`` annotated texts."""
    texts, spans = zip(*islice(examples, max_examples), strict=True)
    graph = build_graph(texts)
    return fit_skip_chain(graph, _labels_from_spans(graph, spans))


@cache
def starter_model() -> SkipChainModel:
    """Return a model trained on synthetic English, German, French and Spanish sentences."""
    return fit_pii_model(generate_synthetic_examples())


def _labels_from_spans(
    graph: FeatureGraph, spans_by_text: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Label each variable with the kind of the span that fully contains it, or 0 if none does."""
    labels = np.zeros(len(graph.texts), np.int64)
    start_keys = graph.texts << 32 | graph.starts
    end_keys = graph.texts << 32 | graph.ends
    for text_idx, spans in enumerate(spans_by_text):
        for kind, start, end in spans:
            first = start_keys.searchsorted(text_idx << 32 | start)
            labels[
                first : end_keys.searchsorted(text_idx << 32 | end, side="right")
            ] = LABELS.index(kind)
    return labels


def find_spans(
    texts: Sequence[str], model: SkipChainModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return each text's pattern spans and its combined pattern and model spans, by position."""
    pattern_matches = [*map(pattern_spans, texts)]
    graph = build_graph(texts)
    observed = _labels_from_spans(graph, pattern_matches)
    marginals = model.marginals(graph, observed)
    labels = (
        marginals.argmax(axis=0)
        * (marginals.max(axis=0) >= MIN_PROBABILITY)
        * (observed == 0)
    )

    is_continuation = np.append(graph.follows & (labels == np.roll(labels, 1)), False)
    first_indices, last_indices = (
        np.flatnonzero((labels > 0) & ~c)
        for c in (is_continuation[:-1], is_continuation[1:])
    )
    all_spans = [[*spans] for spans in pattern_matches]
    for first, last in zip(first_indices, last_indices, strict=True):
        span = Span(
            LABELS[labels[first]], int(graph.starts[first]), int(graph.ends[last])
        )
        all_spans[graph.texts[first]].append(span)
    return pattern_matches, [sorted(spans, key=reading_order) for spans in all_spans]


def find_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Detect PII in each row, returning pattern matches as ``pattern_spans`` and all as ``spans``.

    Each span has a kind and start and end offsets in code points. Spans of different kinds may
    overlap. A null or empty text has no spans.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = f"pattern_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return compute_text_columns(
        docs, lambda texts: find_spans(texts, broadcast_model.value), schema
    )


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a tag such as ``[EMAIL]``. Overlapping spans share one tag."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Replace all PII spans in the ``text`` column with tags. A null text stays null."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: list[str]) -> Columns:
        texts_with_spans = zip(
            texts, find_spans(texts, broadcast_model.value)[1], strict=True
        )
        return [
            [
                redact_text(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        ]

    redacted_col = make_text_udf(docs.sparkSession, redact_batch, "text string")(
        F.col("text")
    )["text"]
    text_col = F.coalesce(redacted_col, F.col("text").cast("string"))
    return alias_other_columns(docs).withColumn("text", text_col).toDF(*docs.columns)
