"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.pii import detection
from quotemill.llm.pii.examples import generate_synthetic_examples
from quotemill.llm.pii.patterns import passes_luhn, pattern_spans
from quotemill.llm.pii.skip_chain import propagate_beliefs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents_from_texts,
    prose,
    load_sample_rows,
)
from tests.support import sample_folder

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.-+ (é٣",
    "x.y",
    "0",
    "1.2",
    "0255.",
    "256.",
    "5550123",
    "4111 1111 1111 1111",
]


def reference_pii_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def find_pii_matches(*texts, model=None):
    spans_per_text = detection.find_spans(texts, model or detection.starter_model())[1]
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, spans_per_text, strict=True)
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_luhn_checksum():
    numbers = ["79927398713", "79927398710", "4111111111111111"]
    assert [*map(passes_luhn, numbers)] == [True, False, True]


def test_long_character_runs_match_in_linear_time():
    text = f"{'a' * 300_000} @ {'7' * 300_000} {'0' * 9_000}1.2.3.4"
    assert [span.kind for span in pattern_spans(text)] == ["ip"]


@pytest.mark.parametrize(
    ("skips", "error"), [([[1], [3]], 1e-9), ([[0, 1], [2, 3]], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, error):
    rng = np.random.default_rng(3)
    unary, (transitions, skip_potentials) = (
        rng.normal(size=(3, 4)),
        rng.normal(size=(2, 3, 3)) * 0.7,
    )
    edges = [
        (np.array([[0, 2], [1, 3]]), transitions),
        (np.array(skips), skip_potentials),
    ]
    marginals = np.zeros((3, 4))
    pair_counts = np.zeros((2, 3, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=4)):
        score = unary[labels, range(4)].sum() + sum(
            w[*labels[endpoints]].sum() for endpoints, w in edges
        )
        marginals[labels, range(4)] += np.exp(score)
        for counts, (endpoints, _) in zip(pair_counts, edges, strict=True):
            np.add.at(counts, tuple(labels[endpoints]), np.exp(score))
    actual_marginals, actual_pair_counts = propagate_beliefs(unary, edges)
    assert actual_marginals == pytest.approx(
        marginals / marginals.sum(axis=0), abs=error
    )
    assert np.array(actual_pair_counts) == pytest.approx(
        pair_counts / marginals[:, 0].sum(), abs=2 * error
    )


def test_label_propagates_to_distant_mentions_only_via_skip_edges():
    text = f"Quillby came early. {prose(1, 3_000)} We met Dr. Orna Quillby there."
    text += f" {prose(2)} QUILLBY!"
    model = detection.starter_model()
    assert find_pii_matches(text) == [
        [("name", "Quillby"), ("name", "Orna Quillby"), ("name", "QUILLBY")]
    ]
    no_skip_model = replace(model, skip_weight=0.0)
    assert ("name", "Quillby") not in find_pii_matches(text, model=no_skip_model)[0]


def test_name_label_propagates_within_but_not_across_documents():
    mentions = " and then Quillby left." * 200
    with_title, without_title = find_pii_matches(
        f"{mentions} That was Mrs. Quillby again", mentions
    )
    assert (with_title, without_title) == ([("name", "Quillby")] * 201, [])


def test_similar_numbers_share_a_label():
    (matches,) = find_pii_matches(
        "try +1 (555) 010-9876 today, or simply 0109876 but not 0101234 please"
    )
    assert matches == [("phone", "+1 (555) 010-9876"), ("phone", "0109876")]


def test_model_detects_adjacent_numbers_missed_by_patterns():
    text = "see +1 (555) 010-9876 4111111111111111 and 10.0.0.17 4012888888881881 now"
    (spans,) = detection.find_spans([text], detection.starter_model())[1]
    assert [span.kind for span in pattern_spans(text)] == ["ip"]
    assert not re.search("[0-9]", detection.redact_text(text, spans))


def test_context_distinguishes_phone_number_from_order_number():
    matches = find_pii_matches(
        "you can call me at 555-010-2233 now", "your order number 555-010-2233 left"
    )
    assert matches == [[("phone", "555-010-2233")], []]


def test_held_out_precision_and_recall_on_synthetic_texts():
    texts, expected = zip(*generate_synthetic_examples(200, seed=1), strict=True)
    predicted = detection.find_spans(texts, detection.starter_model())[1]
    true_positives = sum(
        len({*a} & {*b}) for a, b in zip(predicted, expected, strict=True)
    )
    assert true_positives / sum(map(len, predicted)) > 0.9
    assert true_positives / sum(map(len, expected)) > 0.85


def test_redaction_merges_overlapping_spans_and_preserves_texts_without_pii(spark):
    texts = [
        "é🙂 mail 10.0.0.1@host.example or ask Mr. Quillby today",
        *EDGE_CASE_TEXTS,
    ]
    rows = sort_by_doc_id(
        detection.redact_personal_data(
            documents_from_texts(spark, texts), detection.starter_model()
        )
    )
    assert [row.text for row in rows] == [
        "é🙂 mail [EMAIL] or ask Mr. [NAME] today",
        *EDGE_CASE_TEXTS,
    ]


def test_sample_corpus_retains_pattern_spans_with_few_model_only_detections(spark):
    rows = sort_by_doc_id(queries.personal_data_spans(spark, sample_folder("sf0.01")))
    num_model_only_docs = 0
    for row, doc in zip(rows, load_sample_rows(spark, "sf0.01"), strict=True):
        spans = reference_pii_spans(doc.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        num_model_only_docs += bool(row.spans and not serialized_spans)
    assert num_model_only_docs <= 2
