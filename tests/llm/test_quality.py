"""Tests for quality rules: text counts against brute force, and distances on prose and junk."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.quality.profiles import fit_profiles, jensen_shannon_distance
from quotemill.llm.quality.repetition import compute_text_counts
from quotemill.llm.quality.rules import evaluate_quality, filter_by_quality
from quotemill.llm.support.text import Characters
from tests.llm.corpus import (
    sort_by_doc_id,
    documents_from_texts,
    prose,
    documents_from_rows,
    load_sample_rows,
    spaced_words,
)
from tests.support import sample_folder


def counted_slowly(text):
    words = spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(i, prose(i, lang=lang), lang) for lang in ("en", "ru") for i in range(40)]
    junk_rows = [
        (0, prose(0).upper().replace(" ", "!! "), lang)
        for lang in ["en", None] * 20 + ["xx"]
    ]
    return fit_profiles(documents_from_rows(spark, rows + junk_rows))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*["a "] * 3, "A\n", "é#", "\r\n", "\xa0"])),
        min_size=1,
    )
)
def test_text_counts_match_brute_force(fragment_lists):
    texts = ["".join(fragments * 3) for fragments in fragment_lists]
    actual = zip(*compute_text_counts(texts, Characters.of(texts)), strict=True)
    assert [*actual] == [*map(counted_slowly, texts)]


def test_jensen_shannon_distance_matches_known_values():
    distributions = np.array([[1.0, 0.0], [0.0, 1.0], [0.5, 0.5]])
    expected = [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5]
    assert jensen_shannon_distance(distributions, distributions[0]) == pytest.approx(
        expected
    )


def test_each_rule_reports_its_rejection_reason(spark, profiles):
    # The low-quality texts are synthetic.
    good_text, rng = prose(99, 200), random.Random(1)
    cases = {
        good_text: None,
        prose(98, 200, "ru"): None,
        prose(97, 20): None,
        prose(97, 19): "too_short",
        None: "too_short",
        f"{prose(96, 15)} {prose(95, 70)} {prose(96, 15)}": None,
        f"{prose(96, 15)} {prose(95, 69)} {prose(96, 15)}": "repetitive",
        good_text.upper().replace(" ", "!! "): "odd_characters",
        good_text.replace(" ", "### "): "odd_characters",
        " ".join(str(rng.random()) for _ in range(50)): "odd_characters",
        " ".join(word for word in prose(94, 400).split() if len(word) > 5): "odd_words",
        " ".join([word for word in prose(94, 400).split() if len(word) > 5][:30]): None,
    }
    docs = documents_from_texts(spark, cases)
    rows = sort_by_doc_id(evaluate_quality(docs, profiles))
    assert [profile.language for profile in profiles] == ["en", "ru"]
    assert [row.reason for row in rows] == [*cases.values()]
    assert [row.nearest_lang for row in rows[:5]] == ["en", "ru", "en", "en", None]
    accepted_texts = [
        row.text for row in sort_by_doc_id(filter_by_quality(docs, profiles))
    ]
    assert accepted_texts == [text for text, reason in cases.items() if reason is None]


def test_only_length_and_repetition_rules_apply_without_profiles(spark):
    rows = sort_by_doc_id(
        evaluate_quality(documents_from_texts(spark, [prose(1).upper(), "short"]), [])
    )
    assert [(row.kept, row.char_distance) for row in rows] == [
        (True, None),
        (False, None),
    ]


def test_corpus_without_language_labels_fits_single_profile(spark):
    docs = documents_from_rows(spark, [(i, prose(i), None) for i in range(9)])
    assert [profile.language for profile in fit_profiles(docs)] == [None]


def test_sample_corpus_verdicts_match_labels(spark):
    rows = sort_by_doc_id(queries.quality_verdicts(spark, sample_folder("sf0.01")))
    docs = load_sample_rows(spark, "sf0.01")
    labels = load_sample_rows(spark, "sf0.01", "labels")
    assert [row[1:6] for row in rows] == [counted_slowly(doc.text) for doc in docs]
    evaluated_labels = [label for label in labels if not rows[label.doc_id].base_failed]
    confusion_matrix = Counter(
        (label.quality, rows[label.doc_id].kept) for label in evaluated_labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
