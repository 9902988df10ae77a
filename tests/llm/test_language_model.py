"""Test the partitioned Katz backoff model against a reference using exact rational arithmetic."""

import math
import random
import zlib
from collections import Counter
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.language_model.cells import NgramRouting, pack, unpack
from quotemill.llm.language_model.katz import KatzModel, fit_katz, score_documents
from quotemill.llm.language_model.smoothing import (
    UNITS_PER_COUNT,
    good_turing_discounts,
)
from quotemill.llm.language_model.tokens import grams_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents_from_texts,
    load_sample_rows,
    spaced_words,
)
from tests.support import sample_folder

START, END = " start", " end"
BOUNDARY_VALUES = [0, 127, 128, 24_575, 24_576, 2_031_615, 2_031_616, 2**63, 2**64 - 1]


def get_ngrams(text, order):
    tokens = [START] * (order - 1) + spaced_words(text, lower=True) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_katz_backoff(texts, order):
    """Build P(word | context) as defined in Katz's paper, normalising each backoff weight directly."""
    discounted_counts, context_totals = {}, Counter()
    for size in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in get_ngrams(text, size))
        count_of_counts = Counter(min(count, 7) for count in counts.values())
        discounts = good_turing_discounts(
            [count_of_counts[count] for count in range(8)]
        )
        for ngram, count in counts.items():
            discounted_counts[ngram] = count - Fraction(
                discounts[min(count, 7)], UNITS_PER_COUNT
            )
            context_totals[ngram[:-1]] += count
    vocabulary = [ngram for ngram in discounted_counts if len(ngram) == 1]

    @cache
    def probability(ngram):
        context = ngram[:-1]
        if ngram in discounted_counts:
            return discounted_counts[ngram] / context_totals[context]
        seen_ngrams = [
            context + word for word in vocabulary if context + word in discounted_counts
        ]
        backoff_mass = 1 - sum(map(probability, seen_ngrams))
        if not context:
            return backoff_mass / len(vocabulary)
        return (
            backoff_mass
            * probability(ngram[1:])
            / (1 - sum(probability(seen[1:]) for seen in seen_ngrams))
        )

    return probability


def make_random_texts(seed, num_texts, words):
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    samples = (rng.choices(words, weights, k=12) for _ in range(num_texts))
    return [" ".join(sample) for sample in samples]


@given(
    st.lists(
        st.tuples(*[st.sampled_from(BOUNDARY_VALUES) | st.integers(0, 2**22)] * 2),
        min_size=1,
    ),
    st.booleans(),
)
def test_pack_and_unpack_round_trip_uint64_values(rows, ascending):
    columns = np.array(rows, np.uint64).T
    assert unpack(pack(columns, ascending)).tolist() == columns.tolist()


def test_hot_ngram_is_pre_aggregated_before_shuffle():
    ngrams = np.random.default_rng(0).integers(2, 50, (2, 9_000)).astype(np.uint64)
    ngrams[:, ::3] = [[70], [71]]
    cells = NgramRouting(ngrams, 5).cells(np.ones(9_000, np.uint64))
    emitted_rows = np.hstack([unpack(cell) for _, cell in cells]).T.tolist()
    assert [row for row in emitted_rows if row[0] == 70] == [[70, 71, 3_000]]


def test_good_turing_discounts_match_known_values():
    # With n1, n2, n3 = 100, 30, 10, the discount ratio is (0.6 - 0.3) / 0.7 for count 1 and 2/7 for 2.
    assert good_turing_discounts([0, 100, 30, 10, 5]) == [0, 585, 1463, 1, 1]
    assert good_turing_discounts([0, 0, 30, 10, 5]) == [0, 512, 512, 1, 1]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    words = [f"W{i}" for i in range(150)]
    train_texts = [
        *make_random_texts(0, 120, words),
        *EDGE_CASE_TEXTS,
        *["only ever this"] * 9,
    ]
    eval_texts = [
        *train_texts[:9],
        *make_random_texts(1, 25, [*words[::2], "new"]),
        *EDGE_CASE_TEXTS,
        "only ever that",
    ]
    docs = documents_from_texts(spark, train_texts).repartition(2)
    model_dir = str(tmp_path / "model")
    fit_katz(docs, model_dir, order, block_tokens=400, codebook_words=20)
    model = KatzModel.load(spark, model_dir)
    rows = sort_by_doc_id(
        score_documents(
            documents_from_texts(spark, eval_texts), model, block_tokens=100
        )
    )

    probability = reference_katz_backoff(train_texts, order)
    expected = [
        sum(math.log10(probability(g)) for g in get_ngrams(text, order))
        for text in eval_texts
    ]
    assert model.partitions == 4
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-11)


def test_probabilities_from_stored_weights_sum_to_one(spark, tmp_path):
    words = [f"w{i}" for i in range(12)]
    model = fit_katz(
        documents_from_texts(spark, make_random_texts(2, 40, words)),
        str(tmp_path / "model"),
    )
    values_by_ngram = {}
    for order in (1, 2, 3):
        for row in unpack(model.table(spark, order)[0].first().cell).T.tolist():
            values_by_ngram[tuple(row[:order])] = row[order:]

    def get_probabilities(text):
        def lookup_values(order):
            ngrams = grams_of(order, model.codebook.stream([text])).T.tolist()
            default = [0] * (1 if order == 3 else 3)
            return np.array(
                [values_by_ngram.get(tuple(ngram), default) for ngram in ngrams]
            ).T

        return model.smoothing.probabilities(lookup_values)

    for context in ("", "w0", "w0 w0", "w11 w10", "new w1", "w1 new"):
        *known_probs, unseen_prob = (
            get_probabilities(f"{context} {word}")[-2] for word in [*words, "new"]
        )
        total = (
            sum(known_probs)
            + unseen_prob * model.smoothing.unseen_words
            + get_probabilities(context)[-1]
        )
        assert total == pytest.approx(1, abs=1e-12)


def test_model_fit_on_empty_corpus_scores_zero(spark, tmp_path):
    model = fit_katz(documents_from_texts(spark, []), str(tmp_path / "model"), order=2)
    rows = sort_by_doc_id(
        score_documents(documents_from_texts(spark, ["a b", None]), model)
    )
    assert rows == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]


def test_token_counts_and_baseline_score_on_sample_corpus(spark):
    docs = load_sample_rows(spark, "sf0.001")
    train_docs = [doc for doc in docs if zlib.crc32(str(doc.doc_id).encode()) % 5 != 1]
    counts = Counter(token for doc in train_docs for token in get_ngrams(doc.text, 1))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = sort_by_doc_id(
        queries.language_model_scores(spark, sample_folder("sf0.001"))
    )
    for row, doc in zip(rows, docs, strict=True):
        token_counts = [counts[token] for token in get_ngrams(doc.text, 1)]
        assert row[1:5] == (
            doc not in train_docs,
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
