"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import re
from collections import Counter

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.decontamination import screening
from quotemill.llm.decontamination.matching import BenchmarkIndex, MatchThresholds
from quotemill.llm.decontamination.simhash import HammingIndex, window_fingerprints
from tests.llm.corpus import (
    sort_by_doc_id,
    replace_random_words,
    prose,
    documents_from_rows,
    load_sample_rows,
)
from tests.support import make_df, sample_folder, collect_sorted_tuples

BENCHMARK_ITEMS = [prose(seed, 15 + 7 * seed) for seed in range(12)]


def max_window_similarity(text, item):
    def get_shingle_weights(words):
        weights = Counter()
        for i in range(len(words) - 4):
            weights[tuple(words[i : i + 5])] += sum(
                min(len(w), 6) for w in words[i : i + 5]
            )
        return weights

    words, item_words = (re.findall(r"[^\W_]+", s.casefold()) for s in (text, item))
    target = get_shingle_weights(item_words)
    windows = (
        get_shingle_weights(words[i : i + len(item_words)])
        for i in range(len(words) - len(item_words) + 1)
    )
    return max(
        ((window & target).total() / (window | target).total() for window in windows),
        default=0,
    )


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 20])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 1 << 64, 60, np.uint64)
    sizes = rng.integers(5, 8, 60)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 24]) for i in range(600)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    probe_sizes = np.tile(sizes, 10)
    distances = np.bitwise_count(probes[:, None] ^ fingerprints)
    expected = np.argwhere((distances <= radius) & (probe_sizes[:, None] == sizes))
    actual = HammingIndex(fingerprints, sizes, radius).search(probes, probe_sizes)
    assert actual[:, :2].tolist() == expected.tolist()


def test_window_fingerprint_ignores_features_outside_window():
    hashes = np.array([9, 0b0011, 0b0101, 0b0110, 7, 0b1000, 0b0001], np.uint64)
    weights = np.array([9, 1, 1, 1, 9, 3, 2])
    starts = np.array([1, 5])
    ends = np.array([4, 7])
    assert window_fingerprints(hashes, weights, starts, ends).tolist() == [
        0b0111,
        0b1000,
    ]


def test_benchmark_index_matches_brute_force():
    leaks = [
        replace_random_words(item, num_edits, num_edits)
        for item in BENCHMARK_ITEMS
        for num_edits in (0, 1, 2)
    ]
    leaks += [
        item[: len(item) * percent // 100]
        for item in BENCHMARK_ITEMS
        for percent in (60, 95)
    ]
    texts = [
        f"{prose(i + 50, 10)} {leak} {prose(i + 150, 10)}"
        for i, leak in enumerate(leaks)
    ]
    similarities = {
        (text_idx, item_idx): max_window_similarity(
            texts[text_idx], BENCHMARK_ITEMS[item_idx]
        )
        for text_idx in range(len(texts))
        for item_idx in range(len(BENCHMARK_ITEMS))
    }
    actual = {
        (m.text, m.item): m.similarity
        for m in BenchmarkIndex(BENCHMARK_ITEMS, MatchThresholds()).matches(texts)
    }
    assert actual == {
        pair: value for pair, value in similarities.items() if value >= 0.8
    }
    assert 25 < len(actual) < len(texts)


@pytest.mark.parametrize("shard_bytes", [screening.SHARD_BYTES, 40_000])
def test_finds_flags_and_drops_contamination_per_row(spark, shard_bytes):
    edge_case_items = [
        (20, None),
        (21, ""),
        (22, "the of"),
        (3, BENCHMARK_ITEMS[3]),
        (30, BENCHMARK_ITEMS[3]),
    ]
    benchmark_df = make_df(
        spark,
        "item_id LONG, text STRING",
        [*enumerate(BENCHMARK_ITEMS), *edge_case_items],
    )
    midpoint = len(BENCHMARK_ITEMS[5]) // 2
    rows = [
        (None, BENCHMARK_ITEMS[1].upper().replace(" ", " —\n"), "en"),
        (None, prose(70), "en"),
        (1, f"{prose(71, 30_000)} {BENCHMARK_ITEMS[3]} {BENCHMARK_ITEMS[3]}", "en"),
        (1, prose(72), "en"),
        (2, BENCHMARK_ITEMS[5][:midpoint], "en"),
        (3, BENCHMARK_ITEMS[5][midpoint:], "en"),
        (4, None, "en"),
    ]
    args = (
        documents_from_rows(spark, rows),
        benchmark_df,
        screening.DEFAULT_MATCH_THRESHOLDS,
        shard_bytes,
    )
    passages_df = screening.find_benchmark_passages(*args)
    passages = collect_sorted_tuples(passages_df, "doc_id", "item_id", "first_word")
    assert passages == [(None, 1, 0), (1, 3, 30_000), (1, 30, 30_000)]
    flags = collect_sorted_tuples(screening.flag_contaminated(*args))
    assert len(flags) == len(rows)
    assert [flag for flag in flags if flag[1]] == [
        (None, True, 1, 1.0, 1),
        (1, True, 2, 1.0, 3),
    ]
    clean_rows = collect_sorted_tuples(
        screening.drop_contaminated(*args), "doc_id", "text", "lang"
    )
    assert clean_rows == [rows[1], *rows[3:]]


def test_flags_exactly_the_verbatim_leaks_in_sample_corpus(spark):
    items = [
        item.text.casefold() for item in load_sample_rows(spark, "sf0.01", "benchmark")
    ]
    expected = [
        any(item in doc.text.casefold() for item in items)
        for doc in load_sample_rows(spark, "sf0.01")
    ]
    rows = sort_by_doc_id(queries.benchmark_leaks(spark, sample_folder("sf0.01")))
    assert any(expected)
    assert [row.contaminated for row in rows] == expected
