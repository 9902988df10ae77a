"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.jaccard import join
from quotemill.llm.jaccard.components import connected_components
from quotemill.llm.jaccard.neighbourhoods import SimilarityConfig
from quotemill.llm.jaccard.rtree import (
    CountVectorRTree,
    count_vectors,
    meets_jaccard_threshold,
)
from quotemill.llm.jaccard.tiles import find_tile_edges
from quotemill.llm.support.arrays import as_lists
from quotemill.llm.support.scratch import ScratchDirectory
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents_from_texts,
    replace_random_words,
    prose,
    documents_from_rows,
    load_sample_rows,
    spaced_words,
)
from tests.support import make_df, sample_folder, collect_sorted_tuples


def get_shingles(text, shingle_size):
    words = spaced_words(text, lower=True)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_similar_pairs(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            yield i, j, overlap / (len(a) + len(b) - overlap)


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Return near-duplicates around the threshold, a chain of prefixes and exact boundary cases."""
    base_text = prose(1, 150)
    numbered_words = [f"w{i}" for i in range(200)]
    return [
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(90)),
        *(" ".join(prose(2, 200).split()[:size]) for size in range(60, 200, 4)),
        *(" ".join(numbered_words[:size]) for size in (11, 12, 92, 102, 114)),
        *(f"{prose(3, 40)} {prose(seed, 12)}" for seed in range(10, 40)),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É a",
        "é a",
    ]


def test_rtree_candidates_match_overlap_upper_bound():
    tokens, offsets = SimilarityConfig(3, 90).sets_of(
        [text for text in make_near_duplicate_texts() if spaced_words(text)]
    )
    points = count_vectors(tokens, offsets)
    sizes = np.diff(offsets)
    candidates = CountVectorRTree(points, sizes).candidates(90, np.arange(len(sizes)))
    expected = [
        [a, b]
        for a, b in itertools.combinations(range(len(sizes)), 2)
        if meets_jaccard_threshold(
            int(np.minimum(points[a], points[b]).sum()), sizes[a] + sizes[b], 90
        )
    ]
    assert sorted(map(sorted, candidates)) == expected
    assert len(expected) < len(sizes) ** 2 / 8


def test_near_duplicate_tile_yields_spanning_tree_instead_of_all_pairs():
    shingle_sets = as_lists(
        *SimilarityConfig().sets_of(
            [replace_random_words(prose(1, 200), seed, 1) for seed in range(500)]
        )
    )
    nodes = np.arange(500)
    tile = pa.record_batch(
        {"node": nodes, "label": nodes, "skipped": nodes * 0, "shingles": shingle_sets}
    )
    assert len([*find_tile_edges(tile, 80, spanning=True)]) == 499


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(nodes[:35]),
        *((nodes[35], leaf) for leaf in nodes[36:55]),
    ]
    edges_df = make_df(spark, "a LONG, b LONG", edges).repartition(6)
    expected = [
        (n, label)
        for n, label in enumerate(reference_connected_components(60, edges))
        if n != label
    ]
    assert (
        collect_sorted_tuples(connected_components(edges_df, ScratchDirectory(spark)))
        == expected
    )


@pytest.mark.parametrize(
    ("similarity", "tile_weight"),
    [(SimilarityConfig(3, 90), 4_000), (SimilarityConfig(5, 80), join.TILE_WEIGHT)],
)
def test_components_match_brute_force_across_tile_sizes(spark, similarity, tile_weight):
    texts = make_near_duplicate_texts()
    labels = reference_connected_components(
        len(texts), reference_similar_pairs(texts, similarity)
    )
    expected = [
        (
            i,
            len(get_shingles(text, similarity.shingle_words)),
            labels[i],
            labels.count(labels[i]),
        )
        for i, text in enumerate(texts)
    ]
    docs = documents_from_texts(spark, texts).repartition(3)
    assert (
        sort_by_doc_id(join.group_near_duplicates(docs, similarity, tile_weight))
        == expected
    )


def test_pairs_and_membership_cover_all_edges(spark):
    texts = make_near_duplicate_texts()
    similarity = SimilarityConfig(3, 90)
    pairs_df, membership_df = join.find_similar_pairs(
        documents_from_texts(spark, texts), similarity, tile_weight=20_000
    )
    set_by_doc = dict(membership_df.collect())
    edges = [*reference_similar_pairs(texts, similarity)]
    assert all(
        (set_by_doc[a] == set_by_doc[b]) == (jaccard == 1) for a, b, jaccard in edges
    )
    expected_pairs = {
        (*sorted((set_by_doc[a], set_by_doc[b])), jaccard)
        for a, b, jaccard in edges
        if jaccard < 1
    }
    assert collect_sorted_tuples(pairs_df) == sorted(expected_pairs)


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = map(prose, range(3))
    expected = [
        (None, third, "en"),
        (5, first, "de"),
        (7, second, "en"),
        (8, "", "en"),
        (9, "", "en"),
    ]
    duplicates = [
        (None, first, "en"),
        (5, first, "en"),
        (7, replace_random_words(first, 1, 1), "en"),
        expected[2],
    ]
    deduplicated_df = join.drop_near_duplicates(
        documents_from_rows(spark, duplicates + expected)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text", "lang") == expected


def test_sample_corpus_groups_match_brute_force(spark):
    texts = [doc.text for doc in load_sample_rows(spark, "sf0.001")]
    rows = sort_by_doc_id(
        queries.near_duplicate_groups(spark, sample_folder("sf0.001"))
    )
    expected = reference_connected_components(
        len(texts), reference_similar_pairs(texts, SimilarityConfig(3, 90))
    )
    assert [row.component_id for row in rows] == expected
