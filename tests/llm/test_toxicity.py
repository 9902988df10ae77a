"""Tests for toxicity scoring. The offensive sentences are synthetic test data."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.toxicity.automaton import NO_TERM, LexiconAutomaton
from quotemill.llm.toxicity.lexicon import Lexicon, tokenize_lowercase
from quotemill.llm.toxicity.scoring import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    sort_by_doc_id,
    documents_from_texts,
    replace_random_words,
    prose,
    load_sample_rows,
)
from tests.support import make_df, sample_folder

WORDS = st.text("abcé", min_size=1, max_size=7)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=8),
    st.lists(WORDS | st.just("axb")),
)
def test_automaton_matches_brute_force_edit_distance(max_edits, words):
    expected = []
    for word in words:
        distances = [
            (edit_distance(word, term), i, term) for i, term in enumerate(max_edits)
        ]
        matches = [
            (edits, i) for edits, i, term in distances if edits <= max_edits[term]
        ]
        expected.append(min(matches, default=(0, NO_TERM)))
    characters, tokens = tokenize_lowercase([" ".join(words)])
    automaton = LexiconAutomaton([*max_edits], [*max_edits.values()])
    terms, edits = automaton.match(characters.points, tokens)
    assert [*zip(edits, terms, strict=True)] == expected


def test_flags_misspelled_terms_but_not_quoted_terms(spark):
    model = ToxicityModel(Lexicon(["idiot", "worthless", "rat"], np.ones(3)))
    cases = {
        "You worthless IDIOT!": (1, 2, 0, 0),
        "You w0rthles id1ot!": (1, 2, 2, 0),
        'The witness said "worthless idiot" was on the wall.': (0, 2, 0, 2),
        'A "quote" ends, you worthless idiot, and "another" starts.': (1, 2, 0, 0),
        'An open " mark hides nothing, you worthless idiot.': (1, 2, 0, 0),
        'The cat sat on the " mat.': (0, 0, 0, 0),
        None: (0, 0, 0, 0),
    }
    rows = sort_by_doc_id(score_toxicity(documents_from_texts(spark, cases), model))
    assert [row[2:] for row in rows] == [*cases.values()]
    assert all(0 < row.score < 1 for row in rows)


def test_fitted_lexicon_excludes_words_from_near_duplicates_and_clean_texts(spark):
    toxic_texts = [f"{prose(i, 60)} trash nitwit" for i in range(25)]
    toxic_texts += [replace_random_words(toxic_texts[0], i, 1) for i in range(100)]
    clean_texts = [f"{prose(i, 60)} crash" for i in range(100, 300)]
    label_rows = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ]
    labels_df = make_df(
        spark, "doc_id LONG, toxic INT", [*label_rows, (0, 0), (130, None), (None, 1)]
    )
    model = fit_toxicity(
        documents_from_texts(spark, toxic_texts + clean_texts), labels_df
    )
    lexicon = model.lexicon
    assert {*np.array(lexicon.terms)[lexicon.weights > 0.9]} == {"trash", "nitwit"}

    suffixes = "nitwit trash", "nittwit tr4sh traash", "crash " * 5
    docs = documents_from_texts(
        spark, [f"{prose(500, 60)} {suffix}" for suffix in suffixes]
    )
    assert [row.predicted for row in sort_by_doc_id(score_toxicity(docs, model))] == [
        1,
        1,
        0,
    ]


def test_held_out_recall_and_precision_on_sample_corpus(spark):
    rows = sort_by_doc_id(queries.toxicity_scores(spark, sample_folder("sf0.1")))
    labels = [
        row
        for row in load_sample_rows(spark, "sf0.1", "labels")
        if rows[row.doc_id].held_out
    ]
    true_positives = sum(
        label.toxic and rows[label.doc_id].predicted for label in labels
    )
    assert true_positives / sum(label.toxic for label in labels) > 0.9
    assert true_positives / sum(rows[label.doc_id].predicted for label in labels) > 0.9
