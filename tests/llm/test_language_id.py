"""Test language identification: held-out accuracy, rejection and non-linguistic text."""

import pytest

from quotemill.llm import queries
from quotemill.llm.language_id import (
    LanguageDictionaries,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    sort_by_doc_id,
    documents_from_texts,
    prose,
    documents_from_rows,
    load_sample_rows,
)
from tests.support import sample_folder

TRAINING_ROWS = [
    (i, prose(i, lang=lang), lang) for lang in SYLLABLES for i in range(60)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (1, "no language is given", None),
        (2, "123 456", "digits"),
        (3, None, "none"),
    ]
    return fit_dictionaries(
        documents_from_rows(spark, TRAINING_ROWS + invalid_rows), excerpts=40
    )


def test_training_sample_is_bounded_and_invariant_to_duplicates_and_partitioning(
    spark, dictionaries
):
    assert list(dictionaries.contents) == ["en", "fr", "ru"]
    assert 30 * 400 < len(dictionaries.contents["en"]) <= 40 * 401
    duplicated_df = documents_from_rows(
        spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 500
    ).repartition(3)
    assert fit_dictionaries(duplicated_df, excerpts=40) == dictionaries


def test_classifies_on_full_text_and_rejects_low_margin_predictions(
    spark, dictionaries
):
    texts = [
        prose(100),
        prose(101, lang="fr").upper(),
        f"{prose(102, 1_000)} {prose(103, 5_000, 'ru')}",
        "ξένη γλώσσα χωρίς λεξικό",
        "12 + 34 = 46",
        "",
        None,
    ]
    rows = sort_by_doc_id(
        identify_languages(documents_from_texts(spark, texts), dictionaries)
    )
    assert [row.language for row in rows] == [
        "en",
        "fr",
        "ru",
        "und",
        "und",
        "und",
        "und",
    ]
    assert [row.nearest for row in rows[3:]] == ["en", "und", "und", "und"]
    assert [round(row.score, 2) for row in rows] == [1, 1, 1, 0.33, 0, 0, 0]


@pytest.mark.parametrize(("contents", "nearest"), [({}, "und"), ({"en": b"a "}, "en")])
def test_language_is_undetermined_with_fewer_than_two_dictionaries(
    spark, contents, nearest
):
    row = identify_languages(
        documents_from_texts(spark, ["text"]), LanguageDictionaries(contents)
    ).first()
    assert (row.language, row.nearest) == ("und", nearest)


def test_held_out_accuracy_on_sample_corpus(spark):
    rows = sort_by_doc_id(queries.document_languages(spark, sample_folder("sf0.01")))
    pairs = zip(rows, load_sample_rows(spark, "sf0.01"), strict=True)
    is_correct = [row.lang_pred == doc.lang for row, doc in pairs if row.held_out]
    assert 200 < len(is_correct) < 300
    assert sum(is_correct) / len(is_correct) > 0.96
