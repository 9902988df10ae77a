"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.support.documents import CORPUS_TABLES, read_corpus_table
from tests.support import make_df, sample_folder

SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "fr": "eau ou é è ment oi aux ier que ç".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
COMMON_WORDS = {
    "en": "the of and to in is that it".split(),
    "fr": "le la de et les un une pour".split(),
    "ru": "и в не он я что с как".split(),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate random sentences that mix a few frequent words with many rare ones."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[lang]

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )[0]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    sentences = (
        " ".join(random_word() for _ in range(min(10, words - i)))
        for i in range(0, words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with randomly chosen words replaced by new, unique ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def spaced_words(text: str | None, lower: bool = False) -> list[str]:
    """Split the text on ASCII whitespace; ``lower`` lowercases only A to Z."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (doc_id, text, lang, "test", text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    return make_df(spark, CORPUS_TABLES["documents"], full_rows)


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of English documents with sequential IDs starting at 0."""
    return documents_from_rows(
        spark, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )


def sort_by_doc_id(df: DataFrame) -> list:
    """Collect the rows and sort them by ``doc_id``, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def load_sample_rows(
    spark: SparkSession, scale: str, table_name: str = "documents"
) -> list:
    """Return the rows of a sample table, sorted by its first column."""
    return sorted(read_corpus_table(spark, sample_folder(scale), table_name).collect())


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  we've\n\n don'T\r\n  tab\tend  ",
    "Ünï çödé ß İ ǅ ﬁ 日本語 🙂🙂 ́ \x00 \x1c \x85 \xa0   ﻿",
    "<|endoftext|> 12345678901234567890 !!!???",
    "x" * 3000,
]
