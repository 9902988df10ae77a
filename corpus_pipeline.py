"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, processes all input rows and returns a DataFrame.
All but the last return exactly the columns of ``documents``; other columns are dropped.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.bpe.codec import Vocabulary, encode_documents
from quotemill.llm.decontamination.screening import drop_contaminated
from quotemill.llm.jaccard.join import drop_near_duplicates
from quotemill.llm.pii.detection import redact_personal_data, starter_model
from quotemill.llm.quality.profiles import fit_profiles
from quotemill.llm.quality.rules import filter_by_quality
from quotemill.llm.queries import RANK_FILE, tokenizer_path
from quotemill.llm.support.documents import (
    DOCUMENT_COLUMNS,
    select_exact,
    read_corpus_table,
)
from quotemill.llm.support.scratch import ScratchDirectory


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or non-prose documents. Null and empty texts count as too short."""
    docs = select_exact(docs, *DOCUMENT_COLUMNS)
    return filter_by_quality(docs, fit_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicate documents.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Null ids sort last, and only one copy of a duplicated row is kept.
    """
    return drop_near_duplicates(select_exact(docs, *DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table. Null texts never match."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(select_exact(docs, *DOCUMENT_COLUMNS), benchmark)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null texts stay null."""
    redacted = redact_personal_data(
        select_exact(docs, *DOCUMENT_COLUMNS), starter_model()
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row. Null texts produce no tokens."""
    return encode_documents(docs, Vocabulary.from_rank_file(tokenizer_path(RANK_FILE)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchDirectory(spark)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
