"""Predefined queries that run each operator on a directory of corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import language_id
from quotemill.llm.bpe.codec import Vocabulary, round_trip_documents
from quotemill.llm.decontamination.screening import flag_contaminated
from quotemill.llm.jaccard.join import group_near_duplicates
from quotemill.llm.jaccard.neighbourhoods import SimilarityConfig
from quotemill.llm.language_model.katz import fit_katz, score_documents
from quotemill.llm.pii.detection import find_personal_data, starter_model
from quotemill.llm.quality.profiles import fit_profiles
from quotemill.llm.quality.rules import evaluate_quality
from quotemill.llm.support.documents import read_corpus_table
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.token_files.dataset import read_token_files, write_token_files
from quotemill.llm.token_files.encoder import Encoder
from quotemill.llm.toxicity.scoring import fit_toxicity, score_toxicity
from quotemill.session import new_scratch_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return a column that flags the documents in ``fold``, assigned by a hash of ``doc_id``."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}").alias(
        "held_out"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched ones."""

    def serialise_spans(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = ("email", "ip", "card", "phone")
    pii_df = find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), starter_model()
    )
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, s -> s.kind = '{k}'))) AS n_{k}"
            for k in kinds
        ),
        f"sha2({serialise_spans('pattern_spans')}, 256) AS base_sha256",
        f"{serialise_spans('spans')} AS spans",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_path(RANK_FILE))
    return round_trip_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity model trained on the labels of an 80% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores_df = score_toxicity(docs, model)
    return scores_df.select("doc_id", held_out, *scores_df.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document is contaminated with a benchmark item."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark_df)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    with ScratchDirectory(spark) as scratch:
        model = fit_katz(docs.filter(~held_out), scratch.new_path("model"))
        scores_df = score_documents(docs, model)
    return scores_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.smoothing.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=90))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, read them back and checksum the token ids."""
    output_dir = new_scratch_dir(spark)
    encoder = Encoder.from_file(tokenizer_path(TOKENIZER_FILE))
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, encoder, END_OF_DOCUMENT_ID)
    tokens_df = read_token_files(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries fitted on a 75% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    dictionaries = language_id.fit_dictionaries(docs.filter(~held_out))
    return language_id.identify_languages(docs, dictionaries).select(
        "doc_id",
        held_out,
        F.col("nearest").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") == language_id.UNDETERMINED).alias("rejected"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the same corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, fit_profiles(docs))
