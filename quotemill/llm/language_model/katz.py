"""Fit a Katz backoff model on a corpus and score documents with it.

The model is a directory with one partitioned table per order. It stores every training n-gram,
without pruning. Below the highest order, each n-gram also stores the two integer sums that
determine its backoff weight as a context. No task holds more than one partition or one token block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.language_model import tables
from quotemill.llm.language_model.cells import pack
from quotemill.llm.language_model.smoothing import (
    SmoothingParams,
    discounted_counts,
    discount_amounts,
    good_turing_discounts,
)
from quotemill.llm.language_model.tables import (
    CELL_SCHEMA,
    TableShape,
    unpack_cells,
    partition_ngram_sums,
    sum_by_ngram,
)
from quotemill.llm.language_model.tokens import START, Codebook, grams_of, count_words
from quotemill.llm.support.blocks import Columns, map_partitions
from quotemill.llm.support.documents import select_texts
from quotemill.llm.support.sampling import most_frequent_keys
from quotemill.llm.support.scratch import ScratchDirectory, write_table
from quotemill.sources.inputs import create_dataframe

BLOCK_TOKENS = 1_200_000
CODEBOOK_WORDS = 1 << 20

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
_SUMMARY_SCHEMA = (
    "losses array<array<long>>, train_tokens long, vocabulary_size long, unseen_units long, "
    "partitions int, frequent_words binary"
)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: the location of its tables and the metadata needed to read them."""

    folder: str
    partitions: int
    codebook: Codebook
    smoothing: SmoothingParams

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        """Load the model that ``fit_katz`` wrote to ``model_dir``."""
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA)
            .parquet(f"{model_dir}/summary")
            .first()
            .asDict()
        )
        codebook = Codebook(np.frombuffer(summary.pop("frequent_words"), "<u8"))
        return cls(
            model_dir, summary.pop("partitions"), codebook, SmoothingParams(**summary)
        )

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.smoothing.losses)

    def table(self, spark: SparkSession, order: int) -> tuple[DataFrame, TableShape]:
        """Return the n-gram table for the given order, along with its shape."""
        cells_df = spark.read.schema(CELL_SCHEMA).parquet(
            _table_path(self.folder, order)
        )
        return cells_df, TableShape(
            order, 1 if order == self.order else 3, self.partitions
        )


def _table_path(model_dir: str, order: int) -> str:
    return f"{model_dir}/order-{order}"


def fit_katz(
    docs: DataFrame,
    model_dir: str,
    order: int = 3,
    max_discounted_count: int = 5,
    block_tokens: int = BLOCK_TOKENS,
    codebook_words: int = CODEBOOK_WORDS,
) -> KatzModel:
    """Count the n-grams of all rows, including duplicates, and write the model to a new directory.

    A text's tokens are its words plus an end token. Counts up to ``max_discounted_count`` are
    discounted. ``block_tokens`` sets the block and partition size, at about 200 bytes of task
    memory per token. ``codebook_words`` sets the size of the only broadcast variable. Neither of
    these two sizes affects the probabilities.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    with ScratchDirectory(spark) as scratch:
        word_counts_df = scratch.keep(count_words(texts_df), "words")
        partitions = (
            1 + (word_counts_df.agg(F.sum("n")).first()[0] or 0) // block_tokens
        )
        codebook = Codebook(most_frequent_keys(word_counts_df, codebook_words))
    broadcast_codebook = spark.sparkContext.broadcast(codebook)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, stream in broadcast_codebook.value.blocks(batches, block_tokens):
            yield partition_ngram_sums(
                grams_of(order, stream), [np.ones_like(stream)], partitions
            )

    aggregated_df = sum_by_ngram(
        map_partitions(texts_df, count_ngrams, CELL_SCHEMA),
        TableShape(order, 1, partitions),
    )
    counts_df = write_table(aggregated_df, _table_path(model_dir, order))
    count_of_counts = _count_of_counts(counts_df, order, max_discounted_count)
    discounts = [good_turing_discounts(count_of_counts)]
    for lower_order in range(order - 1, 0, -1):
        with ScratchDirectory(spark) as scratch:
            shape = TableShape(lower_order, 1, partitions)
            higher_order_df = counts_df.selectExpr(
                "CAST(part AS LONG) AS block", "cell"
            )
            select_suffixes = partial(_suffix_counts, lower_order)
            lower_order_df, lookups_df = tables.sum_and_look_up(
                higher_order_df, select_suffixes, shape, scratch
            )
            count_of_counts = _count_of_counts(
                lower_order_df, lower_order, max_discounted_count
            )
            discounts.insert(0, good_turing_discounts(count_of_counts))
            compute_context_sums = partial(_context_sums, shape, *discounts[:2])
            context_sums_df = tables.map_with_lookups(
                higher_order_df, lookups_df, compute_context_sums, CELL_SCHEMA
            )
            weighted_df = sum_by_ngram(
                lower_order_df.unionByName(context_sums_df),
                TableShape(lower_order, 3, partitions),
            )
            counts_df = write_table(weighted_df, _table_path(model_dir, lower_order))

    smoothing = SmoothingParams(
        discounts,
        train_tokens=_count_tokens(counts_df),
        vocabulary_size=sum(count_of_counts),
        unseen_units=int(np.dot(count_of_counts, discounts[0])),
    )
    layout = {
        "partitions": partitions,
        "frequent_words": codebook.frequent.astype("<u8").tobytes(),
    }
    create_dataframe(
        spark, [asdict(smoothing) | layout], _SUMMARY_SCHEMA
    ).write.parquet(f"{model_dir}/summary")
    return KatzModel(model_dir, partitions, codebook, smoothing)


def _iter_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (columns for batch in batches for columns in unpack_cells(batch))


def _predicted_counts(columns: np.ndarray, order: int) -> np.ndarray:
    """Return a partition's counts, zeroing the all-``START`` n-gram, which is only a context."""
    return np.where(columns[order - 1] == START, 0, columns[order].view(np.int64))


def _count_of_counts(
    table_df: DataFrame, order: int, max_discounted_count: int
) -> list[int]:
    """Return a histogram of n-gram counts to ``max_discounted_count + 1``, plus an overflow bin."""

    def compute_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for columns in _iter_partitions(batches):
            histogram = np.bincount(
                np.minimum(_predicted_counts(columns, order), max_discounted_count + 2)
            )
            yield np.arange(1, len(histogram)), histogram[1:]

    histogram_df = (
        map_partitions(table_df, compute_histograms, "times int, grams long")
        .groupBy("times")
        .sum("grams")
    )
    ngrams_per_count = dict(histogram_df.collect())
    return [ngrams_per_count.get(count, 0) for count in range(max_discounted_count + 3)]


def _count_tokens(unigrams_df: DataFrame) -> int:
    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            [[_predicted_counts(columns, 1).sum()]]
            for columns in _iter_partitions(batches)
        )

    return (
        map_partitions(unigrams_df, sum_counts, "n long").agg(F.sum("n")).first()[0]
        or 0
    )


def _suffix_counts(order: int, longer: np.ndarray) -> np.ndarray:
    """Select the suffixes and counts of the n-grams one order higher.

    They sum to the counts at ``order``, since each occurrence is the suffix of one longer n-gram.
    """
    return longer[1 : order + 2]


def _context_sums(
    shorter: TableShape,
    shorter_losses: list[int],
    losses: list[int],
    block: pa.Table,
    answers: pa.Table,
) -> Columns:
    """Compute one partition's contribution to the two sums behind each context's backoff weight."""
    (columns,), order = unpack_cells(block), shorter.order + 1
    counts = _predicted_counts(columns, order)
    (suffix_counts,) = tables.gather_lookup_values(
        columns[1:order], answers, shorter.partitions
    )
    leftover_mass = discount_amounts(counts, losses)
    lower_order_mass = np.where(
        counts > 0, discounted_counts(suffix_counts, shorter_losses), 0
    )
    values = np.stack(
        [np.zeros_like(leftover_mass), leftover_mass, lower_order_mass]
    ).view(np.uint64)
    return partition_ngram_sums(columns[: order - 1], values, shorter.partitions)


def score_documents(
    docs: DataFrame, model: KatzModel, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Compute the log10 probability of each row's tokens as ``score``.

    ``n_tokens`` includes the end token, which is the only token of a null or empty text.
    ``n_known`` counts the tokens seen in training. ``unigram_score`` is a baseline: the log10
    probability under a unigram model with add-0.5 smoothing. A model fitted on an empty corpus
    scores every row as 0. The model's tables are read eagerly, so the result does not depend on
    them once this call returns.
    """
    spark = docs.sparkSession
    scratch = ScratchDirectory(docs.sparkSession)
    broadcast_codebook = spark.sparkContext.broadcast(model.codebook)

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for doc_ids, stream in broadcast_codebook.value.blocks(batches, block_tokens):
            yield [doc_ids], [pack(stream[None, :])]

    encoded_df = map_partitions(
        select_texts(docs), encode_blocks, "doc_ids array<long>, cell binary"
    )
    blocks_df = scratch.keep(
        encoded_df.withColumn("block", F.monotonically_increasing_id()), "tokens"
    )
    lookup_dfs = []
    for order in range(model.order, 0, -1):
        lookups_df = tables.look_up_ngrams(
            blocks_df, partial(grams_of, order), *model.table(spark, order)
        )
        lookup_dfs.append(
            scratch.keep(lookups_df, f"order-{order}").withColumn("order", F.lit(order))
        )
    score_fn = partial(_score_block, model.smoothing, model.partitions)
    return tables.map_with_lookups(
        blocks_df, reduce(DataFrame.unionByName, lookup_dfs), score_fn, SCORE_SCHEMA
    )


def _score_block(
    smoothing: SmoothingParams, partitions: int, block: pa.Table, answers: pa.Table
) -> Columns:
    ((stream,),) = unpack_cells(block)
    is_predicted = stream != START
    doc_starts = np.flatnonzero(~is_predicted)

    def get_values(order: int) -> np.ndarray:
        order_lookups = answers.filter(pc.equal(answers["order"], order))
        return tables.gather_lookup_values(
            grams_of(order, stream), order_lookups, partitions
        )

    def sum_by_doc(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(np.where(is_predicted, values, 0), doc_starts)

    unigrams = get_values(1)
    probabilities = smoothing.probabilities(
        lambda n: unigrams if n == 1 else get_values(n)
    )
    counts = unigrams[0]
    score = sum_by_doc(np.log10(probabilities))
    smoothed_total = smoothing.train_tokens + 0.5 * (smoothing.vocabulary_size + 1)
    unigram_score = sum_by_doc(np.log10((counts + 0.5) / smoothed_total))
    return (
        block["doc_ids"][0].values,
        sum_by_doc(1),
        sum_by_doc(counts > 0),
        unigram_score,
        score,
    )
