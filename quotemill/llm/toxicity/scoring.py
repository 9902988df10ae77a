"""Learn a lexicon and a logistic score from labelled documents, and score others with them."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.expressions import aliased_columns
from quotemill.llm.support.arrays import (
    as_lists,
    sizes_to_offsets,
    flatten_list_array,
    concat_ranges,
)
from quotemill.llm.support.blocks import Columns, map_blocks
from quotemill.llm.support.documents import (
    select_exact,
    compute_text_columns,
    select_texts,
)
from quotemill.llm.support.sampling import most_frequent_keys, sample_per_label
from quotemill.llm.support.scratch import ScratchDirectory
from quotemill.llm.support.text import Characters, CharClass, shingle_sets
from quotemill.llm.toxicity.lexicon import Lexicon, tokenize_lowercase
from quotemill.sources.inputs import create_dataframe

# Before the labels are seen, one word in a thousand is taken to be abusive. Such a word multiplies
# by a hundred the odds that a text which has it is toxic; any other word leaves them as they are.
ABUSIVE_WORD_ODDS = 1e-3
ABUSIVE_WORD_LIFT = 100.0
MIN_TERM_ODDS = 0.05
STEM_LETTERS = 5
MAX_ORDINARY_WORDS = 1 << 18
FAMILY_SHINGLES, FAMILY_SHINGLE_WORDS = 4, 5
# The intercept and slopes that the fit starts from, and is drawn to when labels are few.
PRIOR_COEFFICIENTS = (-4.0, 1.5, 4.5)
PRIOR_STRENGTH = 0.25

SCORE_SCHEMA = (
    "score double, predicted int, n_terms long, n_misspelled long, n_quoted long"
)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and the intercept and slopes of the logistic score on its features."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


@dataclass(frozen=True)
class _TermEvidence:
    """What a toxic and a clean text with a word add to the log-odds that the word is abusive."""

    toxic: float
    clean: float

    @classmethod
    def given(cls, toxic_uses: int, clean_uses: int) -> _TermEvidence:
        share = (toxic_uses + 1) / (toxic_uses + clean_uses + 2)
        clean = -math.log(1 + share * (ABUSIVE_WORD_LIFT - 1))
        return cls(math.log(ABUSIVE_WORD_LIFT) + clean, clean)

    def log_odds(self, toxic_texts, clean_texts, prior):
        """For numbers, arrays or columns alike."""
        return toxic_texts * self.toxic + clean_texts * self.clean + prior


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_terms: int = 1_000,
) -> ToxicityModel:
    """Learn from at most ``sample_size`` whole texts of each class of ``labels.toxic``.

    Null labels and ids are ignored, and an id with several labels is toxic if any says so. Copies
    and most near copies count once, or all words of a much-copied text would look abusive. Without
    labels the lexicon is empty and every text gets the same low score.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        drawn = _sample_labelled_documents(docs, labels, sample_size)
        sample = scratch.keep(_drop_near_duplicates(drawn, scratch), "sample")
        uses = scratch.keep(_count_texts_by_word(sample), "words")
        totals = uses.selectExpr("nvl(sum(toxic), 0)", "nvl(sum(clean), 0)").first()
        evidence = _TermEvidence.given(*totals)
        top = _find_candidate_terms(uses, evidence).limit(max_terms).toArrow()
        lexicon = Lexicon(top["word"].to_pylist(), _sigmoid(top["log_odds"].to_numpy()))
        resembling = scratch.keep(
            _count_fuzzy_matches(sample.filter("NOT label"), lexicon), "ordinary"
        )
        lexicon = replace(
            lexicon, ordinary=most_frequent_keys(resembling, MAX_ORDINARY_WORDS)
        )
        examples = (
            _build_leave_one_out_features(sample, lexicon, top, evidence)
            .toArrow()
            .combine_chunks()
        )

    features = flatten_list_array(examples["features"].combine_chunks())[0].reshape(
        -1, 2
    )
    return ToxicityModel(lexicon, _fit_logistic(features, examples["label"].to_numpy()))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Draw ids from the labels and broadcast them, so that only their own texts are moved."""
    marks = select_exact(labels, "doc_id", "toxic").groupBy(
        *aliased_columns(item="CAST(doc_id AS LONG)")
    )
    ids = sample_per_label(
        marks.agg(*aliased_columns(label="max(int(toxic) <> 0)")), size, max_labels=2
    )
    rows = [
        {"doc_id": doc_id, "label": label} for label in ids for doc_id in ids[label]
    ]
    chosen = create_dataframe(
        docs.sparkSession, rows, "doc_id long, label boolean"
    ).hint("broadcast")
    texts = select_texts(docs).join(chosen, "doc_id")
    return texts.groupBy("doc_id", "label").agg(*aliased_columns(text="min(text)"))


def _drop_near_duplicates(sample: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Keep a text if it comes first, by hash, among all that share any of its smallest shingles."""

    def smallest(texts: list[str], rows: pa.RecordBatch) -> Columns:
        shingles, bounds = shingle_sets(
            tokenize_lowercase(texts)[1], FAMILY_SHINGLE_WORDS
        )
        sizes = np.minimum(np.diff(bounds), FAMILY_SHINGLES)
        marks = as_lists(
            shingles[concat_ranges(bounds[:-1], sizes)].view(np.int64),
            sizes_to_offsets(sizes),
        )
        return rows["label"], rows["text"], marks

    marked = map_blocks(
        sample, smallest, "label boolean, text string, marks array<long>"
    )
    marked = scratch.keep(marked.withColumn("rank", F.xxhash64("text")), "drawn")
    claims = marked.selectExpr("label", "rank", "explode(marks) AS mark")
    firsts = claims.groupBy("label", "mark").agg(*aliased_columns(rank="min(rank)"))
    wins = firsts.groupBy("label", "rank").count()
    distinct = marked.dropDuplicates(["label", "rank"]).join(wins, ["label", "rank"])
    return distinct.filter("count = size(marks)").select("label", "text")


def _count_texts_by_word(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word occurs."""

    def count(texts: list[str], rows: pa.RecordBatch) -> Columns:
        characters = Characters.of([text.lower() for text in texts])
        points = np.where(
            characters.kinds <= int(CharClass.DIGIT), characters.points, np.uint32(32)
        )
        spaced = Characters(points, characters.bounds)
        clean = Counter()
        toxic = Counter()
        for label, places in zip(
            rows["label"].to_pylist(), pairwise(spaced.bounds), strict=True
        ):
            (toxic if label else clean).update(set(spaced.spelled(*places).split()))
        words = [*(toxic.keys() | clean.keys())]
        return words, [toxic[word] for word in words], [clean[word] for word in words]

    counts = map_blocks(sample, count, "word string, toxic long, clean long", 4 << 20)
    return counts.groupBy("word").agg(
        *aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )


def _find_candidate_terms(uses: DataFrame, evidence: _TermEvidence) -> DataFrame:
    """The words that may be abusive, the likeliest first.

    A word starts from even odds if the others with its stem are abusive. A rare inflection, like
    "idiotic", then needs no more than one toxic text.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    base = math.log(ABUSIVE_WORD_ODDS)
    stemmed = uses.withColumn("stem", F.substring("word", 1, STEM_LETTERS))
    stems = stemmed.groupBy("stem").agg(
        *aliased_columns(all_toxic="sum(toxic)", all_clean="sum(clean)")
    )
    kin = evidence.log_odds(
        F.col("all_toxic") - toxic, F.col("all_clean") - clean, base
    )
    return (
        stemmed.filter("toxic > 0")
        .join(stems.filter("all_toxic > 0"), "stem")
        .withColumn("prior", F.when(kin > 0, 0.0).otherwise(base))
        .withColumn("log_odds", evidence.log_odds(toxic, clean, F.col("prior")))
        .filter(f"log_odds >= {math.log(MIN_TERM_ODDS)}")
        .sort(F.desc("log_odds"), "word")
    )


def _count_fuzzy_matches(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """How often each word occurs that the automaton would take for a misspelled term."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def count(block: list[str], _: pa.RecordBatch) -> Columns:
        hits = shared.value.find(block)
        return np.unique(hits.hashes[hits.edits > 0].view(np.int64), return_counts=True)

    return (
        map_blocks(texts, count, "key long, n long")
        .groupBy("key")
        .agg(*aliased_columns(n="sum(n)"))
    )


def _build_leave_one_out_features(
    sample: DataFrame, lexicon: Lexicon, counts: pa.Table, evidence: _TermEvidence
) -> DataFrame:
    """Each text's features with the term weights that the other texts alone would have given."""
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)
    toxic, clean, prior = (
        counts[name].to_numpy() for name in ("toxic", "clean", "prior")
    )

    def describe(texts: list[str], rows: pa.RecordBatch) -> Columns:
        hits = shared.value.find(texts)
        own = hits.edits == 0
        in_toxic = rows["label"].to_numpy(zero_copy_only=False)[hits.texts]
        others = toxic[hits.terms] - (own & in_toxic), clean[hits.terms] - (
            own & ~in_toxic
        )
        weights = _sigmoid(evidence.log_odds(*others, prior[hits.terms]))
        return rows["label"], hits.features(weights).tolist()

    return map_blocks(sample, describe, "label boolean, features array<double>")


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Newton's method, with steps halved until they lower the loss, under a Gaussian prior."""
    design = np.column_stack([np.ones(len(labels)), features])
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)

    def loss(point: np.ndarray) -> float:
        misfit = np.logaddexp(0, np.where(labels, -1, 1) * (design @ point)).sum()
        return misfit + PRIOR_STRENGTH / 2 * np.square(point - prior).sum()

    while True:
        fitted = _sigmoid(design @ coefficients)
        slope = design.T @ (fitted - labels) + PRIOR_STRENGTH * (coefficients - prior)
        curvature = (design.T * fitted * (1 - fitted)) @ design
        curvature += PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(curvature, slope)
        if slope @ step < 1e-8:
            return tuple(coefficients.round(4).tolist())
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row's ``score`` from 0 to 1, ``predicted`` and its hits, without a shuffle.

    ``n_terms`` counts the words that match a term, ``n_misspelled`` those that needed an edit and
    ``n_quoted`` those whose context is likelier quotation than abuse. A null or empty text scores
    like any other text without hits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.lexicon)
    intercept, *slopes = model.coefficients

    def score(texts: list[str]) -> Columns:
        hits = shared.value.find(texts)
        scores = _sigmoid(
            intercept + hits.features(shared.value.weights[hits.terms]) @ slopes
        )
        tallies = map(hits.per_text, (None, hits.edits > 0, hits.abusive < 0.5))
        return scores, (scores >= 0.5).astype(np.int32), *tallies

    return compute_text_columns(docs, score, SCORE_SCHEMA)
