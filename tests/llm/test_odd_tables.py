"""Test every report and pipeline stage on empty input, null and duplicate rows, and column name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm import language_id, queries
from quotemill.llm.bpe.codec import Vocabulary, encode_documents
from quotemill.llm.decontamination.screening import flag_contaminated
from quotemill.llm.jaccard.join import group_near_duplicates
from quotemill.llm.language_model.katz import fit_katz, score_documents
from quotemill.llm.pii.detection import find_personal_data, starter_model
from quotemill.llm.quality.profiles import fit_profiles
from quotemill.llm.quality.rules import evaluate_quality
from quotemill.llm.support.documents import DOCUMENT_COLUMNS
from quotemill.llm.token_files.dataset import read_token_files, write_token_files
from quotemill.llm.token_files.encoder import Encoder
from quotemill.llm.toxicity.scoring import fit_toxicity, score_toxicity
from quotemill.session import new_scratch_dir
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, documents_from_rows
from tests.support import make_df, running_ahead, sample_folder, collect_sorted_tuples

CONFLICTING_COLUMNS = (
    "score kept label row_key size node key n digest spans token_ids _1 a.b TEXT doc_id"
)
EDGE_CASE_ROWS = [
    (None, None, None),
    (None, prose(1), None),
    *[(1, prose(2), "en")] * 2,
    (1, prose(3), "en"),
    (2, prose(4, 200_000), "en"),
    *((3 + i, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)),
]


def token_files(docs):
    output_dir = new_scratch_dir(docs.sparkSession)
    encoder = Encoder.from_file(queries.tokenizer_path(queries.TOKENIZER_FILE))
    write_token_files(docs, output_dir, encoder, end_id=2)
    return read_token_files(docs.sparkSession, output_dir)


def byte_pairs(docs):
    vocabulary = Vocabulary.from_rank_file(queries.tokenizer_path(queries.RANK_FILE))
    return encode_documents(docs, vocabulary)


def toxicity(docs):
    labels_df = make_df(
        docs.sparkSession, "doc_id LONG, toxic INT", [(1, 1), (3, 0), (4, 1), (None, 1)]
    )
    return score_toxicity(docs, fit_toxicity(docs, labels_df))


def leaks(docs):
    return flag_contaminated(
        docs, make_df(docs.sparkSession, "item_id LONG, text STRING", [])
    )


def language_model(docs):
    return score_documents(
        docs, fit_katz(docs, new_scratch_dir(docs.sparkSession), order=2)
    )


REPORTS = {
    "personal_data": lambda docs: find_personal_data(docs, starter_model()),
    "byte_pairs": byte_pairs,
    "toxicity": toxicity,
    "leaks": leaks,
    "language_model": language_model,
    "near_duplicates": group_near_duplicates,
    "token_files": token_files,
    "languages": lambda docs: language_id.identify_languages(
        docs, language_id.fit_dictionaries(docs)
    ),
    "quality": lambda docs: evaluate_quality(docs, fit_profiles(docs)),
}
ROWS_KEPT_BY_STAGE = {"quality_rules": 5, "near_duplicates": len(EDGE_CASE_ROWS) - 1}


def make_edge_case_df(spark, rows):
    """Build a documents DataFrame with conflicting extra columns and one invalid UTF-8 text value."""
    corrupted_text = F.expr("if(text = 'one', string(X'61FF'), text)")
    docs = documents_from_rows(spark, rows).withColumn("text", corrupted_text)
    return docs.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS.split())
    )


@pytest.fixture(scope="module")
def reports(spark, request):
    def check_report(name):
        result_df, empty_df = (
            REPORTS[name](make_edge_case_df(spark, rows))
            for rows in (EDGE_CASE_ROWS, [])
        )
        doc_ids = sorted(
            (row.doc_id for row in result_df.collect()), key=lambda doc_id: doc_id or 0
        )
        assert doc_ids == [row[0] for row in EDGE_CASE_ROWS]
        assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)

    with running_ahead(
        request.session, test_a_report_has_one_row_for_each_row, check_report
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def stages(spark, request):
    def check_stage(name):
        stage = dict(corpus_pipeline.STAGES)[name]
        data_dir = sample_folder("sf0.001")
        result_df, empty_df = (
            stage(spark, make_edge_case_df(spark, rows), data_dir)
            for rows in (EDGE_CASE_ROWS, [])
        )
        assert len(
            collect_sorted_tuples(result_df, "doc_id", F.hash("*"))
        ) == ROWS_KEPT_BY_STAGE.get(name, len(EDGE_CASE_ROWS))
        assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)
        assert (
            stage is corpus_pipeline.tokenize
            or tuple(result_df.columns) == DOCUMENT_COLUMNS
        )

    with running_ahead(
        request.session, test_a_stage_keeps_what_it_should, check_stage
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", REPORTS)
def test_a_report_has_one_row_for_each_row(reports, name):
    reports[name].result()


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_a_stage_keeps_what_it_should(stages, name):
    stages[name].result()
