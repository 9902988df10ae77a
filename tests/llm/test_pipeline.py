"""Test the pipeline end to end on a small corpus with one synthetic case per stage."""

import corpus_pipeline
from quotemill.llm import queries
from quotemill.llm.bpe.codec import Vocabulary, decode_documents
from tests.llm.corpus import (
    sort_by_doc_id,
    documents_from_texts,
    replace_random_words,
    prose,
)
from tests.support import make_df


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    clean_texts = [prose(seed, 150) for seed in range(12)]
    benchmark_item = prose(50, 30)
    uppercase_text = clean_texts[0].upper()
    texts = [
        uppercase_text,
        *clean_texts,
        clean_texts[1],
        replace_random_words(clean_texts[2], 1, 1),
        f"{prose(60)} {benchmark_item} {prose(61)}",
        f"{prose(62)} Write to orna@host.example soon.",
        "Too short.",
        None,
    ]
    documents_from_texts(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = make_df(spark, "item_id LONG, text STRING", [(1, benchmark_item)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    vocabulary = Vocabulary.from_rank_file(queries.tokenizer_path(queries.RANK_FILE))
    rows = sort_by_doc_id(
        decode_documents(corpus_pipeline.run(spark, str(tmp_path)), vocabulary)
    )
    expected = [
        *enumerate(clean_texts, start=1),
        (16, f"{prose(62)} Write to [EMAIL] soon."),
    ]
    assert [(row.doc_id, row.decoded.decode()) for row in rows] == expected
