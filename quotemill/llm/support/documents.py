"""Corpus table schemas and helpers for reading, selecting and deriving document columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.support.blocks import (
    BLOCK_BYTES,
    TextBlockFunction,
    expand_struct,
    make_text_udf,
)

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
ROW_KEY_FIELD = f"row_key {_ROW_KEY_TYPE}"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def alias_other_columns(
    df: DataFrame, names: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Give columns not in ``names`` positional aliases to avoid collisions with temporary columns.

    ``toDF(*df.columns)`` restores the names. If a name is duplicated, its first column keeps it.
    """
    names_by_index = {df.columns.index(name): name for name in names}
    return df.toDF(
        *(names_by_index.get(index, f"_{index}") for index in range(len(df.columns)))
    )


def select_exact(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by exact name, even if other names are duplicates or differ only in case."""
    return alias_other_columns(df, names).select(*names)


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` cast to string, and any extra columns."""
    return select_exact(docs, "doc_id", "text", *extra_columns).withColumns(
        {
            "doc_id": F.expr("CAST(doc_id AS LONG)"),
            "text": F.expr("CAST(text AS STRING)"),
        }
    )


def row_key() -> Column:
    """Return a join key that distinguishes rows even if ``doc_id`` is null or shared by two texts.

    The key is cast to its exact stored type; otherwise a join would add a cast and another shuffle.
    """
    key_expr = "struct(doc_id, xxhash64(CAST(text AS STRING)))"
    return F.expr(f"CAST({key_expr} AS {_ROW_KEY_TYPE}) AS row_key")


def compute_text_columns(
    docs: DataFrame,
    func: TextBlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``func`` computes from its text."""
    text_udf = make_text_udf(docs.sparkSession, func, schema, block_bytes)
    return select_texts(docs).select("doc_id", expand_struct(text_udf(F.col("text"))))
