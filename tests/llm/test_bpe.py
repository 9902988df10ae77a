"""Test byte-pair encoding against tiktoken and a brute-force reference implementation."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.bpe.codec import Vocabulary, decode_documents, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents_from_texts,
    prose,
    load_sample_rows,
)
from tests.support import sample_folder

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load(rank_file):
    vocabulary = Vocabulary.from_rank_file(queries.tokenizer_path(rank_file))
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
    }
    return (
        vocabulary,
        tiktoken.Encoding(
            rank_file, special_tokens={}, **encoding_kwargs
        ).encode_ordinary,
    )


VOCABULARY, library_ids = load(queries.RANK_FILE)


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [parts[i] + parts[i + 1] for i in range(len(parts) - 1)]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=("Cs", "Cn"))), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = VOCABULARY.encode(texts)
    assert ids.to_pylist() == [*map(library_ids, texts)]
    assert VOCABULARY.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=4),
    st.sampled_from([1, 8]),
)
def test_ties_and_unordered_ranks_merge_leftmost_first(tokens, pieces, repeats):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    pieces = [piece * repeats for piece in pieces]
    expected = [reference_bpe_merge(piece.encode(), ranks) for piece in pieces]
    assert Vocabulary(ranks).encode(pieces).to_pylist() == expected


def test_encodes_pieces_of_every_tree_width_and_very_long_piece():
    letters = prose(1, 20_000).replace(" ", "").replace(".", "")
    texts = [letters[:size] for size in (*range(1, 140), 255, 256, len(letters))]
    assert VOCABULARY.encode(texts).to_pylist() == [*map(library_ids, texts)]


def test_multilingual_rank_file_matches_tiktoken():
    vocabulary, tiktoken_encode = load("byte_bpe_multi_50k.tiktoken")
    texts = [prose(2, lang="ru"), *EDGE_CASE_TEXTS[1:]]
    assert vocabulary.encode(texts).to_pylist() == [*map(tiktoken_encode, texts)]


@pytest.mark.parametrize("unknown", [-1, 50_256, None])
def test_decode_raises_on_unknown_token_id(unknown):
    with pytest.raises(ValueError, match="unknown token id"):
        VOCABULARY.decode(pa.array([[1, unknown]], pa.list_(pa.int32())))


def test_edge_case_documents_round_trip(spark):
    encoded_df = encode_documents(
        documents_from_texts(spark, EDGE_CASE_TEXTS), VOCABULARY
    )
    rows = sort_by_doc_id(decode_documents(encoded_df, VOCABULARY))
    assert [row.token_ids for row in rows] == [
        library_ids(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert [row.decoded for row in rows] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]


def test_sample_corpus_digests_match_tiktoken(spark):
    expected = []
    for doc in load_sample_rows(spark, "sf0.001"):
        ids = np.array(library_ids(doc.text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert (
        sort_by_doc_id(queries.bpe_round_trip(spark, sample_folder("sf0.001")))
        == expected
    )
