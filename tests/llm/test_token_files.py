"""Round-trip tests for bit packing, the token file format and token datasets."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.support.arrays import sizes_to_offsets
from quotemill.llm.token_files import dataset
from quotemill.llm.token_files.encoder import Encoder
from quotemill.llm.token_files.layout import TokenFileReader, TokenFileWriter
from quotemill.llm.token_files.packing import bits_for, pack, unpack
from quotemill.sources.streams import open_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    prose,
    documents_from_rows,
    load_sample_rows,
)
from tests.support import sample_folder


def load(filename):
    path = queries.tokenizer_path(filename)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True

    def encode_reference(text):
        return tokenizer.encode(text or "", add_special_tokens=False).ids

    return Encoder.from_file(path), encode_reference


ENCODER, library_ids = load(queries.TOKENIZER_FILE)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(texts)
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture
def small_file():
    sizes = [3, 1, 40, 7, 7, 100, 2]
    ids = np.random.default_rng(0).integers(0, 1 << 11, sum(sizes))
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, bits=11, block_ids=16)
    writer.add(pa.array([None, -5, 0, 4, 4, 9, 12]), ids, sizes_to_offsets(sizes))
    writer.finish()
    return ids, stream.getvalue().to_pybytes()


def test_bits_for_returns_minimum_width_for_vocab_size():
    assert [*map(bits_for, (1, 2, 3, 32_000, 65_536, 65_537))] == [1, 1, 2, 15, 16, 17]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_bytes_match_little_endian_integer(bits):
    for count in (0, 1, 7, 8, 9, 61):
        ids = np.random.default_rng(count).integers(0, 1 << bits, count)
        ids[:1] = (1 << bits) - 1
        packed_int = sum(int(value) << (i * bits) for i, value in enumerate(ids))
        assert pack(ids, bits) == packed_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), count, bits).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_reader_supports_random_access_by_range_and_doc_id(small_file):
    ids, content = small_file
    reader = TokenFileReader(pa.BufferReader(content))
    for start in range(0, len(ids) + 1, 3):
        for end in range(start, len(ids) + 1, 7):
            assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    assert reader.document(0).tolist() == ids[4:44].tolist()
    assert reader.document(12).tolist() == ids[-2:].tolist()
    with pytest.raises(KeyError):
        reader.document(5)


def test_reader_detects_truncation_and_corruption(small_file):
    # Both faults are injected: a truncated file and a flipped bit.
    content = small_file[1]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-3]))
    with pytest.raises(ValueError, match="damaged"):
        list(
            TokenFileReader(
                pa.BufferReader(bytes([content[0] ^ 1]) + content[1:])
            ).blocks()
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\r\xa0 '.,!sta1éД🙂"), min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == [*map(library_ids, texts)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder, encode_reference = load("word_bpe_49k.json")
    assert encode_texts(encoder, EDGE_CASE_TEXTS[1:]) == [
        *map(encode_reference, EDGE_CASE_TEXTS[1:])
    ]


def test_multi_file_dataset_is_contiguous_and_sorted_by_doc_id(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    rows = [
        (None, "no id", "en"),
        *((3 * i - 9, text, "en") for i, text in enumerate(texts)),
    ]
    rows.insert(12, rows[12])
    output_dir = str(tmp_path / "with space")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        dataset.write_token_files(
            documents_from_rows(spark, rows[::-1]), output_dir, ENCODER, end_id=70_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    ids = [[*library_ids(text), 70_000] for _, text, _ in rows]
    starts = accumulate(map(len, ids[:-1]), initial=0)
    expected = [
        (row[0], start, len(tokens), tokens)
        for row, start, tokens in zip(rows, starts, ids, strict=True)
    ]
    assert (
        dataset.read_token_files(spark, output_dir).sort("start").collect() == expected
    )

    files = dataset.list_token_files(spark, output_dir)
    with open_file(dataset.part_path(output_dir, files[-1]["part"])) as file:
        reader = TokenFileReader(file)
        assert (len(files) > 1, reader.bits) == (True, 17)
        assert reader.document(files[-1]["last_doc_id"]).tolist() == ids[-1]
    with pytest.raises(FileExistsError):
        dataset.write_token_files(
            documents_from_rows(spark, rows), output_dir, ENCODER, end_id=2
        )


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc in load_sample_rows(spark, "sf0.001"):
        ids = np.array([*library_ids(doc.text), 2], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sort_by_doc_id(queries.packed_token_files(spark, sample_folder("sf0.001")))
        == expected
    )
