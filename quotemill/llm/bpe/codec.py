"""Encode and decode text with a ranked byte-level BPE vocabulary, compatible with tiktoken."""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bpe.merge_tree import (
    MAX_LANE_DEPTH,
    NO_TOKEN,
    merge_piece_batch,
    merge_piece,
    pair_key,
)
from quotemill.llm.support.arrays import (
    VectorisedHashTable,
    as_lists,
    sizes_to_offsets,
    flatten_list_array,
    chunk_by_size,
    concat_ranges,
)
from quotemill.llm.support.blocks import prepare_session
from quotemill.llm.support.documents import select_exact, compute_text_columns

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct piece is merged once per block, so larger blocks repeat less work.
ENCODE_BLOCK_BYTES = 4 << 20
DECODE_BLOCK_IDS = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks, with the regex that splits text into pieces."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        if max(self.ranks.values()) >= NO_TOKEN:
            raise ValueError(f"ranks must be below {NO_TOKEN}")

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @cached_property
    def _merges(self) -> dict[int, int]:
        """Map the ``pair_key`` of every mergeable token pair to the rank of the merged token."""
        ranks = self.ranks
        return {
            pair_key(ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }

    @cached_property
    def _merge_ranks(self) -> VectorisedHashTable:
        merges = self._merges
        return VectorisedHashTable(
            np.array([*merges], np.int64), np.array([*merges.values()], int), NO_TOKEN
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self.ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split = regex.compile(self.pattern).findall
        pieces = [pa.array(split(text), pa.binary()) for text in texts]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return as_lists(
            ids.values, ids.offsets.to_numpy()[sizes_to_offsets([*map(len, pieces)])]
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy().astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        ]

        # A piece in the vocabulary maps directly to its id, even if no merge sequence produces it.
        piece_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        in_vocab = piece_ids != NO_TOKEN
        ids[np.repeat(in_vocab, sizes)] = NO_TOKEN
        ids[offsets[:-1][in_vocab]] = piece_ids[in_vocab]

        depths = np.ceil(np.log2(sizes + 2)).astype(int)
        for depth in np.unique(depths[~in_vocab & (depths <= MAX_LANE_DEPTH)]):
            selected = np.flatnonzero(~in_vocab & (depths == depth))
            byte_positions = concat_ranges(offsets[selected], sizes[selected])
            lane_positions = concat_ranges(
                (np.arange(len(selected)) << depth) + 1, sizes[selected]
            )
            lanes = np.full(len(selected) << depth, NO_TOKEN, np.int64)
            lanes[lane_positions] = ids[byte_positions]
            merge_piece_batch(lanes.reshape(len(selected), -1), self._merge_ranks)
            ids[byte_positions] = lanes[lane_positions]
        for piece_index in np.flatnonzero(~in_vocab & (depths > MAX_LANE_DEPTH)):
            span = slice(offsets[piece_index], offsets[piece_index + 1])
            merged = merge_piece(ids[span].tolist(), self._merges)
            ids[span] = merged + [NO_TOKEN] * (sizes[piece_index] - len(merged))

        is_token = ids != NO_TOKEN
        return as_lists(ids[is_token], sizes_to_offsets(is_token)[offsets])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes (empty for a null list). Unknown ids raise ValueError."""
        try:
            tokens = self._tokens.take(ids.flatten())
        except IndexError as error:
            raise ValueError(f"unknown token id: {error}") from None
        if tokens.null_count:
            raise ValueError("unknown token id: null, or a gap in the ranks")
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        return pc.binary_join(as_lists(tokens, sizes_to_offsets(sizes)), b"")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, with no special tokens.

    Null or empty text produces no tokens. No shuffle is needed: the vocabulary is broadcast, and
    has fewer than 2**24 entries regardless of corpus size.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        return [ids.value_lengths(), ids]

    return compute_text_columns(
        docs, encode, "n_tokens long, token_ids array<int>", ENCODE_BLOCK_BYTES
    )


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row in the same Python worker, to show that encoding is lossless.

    Returns ``doc_id``, ``n_tokens``, ``id_bytes`` (little-endian unsigned 32-bit integers) and the
    ``decoded`` bytes. Both binary columns are empty for null or empty text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip(texts: list[str]) -> list:
        ids = broadcast_vocab.value.encode(texts)
        flat_ids, offsets = flatten_list_array(ids)
        id_bytes = [
            row_ids.tobytes()
            for row_ids in np.split(flat_ids.astype("<u4"), offsets[1:-1])
        ]
        return [ids.value_lengths(), id_bytes, broadcast_vocab.value.decode(ids)]

    schema = "n_tokens long, id_bytes binary, decoded binary"
    return compute_text_columns(docs, round_trip, schema, ENCODE_BLOCK_BYTES)


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` bytes, which may not be valid UTF-8.

    A null ``token_ids`` decodes to empty bytes, and an out-of-vocabulary id fails the job.
    """
    prepare_session(encoded_df.sparkSession)
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        blocks = chunk_by_size(
            ids.value_lengths().fill_null(0).to_numpy(), DECODE_BLOCK_IDS
        )
        return pa.concat_arrays(
            [broadcast_vocab.value.decode(ids[start:end]) for start, end in blocks]
        )

    return select_exact(encoded_df, "doc_id", "token_ids").withColumn(
        "decoded", decode("token_ids")
    )
