"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.support.arrays import as_lists, sizes_to_offsets

CACHE_BYTES = 48 << 20
WORDS_PER_CALL = 256


class Encoder:
    """A tokenizer wrapper that can be broadcast. Special tokens in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        overrides = {"added_tokens": added_tokens, "truncation": None, "padding": None}
        self._definition = json.dumps(config | overrides)
        self._word_by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not added_tokens
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]

    @classmethod
    def from_file(cls, path: str | Path) -> Encoder:
        """Load an encoder from a tokenizer JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, along with the per-text offsets."""
        if not self._word_by_word:
            ids = [*self._ask_library(texts)]
            return np.concatenate(ids), sizes_to_offsets([*map(len, ids)])

        data, text_offsets = _strings_to_bytes(pa.array(texts, pa.string()))
        is_boundary = _find_piece_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _bytes_to_strings(data, word_offsets).dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices].astype(
            np.int64
        )

    def _ask_library(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            yield np.array(encoding.ids, np.uint32)

    def _encode_distinct(self, words: pa.StringArray) -> pa.ListArray:
        """Look up words in the cache and encode the misses, caching them until the cache is full."""
        batch_positions = (
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[batch_positions] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        ids = (
            pa.concat_arrays([self._ids, self._encode_new(new_words)])
            if len(misses)
            else self._ids
        )
        if self._words.nbytes + self._ids.nbytes < CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices[:-1])

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        """Encode uncached words, batching those that still tokenize separately when concatenated.

        The overhead of a tokenizer call is comparable to the cost of encoding one word.
        """
        data, offsets = _strings_to_bytes(words)
        is_chunk_start = ~_find_piece_boundaries(data)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = _bytes_to_strings(data, offsets[is_chunk_start]).to_pylist()
        ids = np.concatenate([*self._ask_library(chunks)])
        return as_lists(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _strings_to_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(strings) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _find_piece_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of interior UTF-8 byte offsets where the byte-level pre-tokenizer always splits.

    Its regex has no lookbehind, so each piece encodes to the same ids in isolation as it does in
    context. The mask is conservative: missing a valid boundary does not affect correctness.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_space = data == ord(" ")
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
        | is_lower[:-1] & is_punct[1:]
    )
    is_boundary[1:-2] |= is_space[1:-1] & is_visible[2:]
    return is_boundary
