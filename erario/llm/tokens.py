"""Batch tokenization with a word-level cache, so that recurring words are encoded only once."""

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from erario.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_values,
    lengths_to_offsets,
)

BYTE_BPE = "byte_bpe_50k.json"

# Cache lookups have a fixed overhead per slice of text, so tokenizers use larger slices than other operators.
TOKENIZER_SLICE_BYTES = 1 << 21

_REMEMBERED_WORDS = 200_000
_WORDS_PER_CALL = 32

# Lookup table of the bytes that never start a whitespace character in UTF-8.
_IS_VISIBLE_LEAD_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast a tokenizer file to the executors. The path defaults to `default_name` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    return spark.sparkContext.broadcast(file.read_bytes())


class WordCache:
    """Token ID cache for a worker's first `_REMEMBERED_WORDS` distinct words. Others are encoded once per slice."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]):
        self._encode_words = encode_words
        self._rows: dict[bytes, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and per-text offsets for flattened UTF-8 texts. `word_starts` must be token boundaries."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(map(self._rows.get, words, repeat(-1)), np.int64)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_words(
                    dict_encoded.dictionary.take(misses).cast(pa.string())
                ),
            ]
        )
        self._rows.update(zip(words[misses], range(len(self._ids), _REMEMBERED_WORDS)))
        self._ids = ids[:_REMEMBERED_WORDS]
        values, word_offsets = flatten_values(
            ids.take(cache_indices).take(dict_encoded.indices)
        )
        return values, word_offsets[np.searchsorted(boundaries, offsets)]


class ByteTokenizer:
    """Caching wrapper for a `tokenizers` byte-level BPE. Produces the same IDs as encoding whole texts directly."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                "Expected a byte-level tokenizer that neither normalises text nor adds a leading space"
            )
        if any(
            set(token["content"]) & set(" .,") or token["rstrip"]
            for token in config["added_tokens"]
        ):
            raise ValueError(
                "Expected a tokenizer whose added tokens do not span words"
            )
        self._tokenizer = Tokenizer.from_buffer(definition)
        self.size = self._tokenizer.get_vocab_size()
        self._widths = np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self.size)
            ]
        )
        for token in config["added_tokens"]:
            self._widths[token["id"]] = len(token["content"].encode())
        self._memory = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and per-text offsets, without adding special tokens."""
        data, offsets = flatten_bytes(texts)
        return self._memory.encode(
            data, offsets, np.append(_word_starts(data), _word_ends(data))
        )

    def decode(self, ids: np.ndarray) -> str:
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode several words per tokenizer call, then split the IDs by word using the tokens' byte lengths."""
        data, offsets = flatten_bytes(words)
        # The first word of a text has no leading space, so it could merge with the preceding word in a chunk.
        is_boundary = ~np.isin(offsets, _word_starts(data)) | (
            np.diff(offsets, append=0) < 2
        )
        is_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(data, offsets[is_boundary]).cast(pa.string()).to_pylist()
        )
        encoded = (
            self._tokenizer.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)
        )


@lru_cache(maxsize=1)
def byte_tokenizer(definition: bytes) -> ByteTokenizer:
    """Return the worker's shared tokenizer, so that its word cache is reused across tasks."""
    return ByteTokenizer(definition)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces before visible characters, where the byte-level pre-tokenizer always splits."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    return spaces[_IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]]


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the positions of full stops and commas after a-z, where the pre-tokenizer also always splits.

    Splitting here lets a word use the same cache entry with or without trailing punctuation.
    """
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return (
        before_punct[
            (data[before_punct] >= ord("a")) & (data[before_punct] <= ord("z"))
        ]
        + 1
    )
