"""Vectorised shingling: compute the set of hashed word n-grams for each text in a batch."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm.arrays import flatten_bytes, mix64, concat_ranges

# Shingle hashes are less than 2 ** SHINGLE_BITS, leaving the high bits free for a sort key.
SHINGLE_BITS = 56

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order.

    A text with fewer than `ngram_size` words produces one shingle, and a blank text produces none.
    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    hashes, offsets = _word_hashes(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    text_ends = np.repeat(offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(ngram_size):
        shingles = mix64(
            shingles
            + hashes.take(starts + step, mode="clip") * (starts + step < text_ends)
        )
    truncated = (shingles >> np.uint64(64 - SHINGLE_BITS)).view(np.int64)
    return [
        _deduplicate_sorted(np.sort(part))
        for part in np.split(truncated, np.cumsum(shingle_counts)[:-1])
    ]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, summed over its (position, byte) pairs, and the word offsets of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE.take(data)
    after_delimiter = np.append(True, ~in_word)
    after_delimiter[offsets] = True
    is_word_start = in_word & after_delimiter[:-1]
    word_bytes = data[in_word]
    starts = np.flatnonzero(is_word_start[in_word])
    positions = concat_ranges(1, np.diff(starts, append=len(word_bytes))).view(
        np.uint64
    )
    hashes = np.add.reduceat(mix64(positions << np.uint64(8) | word_bytes), starts)
    return mix64(hashes), np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
