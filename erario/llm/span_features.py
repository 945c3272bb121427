"""Vectorised tokenisation and span feature hashing for batches of texts.

A span has three groups of features: opening and closing features, which depend on one boundary token and its context,
and whole-span features. Each feature template has its own row of hash buckets. Bucket 0 means no feature. Word
templates emit it for out-of-vocabulary words, so an unknown word is weighted like a known word in an unseen context.
"""

import sys
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from erario.llm.arrays import (
    flatten_code_points,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

MAX_TOKENS = 16
FEATURE_BITS = 15

# Row ranges of the opening, closing and whole-span templates.
OPENING = slice(0, 7)
CLOSING = slice(7, 12)
WHOLE = slice(12, 22)

# Word characters have one of the first four flags. Hex digits have no dedicated flag.
_LOWER, _UPPER, _DIGIT, _UNCASED, _NOT_HEX, _MARK = (1 << bit for bit in range(6))
_WORD_FLAGS = _LOWER | _UPPER | _DIGIT | _UNCASED

_PUNCTUATION = "@.-()+:/,=\"'"
_SHAPES = (
    "edge",
    "lower",
    "title",
    "upper",
    "digits",
    "hex",
    "mixed",
    "key",
    "other",
    "at",
    "dot",
    *_PUNCTUATION,
)
_SHAPE_IDS = {name: shape_id for shape_id, name in enumerate(_SHAPES)}
_ADDRESS_MASK = sum(1 << _SHAPE_IDS[name] for name in ("@", "at", "dot"))
_PROSE_MASK = sum(1 << _SHAPE_IDS[name] for name in ("lower", "title", "other", ","))
_KEY_CHARACTERS = 16

# The separator before a token: none, whitespace, or the start of a line.
_GLUED, _SPACED, _NEW_LINE = range(3)
_MARGIN = 3


class Tokens:
    """A tokenised batch of texts, with padding tokens around each text.

    A token is a run of letters, digits and underscores, or any other single non-whitespace character. `real` holds the
    indices of non-padding tokens. `hashes` are case-insensitive and treat all digits as equal. `word` is the one-based
    index of each token's hash in `vocabulary`, or 0 if it is out of vocabulary.
    """

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        self._points, self._offsets = flatten_code_points(texts)
        flags, char_hashes = (table.take(self._points) for table in _character_tables())
        in_word = flags & _WORD_FLAGS > 0
        in_token = flags > 0
        is_continuation = np.concatenate(
            [[False], in_word[1:] & in_word[:-1], [False]]
        )[: len(flags) + 1]
        is_continuation[self._offsets] = False
        starts = np.flatnonzero(in_token & ~is_continuation[:-1])
        ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1

        self.hashes = _word_hashes(char_hashes, is_continuation, starts) + (
            self._points[starts] == ord("0")
        )
        gaps = np.ones(len(starts) + 1, np.uint32)
        gaps[1:-1] = starts[1:] > ends[:-1]
        token_offsets = starts.searchsorted(self._offsets)
        gaps[token_offsets] = gaps[
            starts.searchsorted(np.flatnonzero(self._points == ord("\n")))
        ] = _NEW_LINE
        shapes = _shape_table()[
            np.bitwise_or.reduceat(flags, starts),
            np.minimum(ends - starts, _KEY_CHARACTERS),
        ]
        for text, token_hash in _special_token_hashes().items():
            shapes[self.hashes == token_hash] = _SHAPE_IDS[text]

        self.real = concat_ranges(
            token_offsets[:-1] + _MARGIN * np.arange(1, len(token_offsets)),
            np.diff(token_offsets),
        )
        self._size = len(starts) + _MARGIN * len(token_offsets) + MAX_TOKENS
        self._starts, self._ends, self.shape = map(
            self._with_edges, (starts, ends, shapes)
        )
        self.gap = self._with_edges(gaps[:-1], _NEW_LINE)
        self.word = self._with_edges(
            (pd.Index(vocabulary).get_indexer(self.hashes) + 1).astype(np.uint32)
        )

    def __len__(self) -> int:
        return self._size

    def spans_from(self, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last token of every single-line span of up to `MAX_TOKENS` starting at `firsts`."""
        max_lengths = np.minimum(
            self._line_starts[self._line_starts.searchsorted(firsts, "right")] - firsts,
            MAX_TOKENS,
        )
        return np.repeat(firsts, max_lengths), concat_ranges(firsts, max_lengths)

    def locate(
        self, firsts: np.ndarray, lasts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each span's text index, and its start and end offsets within that text in code points."""
        text_indices = self._offsets.searchsorted(self._starts[firsts], "right") - 1
        return (
            text_indices,
            self._starts[firsts] - self._offsets[text_indices],
            self._ends[lasts] - self._offsets[text_indices],
        )

    @cached_property
    def opening(self) -> np.ndarray:
        """Feature buckets for a span starting at each token, indexed by template and token."""
        gap, shape, word = self._neighbours()
        templates = (
            (shape[0], gap[0], shape[-1]),
            ((gap[0] == _GLUED) * shape[-1], gap[-1] == _GLUED),
            (shape[0], gap[0], shape[-1], gap[-1], shape[-2]),
            (shape[0], gap[1], shape[1], gap[2], shape[2]),
        )
        context_word = np.where(
            shape[-2] >= _SHAPE_IDS[_PUNCTUATION[0]], word[-3], word[-2]
        )
        word_templates = (
            (word[0], shape[0]),
            (word[-1], shape[0]),
            (context_word, word[-1], shape[0]),
        )
        return np.array(
            [*map(_hash_feature, templates), *map(_hash_word_feature, word_templates)],
            np.intp,
        )

    @cached_property
    def closing(self) -> np.ndarray:
        """Feature buckets for a span ending at each token, indexed by template and token."""
        gap, shape, word = self._neighbours()
        templates = (
            (shape[0], gap[1], shape[1]),
            ((gap[1] == _GLUED) * shape[1], gap[2] == _GLUED),
            (shape[0], gap[1], shape[1], gap[2], shape[2]),
            (shape[0], gap[0], shape[-1], gap[-1], shape[-2]),
        )
        return np.array(
            [*map(_hash_feature, templates), _hash_word_feature((word[0], shape[0]))],
            np.intp,
        )

    def whole(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        """Return whole-span feature buckets (shape pattern, digits, checksum, length, entropy) by template and span."""
        lengths = lasts - firsts + 1
        token_indices = concat_ranges(firsts, lengths)
        positions = concat_ranges(0, lengths)
        offsets = lengths_to_offsets(lengths)[:-1]
        unique_tokens, inverse = np.unique(token_indices, return_inverse=True)
        size, digits, luhn_even, luhn_odd, exceeds_octet, entropy = (
            values[inverse] for values in self._measured(unique_tokens)
        )
        shape = self.shape[token_indices].astype(np.int64)
        has_space = self.gap[token_indices] * (positions > 0)

        def hash_sequence(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                mix64((values * MAX_TOKENS + positions).view(np.uint64)), offsets
            )

        coarse_pattern = hash_sequence(2 * shape + has_space)
        fine_pattern = hash_sequence(
            2 * (shape + len(_SHAPES) * size * (shape == _SHAPE_IDS["digits"]))
            + has_space
        )
        shape_mask = np.bitwise_or.reduceat(1 << shape | has_space, offsets)
        n_digits = np.add.reduceat(digits, offsets)
        digits_after = np.repeat(np.cumsum(n_digits), lengths) - np.cumsum(digits)
        is_luhn_valid = (
            np.add.reduceat(np.where(digits_after % 2, luhn_odd, luhn_even), offsets)
            % 10
            == 0
        )
        max_size, max_entropy, any_exceeds_octet = (
            np.maximum.reduceat(values, offsets)
            for values in (size, entropy, exceeds_octet)
        )
        templates = (
            (np.minimum(lengths, 3), shape_mask & _ADDRESS_MASK),
            (shape_mask,),
            (np.minimum(np.add.reduceat(has_space, offsets), 6),),
            (shape_mask & _PROSE_MASK, n_digits > 0),
            (coarse_pattern, any_exceeds_octet),
            (fine_pattern,),
            (
                fine_pattern,
                self.word[firsts] * (self.shape[firsts] == _SHAPE_IDS["digits"]),
            ),
            (np.minimum(n_digits, 24),),
            (np.minimum(n_digits // 13, 2), is_luhn_valid),
            (lengths == 1, np.minimum(max_size // 8, 8), max_entropy),
        )
        return np.array(list(map(_hash_feature, templates)), np.intp)

    def features(self, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self.opening[:, firsts], self.closing[:, lasts], self.whole(firsts, lasts)]
        )

    def _measured(self, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute per-token statistics.

        Returns the character count, the digit count, the Luhn sums when an even and an odd number of digits follow,
        a flag for numbers above 255, and the character entropy rounded down to whole bits.
        """
        sizes = self._ends[tokens] - self._starts[tokens]
        code_points = self._points[concat_ranges(self._starts[tokens], sizes)].astype(
            np.int64
        )
        offsets = lengths_to_offsets(sizes)[:-1]
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        digits = np.add.reduceat(is_digit, offsets, dtype=np.int64)
        values = (code_points - ord("0")) * is_digit
        digits_after = np.repeat(np.cumsum(digits), sizes) - np.cumsum(is_digit)
        doubled = 2 * values % 10 + values // 5
        luhn_sums = (
            np.add.reduceat(
                np.where(digits_after % 2 == parity, values, doubled), offsets
            )
            for parity in (0, 1)
        )
        exceeds_octet = (digits == sizes) & (
            np.add.reduceat(values * 10 ** np.minimum(digits_after, 3), offsets) > 255
        )

        char_keys, counts = np.unique(
            np.repeat(np.arange(len(tokens)), sizes) << 32 | code_points,
            return_counts=True,
        )
        probabilities = counts / sizes[char_keys >> 32]
        entropy = np.bincount(
            char_keys >> 32, -probabilities * np.log2(probabilities), len(tokens)
        )
        return (
            sizes,
            digits,
            *luhn_sums,
            exceeds_octet,
            entropy.round(6).astype(np.int64),
        )

    @cached_property
    def _line_starts(self) -> np.ndarray:
        return np.flatnonzero(self.gap == _NEW_LINE)

    def _neighbours(self) -> list[dict[int, np.ndarray]]:
        """Return shifted copies of the gap, shape and word arrays, keyed by offset relative to each token."""
        shifts = range(-_MARGIN, _MARGIN)
        return [
            {shift: np.roll(values, -shift) for shift in shifts}
            for values in (self.gap, self.shape, self.word)
        ]

    def _with_edges(self, values: np.ndarray, pad_value: int = 0) -> np.ndarray:
        padded = np.full(self._size, pad_value, values.dtype)
        padded[self.real] = values
        return padded


def luhn_sum(digits: str, shift: int = 0) -> int:
    """Return the Luhn sum of ASCII `digits` when followed by `shift` more digits. A valid number's sum ends in 0."""
    return sum(
        sum(divmod(int(digit) << (i + shift) % 2, 10))
        for i, digit in enumerate(reversed(digits))
    )


def _hash_feature(parts: tuple[np.ndarray, ...]) -> np.ndarray:
    hashed = np.uint32(1)
    for part in parts:
        hashed = (hashed + part.astype(np.uint32, copy=False)) * np.uint32(0x9E3779B1)
    return hashed >> np.uint32(32 - FEATURE_BITS)


def _hash_word_feature(parts: tuple[np.ndarray, ...]) -> np.ndarray:
    return _hash_feature(parts) * (parts[0] > 0)


def _word_hashes(
    char_hashes: np.ndarray, is_continuation: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Hash each token as a sum over its character bigrams, pairing the first character with a start marker."""
    prev_hashes = np.roll(char_hashes, 1) * is_continuation[:-1]
    return np.add.reduceat(
        char_hashes * (prev_hashes >> np.uint64(7) | np.uint64(1)), starts
    )


@cache
def _special_token_hashes() -> dict[str, np.uint64]:
    """Return the hashes of the tokens that have a dedicated shape."""

    def hash_token(text: str) -> np.uint64:
        char_hashes = _character_tables()[1].take(list(map(ord, text)))
        return _word_hashes(
            char_hashes, np.arange(len(text) + 1) > 0, np.zeros(1, np.intp)
        )[0]

    return {text: hash_token(text) for text in ("at", "dot", *_PUNCTUATION)}


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build flag and lowercase-hash lookup tables by code point. Digits share one hash, and whitespace maps to 0."""

    def get_flags(character: str) -> int:
        if not character.isalnum() and character != "_":
            return 0 if character.isspace() else _MARK
        if character in "0123456789":
            return _DIGIT
        case = (
            _LOWER
            if character.islower()
            else _UPPER if character.isupper() else _UNCASED
        )
        return case if character in "abcdef" else case | _NOT_HEX

    code_points = range(sys.maxunicode + 1)
    flags = np.fromiter(map(get_flags, map(chr, code_points)), np.uint8)
    lowercased = np.fromiter(
        (ord(chr(code_point).lower()[0]) + 1 for code_point in code_points), np.uint64
    )
    return flags, mix64(
        np.where(flags == _DIGIT, lowercased[ord("0")], lowercased) * (flags > 0)
    )


@cache
def _shape_table() -> np.ndarray:
    """Build the token shape lookup table, indexed by combined character flags and token length."""

    def get_shape(flags: int, length: int) -> str:
        if flags & _MARK:
            return "other"
        if flags == _DIGIT:
            return "digits"
        if flags & _DIGIT:
            return (
                "key"
                if length == _KEY_CHARACTERS
                else "hex" if length <= 4 and not flags & _NOT_HEX else "mixed"
            )
        return "lower" if not flags & _UPPER else "title" if flags & _LOWER else "upper"

    lengths = range(_KEY_CHARACTERS + 1)
    return np.array(
        [
            [_SHAPE_IDS[get_shape(flags, length)] for length in lengths]
            for flags in range(2 * _MARK)
        ],
        np.uint32,
    )
