"""Find positions where an arbitrarily long word can be split without changing its tokenization.

Encoding takes one round per merge, so the cost is quadratic in word length. Each word is therefore divided into blocks,
and trial encodings are run on windows that start inside a block and extend slightly past its end. Each trial gives the
start of the next block's first piece, which determines the next trial.

A sequence of pieces is a word's encoding if and only if every adjacent pair is the encoding of its own text. This
always holds within a trial. The chain of trials from the start of a word is therefore correct if each trial begins with
the piece predicted by the previous one. Otherwise, the search is retried with a longer lookahead.
"""

from collections.abc import Callable

import numpy as np

from erario.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Block size and initial lookahead, as multiples of the maximum piece length.
_BLOCK, _LOOKAHEAD = 4, 3
_TRIAL_SYMBOLS = 1 << 18

# Maps the symbols and offsets of a batch of words to the offsets of all their pieces.
Splitter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BoundaryFinder:
    """Finds safe split points in the words of `symbols`, delimited by `offsets`. `max_piece_length` is in symbols."""

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        max_piece_length: int,
        splitter: Splitter,
    ):
        self._symbols = symbols
        self._offsets = offsets
        self._longest = max_piece_length
        self._split = splitter
        self._block = _BLOCK * max_piece_length

    def find(self) -> np.ndarray:
        """Return the start offset of each block's first piece, together with the word end offsets."""
        word_starts = self._offsets[:-1][np.diff(self._offsets) > self._block]
        lookahead = _LOOKAHEAD * self._longest
        while True:
            (first_ends, next_starts, next_ends), chain = (
                self._trials(word_starts, lookahead),
                [],
            )
            for start, end in zip(word_starts, self._locate(word_starts)[1]):
                while next_starts[start] < end:
                    chain.append(start)
                    start = next_starts[start]
            if np.array_equal(first_ends[next_starts[chain]], next_ends[chain]):
                return np.union1d(self._offsets, next_starts[chain])
            lookahead *= 2

    def _trials(self, word_starts: np.ndarray, lookahead: int) -> np.ndarray:
        """Run trials at every block start and every position reachable from one. Return results indexed by position.

        In most text, trials with different starts converge quickly. In text that repeats a few symbols they never do,
        so every possible start is tried speculatively for a growing number of blocks ahead.
        """
        results = np.zeros((3, len(self._symbols)), np.int32)
        pending = self._blocks_from(word_starts, len(self._symbols))
        blocks_ahead = 0
        batch_size = max(_TRIAL_SYMBOLS // (self._block + lookahead), 1)
        while len(pending):
            for starts in np.split(
                pending, range(batch_size, len(pending), batch_size)
            ):
                results[:, starts] = self._try(starts, lookahead)
            next_starts = results[1, pending][
                results[1, pending] < self._locate(pending)[1]
            ]
            unvisited = next_starts[results[1, next_starts] == 0]
            blocks = self._blocks_from(unvisited, blocks_ahead)
            candidates = concat_ranges(
                blocks, np.minimum(self._locate(blocks)[1] - blocks, self._longest)
            )
            pending = np.union1d(unvisited, candidates[results[1, candidates] == 0])
            blocks_ahead = 2 * blocks_ahead + 1
        return results

    def _try(self, starts: np.ndarray, lookahead: int) -> np.ndarray:
        """Encode each distinct window once. Return the ends of its first piece, its block's last piece and the next."""
        block_starts, word_ends = self._locate(starts)
        block_ends = np.minimum(block_starts + self._block, word_ends)
        sizes = np.minimum(block_ends + lookahead, word_ends) - starts
        width = self._symbols.itemsize
        windows = to_binary_array(
            self._symbols[concat_ranges(starts, sizes)].view(np.uint8),
            lengths_to_offsets(sizes) * width,
        )
        dict_encoded = windows.dictionary_encode()
        data, byte_offsets = flatten_bytes(dict_encoded.dictionary)
        piece_offsets = self._split(
            data.view(self._symbols.dtype), byte_offsets // width
        )
        shifts = byte_offsets[dict_encoded.indices.to_numpy()] // width - starts
        first = piece_offsets.searchsorted(starts + shifts)
        last = piece_offsets.searchsorted(block_ends + shifts)
        return piece_offsets.take([first + 1, last, last + 1], mode="clip") - shifts

    def _blocks_from(self, positions: np.ndarray, max_blocks: int) -> np.ndarray:
        """Return the starts of up to `max_blocks` blocks in the same word, beginning at each position's block."""
        block_starts, word_ends = self._locate(np.unique(self._locate(positions)[0]))
        counts = np.minimum(-((block_starts - word_ends) // self._block), max_blocks)
        return np.unique(
            np.repeat(block_starts, counts) + concat_ranges(0, counts) * self._block
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the block start and word end for each position."""
        word_indices = self._offsets.searchsorted(positions, "right") - 1
        return (
            positions - (positions - self._offsets[word_indices]) % self._block,
            self._offsets[word_indices + 1],
        )
