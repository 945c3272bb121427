"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The distinct words in a batch of texts are stored in one flat symbol array. Each round finds the lowest pair rank in
each word, merges the leftmost such pair in all words at once, and compacts the array; a word is finished when it has no
mergeable pair left. Words are first split between characters that are not adjacent in any piece, since no merge can
cross there. This breaks scripts without spaces into short words. They are then split at the safe boundaries found by
`BoundaryFinder`, keeping the cost linear in word length. The `sentencepiece` package is only used to read the model
file and normalise text.
"""

import codecs
import sys
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from erario.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    flatten_code_points,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from erario.llm.documents import document_id, texts
from erario.llm.piece_boundaries import BoundaryFinder
from erario.llm.tokens import TOKENIZER_SLICE_BYTES, WordCache, broadcast_vocabulary
from erario.workers import Batches, map_batches

PIECE_BPE = "piece_bpe_32k.model"
SPACE = "\u2581"

_NO_PAIR = np.iinfo(np.int32).max

# SentencePiece emits one replacement character for each byte of an invalid UTF-8 sequence.
codecs.register_error("each_byte", lambda error: ("\ufffd", error.start + 1))


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    add_bos: bool = False,
    add_eos: bool = True,
) -> DataFrame:
    """Tokenise each document and return its `doc_id` and token `ids`, optionally adding the BOS and EOS ids."""
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path, PIECE_BPE)

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", TOKENIZER_SLICE_BYTES):
            ids = _get_encoder(model_broadcast.value).encode(
                batch["text"], add_bos, add_eos
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return map_batches(texts(docs), encode, "doc_id long, ids array<int>")


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's token ids and return `doc_id`, `ids` and `text`. Null `ids` decode to an empty string."""
    model_broadcast = broadcast_vocabulary(
        encoded_df.sparkSession, model_path, PIECE_BPE
    )

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column(
                "text", _get_decoder(model_broadcast.value).decode(batch["ids"])
            )

    ids_df = encoded_df.select(document_id(), encoded_df["ids"].cast("array<int>"))
    return map_batches(ids_df, decode, "doc_id long, ids array<int>, text string")


class PieceEncoder:
    """Vectorised BPE encoder. A symbol is a piece id, or vocabulary size plus code point for an unknown character."""

    def __init__(self, model_file: bytes):
        model = self._model = SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(n): n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        }
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not model.is_byte(int(self._byte_ids[0])) or any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        ):
            raise ValueError(
                "Expected a BPE model with byte fallback whose pieces do not span words"
            )

        self._symbols = np.arange(
            len(model), len(model) + sys.maxunicode + 1, dtype=np.int32
        )
        characters = {
            character: len(model) + ord(character)
            for piece in pieces
            for character in piece
        }
        symbols = characters | pieces
        self._symbols[list(map(ord, characters))] = [
            symbols[character] for character in characters
        ]
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: merged_id
            for piece, merged_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(merges))
        self._merged = np.array(list(merges.values()), np.int32)
        # Equal scores share a rank. The trailing sentinel is the rank of pair index -1, meaning no mergeable pair.
        ranks = np.unique(
            [-model.get_score(merged_id) for merged_id in merges.values()],
            return_inverse=True,
        )[1]
        self._ranks = np.append(ranks, _NO_PAIR).astype(np.int32)
        bigrams = {
            symbols[left] << 32 | symbols[right]
            for piece in pieces
            for left, right in pairwise(piece)
        }
        self._neighbours = pd.Index(list(bigrams))
        # The extra trailing entry is the width of any out-of-vocabulary character.
        self._widths = np.ones(len(model) + 1, np.int64)
        self._widths[list(pieces.values())] = list(map(len, pieces))
        self._memory = WordCache(self._encode_words)

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.ListArray:
        data, offsets = flatten_bytes(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string())
        )
        first, second, third = SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        ids, offsets = self._memory.encode(
            data, offsets, spaces[np.diff(spaces, prepend=-1) != 3]
        )
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self._model.bos_id())
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self._model.eos_id())
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points, word_offsets = flatten_code_points(words)
        symbols = self._symbols.take(code_points)
        is_unmergeable = (
            self._neighbours.get_indexer(
                symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            )
            < 0
        )
        segment_offsets = np.union1d(word_offsets, np.flatnonzero(is_unmergeable) + 1)
        offsets = BoundaryFinder(
            symbols, segment_offsets, self._widths.max(), self._piece_offsets
        ).find()
        merged, sizes = self._merge_in_rounds(symbols, offsets)
        return self._spell_unknown(
            merged, lengths_to_offsets(sizes)[offsets.searchsorted(word_offsets)]
        )

    def _piece_offsets(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(
            self._widths.take(self._merge_in_rounds(symbols, offsets)[0], mode="clip")
        )

    def _merge_in_rounds(
        self, input_symbols: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all BPE merges and return the merged symbols and the symbol count of each word."""
        symbols = input_symbols.copy()
        result = np.empty_like(input_symbols)
        starts = word_offsets[:-1]
        words = np.arange(len(starts))
        lengths = np.diff(word_offsets)
        sizes = np.empty(len(starts), np.int64)
        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = -1
        while len(words):
            offsets = lengths_to_offsets(lengths)
            ranks = self._ranks.take(pairs)
            # Pack the position into the low bits so one segmented minimum gives the lowest rank and its leftmost pair.
            min_keys = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            done = min_keys >> 32 == _NO_PAIR
            done_pos = concat_ranges(offsets[:-1][done], lengths[done])
            merge_pos = min_keys[~done] & 0xFFFFFFFF
            result[concat_ranges(starts[words[done]], lengths[done])] = symbols[
                done_pos
            ]
            sizes[words[done]] = lengths[done]

            symbols[merge_pos], pairs[merge_pos] = self._merged[pairs[merge_pos]], -1
            with_prev = merge_pos[merge_pos > offsets[:-1][~done]]
            with_next = merge_pos[merge_pos + 2 < offsets[1:][~done]]
            pairs[with_prev - 1] = self._find_pairs(
                symbols[with_prev - 1], symbols[with_prev]
            )
            pairs[with_next] = self._find_pairs(
                symbols[with_next], symbols[with_next + 2]
            )

            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_pos] = keep_mask[merge_pos + 1] = False
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            words = words[~done]
            lengths = lengths[~done] - 1
        return result[concat_ranges(starts, sizes)], sizes

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _spell_unknown(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback: replace each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        is_unknown = symbols >= len(self._model)
        data, byte_offsets = flatten_bytes(
            pa.array(map(chr, symbols[is_unknown] - len(self._model)), pa.string())
        )
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] = np.diff(byte_offsets)
        ids = np.repeat(symbols, widths)
        ids[np.repeat(is_unknown, widths)] = self._byte_ids[data]
        return to_list_array(ids, lengths_to_offsets(widths)[offsets])


class PieceDecoder:
    """Decodes ids with a byte lookup table. A text's first piece uses a separate entry, without any dummy prefix."""

    def __init__(self, model_file: bytes):
        model = SentencePieceProcessor(model_proto=model_file)
        self._is_control = np.array([model.is_control(n) for n in range(len(model))])
        dummy_prefix = SPACE if model.normalize("a").startswith(SPACE) else ""
        self._surfaces = pa.array(
            [
                _piece_to_bytes(model, n, prefix)
                for prefix in ("", dummy_prefix)
                for n in range(len(model))
            ]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_values(id_lists)
        if ((ids < 0) | (ids >= len(self._is_control))).any():
            raise ValueError("An id lies outside the model's vocabulary")
        non_control_pos = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_pos = non_control_pos[np.searchsorted(non_control_pos, offsets[:-1])]
        lookup_indices = ids.copy()
        lookup_indices[first_pos[first_pos < offsets[1:]]] += len(self._is_control)
        data, byte_offsets = flatten_bytes(self._surfaces.take(lookup_indices))
        # A control id produces no output, but the bytes on either side of it must not combine into one character.
        splits = np.union1d(offsets, np.flatnonzero(self._is_control[ids]))
        runs = [
            run.decode(errors="each_byte")
            for run in to_binary_array(data, byte_offsets[splits]).to_pylist()
        ]
        return pc.binary_join(
            to_list_array(pa.array(runs, pa.string()), splits.searchsorted(offsets)), ""
        )


def _piece_to_bytes(
    model: SentencePieceProcessor, piece_id: int, strip_prefix: str
) -> bytes:
    if model.is_byte(piece_id):
        return bytes.fromhex(model.id_to_piece(piece_id)[3:5])
    if model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return (
        model.id_to_piece(piece_id)
        .removeprefix(strip_prefix)
        .replace(SPACE, " ")
        .encode()
    )


@lru_cache(maxsize=1)
def _get_encoder(model_file: bytes) -> PieceEncoder:
    return PieceEncoder(model_file)


@lru_cache(maxsize=1)
def _get_decoder(model_file: bytes) -> PieceDecoder:
    return PieceDecoder(model_file)
