"""An index of bit-sliced Bloom signatures, with one table row per block of documents.

A document's signature is a Bloom filter of its terms. A block stores its signatures transposed: slice `b` is a bitmap
with one bit per document, set if its signature has bit `b`. The AND of a term's slices matches every document that
contains the term, plus a few false positives. Documents are grouped into blocks by required signature width, so long
ones do not saturate their signature (Goodwin et al., "BitFunnel: revisiting signatures for search", 2017).

A term is inserted once for each threshold in `TIERS` that it reaches, so the signature also bounds term frequency.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from erario.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from erario.llm.documents import texts
from erario.workers import Batches, map_batches

TIERS = (1, 2, 4)

# Parquet write options for the index. Spark decodes thousands of rows at once, up to one row group, and an index row
# can be several megabytes. Keep row groups small and check their size after every row.
INDEX_OPTIONS = {
    "parquet.block.size": 1 << 22,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_PROBES = 4
_BITS_PER_ENTRY = 8
_BLOCK_DOCUMENTS = 512
_SLICE_BYTES = 1 << 22

_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_INDEX_SCHEMA = """
    doc_ids array<long>, terms array<string>, lengths array<int>, sizes array<int>, holders array<int>,
    codes array<int>, frequencies array<int>, bitmaps binary"""


def build_signature_index(docs: DataFrame) -> DataFrame:
    """Index every document that has a term, without a shuffle. For repeated searches, save it with `INDEX_OPTIONS`.

    Each block stores `doc_ids`, document `lengths` in terms, and `bitmaps`. For exact scoring it also stores its
    distinct `terms` and their document frequencies (`holders`). Each document has `sizes` entries in `codes` (indices
    into `terms`) and in `frequencies`. Null and empty texts are skipped; null ids and duplicate rows are indexed as is.
    """

    def index_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield from _build_blocks(batch)

    return map_batches(texts(docs), index_partition, _INDEX_SCHEMA)


def compute_probes(terms: pa.Array) -> np.ndarray:
    """Return Bloom filter hashes indexed by tier, probe and term. The low bits of each hash select a bit slice."""
    data, offsets = flatten_bytes(terms)
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    hashes = np.add.reduceat(mix64(positions << np.uint64(8) | data), offsets[:-1])
    seeds = mix64(np.arange(1, len(TIERS) * _PROBES + 1, dtype=np.uint64)).reshape(
        len(TIERS), _PROBES, 1
    )
    return (mix64(hashes + seeds) >> np.uint64(1)).view(np.int64)


class IndexBlock:
    """One row of the index. Documents are addressed by their zero-based position in the block."""

    def __init__(self, row: pa.RecordBatch):
        self.doc_ids = row["doc_ids"].flatten()
        self._terms = row["terms"].flatten()
        self.lengths, sizes, codes, self._frequencies = (
            row[name].flatten().to_numpy().astype(np.int64)
            for name in ("lengths", "sizes", "codes", "frequencies")
        )
        self._bitmaps = flatten_bytes(row["bitmaps"])[0].reshape(
            -1, -(-len(sizes) // 8)
        )
        self._entries = np.repeat(np.arange(len(sizes)), sizes) << 32 | codes
        self._highest = np.maximum.reduceat(
            self._frequencies, lengths_to_offsets(sizes)[:-1]
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def may_reach(self, probes: np.ndarray) -> np.ndarray:
        """Return a (tier, term, document) mask: 0 if the term frequency is definitely below the tier, otherwise 1."""
        matches = np.bitwise_and.reduce(
            self._bitmaps.take(probes & (len(self._bitmaps) - 1), axis=0), axis=1
        )
        return np.unpackbits(
            np.bitwise_and.accumulate(matches), axis=-1, count=len(self)
        )

    def ceilings(self) -> np.ndarray:
        """Return, per tier and document, an upper bound on the frequency of a term that reaches no higher tier."""
        return np.array(
            [
                *(np.minimum(self._highest, next_tier - 1) for next_tier in TIERS[1:]),
                self._highest,
            ]
        )

    def codes_of(self, terms: pa.Array) -> np.ndarray:
        """Return each term's dictionary code, or -1 if it is not in this block. `terms` must be distinct."""
        query_indices = pc.index_in(self._terms, terms).fill_null(len(terms))
        codes = np.full(len(terms) + 1, -1)
        codes[query_indices.to_numpy()] = np.arange(len(query_indices))
        return codes[:-1]

    def frequencies(self, doc_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the exact term frequency for each (document index, term code) pair."""
        lookup_keys = doc_indices << 32 | codes
        positions = np.minimum(
            self._entries.searchsorted(lookup_keys), len(self._entries) - 1
        )
        return np.where(
            self._entries[positions] == lookup_keys, self._frequencies[positions], 0
        )


def _build_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, lengths = _split_into_terms(batch["text"])
    if not len(terms):
        return
    encoded_terms = terms.dictionary_encode()
    doc_indices = np.repeat(np.arange(len(batch)), lengths)
    entries, frequencies = np.unique(
        doc_indices << 32 | encoded_terms.indices.to_numpy(), return_counts=True
    )
    sizes = np.bincount(entries >> 32, minlength=len(batch))
    starts = lengths_to_offsets(sizes)
    probes = compute_probes(encoded_terms.dictionary)

    insert_counts = np.bincount(
        entries >> 32, np.searchsorted(TIERS, frequencies, "right"), len(batch)
    )
    for width, block_docs in _group_by_width(insert_counts):
        entry_indices = concat_ranges(starts[block_docs], sizes[block_docs])
        codes = entries[entry_indices] & 0xFFFFFFFF
        doc_frequencies = np.bincount(codes)
        int_columns = {
            "lengths": lengths[block_docs],
            "sizes": sizes[block_docs],
            "holders": doc_frequencies[doc_frequencies > 0],
            "codes": np.cumsum(doc_frequencies > 0)[codes] - 1,
            "frequencies": frequencies[entry_indices],
        }
        list_columns = {
            "doc_ids": batch["doc_id"].take(block_docs),
            "terms": encoded_terms.dictionary.take(
                np.flatnonzero(doc_frequencies)
            ).cast(pa.string()),
            **{name: values.astype(np.int32) for name, values in int_columns.items()},
        }
        bitmaps = _bitmaps(
            width, sizes[block_docs], probes, codes, frequencies[entry_indices]
        )
        row = {
            name: to_list_array(values, [0, len(values)])
            for name, values in list_columns.items()
        }
        yield pa.record_batch(row | {"bitmaps": [bitmaps.tobytes()]})


def _split_into_terms(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise texts the same way as `documents.terms`. Return the flattened terms and the term count of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(column))
    in_term = _IS_TERM_BYTE.take(data)
    after_delimiter = np.append(True, ~in_term)
    after_delimiter[offsets] = True
    is_term_start = in_term & after_delimiter[:-1]
    term_bytes = data[in_term]
    term_offsets = np.append(np.flatnonzero(is_term_start[in_term]), len(term_bytes))
    return to_binary_array(term_bytes, term_offsets), np.diff(
        np.searchsorted(np.flatnonzero(is_term_start), offsets)
    )


def _group_by_width(insert_counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (signature width in bits, document indices) for each block. Widths are powers of two."""
    non_empty_docs = np.flatnonzero(insert_counts)
    exponents = np.ceil(
        np.log2(insert_counts[non_empty_docs] * _BITS_PER_ENTRY)
    ).astype(int)
    for exponent in np.unique(exponents).tolist():
        same_width_docs = non_empty_docs[exponents == exponent]
        for start in range(0, len(same_width_docs), _BLOCK_DOCUMENTS):
            yield 1 << exponent, same_width_docs[start : start + _BLOCK_DOCUMENTS]


def _bitmaps(
    width: int,
    sizes: np.ndarray,
    probes: np.ndarray,
    codes: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    bits = np.zeros((width, len(sizes)), bool)
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    for threshold, tier_probes in zip(TIERS, probes):
        meets_threshold = counts >= threshold
        bits[
            tier_probes.take(codes[meets_threshold], axis=1) & (width - 1),
            doc_indices[meets_threshold],
        ] = True
    return np.packbits(bits, axis=1)
