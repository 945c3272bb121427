"""Sequence packing under three simultaneous limits: tokens, segments and loss tokens.

Chunks are hash-partitioned into pools of bounded size, so each pool is a representative sample of chunk lengths. Within
a pool, sequences are filled one at a time using the dot-product heuristic: among the chunks that still fit, pick the
one whose demand vector has the largest dot product with the remaining capacity (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for vector bin packing", 2011).
"""

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from erario.llm.arrays import to_binary_array, concat_ranges, slice_batches
from erario.llm.documents import document_id, row_struct, text_or_empty
from erario.llm.tokens import (
    BYTE_BPE,
    TOKENIZER_SLICE_BYTES,
    broadcast_vocabulary,
    byte_tokenizer,
)
from erario.operators.combine import broadcast_if_small
from erario.session import stored
from erario.workers import Batches, map_batches, distribute_library

POOL_SIZE = 4096
CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1")


def tokenize_and_chunk(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_col: str | None = None,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row and split it into chunks that fit in a sequence. An empty text yields one chunk with `eos_id`.

    An example consists of the tokens of `prompt_col` (if given), the tokens of `text`, and `eos_id`. Prompt tokens are
    excluded from the loss, so a chunk's `loss_tokens` are its trailing tokens. `ids` holds little-endian uint32 values.
    """
    vocabulary_bc = broadcast_vocabulary(docs.sparkSession, tokenizer_path, BYTE_BPE)

    def chunk_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", TOKENIZER_SLICE_BYTES):
            interleaved_indices = np.arange(2 * len(batch)).reshape(2, -1).T.ravel()
            parts = pa.concat_arrays([batch["prompt"], batch["text"]]).take(
                interleaved_indices
            )
            ids, offsets = byte_tokenizer(vocabulary_bc.value).encode(parts)
            ids = np.insert(ids, offsets[2::2], eos_id).astype("<u4")
            yield _chunk_examples(
                batch["doc_id"],
                ids,
                np.diff(offsets[::2]) + 1,
                np.diff(offsets)[::2],
                limits,
            )

    prompt = coalesce(docs[prompt_col], lit("")) if prompt_col else lit("")
    return map_batches(
        docs.select(document_id(), prompt.alias("prompt"), text_or_empty()),
        chunk_batches,
        CHUNK_SCHEMA,
    )


def pack_chunks(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on its `length` and `loss_tokens`.

    Other columns are passed through. Sequence ids are unique but not consecutive. The result is independent of input
    order unless a chunk is duplicated more than `pool_size` times.
    """
    chunks = chunks.drop("sequence_id", "offset")
    row_hash = xxhash64(row_struct(chunks)).alias("lot")
    rows = stored(
        chunks.select(
            row_struct(chunks), row_hash, monotonically_increasing_id().alias("number")
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("lot")
        pool_rows = pool["row"].combine_chunks()
        tokens, loss_tokens = (
            pool_rows.field(name).to_numpy() for name in ("length", "loss_tokens")
        )
        sequences, offsets = fill_sequences(tokens, loss_tokens, limits)
        return pa.table(
            {
                "row": pool_rows,
                "sequence_id": pool["pool"].to_numpy() << 32 | sequences,
                "offset": offsets,
            }
        )

    distribute_library(chunks.sparkSession)
    schema = (
        StructType([rows.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = (
        _assign_pools(rows, pool_size).groupBy("pool").applyInArrow(pack_pool, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Build each sequence's `ids` and ordered `segments`, padding to the limit unless the length is a power of two."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct(segment, "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        limits.tokens
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("parts.segment").alias("segments"),
    )


def fill_sequences(
    tokens: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk in a pool. Chunks with equal demand are scored as one group.

    Ties on the dot product are broken by fewest tokens, then by fewest loss tokens, then by
    input order.
    """
    capacity = np.array(astuple(limits))
    demands, group_ids, pending = np.unique(
        [tokens, np.ones_like(tokens), loss_tokens],
        axis=1,
        return_inverse=True,
        return_counts=True,
    )
    if (demands.T > capacity).any():
        raise ValueError(f"A piece does not fit {limits}; cut it for the same limits")
    order = np.argsort(group_ids, kind="stable")
    ends = np.cumsum(pending)
    weights = demands / capacity[:, None] ** 2
    sequences, offsets = np.empty((2, len(tokens)), np.int64)
    sequence, free_capacity = 0, capacity
    for _ in range(len(tokens)):
        fits = (pending > 0) & (demands <= free_capacity[:, None]).all(axis=0)
        if not fits.any():
            sequence = sequence + 1
            free_capacity = capacity
            fits = pending > 0
        group = np.argmax((free_capacity @ weights) * fits)
        chunk_index = order[ends[group] - pending[group]]
        sequences[chunk_index], offsets[chunk_index] = (
            sequence,
            limits.tokens - free_capacity[0],
        )
        free_capacity, pending[group] = (
            free_capacity - demands[:, group],
            pending[group] - 1,
        )
    return sequences, offsets


def _chunk_examples(
    doc_ids: pa.Array,
    ids: np.ndarray,
    sizes: np.ndarray,
    prompt_sizes: np.ndarray,
    limits: SequenceLimits,
) -> pa.RecordBatch:
    """Split oversized examples into fixed-size chunks. The first `prompt_sizes` tokens are excluded from the loss."""
    fits = (sizes <= limits.tokens) & (sizes - prompt_sizes <= limits.loss_tokens)
    strides = np.where(fits, sizes, min(limits.tokens, limits.loss_tokens))
    chunk_counts = -(-sizes // strides)
    example_indices = np.repeat(np.arange(len(sizes)), chunk_counts)
    starts = concat_ranges(0, chunk_counts) * strides[example_indices]
    lengths = np.minimum(strides[example_indices], sizes[example_indices] - starts)
    columns = {
        "doc_id": doc_ids.take(example_indices),
        "start": starts,
        "length": lengths,
        "loss_tokens": np.clip(
            starts + lengths - prompt_sizes[example_indices], 0, lengths
        ),
        "doc_tokens": sizes[example_indices],
        "ids": to_binary_array(ids, 4 * np.append(0, np.cumsum(lengths))),
    }
    return pa.record_batch(columns)


def _assign_pools(rows: DataFrame, pool_size: int) -> DataFrame:
    """Assign rows to pools by hash. Duplicate chunks share a hash, so skewed pools are redistributed by row id."""
    num_pools = max(math.ceil(rows.count() / pool_size), 1)
    assigned = rows.withColumn("pool", pmod("lot", lit(num_pools)))
    skewed_pools = stored(
        assigned.groupBy("pool").count().filter(col("count") > 2 * pool_size)
    )
    fallback_pool = pmod(xxhash64("number"), lit(num_pools))
    joined = assigned.join(broadcast_if_small(skewed_pools), "pool", "left")
    return joined.select(
        "row",
        "lot",
        when(isnull("count"), col("pool")).otherwise(fallback_pool).alias("pool"),
    )
