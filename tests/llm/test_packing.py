"""Tests that sequence packing includes each token exactly once and respects the token, segment and loss-token limits."""

import math
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from erario.llm import queries
from erario.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    tokenize_and_chunk,
    fill_sequences,
    pack_chunks,
)
from erario.llm.tokens import BYTE_BPE
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    sample_documents,
    read_tokenizer_file,
)
from tests.support import make_df, rows_of


@cache
def package() -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer_file(BYTE_BPE))


def get_token_ids(text: str | None) -> list[int]:
    return package().encode(text or "", add_special_tokens=False).ids


def assert_valid_packing(layout: list[tuple], rows: list) -> float:
    """Assert that chunks match the documents and are contiguous in each sequence, then return the padding ratio."""
    expected = [
        (doc_id, start, len(chunk), crc32(chunk), len(ids))
        for doc_id, ids in (
            (doc_id, np.array([*get_token_ids(text), 0], "<u4"))
            for doc_id, text in rows
        )
        for start, chunk in (
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        )
    ]
    assert sorted((row[:5] for row in layout), key=str) == sorted(expected, key=str)
    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset, _ in sorted(
        layout, key=lambda row: row[6]
    ):
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        sequence_lengths[sequence_id] += length
    return 1 - sum(sequence_lengths.values()) / (1024 * len(sequence_lengths))


def test_sample_is_packed_with_under_one_percent_padding(spark, sample_dir):
    assert (
        assert_valid_packing(
            rows_of(queries.packed_documents(spark, sample_dir)),
            sample_documents(sample_dir),
        )
        < 0.01
    )


def test_packs_edge_case_documents(spark):
    rows = [*edge_case_documents(), (1, huge_text())]
    assert_valid_packing(rows_of(queries.packing_layout(documents(spark, rows))), rows)


@given(st.lists(st.tuples(st.integers(1, 20), st.integers(0, 8)), min_size=1))
def test_no_sequence_exceeds_a_limit(chunks):
    tokens, loss_tokens = np.array(chunks).T
    sequence_ids, _ = fill_sequences(tokens, loss_tokens, SequenceLimits(20, 3, 8))
    assert all(
        np.bincount(sequence_ids, usage).max() <= limit
        for usage, limit in ((tokens, 20), (None, 3), (loss_tokens, 8))
    )


@given(st.lists(st.tuples(st.integers(1, 16), st.integers(0, 8)), min_size=1))
@example([(5, 0), (1, 2), (1, 2)])
def test_placement_and_tie_breaking_match_greedy_reference(chunks):
    # These limits are powers of two, so the dot products are exact and rounding cannot affect ties.
    limits = (16, 4, 8)
    pending = {n: (size, 1, loss) for n, (size, loss) in enumerate(chunks)}
    placements = {}
    sequence_id = 0
    while pending:
        capacity = limits
        while candidates := [
            n for n, demand in pending.items() if all(map(int.__le__, demand, capacity))
        ]:
            weights = [
                remaining / limit**2 for remaining, limit in zip(capacity, limits)
            ]
            best = min(
                candidates,
                key=lambda n: (-math.sumprod(pending[n], weights), pending[n], n),
            )
            placements[best], capacity = (sequence_id, limits[0] - capacity[0]), tuple(
                map(int.__sub__, capacity, pending.pop(best))
            )
        sequence_id += 1
    assert (
        dict(
            enumerate(
                zip(*fill_sequences(*np.array(chunks).T, SequenceLimits(*limits)))
            )
        )
        == placements
    )


def test_complementary_chunks_share_a_sequence():
    sequence_ids, _ = fill_sequences(
        np.array([5, 5, 5, 5]), np.array([1, 1, 5, 5]), SequenceLimits(10, 4, 6)
    )
    assert sequence_ids.tolist() == [0, 1, 0, 1]


def test_instruction_data_round_trips_through_packed_sequences(spark):
    limits = SequenceLimits(tokens=100, segments=3, loss_tokens=40)
    rows = [
        (n, generate_text(n, n % 9) or None, generate_text(-n, n % 13))
        for n in range(120)
    ]
    chunks_df = tokenize_and_chunk(
        make_df(spark, "doc_id long, question string, text string", *rows),
        limits,
        "question",
    )
    chunks_by_doc = defaultdict(dict)
    loss_tokens_by_doc = defaultdict(int)
    for _, size, data, segments in rows_of(
        assemble_sequences(pack_chunks(chunks_df, limits, pool_size=50), limits, 7)
    ):
        ids = np.frombuffer(data, "<u4").tolist()
        assert ids[size:] == [7] * (0 if size.bit_count() == 1 else 100 - size)
        assert len(segments) <= 3 and sum(segment[2] for segment in segments) <= 40
        for offset, length, loss_tokens, doc_id, start in segments:
            chunks_by_doc[doc_id][start] = ids[offset : offset + length]
            loss_tokens_by_doc[doc_id] += loss_tokens
    for doc_id, question, answer in rows:
        assert [
            n for _, chunk in sorted(chunks_by_doc[doc_id].items()) for n in chunk
        ] == [*get_token_ids(question), *get_token_ids(answer), 0]
        assert loss_tokens_by_doc[doc_id] == len(get_token_ids(answer)) + 1


def test_packing_is_independent_of_partitioning_and_duplicates_do_not_skew_pools(spark):
    chunks_df = spark.range(600).selectExpr(
        "id", "id % 700 + 1 AS length", "0 AS loss_tokens"
    )
    assert rows_of(pack_chunks(chunks_df, pool_size=100)) == rows_of(
        pack_chunks(chunks_df.repartition(3), pool_size=100)
    )
    packed_duplicates_df = pack_chunks(
        chunks_df.selectExpr("9 AS length", "loss_tokens"), pool_size=100
    )
    pool_sizes_df = (
        packed_duplicates_df.selectExpr("sequence_id >> 32 AS pool")
        .groupBy("pool")
        .count()
    )
    assert max(count for _, count in rows_of(pool_sizes_df)) < 200


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="does not fit"):
        fill_sequences(np.array([11]), np.array([0]), SequenceLimits(tokens=10))


def test_empty_table(spark):
    assert queries.packing_layout(documents(spark, [])).isEmpty()
