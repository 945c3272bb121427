"""Tests for both tokenizers against the SentencePiece and Hugging Face libraries, using the same model files."""

from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from erario.llm import queries, tokens
from erario.llm.arrays import to_list_array
from erario.llm.piece_boundaries import BoundaryFinder
from erario.llm.sentence_pieces import (
    PIECE_BPE,
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from erario.llm.tokens import BYTE_BPE, ByteTokenizer
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    sample_documents,
    read_tokenizer_file,
)
from tests.support import assert_same_rows, make_df, rows_of

FRAGMENTS = [
    " ",
    "  ",
    " " * 140,
    "\n",
    " ",
    " ",
    "\x85",
    "▁",
    "the",
    "'s",
    ".",
    "12",
    "an" * 70,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
    min_size=1,
    max_size=5,
)
RUNS = st.lists(
    st.tuples(
        st.sampled_from(["a", "ab", "the", "in", "=", "-", " "]), st.integers(1, 400)
    ),
    max_size=6,
)


@cache
def piece_tools() -> tuple[SentencePieceProcessor, PieceEncoder, PieceDecoder]:
    model = read_tokenizer_file(PIECE_BPE)
    return (
        SentencePieceProcessor(model_proto=model),
        PieceEncoder(model),
        PieceDecoder(model),
    )


@cache
def byte_tools() -> tuple[Tokenizer, ByteTokenizer]:
    return Tokenizer.from_buffer(read_tokenizer_file(BYTE_BPE)), ByteTokenizer(
        read_tokenizer_file(BYTE_BPE)
    )


@settings(deadline=None, max_examples=300)
@given(TEXTS, st.booleans(), st.booleans())
def test_encoding_matches_sentencepiece(texts, add_bos, add_eos):
    reference, encoder, _ = piece_tools()
    assert encoder.encode(
        pa.array(texts), add_bos, add_eos
    ).to_pylist() == reference.encode(texts, add_bos=add_bos, add_eos=add_eos)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 2, 28705])
        ),
        min_size=1,
    )
)
@example([[197, 1, 131]])
@example([[], [1], [28705, 197, 131, 2, 197]])
def test_decoding_arbitrary_ids_matches_sentencepiece(id_lists):
    reference, _, decoder = piece_tools()
    assert decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in id_lists
    ]


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_per_word_byte_bpe_matches_full_text_encoding(texts):
    reference, tokenizer = byte_tools()
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(*tokenizer.encode(pa.array(texts))).to_pylist() == expected


def test_encoding_texts_without_spaces_matches_sentencepiece():
    reference, encoder, _ = piece_tools()
    texts = [
        "我们在这里测试没有空格的文本。" * 300,
        "ひらがなとカタカナのテスト" * 300,
        sha256().hexdigest() * 99,
    ]
    assert encoder.encode(
        pa.array(texts), False, False
    ).to_pylist() == reference.encode(texts)


@settings(deadline=None, max_examples=60)
@given(RUNS)
def test_encoding_repeated_symbols_matches_sentencepiece(runs):
    reference, encoder, _ = piece_tools()
    texts = ["".join(fragment * count for fragment, count in runs)]
    assert encoder.encode(
        pa.array(texts), False, False
    ).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize(
    "word",
    ["x" + "a" * 30_000, "x" + " " * 30_000, "internationalisation" * 1500],
    ids=["letter", "space", "phrase"],
)
def test_long_word_is_chunked_before_bpe_merges(monkeypatch, word):
    (reference, encoder, _), original_merge, max_chunk_lengths = (
        piece_tools(),
        PieceEncoder._merge_in_rounds,
        [],
    )

    def merge_spy(encoder, symbols, offsets):
        max_chunk_lengths.append(np.diff(offsets).max())
        return original_merge(encoder, symbols, offsets)

    monkeypatch.setattr(PieceEncoder, "_merge_in_rounds", merge_spy)
    assert encoder.encode(
        pa.array([word]), False, False
    ).to_pylist() == reference.encode([word])
    assert max(max_chunk_lengths) <= 256 and len(max_chunk_lengths) <= 40


@pytest.mark.parametrize("length", [100, 101])
def test_windows_expand_until_boundaries_are_verified(length):
    def find_right_aligned_pair_boundaries(_, offsets):
        return np.unique(
            np.concatenate(
                [
                    offsets,
                    *(np.arange(end, start, -2) for start, end in pairwise(offsets)),
                ]
            )
        )

    symbols = np.arange(length, dtype=np.int32)
    offsets = np.array([0, length])
    boundaries = BoundaryFinder(
        symbols, offsets, 2, find_right_aligned_pair_boundaries
    ).find()
    assert (
        np.isin(boundaries, find_right_aligned_pair_boundaries(symbols, offsets)).all()
        and np.diff(boundaries).max() <= 9
    )


def test_encoding_is_correct_when_word_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    reference = byte_tools()[0]
    tokenizer = ByteTokenizer(read_tokenizer_file(BYTE_BPE))
    for text in (generate_text(seed, 100, vocabulary=200) for seed in range(6)):
        assert (
            tokenizer.encode(pa.array([text]))[0].tolist() == reference.encode(text).ids
        )


def test_sample_round_trip_matches_sentencepiece(spark, sample_dir):
    reference, expected = piece_tools()[0], []
    for doc_id, text in sample_documents(sample_dir):
        ids = reference.encode(text, add_eos=True)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.piece_round_trip(spark, sample_dir), expected)


def test_edge_case_round_trip_matches_sentencepiece(spark):
    reference = piece_tools()[0]
    rows = [*edge_case_documents(), (1, huge_text())]
    encoded_rows = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    decoded_df = decode_pieces(encode_pieces(documents(spark, rows)))
    assert_same_rows(
        decoded_df,
        [(doc_id, ids, reference.decode(ids)) for doc_id, ids in encoded_rows],
    )
    assert rows_of(
        decode_pieces(make_df(spark, "doc_id long, ids array<int>", (1, None)))
    ) == [(1, None, "")]


def test_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="vocabulary"):
        piece_tools()[2].decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).isEmpty()
