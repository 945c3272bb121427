"""Tests for suffix ranking against a naive sort, and substring deduplication against sliding-window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

from pyspark.sql.functions import spark_partition_id

from erario.llm import queries
from erario.llm.substring_dedup import remove_repeated_substrings
from erario.llm.suffix_array import suffix_ranks
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, make_df, rows_of


def reference_substring_dedup(rows: list, min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[n : n + min_bytes])
        for text in texts
        for n in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[n : n + min_bytes])] > 1:
                duplicate_mask[n : n + min_bytes] = b"\1" * min_bytes
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], deduped_bytes)
        )
    return results


def test_suffix_ranks_match_naive_sort(spark):
    rng = Random(1)
    strings = ["banana", "a", "a" * 25, "ab" * 13, "banana"]
    strings += ["".join(rng.choices("ab", k=size)) for size in range(1, 27)]
    symbols = [
        (string_id, offset, symbol)
        for string_id, text in enumerate(strings)
        for offset, symbol in enumerate(text)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranks = rows_of(
            suffix_ranks(
                make_df(spark, "string long, place int, symbol string", *symbols),
                depth=27,
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_suffixes = sorted(
        strings[string_id][offset:] for string_id, offset, _ in symbols
    )
    assert len(ranks) == len(symbols)
    assert all(
        sorted_suffixes[rank] == strings[string_id][offset:]
        for string_id, offset, rank in ranks
    )


def test_sample_matches_reference(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_substring_dedup(
            sample_documents(data_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_removes_minimum_length_duplicates_across_small_blocks(spark):
    rng = Random(2)
    rows = [
        (n, "".join(rng.choices("abé", weights=(8, 8, 1), k=rng.randrange(300))))
        for n in range(60)
    ]
    rows += [
        (60, "z" * 20),
        (61, "y" * 21),
        (62, "uvw" * 40),
        (63, "0123456789"),
        (63, "0123456789"),
        *edge_case_documents(),
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_bytes=20, phrase_bytes=5, block_suffixes=50
    )
    assert_same_rows(result_df, reference_substring_dedup(rows, 20))


def test_duplicates_do_not_skew_partitions_and_large_text_is_not_truncated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(n, generate_text(n if n % 3 else 0, 40)) for n in range(900)] + [
        (900, huge_text()),
        (901, huge_text()[-300:]),
    ]
    result = (
        remove_repeated_substrings(documents(session, rows))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert max(Counter(result["task"].to_pylist()).values()) < 200
    assert_same_rows(result.drop("task"), reference_substring_dedup(rows, 200))


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
