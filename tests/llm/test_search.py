"""Tests for BM25 ranked search against SQL and brute-force Python reference implementations."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from erario.llm import plain_sql, queries, search, signatures
from erario.llm.search import Bm25, QueryBlockSearcher, search_documents, search_index
from erario.llm.signatures import IndexBlock, build_signature_index
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    run_sql,
    sample_documents,
)
from tests.support import assert_same_rows, records, rows_of


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_search(
    rows: list[tuple], items: list[tuple], top_k: int, k1: int = 12, b: int = 25
) -> list[tuple]:
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in rows
        if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    total_length = sum(n for *_, n in doc_stats)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_stats) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    results = []
    for item_id, text in items:
        query_terms, scores = count_terms(text), []
        for doc_id, terms, doc_length in doc_stats:
            norm = k1 * (100 - b + b * doc_length * len(doc_stats) // total_length)
            term_matches = (
                (query_terms[term] * idf[term], terms[term])
                for term in query_terms.keys() & terms.keys()
            )
            scores.append(
                (
                    doc_id,
                    sum(
                        weight * (10**9 * tf // (1000 * tf + norm))
                        for weight, tf in term_matches
                    ),
                )
            )
        ranked = sorted(
            (row for row in scores if row[1]),
            key=lambda row: (-row[1], row[0] is None, row[0] or 0),
        )
        results += [(item_id, rank, *row) for rank, row in enumerate(ranked[:top_k], 1)]
    return results


def make_items_df(spark, items: list[tuple]):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def build_blocks(texts: list[str]) -> list[IndexBlock]:
    return list(
        map(
            IndexBlock,
            signatures._build_blocks(
                pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
            ),
        )
    )


def test_sample_matches_sql(spark, sample_dir):
    items = [tuple(row.values()) for row in records(sample_dir, "benchmark")]
    expected = run_sql(plain_sql.BEST_MATCHES, sample_documents(sample_dir), items)
    assert_same_rows(queries.best_matches(spark, sample_dir), rows_of(expected))


def test_edge_cases_duplicates_and_large_texts_match_reference(spark):
    duplicate_text = generate_text(0, 30)
    rows = [
        (300 - n, duplicate_text if n % 3 == 0 else generate_text(n, n, 300))
        for n in range(200)
    ]
    rows += [
        *edge_case_documents(),
        (None, duplicate_text),
        (1000, huge_text()),
        (1001, "É K_k"),
    ]
    items = [
        *edge_case_documents(),
        (1, duplicate_text),
        (2, "nowhere"),
        (3, huge_text()),
        (4, "É, É: K"),
    ]
    result_df = search_documents(
        documents(spark, rows).repartition(5), make_items_df(spark, items)
    )
    assert_same_rows(result_df, reference_search(rows, items, 20))


@pytest.mark.parametrize(("top", "k1", "b"), [(3, 20, 100), (1500, 0, 0)])
def test_saved_index_supports_multiple_query_blocks(spark, tmp_path, top, k1, b):
    rows = [(n, generate_text(n, 40, 200)) for n in range(700)]
    items = [(n, generate_text(-n, 6, 300)) for n in range(12)]
    build_signature_index(documents(spark, rows).coalesce(1)).write.parquet(
        str(tmp_path / "index")
    )
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")),
        make_items_df(spark, items),
        top,
        Bm25(k1, b),
        500,
    )
    assert_same_rows(result_df, reference_search(rows, items, top, k1, b))


def test_large_index_has_bounded_row_group_size(spark, monkeypatch):
    row_group_sizes = []

    def search_index_spy(index_df, *args):
        for metadata in (
            pq.read_metadata(uri.removeprefix("file://"))
            for uri in index_df.inputFiles()
        ):
            row_group_sizes.extend(
                metadata.row_group(n).total_byte_size
                for n in range(metadata.num_row_groups)
            )
        return search_index(index_df, *args)

    monkeypatch.setattr(search, "search_index", search_index_spy)
    text_expr = "array_join(transform(sequence(1, 200), n -> concat('w', id, 'x', n)), ' ') AS text"
    docs_df = spark.range(15_000, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    result_df = search_documents(
        docs_df, make_items_df(spark, [(1, "w0x1 w14999x200")])
    )
    assert_same_rows(result_df.select("rank", "doc_id"), [(1, 0), (2, 14_999)])
    assert sum(row_group_sizes) > 32 << 20 and max(row_group_sizes) < 16 << 20


def test_signatures_have_no_false_negatives_and_few_false_positives():
    texts = [generate_text(n, 1 + n, 400) for n in range(300)]
    vocabulary = sorted(count_terms(" ".join(texts)))
    false_positive_flags = []
    for block in build_blocks(texts):
        counts = [count_terms(texts[doc_id]) for doc_id in block.doc_ids.to_pylist()]
        term_freqs = np.array(
            [[terms[term] for terms in counts] for term in vocabulary]
        )
        tier_masks = block.may_reach(signatures.compute_probes(pa.array(vocabulary)))
        assert all(
            mask[term_freqs >= min_freq].all()
            for min_freq, mask in zip(signatures.TIERS, tier_masks)
        )
        false_positive_flags += tier_masks[0][term_freqs == 0].tolist()
    assert np.mean(false_positive_flags) < 0.03


def test_score_upper_bounds_hold_and_prune_most_documents(monkeypatch):
    monkeypatch.setattr(search, "_CELLS", 1000)
    texts = [generate_text(n, 20 + n % 200, 2000) for n in range(2000)]
    query_terms = generate_text(-1, 12, 2000).split()
    corpus_stats = (len(texts), sum(len(text.split()) for text in texts))
    bm25 = Bm25()
    searcher = QueryBlockSearcher(
        pa.table({"query": [5] * 12, "term": query_terms, "weight": [1] * 12}),
        10,
        bm25,
        *corpus_stats,
    )
    for block in build_blocks(texts):
        norms = bm25.norms(block.lengths, *corpus_stats)
        term_freqs = np.array(
            [
                [texts[n].split().count(term) for n in block.doc_ids.to_pylist()]
                for term in query_terms
            ]
        )
        assert (
            searcher.upper_bounds(block, norms)
            >= bm25.saturated(term_freqs, norms).sum(axis=0)
        ).all()
        searcher.visit(block)
    assert len(searcher.result()) == 10 and searcher.rescored < len(texts) / 5


def test_empty_tables(spark):
    assert search_documents(
        documents(spark, []), make_items_df(spark, [(1, "a")])
    ).isEmpty()
    assert search_documents(
        documents(spark, [(1, "a")]), make_items_df(spark, [])
    ).isEmpty()
