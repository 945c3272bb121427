"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from erario.llm import jaccard_join, plain_sql, queries
from erario.llm.jaccard_join import (
    drop_near_duplicates,
    meets_threshold,
    find_similar_groups,
    find_similar_pairs,
)
from erario.llm.shingles import shingle_sets
from tests.llm.corpus import (
    documents,
    replace_random_words,
    huge_text,
    edge_case_documents,
    generate_text,
    run_sql,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def reference_jaccard_join(rows: list, words: int, percent: int) -> list[tuple]:
    sets = [shingles(text, words) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= percent * len(
            sets[left] | sets[right]
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    component_ids = [
        min((rows[n][0] for n in group if rows[n][0] is not None), default=None)
        for group in groups
    ]
    return [
        (rows[n][0], len(sets[n]), component_ids[n], len(groups[n]))
        for n in range(len(rows))
    ]


@given(st.lists(st.text("aAbÉé \n \x00", max_size=20), min_size=1), st.integers(1, 4))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, words):
    hashed = shingle_sets(pa.array(texts), words)
    expected = [shingles(text, words) for text in texts]
    assert [len(shingle_set) for shingle_set in hashed] == [
        len(shingle_set) for shingle_set in expected
    ]
    assert len(np.unique(np.concatenate(hashed))) == len(set().union(*expected))


@given(
    st.sets(st.integers(0, 30), min_size=1),
    st.sets(st.integers(0, 30), max_size=6),
    st.integers(1, 10),
)
def test_threshold_check_matches_exact_jaccard(left, changes, threshold_tenths):
    right = left ^ changes or left
    expected = 10 * len(left & right) >= threshold_tenths * len(left | right)
    assert (
        meets_threshold(
            np.array(sorted(left)),
            np.array(sorted(right)),
            Fraction(threshold_tenths, 10),
        )
        == expected
    )


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(plain_sql.NEAR_DUPLICATES, sample_documents(sample_dir))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), rows_of(expected))


def test_tiled_join_finds_edges_between_non_leaders(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE", 7)
    rows = [
        (n, generate_text(n, 4 + n % 7, vocabulary=22)) for n in range(260)
    ] + edge_case_documents()
    expected = reference_jaccard_join(rows, words=1, percent=60)
    assert 30 < len({row[2] for row in expected}) < 200
    assert_same_rows(
        find_similar_groups(documents(spark, rows), words=1, threshold=0.6), expected
    )


def test_join_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = [(n, generate_text(n, 4 + n % 7, vocabulary=14)) for n in range(150)]
    sets = [shingles(text, 1) for _, text in rows]
    graph = find_similar_pairs(documents(spark, rows), 1, 0.6)
    keys = dict(rows_of(graph.members))
    similar = (
        (a, b)
        for a, b in combinations(keys, 2)
        if 10 * len(sets[a] & sets[b]) >= 6 * len(sets[a] | sets[b])
    )
    assert_same_rows(
        graph.pairs,
        {tuple(sorted((keys[a], keys[b]))) for a, b in similar if sets[a] != sets[b]},
    )


def test_deduplicates_large_cluster_without_generating_all_pairs(spark, monkeypatch):
    candidate_pairs = []
    verify = jaccard_join._verified

    def capture_pairs(pairs, *args):
        candidate_pairs.extend(rows_of(pairs))
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", capture_pairs)
    rows = [
        (n, replace_random_words(generate_text(0, 200), n, n % 3)) for n in range(300)
    ] + edge_case_documents()
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(n,) for n in (0, 900, 901, 902, 903, 903, None, -7, 904, 905)],
    )
    assert deduped_df.columns == docs.columns and set(rows_of(deduped_df)) <= set(
        rows_of(docs)
    )
    assert len(set(candidate_pairs)) == len(candidate_pairs) < 4 * len(rows)


def test_texts_sharing_only_a_template_are_not_joined(spark, monkeypatch):
    join_sizes = []
    original = jaccard_join._candidates
    monkeypatch.setattr(
        jaccard_join,
        "_candidates",
        lambda df, threshold: join_sizes.append(df.count()) or original(df, threshold),
    )
    rows = [
        (n, f"{generate_text(0, 188)} {generate_text(n, 14)}") for n in range(1, 501)
    ]
    rows += [(600, huge_text()), (601, replace_random_words(huge_text(), 0, 50))]
    groups_df = find_similar_groups(documents(spark, rows), words=3, threshold=0.9)
    assert rows_of(
        groups_df.filter("doc_id != component_id").select("doc_id", "component_id")
    ) == [(601, 600)]
    prefix_entries = groups_df.selectExpr("sum(n_shingles div 10 + 1)").first()[0]
    assert sum(join_sizes) < 2 * prefix_entries


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_groups(documents(spark, []), threshold=0)
