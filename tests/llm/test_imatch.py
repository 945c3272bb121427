"""Test the invariances of I-Match fingerprints and how well they separate near-duplicates from unrelated texts."""

import math
from collections import Counter
from statistics import mean

from pyspark.sql.functions import xxhash64
from xxhash import xxh64_digest

from erario.llm import imatch
from erario.llm.imatch import (
    SUBSETS,
    _subset_ranges,
    format_signatures,
    build_lexicon,
    fingerprint_documents,
    likeness,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    huge_text,
    edge_case_documents,
    generate_text,
    word,
)
from tests.support import assert_same_rows, make_df, rows_of


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark):
    rows = [
        (n, f"The {generate_text(n, 30, vocabulary=400)}, THE end.") for n in range(100)
    ]
    doc_freqs = Counter(
        term
        for _, text in rows
        for term in set(text.lower().replace(",", "").rstrip(".").split())
    )
    terms = make_df(
        spark,
        "term string",
        *((term,) for term, count in doc_freqs.items() if 5 <= count <= 9),
    )
    lexicon = build_lexicon(
        documents(spark, rows), (math.log(100 / 9.5), math.log(100 / 4.5))
    )
    assert_same_rows(lexicon, rows_of(terms.select(xxhash64("term"))))


def test_fingerprint_ignores_order_case_repeats_and_out_of_lexicon_terms(spark):
    lexicon = make_df(spark, "term string", *((term,) for term in "abcdefg")).select(
        xxhash64("term").alias("term")
    )
    texts = [
        "a b c d e f",
        "F, e; d c B a a unknown",
        "a b c d e g",
        "a one",
        "a other",
    ]
    signatures_df = fingerprint_documents(documents(spark, enumerate(texts)), lexicon)
    fingerprints = [
        text
        for _, text in rows_of(
            signatures_df.select("doc_id", format_signatures("signatures"))
        )
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


def test_signatures_match_iff_subset_terms_match(spark):
    def hash_terms(terms) -> set[int]:
        return {
            int.from_bytes(xxh64_digest(term.encode(), seed=42), signed=True)
            for term in terms
        }

    texts = [
        replace_random_words(generate_text(n % 10, 80, 600), n, n // 10)
        for n in range(100)
    ] + [huge_text()]
    lexicon_hashes = hash_terms(map(word, range(0, 600, 2)))
    lexicon = make_df(spark, "term long", *((term,) for term in lexicon_hashes))
    fingerprints = [
        row[1]
        for row in rows_of(
            fingerprint_documents(documents(spark, enumerate(texts)), lexicon)
        )
    ]
    term_sets = [hash_terms(text.split()) & lexicon_hashes for text in texts]
    for signatures, (low, high) in zip(
        zip(*fingerprints), _subset_ranges(SUBSETS), strict=True
    ):
        subsets = [
            frozenset(term for term in doc_terms if low < term < high)
            for doc_terms in term_sets
        ]
        assert (
            len(set(signatures))
            == len(set(subsets))
            == len(set(zip(signatures, subsets)))
        )
        assert list(map(bool, signatures)) == list(map(bool, subsets))


def test_similarity_tracks_term_overlap_at_any_text_length(spark):
    originals = [
        generate_text(n, (100, 400, 1600)[n % 3], vocabulary=40_000) for n in range(150)
    ]
    near_duplicates = [
        replace_random_words(text, n, len(text.split()) // 4)
        for n, text in enumerate(originals)
    ]
    docs = documents(spark, enumerate(originals + near_duplicates))
    fingerprints = dict(rows_of(fingerprint_documents(docs, build_lexicon(docs))))
    triples = (
        (fingerprints[n], fingerprints[n + 150], fingerprints[(n + 1) % 150])
        for n in range(150)
    )
    df = make_df(
        spark, "own array<long>, copy array<long>, other array<long>", *triples
    )
    exact, near, unrelated = zip(
        *rows_of(df.select(*(likeness("own", name).alias(name) for name in df.columns)))
    )
    assert set(exact) == {1} and 0.5 < mean(near) < 0.7 and mean(unrelated) < 0.03


def compute_similarities(
    spark, rows: list, pairs: list[tuple[int, int]]
) -> list[float]:
    docs = documents(spark, rows)
    fingerprints = dict(rows_of(fingerprint_documents(docs, build_lexicon(docs))))
    indexed_pairs = (
        (n, fingerprints[left], fingerprints[right])
        for n, (left, right) in enumerate(pairs)
    )
    df = make_df(spark, "n long, one array<long>, other array<long>", *indexed_pairs)
    return [
        score
        for _, score in rows_of(
            df.select("n", likeness("one", "other").alias("likeness"))
        )
    ]


def test_similarity_when_corpus_is_skewed_by_duplicates_of_one_text(spark):
    text, *others = (generate_text(n, 300, vocabulary=40_000) for n in range(301))
    exact_dups = [text] * 48 + [text.capitalize(), text.replace(" ", "  ", 1)]
    near_dups = [replace_random_words(text, n, 1 + n % 10) for n in range(100)]
    scores = compute_similarities(
        spark,
        list(enumerate(exact_dups + near_dups + others)),
        [(0, n) for n in range(450)],
    )
    assert (
        set(scores[:50]) == {1}
        and min(scores[50:150]) > 0.7
        and mean(scores[150:]) < 0.03
    )


def test_falls_back_to_common_terms_when_text_has_no_others(spark):
    text = generate_text(0, 60, vocabulary=1000)
    texts = [
        text,
        f" {text.upper()}",
        replace_random_words(text, 0, 2),
        generate_text(1, 60, vocabulary=1000),
    ]
    rows = list(
        enumerate(
            texts + [generate_text(n, 800, vocabulary=1000) for n in range(2, 100)]
        )
    )
    exact, near, unrelated = compute_similarities(spark, rows, [(0, 1), (0, 2), (0, 3)])
    assert exact == 1 and near > 0.7 and unrelated < 0.3


def test_edge_case_rows_get_a_unique_fingerprint_per_distinct_text(spark):
    docs = documents(spark, edge_case_documents())
    actual = rows_of(
        fingerprint_documents(docs, build_lexicon(docs), carry=["doc_id", "text"])
    )
    assert Counter(row[:2] for row in actual) == Counter(set(edge_case_documents()))
    assert {len(signatures) for *_, signatures in actual} == {SUBSETS}
    by_text = {(text or "", signatures) for _, text, signatures in actual}
    assert (
        len(by_text)
        == len({text for text, _ in by_text})
        == len({signatures for _, signatures in by_text})
    )


def test_semi_join_for_low_lexicon_coverage_is_pushed_below_upstream_join(spark):
    heads, tails = (
        spark.range(50).selectExpr("id AS doc_id", f"concat(' w', id) AS {n}")
        for n in ("head", "tail")
    )
    joined = heads.join(tails.hint("merge"), "doc_id")
    docs = joined.selectExpr(
        "doc_id", "concat(if(doc_id = 7, '', 'a b c d e'), head, tail) AS text"
    )
    lexicon = make_df(spark, "term string", *zip("abcde")).select(xxhash64("term"))
    plan = (
        fingerprint_documents(docs, lexicon, subsets=4)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "Join LeftSemi" in plan.partition("Join Inner")[2]


def test_null_and_duplicate_ids_get_same_fingerprints_without_broadcast(
    spark, monkeypatch
):
    rows = [
        (None, "x y"),
        (None, "a b c d e"),
        (1, "x y"),
        (1, "x y"),
        (1, "z"),
        (1, "a b c d e"),
        (2, None),
        (3, ""),
    ]
    lexicon = make_df(spark, "term string", *zip("abcde")).select(xxhash64("term"))
    broadcast_result = rows_of(
        fingerprint_documents(documents(spark, rows), lexicon, subsets=4)
    )
    monkeypatch.setattr(imatch, "BROADCAST_KEYS", 0)
    assert (
        rows_of(fingerprint_documents(documents(spark, rows), lexicon, subsets=4))
        == broadcast_result
    )
    assert len(broadcast_result) == len(set(rows)) and all(
        signatures[0] for _, signatures in broadcast_result
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert fingerprint_documents(empty_df, build_lexicon(empty_df)).isEmpty()
