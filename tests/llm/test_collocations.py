"""Test phrase mining against SQL and a brute-force Python reference."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from erario.llm import collocations, plain_sql, queries
from erario.llm.collocations import frequent_phrases, mine_collocations
from tests.llm.corpus import documents, huge_text, edge_case_documents, run_sql
from tests.support import assert_same_rows, make_df, records, rows_of


def count_phrases(rows: list[tuple]) -> Counter:
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n\v\f\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            phrases = (
                words[start : start + size]
                for size in range(1, 6)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *phrase) for phrase in phrases
            )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int, absorbing_percent: int = 100
) -> list[tuple]:
    counts = count_phrases(rows)
    word_totals = Counter()
    scored = []
    for (lang, *words), count in counts.items():
        word_totals[lang] += count * (len(words) == 1)
    frequent = {
        (lang, " ".join(words)): n
        for (lang, *words), n in counts.items()
        if n >= min_count and len(words) > 1
    }
    for (lang, phrase), freq in frequent.items():
        words, total = phrase.split(" "), word_totals[lang]
        others = (
            (text, n)
            for (other_lang, text), n in frequent.items()
            if other_lang == lang and text != phrase
        )
        superphrase_counts = (n for text, n in others if f" {phrase} " in f" {text} ")
        if not any(100 * n >= absorbing_percent * freq for n in superphrase_counts):
            split_counts = (
                (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in range(1, len(words))
            )
            left, right = min(
                split_counts,
                key=lambda split: 1000 * freq * total // (split[0] * split[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total,
                    1000 * freq * total // (left * right),
                )
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    ranked = (
        enumerate([row for row in scored if row[0] == lang][:top_k], 1)
        for lang in word_totals
    )
    return [
        (row[0], rank, *row[1:])
        for lang_ranking in ranked
        for rank, row in lang_ranking
    ]


def small_vocabulary_rows() -> list[tuple]:
    """Generate rows from a small vocabulary to produce long frequent phrases, ties, overlaps and nested phrases."""
    rng = Random(1)
    fragments = [
        "a ",
        "A ",
        "b\t",
        "É ",
        "é ",
        "😀 ",
        "￿ ",
        "new york city hall west wing ",
        "x\xa0y ",
        ". ",
        "\n",
    ]
    texts = ("".join(rng.choices(fragments, k=200)) for _ in range(60))
    rows = [
        (n, text, rng.choice(["en", "und", None, ""])) for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *[(None, "la la la la la la la", "fr")] * 9,
        (7, "p q, r s, " * 20, "fr"),
        (8, None, "de"),
    ]


def test_sample_matches_sql(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in records(sample_dir, "documents")
    ]
    expected = rows_of(run_sql(plain_sql.COLLOCATIONS, rows))
    assert expected
    assert_same_rows(queries.collocations(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("hot_groups", "top", "percent"), [(250_000, 2000, 100), (7, 25, 70)]
)
def test_matches_reference_regardless_of_broadcast_limit(
    spark, monkeypatch, hot_groups, top, percent
):
    monkeypatch.setattr(collocations, "_HOT_GROUPS", hot_groups)
    docs = make_df(
        spark, "doc_id long, text string, lang string", *small_vocabulary_rows()
    ).repartition(3)
    actual = mine_collocations(
        docs, min_count=8, per_language=top, absorbing_percent=percent
    )
    assert_same_rows(
        actual, reference_collocations(small_vocabulary_rows(), 8, top, percent)
    )


def test_handles_edge_cases_huge_text_and_frequent_long_word(spark):
    rows = [*edge_case_documents(), (1, huge_text()), (2, f"{'w' * 999} z " * 3)]
    counts = count_phrases([(*row, None) for row in rows])
    expected = [
        (lang, " ".join(words), count)
        for (lang, *words), count in counts.items()
        if count >= 2
    ]
    assert_same_rows(
        frequent_phrases(documents(spark, rows), min_count=2).select(
            "lang", "phrase", "count"
        ),
        expected,
    )


def test_phrase_ids_are_unique_and_resolve_prefix_and_suffix(spark):
    docs = documents(
        spark,
        [(None, "a b c. x"), (1, "a b c y a b"), (1, "a b c"), (2, None), (3, "")],
    )
    phrases = frequent_phrases(docs, min_count=2).collect()
    by_id = {row.id: row.phrase for row in phrases} | {None: None}
    assert len(by_id) == len(phrases) + 1
    assert {
        row.phrase: (by_id[row.prefix], by_id[row.suffix], row["count"])
        for row in phrases
    } == {
        "a": (None, None, 4),
        "b": (None, None, 4),
        "c": (None, None, 3),
        "a b": ("a", "b", 4),
        "b c": ("b", "c", 3),
        "a b c": ("a b", "b c", 3),
    }


def test_unshuffled_occurrences_are_not_sorted(spark, monkeypatch):
    plans, map_batches = [], collocations.map_batches

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return map_batches(df, *args)

    monkeypatch.setattr(collocations, "map_batches", capture_plan)
    frequent_phrases(documents(spark, [(1, "a b a b")]), min_count=2, max_words=2)
    assert plans and not any("Sort" in plan for plan in plans)


@pytest.mark.parametrize("n_ids", [320, 185_000, 2**31 - 1])
def test_pair_counts_are_exact_with_one_batched_shuffle(spark, monkeypatch, n_ids):
    rng = Random(2)
    outputs = []
    map_batches = collocations.map_batches
    chains = [
        rng.choices(range(n_ids - 300, n_ids), k=rng.randint(2, 40))
        for _ in range(2000)
    ] + [[0] * 9000]
    expected = Counter(pair for chain in chains for pair in pairwise(chain))
    monkeypatch.setattr(
        collocations,
        "map_batches",
        lambda *args: outputs.append(map_batches(*args)) or outputs[-1],
    )
    counts = collocations._count_groups(
        make_df(spark, "chain array<int>", *zip(chains)), n_ids
    )
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert outputs[0].count() < len(expected) / 10
    assert_same_rows(counts, [(*pair, count) for pair, count in expected.items()])


def test_batches_are_coalesced_up_to_byte_limit(monkeypatch):
    batches = [pa.record_batch({"chain": [[n, n + 1]]}) for n in range(7)]
    monkeypatch.setattr(collocations, "_COUNTED_BYTES", 3 * batches[0].nbytes)
    coalesced = list(collocations._coalesce_batches(iter(batches)))
    assert list(map(len, coalesced)) == [3, 3, 1] and pa.concat_batches(
        coalesced
    ) == pa.concat_batches(batches)


def test_scores_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    freq = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 1
    total = 21 * 10**12 + 31
    schema = "id long, prefix long, suffix long, lang string, phrase string, count long, total long, "
    row = (3, 1, 2, "en", "a b", freq, total, [left], [right])
    phrases_df = make_df(spark, schema + "heads array<long>, tails array<long>", row)
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: phrases_df)
    assert rows_of(mine_collocations(documents(spark, [])).select("score")) == [
        (1000 * freq * total // (left * right),)
    ]


def test_empty_table(spark):
    assert mine_collocations(documents(spark, [])).isEmpty()
