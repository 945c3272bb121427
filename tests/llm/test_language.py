"""Tests for language identification on held-out documents and texts with no identifiable language."""

import math
from collections import Counter
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from erario.llm import language as languages
from erario.llm import queries
from erario.llm.language import (
    BUCKETS,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import documents, huge_text, edge_case_documents, word
from tests.support import assert_same_rows, make_df, records, rows_of

LABELLED_TEXTS = [
    ("the weather is fine and the children are playing with their friends", "en"),
    ("das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    ("погода хорошая и дети играют со своими друзьями", "ru"),
    ("words without a label", None),
    ("12345", "digits"),
    (None, "nothing"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_df(spark, "text string, lang string", *LABELLED_TEXTS)
    )


def test_held_out_accuracy(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in records(sample_dir, "documents")
    }
    predictions = rows_of(queries.languages(spark, sample_dir))
    assert [row[:2] for row in predictions] == [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(true_labels)
    ]
    assert (
        mean(
            language == true_labels[doc_id]
            for doc_id, held_out, language, _ in predictions
            if held_out
        )
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def count_feature_buckets(text: str | None) -> Counter:
    code_points = [
        ord(char.lower()) if char.isalpha() else 0 for char in f"  {text or ''}  "
    ]
    counts = Counter()
    for order, seed in enumerate(languages._ORDER_SEEDS, 1):
        for ngram, count in Counter(
            zip(*(code_points[offset:] for offset in range(order)))
        ).items():
            ngram_hash = sum(
                code * languages._CHARACTER_SEED**power
                for power, code in enumerate(reversed(ngram))
            )
            counts[ngram_hash * seed % 2**32 * BUCKETS >> 32] += count
    del counts[0]
    return counts


def reference_naive_bayes(training_rows: list[tuple], text: str) -> tuple[str, float]:
    log_joint = {}
    features = count_feature_buckets(text)
    for label in sorted(
        {
            label
            for sample, label in training_rows
            if label and count_feature_buckets(sample)
        }
    ):
        samples = [
            count_feature_buckets(sample)
            for sample, sample_label in training_rows
            if sample_label == label
        ]
        counts = sum(samples, Counter())
        total = counts.total() + 0.1 * (BUCKETS - 1)
        log_joint[label] = math.log(len(samples)) + sum(
            n * math.log((counts[bucket] + 0.1) / total)
            for bucket, n in features.items()
        )
    best_label = max(log_joint, key=log_joint.get)
    return best_label, 1 / sum(
        math.exp(value - log_joint[best_label]) for value in log_joint.values()
    )


def test_feature_probabilities_sum_to_one_per_language(model):
    (matrix,) = model.matrices()
    assert matrix.languages == ("de", "en", "ru")
    assert np.exp(matrix.log_probabilities[:, 1:]).sum(axis=1) == pytest.approx(
        [1, 1, 1], rel=1e-4
    )


@pytest.mark.parametrize("at_once", [2, 128])
def test_predictions_and_tie_breaking_match_full_text_naive_bayes(
    spark, monkeypatch, at_once
):
    monkeypatch.setattr(languages, "LANGUAGES_AT_ONCE", at_once)
    training_rows = [*LABELLED_TEXTS, ("und mehr", "de"), (LABELLED_TEXTS[0][0], "tie")]
    texts = [
        "THE FRIENDS",
        "die",
        "дети 123",
        "the children " * 100 + "die Kinder spielen " * 400,
        "e",
        huge_text(),
    ]
    model = train_language_model(
        make_df(spark, "text string, lang string", *training_rows)
    )
    predictions = rows_of(
        identify_languages(documents(spark, enumerate(texts)).coalesce(1), model)
    )
    assert [row[1] for row in predictions[:4]] == [
        "en",
        "de",
        "ru",
        "de",
    ] and predictions[0][2] == pytest.approx(0.5)
    for text, (_, label, score, _) in zip(texts, predictions, strict=True):
        expected_label, posterior = reference_naive_bayes(training_rows, text)
        assert (label, score) == (expected_label, pytest.approx(posterior, rel=1e-4))


def test_learns_thousands_of_labels_in_bounded_batches(spark):
    training_rows = [
        (f"{word(label_id)} " * 50, f"l{label_id}") for label_id in range(1000, 3049)
    ]
    model = train_language_model(
        make_df(spark, "text string, lang string", *training_rows)
    )
    doc_ids = (1023, 2468, 3048)
    predictions_df = identify_languages(
        documents(spark, [(doc_id, word(doc_id)) for doc_id in doc_ids]), model
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(doc_id, f"l{doc_id}") for doc_id in doc_ids],
    )
    assert len(next(model.matrices()).languages) == languages.LANGUAGES_AT_ONCE


def test_filter_drops_gibberish_and_unseen_scripts_but_keeps_sample(spark, sample_dir):
    docs_df = queries.read_documents(spark, sample_dir)
    out_of_distribution_texts = [
        "xqzk vbwp jjgf qqwx zzkp mvxq " * 9,
        "これは日本語の文章です",
        "это русский текст о погоде",
    ]
    model = train_language_model(docs_df)
    assert filter_by_language(
        documents(spark, enumerate(out_of_distribution_texts)), model
    ).isEmpty()
    assert filter_by_language(docs_df, model).count() == docs_df.count()


def test_edge_cases_without_letters_are_undetermined(spark, model):
    predictions = rows_of(
        identify_languages(documents(spark, edge_case_documents()), model)
    )
    assert len(predictions) == len(edge_case_documents())
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0, 0) for doc_id in (None, 900, 901, 902)
    ]


def test_filter_returns_unchanged_rows_for_requested_languages(spark, model):
    docs_df = documents(
        spark, [(1, "the children"), (2, "die Kinder"), (3, "..."), (4, None)]
    )
    assert rows_of(filter_by_language(docs_df, model)) == rows_of(docs_df)[:2]
    assert rows_of(filter_by_language(docs_df, model, ["de"])) == rows_of(docs_df)[1:2]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    empty_model = train_language_model(docs_df)
    assert rows_of(identify_languages(docs_df, empty_model)) == [
        (1, "und", 0, 0),
        (2, "und", 0, 0),
    ]
    assert rows_of(filter_by_language(docs_df, empty_model)) == rows_of(docs_df)[:1]


def test_empty_table(spark, model):
    empty_df = documents(spark, [])
    assert (
        not list(train_language_model(empty_df).matrices())
        and identify_languages(empty_df, model).isEmpty()
    )
