"""Tests for winnowing-based line deduplication against a brute-force reference that tracks every run of lines."""

from random import Random

import pytest

from erario.llm import queries
from erario.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of


def reference_line_dedup(rows: list, min_run: int, min_words: int = 51) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (index, line.encode().strip())
            for index, line in enumerate(lines)
            if line.encode().strip()
        ]
        removed_indices = set()
        for length in range(1, min_run + 1):
            for start in range(len(non_blank_lines) - length + 1):
                indices, run = zip(*non_blank_lines[start : start + length])
                if (
                    length in (min_run, len(non_blank_lines))
                    or len(b" ".join(run).split()) >= min_words
                ):
                    removed_indices.update(indices if run in seen else ())
                    seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            sorted(removed_indices),
        )
    return [results[row] for row in rows]


def test_sample_matches_reference(spark, sample_dir):
    assert_same_rows(
        queries.repeated_lines(spark, sample_dir),
        reference_line_dedup(sample_documents(sample_dir), 3),
    )


@pytest.mark.parametrize("min_run", [1, 5])
def test_low_cardinality_lines_and_edge_cases_match_reference(spark, min_run):
    rng = Random(min_run)
    lines = ["a", "b", "c", "d", " a\r", "", "\v"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(80)
    ] + edge_case_documents()
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), min_run),
        reference_line_dedup(rows, min_run),
    )


def test_removes_duplicate_run_whose_lines_first_appear_separately(spark):
    rows = [(1, "a\n1\nb\n2\nc"), (2, "3\na\nb\nc"), (3, "4\na\nb\n\nc\n5")]
    deduped_rows = rows_of(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    )
    assert deduped_rows == [*rows[:2], (3, "4\n\n5")]


def test_deduplicates_short_runs_over_fifty_words_and_short_documents(spark):
    words_51 = generate_text(1, 51)
    words_50 = generate_text(2, 50)
    words_25 = generate_text(3, 25)
    words_26 = generate_text(4, 26)
    cases = [
        (f"{words_51}\nend\n{words_50}\na\n{words_25}\n{words_26}", []),
        (words_51, [0]),
        (f"b\n{words_51}\nc\n{words_50}\nd", [1]),
        (f"e\n{words_25}\n\n{words_26}\nf", [1, 3]),
        (f"g\n{words_51}\nend\n{words_26}", [1, 2]),
        ("short\ntext", []),
        ("short\ntext", [0, 1]),
        ("short\ntext\nwith more", []),
    ]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(text for text, _ in cases))
    )
    assert [list(row[-1]) for row in rows_of(result_df)] == [
        removed_indices for _, removed_indices in cases
    ]


@pytest.mark.parametrize("min_run", [2, 4])
def test_mixed_length_lines_match_reference(spark, min_run):
    rng = Random(min_run)
    lines = [generate_text(n, n % 13) for n in range(40)]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(400)]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows), min_run, 12),
        reference_line_dedup(rows, min_run, 12),
    )


def test_document_with_many_lines_matches_reference(spark):
    rows = [(1, "\n".join(str(number % 70_000) for number in range(100_000)))]
    assert_same_rows(
        remove_repeated_lines(documents(spark, rows)), reference_line_dedup(rows, 3)
    )


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
