"""Tests for license scanning: exact phrase matches against a SQL reference and fuzzy matches on modified notices."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from erario.llm import licenses, plain_sql, queries
from erario.llm.license_templates import NOTICES, Template
from erario.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    run_sql,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of

MIT_WORDS = re.findall("[A-Za-z]+", NOTICES[0].text)


def get_license_matches(spark, texts: list[str], **options) -> list[tuple]:
    return [
        matches
        for *_, matches in rows_of(
            scan_licenses(documents(spark, enumerate(texts)), **options)
        )
    ]


def get_license_labels(spark, texts: list[str]) -> list[set[str]]:
    return [
        {match[2] for match in matches} for matches in get_license_matches(spark, texts)
    ]


def test_sample_matches_sql_and_only_documents_with_notices_are_labelled(
    spark, sample_dir
):
    texts = dict(sample_documents(sample_dir))
    result_df = queries.license_notices(spark, sample_dir)
    assert_same_rows(
        result_df.drop("labels", "score"),
        rows_of(run_sql(plain_sql.BASE_LICENSE_PHRASES, texts.items())),
    )
    for doc_id, *_, base_labels, labels, score in rows_of(result_df):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (
            bool(labels)
            == bool(re.search("License|All rights", texts[doc_id]))
            == score
        )
        assert ("gpl-3" in labels) == (
            "General Public License, version 3" in texts[doc_id]
        )


def test_random_fragments_edge_cases_and_large_text_match_sql(spark, tmp_path):
    # Unicode lowercasing maps the dotted capital I to an ASCII letter, but the scanner does not.
    fragments = [
        "cc",
        "BY",
        "nc",
        "CC-by",
        "under the",
        "MIT_license",
        "MİT license",
        "apache\nlicense version",
        "2",
    ]
    rng = Random(0)
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(300)
    ]
    rows += [
        *edge_case_documents(),
        *[(None, "cc by nc " * 50)] * 2,
        (1000, f"{huge_text()} CC BY-NC"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_notices(spark, str(tmp_path)).drop("labels", "score")
    assert_same_rows(result_df, rows_of(run_sql(plain_sql.BASE_LICENSE_PHRASES, rows)))


def test_every_notice_matches_in_full_and_suppresses_shorter_matches(spark):
    texts = [
        f"{generate_text(1, 7)} {notice.text.upper()} {generate_text(2, 7)}"
        for notice in NOTICES
    ]
    for notice, matches in zip(NOTICES, get_license_matches(spark, texts), strict=True):
        length = len(re.findall("[A-Za-z0-9]+", notice.text))
        assert [match for match in matches if not match[3]] == [
            (7, 7 + length, notice.label, False, 1.0)
        ]


def test_merges_nearby_diagonals_across_insertions_and_deletions(spark):
    length = len(MIT_WORDS)
    edited_text = " ".join(
        [*MIT_WORDS[:18], "two", "more", *MIT_WORDS[18:40], *MIT_WORDS[43:]]
    )
    assert get_license_matches(spark, [edited_text]) == [
        ((0, length - 1, "mit", False, (length - 3) / length),)
    ]
    assert get_license_matches(spark, [edited_text], max_shift=0) == [()]
    assert [
        match[:2] for match in get_license_matches(spark, [" ".join(MIT_WORDS * 2)])[0]
    ] == [(0, length), (length, 2 * length)]


def test_candidates_must_satisfy_word_order_length_and_required_words(spark):
    gpl = next(
        notice.text
        for notice in NOTICES
        if notice.label == "gpl-3" and "free software" in notice.text
    )
    texts = [
        " ".join(MIT_WORDS[:30]),
        " ".join(MIT_WORDS[30:] + MIT_WORDS[:30]),
        gpl.replace("3", "9"),
        gpl.replace("option", "choice"),
    ]
    assert get_license_labels(spark, texts) == [set(), set(), set(), {"gpl-3"}]


def test_verification_rejects_hash_collisions(spark, monkeypatch):
    with_grams = licenses._with_grams
    monkeypatch.setattr(
        licenses,
        "_with_grams",
        lambda df: with_grams(df).withColumn("hash", col("hash") % 2),
    )
    assert get_license_labels(
        spark, [generate_text(1, 30), f"{generate_text(2, 9)} cc by nc"]
    ) == [set(), {"cc-by-nc"}]


def test_custom_templates_with_same_span_both_match(spark):
    templates = [
        Template("b", "só para uso interno"),
        Template("a", "Só, para USO interno"),
    ]
    matches = get_license_matches(spark, ["x só para uso interno"], templates=templates)
    assert matches == [((1, 5, "a", False, 1.0), (1, 5, "b", False, 1.0))]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        get_license_matches(spark, ["x"], templates=[Template("a", "too short")])


def test_plan_has_no_python_udfs_or_text_shuffle(spark, sample_dir, monkeypatch):
    captured_dfs = []
    original_stored = licenses.stored
    monkeypatch.setattr(
        licenses, "stored", lambda df: captured_dfs.append(df) or original_stored(df)
    )
    result_df = queries.license_notices(spark, sample_dir)
    scan_plan, result_plan = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*captured_dfs, result_df)
    )
    assert (
        not re.search("Python|Arrow|RDD", scan_plan + result_plan)
        and "hashpartitioning" not in scan_plan
    )


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
