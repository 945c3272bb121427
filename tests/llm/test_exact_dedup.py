"""Test exact deduplication against SQL, for both heavy-hitter and regular keys."""

import pytest
from pyspark.sql.functions import col, expr

from erario.llm import plain_sql, queries
from erario.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.corpus import (
    documents,
    huge_text,
    edge_case_documents,
    generate_text,
    run_sql,
    sample_documents,
)
from tests.support import assert_same_rows, rows_of

# A third of the rows share one text with varying whitespace. A no-break space is not treated as whitespace.
SKEWED_DOCUMENTS = [
    (
        n,
        (
            "same" + " \t\n\v\f\r"[: n % 7] + "text"
            if n % 3 == 0
            else generate_text(n % 150, 5)
        ),
    )
    for n in range(300)
]
ROWS = [
    *SKEWED_DOCUMENTS,
    (300, "same text"),
    (301, huge_text()),
    (302, f"{huge_text()}!"),
    *edge_case_documents(),
]


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(plain_sql.EXACT_DUPLICATES, sample_documents(sample_dir))
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), rows_of(expected))


@pytest.mark.parametrize("support", [0.001, 0.1, 1.0])
def test_matches_sql_regardless_of_support_threshold(spark, support):
    expected = run_sql(plain_sql.EXACT_DUPLICATES, ROWS)
    assert_same_rows(
        exact_duplicates(documents(spark, ROWS), support), rows_of(expected)
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    df = spark.range(3000).select(
        expr("string(if(id % 3 = 0, -1, id div 2)) AS digest"), col("id").alias("rank")
    )
    assert rows_of(find_heavy_hitters(df, support=0.05)) == [("-1", 0, 1000)]


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, support=0.1)
    expected_ids = [
        (row[0],)
        for row in rows_of(run_sql(plain_sql.EXACT_DUPLICATES, ROWS))
        if row[3]
    ]
    assert_same_rows(deduped_df.select("doc_id"), expected_ids)
    assert deduped_df.columns == docs.columns and set(rows_of(deduped_df)) <= set(
        rows_of(docs)
    )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
