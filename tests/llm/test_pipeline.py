"""End-to-end tests for the corpus pipeline. The email address is fictitious."""

from pyspark.sql.functions import col, when

import corpus_pipeline
from erario.session import stored
from tests.llm.corpus import (
    documents,
    replace_random_words,
    huge_text,
    edge_case_documents,
    generate_text,
)
from tests.support import rows_of


def test_each_stage_processes_previous_stage_output(spark):
    text = generate_text(1, 300)
    pii_prefix = generate_text(2, 50)
    rows = [
        (1, text),
        (2, text + " "),
        (3, replace_random_words(text, 0, 1)),
        (4, f"{pii_prefix} roe@example.org"),
        *edge_case_documents(),
    ]
    rows += [(998, "qwzh jvvt cyyh " * 20), (999, huge_text())]
    labels = when(col("doc_id").isin(-7, 905), col("doc_id").cast("string")).when(
        col("doc_id") < 900, "xx"
    )
    input_df = docs_df = documents(spark, rows).withColumn("lang", labels)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, "unused"))
        stage_outputs[name] = rows_of(docs_df)
    ids_by_stage = {
        name: [row[0] for row in output_rows]
        for name, output_rows in stage_outputs.items()
    }
    assert ids_by_stage["language_id"] == [
        None,
        -7,
        1,
        2,
        3,
        4,
        903,
        903,
        903,
        904,
        905,
        999,
    ]
    assert ids_by_stage["exact_dedup"] == [-7, 2, 3, 4, 903, 903, 904, 905, 999]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii"]
        == [-7, 2, 4, 903, 903, 904, 905, 999]
    )
    assert stage_outputs["pii"][2][:5] == (
        4,
        f"{pii_prefix} [EMAIL]",
        "xx",
        None,
        len(pii_prefix) + 8,
    )
    assert [
        doc_id for doc_id, start, *_ in stage_outputs["packing"] if start == 0
    ] == ids_by_stage["pii"]


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
