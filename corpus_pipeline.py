"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last return
the columns of `documents`. Each result is materialized to shared storage and read back, so losing an executor in a
later stage does not recompute earlier ones.

No stage truncates text. Any column may be null, extra columns pass through regardless of name, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from erario.llm.exact_dedup import drop_exact_duplicates
from erario.llm.jaccard_join import drop_near_duplicates
from erario.llm.language import filter_by_language, train_language_model
from erario.llm.pii import redact_pii
from erario.llm.queries import packing_layout, read_documents
from erario.session import stored


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages learned from `lang`.

    Rows without a `lang` are excluded from training but still classified. Duplicate rows get the same result.
    """
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and treating null as empty. Keep the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id (nulls last) per near-duplicate cluster, at Jaccard threshold 0.8 on five-word shingles.

    Documents without words are never clustered. Fully identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and update `n_chars`. No rows are dropped, and null text stays null."""
    return redact_pii(docs).withColumn("n_chars", coalesce(length("text"), "n_chars"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1,024-token sequence. Null or empty text yields only the EOS token."""
    return packing_layout(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
