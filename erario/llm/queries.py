"""Run each operator with standard settings on a full table in a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    zeroifnull,
)

from erario.llm import (
    chat,
    exact_dedup,
    jaccard_join,
    language,
    line_dedup,
    packing,
    pii,
    sentence_pieces,
)
from erario.llm.collocations import mine_collocations
from erario.llm.licenses import distinct_labels, scan_licenses
from erario.llm.search import search_documents
from erario.llm.substring_dedup import remove_repeated_substrings


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace differences."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on word trigram sets."""
    return jaccard_join.find_similar_groups(
        read_documents(spark, data_dir), words=3, threshold=0.9
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 200-byte substrings, and a digest of the remainder."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines that span at least three lines, over 50 words, or the whole document."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and digest of each document's SentencePiece ids, and a digest of the decoded text."""
    decoded = sentence_pieces.decode_pieces(
        sentence_pieces.encode_pieces(read_documents(spark, data_dir))
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents flagged as `held_out` are excluded from training."""
    docs = read_documents(spark, data_dir)
    model = language.train_language_model(docs.filter(~_is_holdout()))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and digest of each document's regex-matched PII spans, and all spans serialized as text."""

    def serialize_spans(column: str) -> str:
        return f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    counts = (
        f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in pii.BASE_KINDS
    )
    return pii.find_pii(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *counts,
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return packing_layout(read_documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, detected licenses and best match score."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["exact"])
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").cast("long").alias("first_word"),
        array_max("base.start").cast("long").alias("last_word"),
        array_join(distinct_labels(col("base")), ",").alias("base_labels"),
        array_join(distinct_labels(col("matches")), ",").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of two to five words, with a minimum frequency of 100."""
    return mine_collocations(read_documents(spark, data_dir))


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each item in the `benchmark` table."""
    return search_documents(
        read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with their checksum."""
    chunks = (
        packing.tokenize_and_chunk(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )
    return packing.pack_chunks(chunks).select(*columns)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Round-trip conversations through the prefix tree format and return the sizes and digests of the results."""
    return chat.read_conversations(chat.format_prefix_trees(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def _is_holdout() -> Column:
    """Return a predicate that matches a deterministic 20% of ids, plus rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
