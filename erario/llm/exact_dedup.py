"""Skew-resistant exact deduplication that avoids shuffling the largest duplicate groups to a single task.

A Misra-Gries summary finds candidate heavy-hitter digests, and a second pass counts them and selects a canonical row
for each. The results are broadcast, so their duplicates are identified map-side. Only the remaining rows are shuffled
by digest, and none of their groups exceeds the fraction `support` of all rows.

Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts form one group. The row
with the longest text is kept, with ties broken by the smallest ID. Only one copy of fully identical rows is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    xxhash64,
)

from erario.functions.columns import with_pushdown_barrier
from erario.llm.documents import identity, row_struct, text_or_empty
from erario.session import stored

WHITESPACE = " \t\n\v\f\r"
SUPPORT = 0.001


def text_digest() -> Column:
    """Return the SHA-256 digest of the text with ASCII whitespace removed."""
    return sha2(reduce(replace, map(lit, WHITESPACE), text_or_empty()), 256).alias(
        "digest"
    )


def exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Return each row's `doc_id`, canonical ID (`keep_id`), `group_size`, `kept` flag and `text_sha256`."""
    # Generated IDs break ties between fully identical rows. They are only stable once materialized.
    rank = _rank(docs).withField("number", monotonically_increasing_id())
    hashed_df = stored(docs.select(text_digest(), rank.alias("rank")))
    joined_df = hashed_df.join(
        broadcast(find_heavy_hitters(hashed_df, support)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter("winner IS NULL").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        joined_df.filter("winner IS NOT NULL")
        .unionByName(infrequent_df)
        .selectExpr(
            "rank.identity.doc_id",
            "winner.identity.doc_id AS keep_id",
            "group_size",
            "rank.number = winner.number AS kept",
            "digest AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Deduplicate documents by text digest, preserving all columns."""
    hashed_df = docs.select(row_struct(docs), text_digest(), _rank(docs).alias("rank"))
    heavy_hitters_df = find_heavy_hitters(stored(hashed_df.drop("row")), support)
    joined_df = with_pushdown_barrier(hashed_df, "digest", "rank").join(
        broadcast(heavy_hitters_df), "digest", "left"
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return (
        joined_df.filter("winner IS NULL OR rank = winner")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, support: float) -> DataFrame:
    """Return the minimum `rank` and group size of each duplicated `digest` whose fraction of rows exceeds `support`.

    The result has fewer than `1 / support` rows.
    """
    keyed_df = df.withColumn("key", xxhash64("digest"))
    # `freqItems` uses mergeable Misra-Gries counters: false positives are possible, but false negatives are not.
    candidates_df = keyed_df.stat.freqItems(["key"], support).select(
        explode("key_freqItems").alias("key")
    )
    counts_df = (
        keyed_df.join(broadcast(candidates_df), "key", "left_semi")
        .groupBy("digest")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
    )
    return stored(counts_df.filter(col("group_size") > max(support * df.count(), 1)))


def _rank(docs: DataFrame) -> Column:
    return struct((-length(text_or_empty())).alias("shortness"), identity(docs))
