"""Mine frequent phrases with SETM and rank them as collocations.

SETM (Houtsma and Swami, "Set-oriented mining for association rules in relational databases", 1995) stores the
occurrences of all candidate phrases of one length as a relation, sorted by text segment (`piece`) and word position
(`place`). Each iteration counts the candidates, filters to the frequent ones with a semi-join, and merge-joins the
result with itself on segment and adjacent position to generate the candidates of the next length. Using a self-join
instead of joining with single words is lossless, because the prefix and suffix of a frequent phrase are also frequent.

A phrase is keyed by its prefix and suffix IDs, so counts are exact and no text is shuffled with the occurrences. The
suffix of one occurrence is the prefix of the next, so adjacent occurrences are stored in one row as a chain of IDs.
This keeps them colocated and ordered, so the merge join needs neither a shuffle nor a sort.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    split,
    when,
)

from erario.llm.arrays import to_list_array, flatten_values
from erario.llm.documents import ascii_lower, text_or_empty
from erario.operators.combine import union_all
from erario.operators.ordered import number_rows, top_n_per_group
from erario.session import self_contained, shuffle_partitions, stored
from erario.workers import Batches, map_batches

MIN_COUNT = 100
MAX_WORDS = 5
PER_LANGUAGE = 2000
UNDETERMINED = "und"

_SEGMENT_DELIMITER = r"[.,;:!?\x0A-\x0D]"
_WORD = r"[^\x20\x09]+"

# Broadcast limits: the exclusive upper bound on the number of hot keys, and the maximum key size in bytes.
_HOT_GROUPS, _HOT_KEY_BYTES = 250_000, 256

# Bytes of chains that a task pre-aggregates at a time, regardless of partition size.
_COUNTED_BYTES = 4 << 20


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> DataFrame:
    """Find phrases of up to `max_words` words that occur at least `min_count` times in a language, including overlaps.

    Text is ASCII-lowercased and split into segments at line breaks and sentence punctuation; phrases never span
    segments. A null `lang` becomes `und`, null text is treated as empty, and duplicate rows are counted separately.

    Returns `lang`, `phrase`, `count` and `total`, the language's word count. `heads` and `tails` hold the counts of
    the left and right parts at each split point, from left to right. `id` is unique, and `prefix` and `suffix` are
    the IDs of the phrase without its last and first word, respectively.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase has at least one word and occurs at least once")
    levels = [_frequent_words(docs, min_count)]
    candidates = _word_occurrences(docs)
    keys = ["lang", "phrase"]
    while len(levels) < max_words and (num_ids := levels[-1].count()):
        relation = _extend_candidates(candidates, levels[-1], keys)
        candidates = _phrase_occurrences(relation)
        keys = ["prefix", "suffix"]
        pair_counts_df = _count_groups(relation, num_ids).filter(
            col("count") >= min_count
        )
        levels.append(
            _assign_phrase_ids(
                _resolve_phrases(pair_counts_df, levels[-1]), len(levels) + 1
            )
        )
    return _with_unique_ids(union_all(levels))


@self_contained
def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = PER_LANGUAGE,
    absorbing_percent: int = 100,
) -> DataFrame:
    """Return each language's top frequent multi-word phrases, ranked by association score.

    A phrase that occurs `a` times in `n` words, split into parts that occur `l` and `r` times, scores
    `1000 * a * n / (l * r)`, rounded down using exact arithmetic. The lowest-scoring split is used, with ties going
    to the first. A phrase is dropped if a longer frequent phrase that contains it has at least `absorbing_percent`
    percent of its count. `rank` orders by descending score, descending count, then the phrase's bytes.

    Input is handled as in `frequent_phrases`. Empty input produces an empty result.
    """
    phrases_df = frequent_phrases(docs, min_count, max_words).filter("size(heads) > 0")
    subphrases_sql = "array(struct(prefix AS id, element_at(heads, -1) AS own), struct(suffix AS id, tails[0] AS own))"
    subsumed_df = phrases_df.selectExpr("count", f"inline({subphrases_sql})").filter(
        f"100 * count >= {absorbing_percent} * own"
    )
    decimal_type = "decimal(19, 0)"
    min_split_sql = f"""array_min(transform(heads, (l, cut) -> struct(
        CAST(count AS {decimal_type}) * total * 1000 div (CAST(l AS {decimal_type}) * tails[cut]) AS score, cut, l, tails[cut] AS r
    )))"""
    pruned_df = phrases_df.join(subsumed_df, "id", "left_anti").withColumn(
        "weakest", expr(min_split_sql)
    )
    scored_df = pruned_df.selectExpr(
        "lang",
        "phrase",
        "count AS a",
        "weakest.l",
        "weakest.r",
        "total AS n",
        "weakest.score",
    )
    ranked_df = top_n_per_group(
        scored_df, ["lang"], [desc("score"), desc("a"), "phrase"], per_language
    )
    return ranked_df.selectExpr(
        "lang", "bigint(posicao) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _word_occurrences(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per word (`phrase`), with its segment ID (`piece`) and position (`place`)."""
    language = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    segments_df = docs.select(
        language,
        explode(split(ascii_lower(text_or_empty()), _SEGMENT_DELIMITER)).alias("text"),
    )
    indexed_df = segments_df.withColumn("piece", monotonically_increasing_id())
    words = posexplode(regexp_extract_all("text", lit(_WORD), 0)).alias(
        "place", "phrase"
    )
    return indexed_df.select("lang", "piece", words)


def _phrase_occurrences(relation: DataFrame) -> DataFrame:
    """Explode chains into one row per adjacent `prefix` and `suffix` pair, with its position (`place`).

    Phrases never span chains, so each chain is its own segment (`piece`).
    """
    chains_df = relation.withColumn("piece", monotonically_increasing_id())
    num_pairs = size("chain") - 1
    pairs = arrays_zip(
        F.slice("chain", 1, num_pairs).alias("prefix"),
        F.slice("chain", 2, num_pairs).alias("suffix"),
    )
    return chains_df.select("piece", posexplode(pairs).alias("place", "ends")).select(
        "piece", "place", "ends.*"
    )


@self_contained
def _frequent_words(docs: DataFrame, min_count: int) -> DataFrame:
    counts_df = stored(_word_occurrences(docs).groupBy("lang", "phrase").count())
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    empty_counts = array().cast("array<long>")
    null_id = lit(None).cast("int")
    words_df = counts_df.filter(col("count") >= min_count).join(totals_df, "lang")
    return _assign_phrase_ids(
        words_df.withColumns(
            {
                "heads": empty_counts,
                "tails": empty_counts,
                "prefix": null_id,
                "suffix": null_id,
            }
        ),
        1,
    )


@self_contained
def _extend_candidates(
    candidates: DataFrame, frequent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Generate longer candidates by joining each frequent phrase occurrence to the one starting a word later."""
    sorted_df = _semi_join_frequent_groups(candidates, frequent, keys)
    return map_batches(
        sorted_df,
        lambda batches: map(_merge_join, _align_batches_to_segments(batches)),
        "chain array<int>",
    )


def _align_batches_to_segments(batches: Batches) -> Batches:
    """Rebatch sorted rows so that every batch ends on a segment boundary."""
    buffer = []
    for batch in filter(len, batches):
        segment_ids = batch["piece"].to_numpy()
        if last_segment_start := segment_ids.searchsorted(segment_ids[-1]):
            yield pa.concat_batches([*buffer, batch[:last_segment_start]])
            buffer = []
        buffer.append(batch[last_segment_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _merge_join(relation: pa.RecordBatch) -> pa.RecordBatch:
    """Self-join adjacent occurrences into chains of IDs.

    Rows are sorted and unique by segment and position, so each row can only match the next one.
    """
    segment_ids, positions, ids = (column.to_numpy() for column in relation.columns)
    is_adjacent = (segment_ids[1:] == segment_ids[:-1]) & (
        positions[1:] == positions[:-1] + 1
    )
    is_prefix = np.append(is_adjacent, False)
    is_suffix = np.append(False, is_adjacent)
    is_matched = is_prefix | is_suffix
    chain_starts = np.flatnonzero(~is_suffix[is_matched])
    return pa.record_batch(
        {
            "chain": to_list_array(
                ids[is_matched], np.append(chain_starts, is_matched.sum())
            )
        }
    )


def _semi_join_frequent_groups(
    candidates: DataFrame, frequent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter occurrences to frequent phrases and attach the phrase `id`, preserving segment and position order.

    Hot keys use a broadcast join. Any remaining keys each cover only a tiny fraction of the rows, so they can use a
    shuffle join without skew, after which the rows are repartitioned by segment.
    """
    top_counts_df = frequent.select("count").orderBy(desc("count")).limit(_HOT_GROUPS)
    num_top_keys, cutoff_count = top_counts_df.agg(count("*"), F.min("count")).first()
    is_hot = octet_length(concat_ws("", *keys)) <= _HOT_KEY_BYTES
    if num_top_keys == _HOT_GROUPS:
        is_hot &= col("count") > cutoff_count
    hot_df, cold_df = (
        frequent.filter(condition).select(*keys, "id")
        for condition in (is_hot, ~is_hot)
    )
    if cold_df.isEmpty():
        return candidates.join(broadcast(hot_df), keys).select("piece", "place", "id")
    unmatched_keys = (when(isnull("id"), col(key)).alias(key) for key in keys)
    joined_df = stored(
        candidates.join(broadcast(hot_df), keys, "left").select(
            "piece", "place", "id", *unmatched_keys
        )
    )
    cold_matches_df = joined_df.filter("id IS NULL").drop("id").join(cold_df, keys)
    matched_df = union_all(
        [joined_df.filter("id IS NOT NULL"), cold_matches_df]
    ).select("piece", "place", "id")
    return matched_df.repartition("piece").sortWithinPartitions("piece", "place")


def _count_groups(relation: DataFrame, num_ids: int) -> DataFrame:
    """Count each (`prefix`, `suffix`) pair in chains of IDs below `num_ids`.

    Larger corpora have more pairs with a frequent prefix and suffix, but most pairs occur only once per task. One row
    per pair would dominate the shuffle, so each task packs pairs with the same count into a list. A pair is encoded
    as `prefix * stride + suffix` and divided by the partition count: the remainder is its partition ID (`share`), and
    the quotient is stored in the list.
    """
    # Both partial and final aggregation run after the shuffle, so halve the usual partition size.
    num_partitions = 2 * shuffle_partitions(relation)
    # The stride is 1 modulo the partition count, which spreads a common phrase's pairs across all partitions.
    stride = num_ids + (1 - num_ids) % num_partitions
    sql_type, arrow_type = (
        ("int", pa.int32())
        if num_ids * stride // num_partitions < 2**31
        else ("long", pa.int64())
    )

    def count_pairs(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches):
            pairs, counts = np.unique(
                _encode_pairs(batch["chain"], stride), return_counts=True
            )
            partition_ids = pa.array(pairs % num_partitions, pa.int32())
            quotients = pa.array(pairs // num_partitions, arrow_type)
            counts_table = pa.table(
                {"share": partition_ids, "count": counts, "quotient": quotients}
            )
            by_count = counts_table.group_by(["share", "count"], use_threads=False)
            yield from by_count.aggregate([("quotient", "list")]).to_batches()

    partial_counts_df = map_batches(
        relation, count_pairs, f"share int, count long, quotient_list array<{sql_type}>"
    )
    exploded_df = partial_counts_df.repartitionById(num_partitions, "share").withColumn(
        "quotient", explode("quotient_list")
    )
    totals_df = exploded_df.groupBy("share", "quotient").agg(
        F.sum("count").alias("count")
    )
    pair_sql = f"(bigint(quotient) * {num_partitions} + share)"
    return totals_df.selectExpr(
        f"int({pair_sql} div {stride}) AS prefix",
        f"int({pair_sql} % {stride}) AS suffix",
        "count",
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine consecutive batches into batches of about `_COUNTED_BYTES` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COUNTED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _encode_pairs(chains: pa.Array, stride: int) -> np.ndarray:
    ids, offsets = flatten_values(chains)
    prefixes = np.delete(ids, offsets[1:] - 1)
    suffixes = np.delete(ids, offsets[:-1])
    return prefixes.astype(np.int64) * stride + suffixes


def _resolve_phrases(pair_counts: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Join each pair to its prefix and suffix phrases to derive its text and per-split counts."""
    prefixes_df = subphrases.selectExpr(
        "id AS prefix", "lang", "total", "phrase", "array_append(heads, count) AS heads"
    )
    last_word_sql = "substring_index(phrase, ' ', -1) AS last"
    suffixes_df = subphrases.selectExpr(
        "id AS suffix", last_word_sql, "array_prepend(tails, count) AS tails"
    )
    joined_df = pair_counts.join(prefixes_df, "prefix").join(suffixes_df, "suffix")
    return joined_df.withColumn("phrase", concat_ws(" ", "phrase", "last")).drop("last")


def _assign_phrase_ids(phrases: DataFrame, words: int) -> DataFrame:
    """Assign stable, consecutive IDs from 0 to phrases of one length, ordered by language and descending count."""
    with_length_df = stored(phrases.withColumn("words", lit(words)))
    indexed_df = number_rows(
        with_length_df, ["words"], ["lang", desc("count"), "phrase"], "id"
    )
    return stored(indexed_df.withColumn("id", col("id") - 1))


def _with_unique_ids(phrases: DataFrame) -> DataFrame:
    """Encode the phrase length in the high bits of each ID to make IDs unique across lengths."""
    lengths = {"id": "words", "prefix": "words - 1", "suffix": "words - 1"}
    id_columns = {
        name: expr(f"{name} + shiftleft(bigint({length}), 56)")
        for name, length in lengths.items()
    }
    return phrases.withColumns(id_columns).drop("words")
