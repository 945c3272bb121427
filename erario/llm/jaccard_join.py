"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles.

Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
With every set's shingles ordered rarest first, two similar sets must share a shingle in their prefixes. Sets are joined
on these prefixes, candidates are pruned by the length, positional and suffix filters, and the rest are verified once.

Four optimisations keep the cost near linear without changing the resulting groups:

- Identical sets are deduplicated.
- A set with enough unique shingles to fill its prefix cannot match another. Counting a fixed hash range over all
  documents proves this for most sets, so only the rest have all their shingles counted and sorted.
- Sets that share a prefix shingle are first compared with one leader. Further pairs are generated only between sets
  that are still in different groups, so a large group of near-duplicates is never expanded into all its pairs.
- The smaller of two similar sets has their first common shingle in an even shorter indexing prefix. Sets that both
  have a shingle only beyond that prefix, as texts generated from one template do, are never joined on it.

Shingles are compared by 56-bit hashes and whole sets by 64-bit hashes. Threshold checks use integer arithmetic.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    shiftleft,
    size,
    some,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from erario.llm.arrays import (
    to_list_array,
    flatten_values,
    lengths_to_offsets,
    slice_batches,
)
from erario.llm.documents import identity, row_struct, text_or_empty
from erario.llm.shingles import SHINGLE_BITS, shingle_sets
from erario.operators.combine import join_lookup, semi_join_keys, with_group_aggregates
from erario.operators.components import connected_components, replace_by_root
from erario.session import self_contained, stored
from erario.workers import Batches, map_batches

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Margin added to the prefix fraction to size the hash range that is counted for all sets.
_PROBE_MARGIN = 0.15
# Approximate number of sets per side of a tile when pairing sets that share a prefix shingle.
_TILE = 512
_SUFFIX_DEPTH = 2


class SimilarityGraph(NamedTuple):
    """The `set` of each `doc_id` that has words, and the similar set pairs as `left` and `right`."""

    members: DataFrame
    pairs: DataFrame


def find_similar_groups(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `component_size`.

    Two rows are connected if their similarity is at least `threshold`. A row without words forms its own component.
    """
    return _assign_components(docs, words, threshold).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Identical rows are deduplicated too."""
    # Plain numeric keys let the window and the join share a single shuffle.
    key_cols = [xxhash64("identity.doc_id").alias("id"), col("identity.content")]
    duplicates = (
        _assign_components(docs, words, threshold)
        .filter("identity != first")
        .select(*key_cols)
    )
    rows = docs.select(row_struct(docs), identity(docs)).select("row", *key_cols)
    row_number = F.row_number().over(Window.partitionBy("id", "content").orderBy("id"))
    return (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(duplicates, ["id", "content"], "left_anti")
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> SimilarityGraph:
    """Return every similar pair of distinct sets. This is far more expensive than finding only the groups."""
    share = _as_fraction(threshold)
    members, ordered = _build_ordered_sets(docs, words, share)
    empty_roots = ordered.selectExpr("set AS node", "set AS root").limit(0)
    pairs = _verified(
        _pairs_across_groups(_explode_prefixes(ordered, share), empty_roots, share),
        ordered,
        share,
    )
    return SimilarityGraph(
        members.filter("size > 0").select("identity.doc_id", "set"), pairs
    )


def meets_threshold(left: np.ndarray, right: np.ndarray, share: Fraction) -> bool:
    """Check whether two sorted sets reach Jaccard similarity `share`. Suffixes are intersected only if needed."""
    required_overlap = -(
        -share.numerator
        * (len(left) + len(right))
        // (share.numerator + share.denominator)
    )
    if required_overlap > min(len(left), len(right)):
        return False
    pivot = min(
        left[len(left) - required_overlap], right[len(right) - required_overlap]
    )
    left_split = left.searchsorted(pivot, "right")
    right_split = right.searchsorted(pivot, "right")
    required_overlap -= _overlap(left[:left_split], right[:right_split])
    left = left[left_split:]
    right = right[right_split:]
    return (
        _overlap_bound(left, right, _SUFFIX_DEPTH) >= required_overlap
        and _overlap(left, right) >= required_overlap
    )


def _overlap(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _overlap_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Upper-bound the overlap (suffix filter): split both sets at a pivot and sum the smaller size on each side."""
    if depth == 0 or not len(left):
        return min(len(left), len(right))
    mid = len(left) // 2
    split = right.searchsorted(left[mid])
    return _overlap_bound(left[:mid], right[:split], depth - 1) + _overlap_bound(
        left[mid:], right[split:], depth - 1
    )


@self_contained
def _assign_components(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Return each row's `identity` and set `size`, with its component's smallest identity (`first`) and size."""
    share = _as_fraction(threshold)
    members, ordered = _build_ordered_sets(docs, words, share)
    prefixes = _explode_prefixes(ordered, share)

    leader_pairs = stored(_leader_pairs(prefixes, share))
    initial_roots = connected_components(_verified(leader_pairs, ordered, share))
    remaining_pairs = _pairs_across_groups(prefixes, initial_roots, share).join(
        leader_pairs, ["left", "right"], "left_anti"
    )
    edges = _verified(remaining_pairs, ordered, share)
    merged_roots = connected_components(
        replace_by_root(
            replace_by_root(edges, "left", initial_roots), "right", initial_roots
        )
    )

    with_roots = replace_by_root(
        replace_by_root(
            members.drop("joinable").filter("size > 0"), "set", initial_roots
        ),
        "set",
        merged_roots,
    )
    grouped = with_group_aggregates(
        with_roots, ["set"], first=F.min("identity"), component_size=count("*")
    ).drop("set")
    return grouped.union(
        members.filter("size = 0").select("identity", "size", "identity", lit(1))
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_ordered_sets(
    docs: DataFrame, words: int, share: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the row-to-set mapping and the frequency-ordered shingles of each set that could match another."""
    if words < 1:
        raise ValueError("A shingle has at least one word")
    rows = docs.select(identity(docs), text_or_empty())
    members = _flag_joinable_sets(rows, words, share)
    keys = stored(
        members.filter("joinable")
        .groupBy("set")
        .agg(F.min(xxhash64("identity")).alias("key"))
        .drop("set")
    )
    return members, _sort_by_frequency(
        semi_join_keys(rows.withColumn("key", xxhash64("identity")), keys).drop("key"),
        words,
    )


def _build_shingle_sets(rows: DataFrame, words: int, hash_fraction: float) -> DataFrame:
    """Return each row's `set` hash, set `size`, and the `shingles` in the lowest `hash_fraction` of the hash space."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = shingle_sets(batch["text"], words)
            sampled = [
                hashes[: hashes.searchsorted(int(hash_fraction * 2**SHINGLE_BITS))]
                for hashes in sets
            ]
            columns = {
                "identity": batch["identity"],
                "set": np.array(
                    [xxhash.xxh3_64_intdigest(hashes) for hashes in sets], np.uint64
                ).view(np.int64),
                "size": np.array([len(hashes) for hashes in sets]),
                "shingles": to_list_array(
                    np.concatenate(sampled),
                    lengths_to_offsets([len(hashes) for hashes in sampled]),
                ),
            }
            yield pa.record_batch(columns)

    schema = f"identity {rows.schema['identity'].dataType.simpleString()}, set long, size long, shingles array<long>"
    return map_batches(rows, shingle_batches, schema)


@self_contained
def _flag_joinable_sets(rows: DataFrame, words: int, share: Fraction) -> DataFrame:
    """Return each row's `set` and `size`, flagged `joinable` unless empty or sampled unique shingles fill a prefix."""
    members = stored(
        _build_shingle_sets(rows, words, min(1 - share + _PROBE_MARGIN, 1))
    )
    by_shingle = members.select("set", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unique_counts = (
        by_shingle.agg(F.min("set").alias("set"), F.max("set").alias("last"))
        .filter("set = last")
        .groupBy("set")
        .count()
    )
    joinable = (col("size") > 0) & (zeroifnull("count") < _prefix_length(share))
    return join_lookup(members, unique_counts, ["set"]).select(
        "identity", "set", "size", joinable.alias("joinable")
    )


@self_contained
def _sort_by_frequency(rows: DataFrame, words: int) -> DataFrame:
    """Return each set's sorted `ranks`: shingle hashes with their log frequency (0 if unique) in the high bits."""
    sets = stored(
        _build_shingle_sets(rows, words, 1)
        .select("set", "shingles")
        .dropDuplicates(["set"])
    )
    occurrences = sets.select("set", explode("shingles").alias("shingle"))
    with_frequency = with_group_aggregates(
        occurrences, ["shingle"], frequency=count("*")
    )
    rank = shiftleft(floor(3 * log2("frequency")), SHINGLE_BITS) + col("shingle")
    return with_frequency.groupBy("set").agg(
        sort_array(collect_list(rank)).alias("ranks")
    )


def _prefix_length(share: Fraction) -> Column:
    return expr(
        f"size * {share.denominator - share.numerator} div {share.denominator} + 1"
    )


def _explode_prefixes(ordered: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per prefix shingle shared with another set, with its `rank` and an `entry` for the set."""
    with_size = ordered.withColumn("size", size("ranks").cast("long"))
    prefix = posexplode(F.slice("ranks", 1, _prefix_length(share).cast("int"))).alias(
        "place", "rank"
    )
    shared_shingles = with_size.select("set", "size", prefix).filter(
        col("rank") >= 1 << SHINGLE_BITS
    )
    return shared_shingles.select("rank", struct("place", "set", "size").alias("entry"))


def _candidates(met: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct set pairs from `entry` and `other` that pass the length and positional filters."""
    numerator = share.numerator
    denominator = share.denominator
    return (
        met.filter("entry.set != other.set")
        .filter(
            f"least(entry.size, other.size) * {denominator} >= greatest(entry.size, other.size) * {numerator}"
        )
        .withColumn(
            "reach", expr("least(entry.size - entry.place, other.size - other.place)")
        )
        .filter(
            f"reach * {denominator + numerator} >= (entry.size + other.size) * {numerator}"
        )
        .select(
            least("entry.set", "other.set").alias("left"),
            greatest("entry.set", "other.set").alias("right"),
        )
        .distinct()
    )


def _leader_pairs(prefixes: DataFrame, share: Fraction) -> DataFrame:
    """Pair each set with the shingle's leader: the set that has it earliest, and so has the fewest rarer shingles."""
    with_leader = with_group_aggregates(
        prefixes, ["rank"], having="sets > 1", sets=count("*"), other=F.min("entry")
    )
    return _candidates(with_leader, share)


def _pairs_across_groups(
    prefixes: DataFrame, roots: DataFrame, share: Fraction
) -> DataFrame:
    """For each shingle, pair sets that have it in their indexing prefix with sets of other groups, using a tiled join.

    The shingle's largest group is never self-joined: its indexed sets are joined to the sets outside it in a separate
    `lane`, while the other indexed sets are joined to all sets.
    """
    numerator = share.numerator
    denominator = share.denominator
    is_indexed = expr(
        f"(entry.size - entry.place) * {denominator + numerator} >= entry.size * {2 * numerator}"
    )
    flagged = prefixes.withColumns({"root": col("entry.set"), "indexed": is_indexed})
    with_roots = stored(replace_by_root(flagged, "root", roots))
    cross_group_shingles = (
        with_roots.groupBy("rank", "root")
        .agg(count("*").alias("count"), some("indexed").alias("indexed"))
        .groupBy("rank")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main"),
            expr("count(*) > 1 AND some(indexed) AS open"),
        )
        .filter("open")
    )
    join_sides_expr = """array(
        struct(root = main AS lane, if(indexed, 'left', NULL) AS side),
        struct(false AS lane, 'right' AS side),
        struct(true AS lane, if(root != main, 'right', NULL) AS side)
    )"""
    exploded = join_lookup(
        with_roots, cross_group_shingles, ["rank"], "inner"
    ).selectExpr("rank", "entry", "root", f"inline({join_sides_expr})")
    join_inputs = stored(exploded.filter("side IS NOT NULL"))
    tile_counts = (
        ceil(count_if(col("side") == side) / _TILE) for side in ("left", "right")
    )
    grids = (
        join_inputs.groupBy("rank", "lane")
        .agg(*tile_counts)
        .toDF("rank", "lane", "height", "width")
    )
    rows = stored(
        join_lookup(
            join_inputs, grids.filter("height * width > 0"), ["rank", "lane"], "inner"
        )
    )
    left = rows.filter("side = 'left'").selectExpr(
        "rank",
        "lane",
        "entry",
        "root",
        "pmod(entry.set, height) AS y",
        "explode(sequence(0, width - 1)) AS x",
    )
    right = rows.filter("side = 'right'").selectExpr(
        *("rank", "lane", "entry AS other", "root AS its_root"),
        *("pmod(entry.set, width) AS x", "explode(sequence(0, height - 1)) AS y"),
    )
    return _candidates(
        left.hint("merge")
        .join(right, ["rank", "lane", "x", "y"])
        .filter("root != its_root"),
        share,
    )


def _verified(pairs: DataFrame, ordered: DataFrame, share: Fraction) -> DataFrame:
    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            (left_ranks, left_offsets), (right_ranks, right_offsets) = flatten_values(
                batch["lefts"]
            ), flatten_values(batch["rights"])
            set_pairs = zip(
                np.split(left_ranks, left_offsets[1:-1]),
                np.split(right_ranks, right_offsets[1:-1]),
            )
            yield batch.select(["left", "right"]).filter(
                [bool(meets_threshold(left, right, share)) for left, right in set_pairs]
            )

    joined = pairs.join(ordered.toDF("left", "lefts"), "left").join(
        ordered.toDF("right", "rights"), "right"
    )
    return map_batches(joined, verify_batches, "left long, right long")
