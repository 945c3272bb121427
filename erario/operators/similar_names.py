"""Fuzzy matching and clustering of names by edit distance, using blocking to avoid comparing all pairs.

Take a short substring (a window) at the same offset in two names. Each edit can change or shift out only one of the
window's characters, so if the names are within `k` edits, deleting `k` characters from each window makes them equal.
Joining on these deletion variants therefore misses no match. Any window would work, but names of public bodies share
long substrings ("Escola Municipal ... de <city>"), so each target uses its most selective window.

Targets with the same window, offset and length form a block (`kind`). An oversized block, such as the many schools of
one district, becomes its own `bucket`, where blocking is repeated with the window that best distinguishes its members.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    log,
    md5,
    posexplode_outer,
    regexp_extract_all,
    xxhash64,
)

from erario.functions.columns import nested_literal
from erario.operators.combine import join_lookup, union_all
from erario.operators.components import connected_components
from erario.session import checkpoint, repartition_for_fanout

_NAME_KEYS = ["municipio_id", "name"]
_BLOCKING_KEYS = ["bucket", "digest"]

# Windows start at every third character and span three non-overlapping trigrams.
_NGRAM_SIZE = 3
_WINDOW_SIZE = 9

# Blocks with more targets than this are split using another window.
_LARGE_BLOCK_THRESHOLD = 8


def fuzzy_match_names(
    names: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct `name` to all `targets` rows in its municipality within `max_edits`, adding `distance`."""
    target_cols = targets.drop("municipio_id").columns
    # A common prefix and suffix around the window do not affect the distance and are expensive to compare.
    same_affixes_sql = "startswith(name, before) AND endswith(name, after) AND size >= place + length(after)"
    window_distance_sql = f"levenshtein(substr(name, place + 1, size - place - length(after)), shown, {max_edits})"
    distance_sql = f"if({same_affixes_sql}, {window_distance_sql}, levenshtein(name, target, {max_edits})) AS distance"
    return (
        generate_candidate_pairs(names, targets, max_edits)
        .selectExpr(*_NAME_KEYS, *target_cols, distance_sql)
        .filter("distance >= 0")
    )


def generate_candidate_pairs(
    names: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct name-target pairs of similar length that approximately match on all the target's windows."""
    names = names.selectExpr(
        "name", "length(name) AS size", "xxhash64(municipio_id) AS bucket"
    )
    targets = targets.selectExpr(
        "*", "xxhash64(municipio_id) AS bucket", "CAST(NULL AS long) AS bucket_size"
    )
    pairs = []
    while not pairs or not targets.isEmpty():
        windows = checkpoint(_select_rarest_windows(targets))
        blocks = checkpoint(
            windows.groupBy("kind", "bucket", "place", "shown", "target_size").count()
        )
        matched_names = _match_similar_windows(names, blocks, max_edits)
        with_block_size = join_lookup(windows, blocks.select("kind", "count"), ["kind"])
        should_split = (col("count") > _LARGE_BLOCK_THRESHOLD) & ~col(
            "count"
        ).eqNullSafe(col("bucket_size"))
        pairs.append(matched_names.join(with_block_size.filter(~should_split), "kind"))
        names = matched_names.withColumnRenamed("kind", "bucket")
        bucket_cols = {"bucket": col("kind"), "bucket_size": col("count")}
        targets = checkpoint(
            with_block_size.filter(should_split)
            .withColumns(bucket_cols)
            .select(*targets.columns)
        )
    return union_all(pairs)


def _match_similar_windows(
    names: DataFrame, blocks: DataFrame, max_edits: int
) -> DataFrame:
    """Match each name to the blocks in its bucket that have a similar window. Identical windows are compared once."""
    lengths_sql = f"explode(sequence(target_size - {max_edits}, target_size + {max_edits})) AS size"
    window_offsets = blocks.selectExpr("bucket", "place", lengths_sql).distinct()
    name_windows = names.join(window_offsets, ["bucket", "size"]).withColumn(
        "seen", expr(f"substr(name, place + 1, {_WINDOW_SIZE})")
    )
    window_keys = ["bucket", "place", "size", "seen"]
    # Force a sort-merge join: Spark's size estimates ignore the exploded variants, so neither side is safe to broadcast.
    block_variants = _explode_deletion_variants(blocks, "shown", max_edits).hint(
        "merge"
    )
    variant_matches = _explode_deletion_variants(
        name_windows.select(*window_keys).distinct(), "seen", max_edits
    ).join(block_variants, ["view", "place", "bucket"])
    window_matches = (
        variant_matches.filter(f"abs(size - target_size) <= {max_edits}")
        .select(*window_keys, "kind")
        .distinct()
    )
    return checkpoint(
        join_lookup(name_windows, window_matches, window_keys, "inner").select(
            "name", "size", "kind"
        )
    )


def _select_rarest_windows(targets: DataFrame) -> DataFrame:
    """Split each target around the window whose positional n-grams are least frequent in its bucket."""
    # Key n-grams by a hash of the name, since repeating the name on each would take space quadratic in its length.
    hashed = targets.withColumn("digest", md5("target"))
    ngram_expr = posexplode_outer(
        regexp_extract_all("target", lit(f"(?s).{{1,{_NGRAM_SIZE}}}"), 0)
    )
    ngrams = hashed.select(*_BLOCKING_KEYS, ngram_expr.alias("number", "piece"))
    ngram_keys = ["bucket", "number", "piece"]
    window_spec = (
        Window.partitionBy(*_BLOCKING_KEYS)
        .orderBy("number")
        .rowsBetween(0, _WINDOW_SIZE // _NGRAM_SIZE - 1)
    )
    best_offsets = (
        join_lookup(ngrams, ngrams.groupBy(*ngram_keys).count(), ngram_keys)
        .withColumns(
            {
                "pieces": count("*").over(window_spec),
                "commonness": F.sum(log("count")).over(window_spec),
            }
        )
        .groupBy(*_BLOCKING_KEYS)
        .agg(
            expr(
                f"{_NGRAM_SIZE} * coalesce(min_by(number, struct(-pieces, commonness, number)), 0) AS place"
            )
        )
    )
    split_targets = hashed.join(best_offsets, _BLOCKING_KEYS).selectExpr(
        "* EXCEPT (digest)",
        "length(target) AS target_size",
        "left(target, place) AS before",
        f"substr(target, place + 1, {_WINDOW_SIZE}) AS shown",
        f"substr(target, place + {_WINDOW_SIZE} + 1) AS after",
    )
    return split_targets.withColumn(
        "kind", xxhash64("bucket", "place", "shown", "target_size")
    )


def _explode_deletion_variants(
    df: DataFrame, window_col: str, max_edits: int
) -> DataFrame:
    """Return one row per distinct variant (`view`) of `window_col` with `max_edits` characters deleted."""
    index_combinations = nested_literal(
        list(combinations(range(_WINDOW_SIZE), max(_WINDOW_SIZE - max_edits, 0))),
        "array<array<int>>",
    )
    concat_args = ", ".join(
        f"letters[kept[{index}]]" for index in range(_WINDOW_SIZE - max_edits)
    )
    chars = expr(f"split(rpad({window_col}, {_WINDOW_SIZE}), '')")
    with_chars = repartition_for_fanout(df, "bucket", window_col).withColumns(
        {"letters": chars, "choices": index_combinations}
    )
    return with_chars.selectExpr(
        *df.columns,
        f"explode(array_distinct(transform(choices, kept -> concat({concat_args})))) AS view",
    )


def cluster_linked_names(edges: DataFrame) -> DataFrame:
    """Label each name linked by a `name`-`target` edge, in either direction, with its connected component's `root`."""
    node_exprs = (
        f"struct(municipio_id, {column} AS name) AS {column}"
        for column in ("name", "target")
    )
    components = connected_components(
        edges.filter("name != target").selectExpr(*node_exprs)
    )
    return components.selectExpr("node.*", "root.name AS root")
