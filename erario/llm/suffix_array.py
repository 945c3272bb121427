"""Distributed suffix sorting with the difference-cover algorithm (DC3), implemented as joins and sorts.

Two of every three suffixes are sampled. Their leading triples are sorted and given lexicographic names, the names form
strings a third as long, and recursively sorting those strings' suffixes ranks the sample. Any two suffixes can then be
compared by at most two symbols and the rank of a sampled suffix, which is how the remaining third is merged in
(Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006).

Every suffix is keyed by `string` and `place` throughout. At recursion depth d, its next symbol is 3 ** d positions
ahead, so the reduced strings are strided subsequences of the original, identified by `lane`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
)

from erario.session import self_contained, stored
from erario.workers import Batches, map_batches

_SUFFIX_KEY = ["string", "place"]
_SIDES = range(4)


@self_contained
def suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    """Compute the suffix `rank` for each row of `string`, `place` (0, 1, ...) and `symbol` (any orderable type).

    Suffixes are ranked lexicographically by their first `depth` symbols, with end of string sorting before any symbol.
    A group of n suffixes that tie on those symbols gets ranks within a range of n numbers.
    """
    named = _assign_lexicographic_names(symbols, ["symbol"])
    return (
        _rank_parts(named, depth, 1)
        .groupBy(*_SUFFIX_KEY)
        .agg(F.sum("part").alias("rank"))
    )


def _rank_parts(symbols: DataFrame, depth: int, stride: int) -> DataFrame:
    """Return partial ranks: summing `part` per suffix gives the number of suffixes that sort before it."""
    lane = (col("place") % stride).alias("lane")
    next_symbols = (_lookahead("a", 1).alias("b"), _lookahead("a", 2).alias("c"))
    triples = stored(
        symbols.select(*_SUFFIX_KEY, lane, col("name").alias("a")).select(
            "*", *next_symbols
        )
    )
    if depth <= 3 * stride:
        return _count_before(
            triples.selectExpr(*_SUFFIX_KEY, "0 AS side", "1 AS counts", "a", "b", "c"),
            ["a", "b", "c"],
        )

    residue = expr(f"place div {stride} % 3")
    sampled = _rank_parts(
        _assign_lexicographic_names(triples.filter(residue != 0), ["a", "b", "c"]),
        depth,
        3 * stride,
    )
    ranked = (
        triples.unionByName(sampled.select("*", lane), allowMissingColumns=True)
        .repartition("string", "lane")
        .groupBy(*_SUFFIX_KEY, "lane")
        .agg(F.max("a").alias("a"), F.max("b").alias("b"), F.sum("part").alias("part"))
        .withColumns(
            {
                "after_one": _lookahead("part", 1),
                "after_two": _lookahead("part", 2),
                "residue": residue,
            }
        )
    )
    return _merge(stored(ranked))


def _merge(ranked: DataFrame) -> DataFrame:
    """Sort the unsampled suffixes with each sampled third, adding predecessors not yet counted to the partial ranks."""
    first = ranked.filter("residue != 2").selectExpr(
        *_SUFFIX_KEY, "1 AS sort", "a", "0 AS b", "after_one AS c", "residue"
    )
    second = ranked.filter("residue != 1").selectExpr(
        *_SUFFIX_KEY, "2 AS sort", "a", "b", "after_two AS c", "residue"
    )
    # The first sort merges sides 0 and 1, the second sides 2 and 3. Sides 0 and 3 hold the same unsampled suffixes.
    combined = first.union(second).withColumn(
        "side", expr("if(sort = 2 AND residue = 0, 3, residue)")
    )
    with_bitmask = combined.withColumn("counts", expr("array(1 | 2, 1, 8, 4)[side]"))
    sample_ranks = ranked.filter("residue != 0").select(*_SUFFIX_KEY, "part")
    return _count_before(with_bitmask, ["sort", "a", "b", "c"]).union(sample_ranks)


def _lookahead(column: str, offset: int) -> Column:
    """Return the value `offset` rows ahead in the lane. Past the end it is -1, which is below every name and rank."""
    return lead(column, offset, -1).over(
        Window.partitionBy("string", "lane").orderBy("place")
    )


def _assign_lexicographic_names(df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign each row a `name`, an ID that sorts like its key. IDs are generated per distinct key and joined back."""
    names = stored(
        df.select(*keys)
        .distinct()
        .orderBy(*keys)
        .withColumn("name", monotonically_increasing_id())
    )
    return df.join(names, keys).select(*_SUFFIX_KEY, "name")


def _count_before(df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute `part`: the number of rows that sort before each row and whose `side` is set in its `counts` bitmask.

    Ties are broken by `string` and `place`, so frequent keys do not skew the sort. Each partition computes local
    running counts, and a table with one row per partition supplies the totals of the preceding partitions.
    """

    def add_running_counts(batches: Batches) -> Batches:
        sides, totals = np.array(_SIDES)[:, None], 0
        for batch in batches:
            is_side = batch["side"].to_numpy() == sides
            preceding_counts = totals + np.cumsum(is_side, axis=1) - is_side
            totals += is_side.sum(axis=1, keepdims=True)
            is_counted = batch["counts"].to_numpy() >> sides & 1
            yield batch.append_column(
                "within", pa.array((preceding_counts * is_counted).sum(axis=0))
            )

    ordered = df.orderBy(*keys, *_SUFFIX_KEY).select(
        *_SUFFIX_KEY, "side", "counts", spark_partition_id().alias("slice")
    )
    local_counts = stored(
        map_batches(
            ordered, add_running_counts, f"{ordered.schema.toDDL()}, within long"
        )
    )
    exprs = (
        f"sum(count_if(side = {n})) OVER (ORDER BY slice) - count_if(side = {n}) AS earlier_{n}"
        for n in _SIDES
    )
    partition_offsets = stored(local_counts.groupBy("slice").agg(*map(expr, exprs)))
    part_sql = " + ".join(
        ["within", *(f"bit_get(counts, {n}) * earlier_{n}" for n in _SIDES)]
    )
    return local_counts.join(broadcast(partition_offsets), "slice").selectExpr(
        *_SUFFIX_KEY, f"{part_sql} AS part"
    )
