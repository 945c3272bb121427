"""Union and join helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, struct

from erario.functions.columns import quoted
from erario.session import shuffle_partitions

# Maximum number of keys to broadcast; larger key sets use a shuffle join.
BROADCAST_KEYS = 1_000_000

_KEY, _SALT = "_key", "_salt"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, which may be skewed, to a lookup table with one row per key. The join is null-safe.

    Spark's skew join optimization only applies if both sides come directly from a shuffle, which is not the case for
    an aggregate grouped by the join keys. Joining on a struct of the keys forces that shuffle on the lookup side.
    """
    join_key = struct(*keys)
    return (
        df.withColumn(_KEY, join_key)
        .join(lookup_df.withColumn(_KEY, join_key).drop(*keys), _KEY, how)
        .drop(_KEY)
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], having: str = "true", **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy `having`. Keys must not be null.

    This is a skew-safe alternative to a window aggregate: each group's rows are salted across all partitions, and its
    aggregates are replicated for each salt value in the group.
    """
    salted = df.withColumn(
        _SALT, pmod(F.hash(*df.columns), lit(shuffle_partitions(df)))
    )
    agg_exprs = (expr.alias(name) for name, expr in aggs.items())
    groups = (
        salted.groupBy(*keys)
        .agg(collect_set(_SALT).alias(_SALT), *agg_exprs)
        .filter(having)
    )
    return salted.join(groups.withColumn(_SALT, explode(_SALT)), [*keys, _SALT]).select(
        *df.columns, *aggs
    )


def broadcast_if_small(keys_df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a table of numeric keys if it is small. Triggers a count unless `row_count` is given."""
    return (
        broadcast(keys_df)
        if (keys_df.count() if row_count is None else row_count) <= BROADCAST_KEYS
        else keys_df
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose numeric key is in `keys_df`. Small key sets are broadcast to avoid a shuffle."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi").select(
        *map(quoted, df.columns)
    )


def anti_join_stored(df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric key is not in `stored_df`. Anti-joins keys only, as rows may hold whole files."""
    return semi_join_keys(df, df.select(key).join(stored_df, key, "left_anti"))
