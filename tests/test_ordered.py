"""Tests for window functions over ordered groups. Results must not depend on how the groups are partitioned."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from erario.operators import ordered
from tests.support import assert_same_rows, make_df


@pytest.fixture
def skewed():
    """Return rows with one hot key, many small groups, a null key, and null notes at partition boundaries."""
    rng = random.Random(1)
    groups = ["hot"] * 900 + [None] * 40 + [f"g{n // 2}" for n in range(60)]
    return [
        (group, key, rng.randrange(-5, 9), rng.choice(["a", None]))
        for key, group in enumerate(groups)
    ]


def test_window_functions_match_reference_implementation(spark, skewed):
    actual_df = ordered.apply_window_functions(
        make_df(spark, "g string, key int, value int, note string", *skewed),
        ["g"],
        [desc("key")],
        place=ordered.position(),
        size=ordered.group_size(),
        reach=ordered.RunningSum("value"),
        before=ordered.Lag("note"),
        after=ordered.Lead("note"),
    )
    expected = []
    for _, group in groupby(reversed(skewed), key=lambda row: row[0]):
        rows = list(group)
        notes = [None, *(row[3] for row in rows), None]
        running_sums = accumulate(row[2] for row in rows)
        expected += [
            (*row, n + 1, len(rows), next(running_sums), notes[n], notes[n + 2])
            for n, row in enumerate(rows)
        ]
    assert_same_rows(actual_df, expected)


def test_hot_key_is_split_into_balanced_partitions(spark, skewed, monkeypatch):
    captured_dfs, checkpoint = [], ordered.checkpoint
    monkeypatch.setattr(
        ordered,
        "checkpoint",
        lambda df: captured_dfs.append(checkpoint(df)) or captured_dfs[0],
    )
    ordered.number_rows(
        make_df(spark, "g string, key int, value int, note string", *skewed),
        ["g"],
        ["key"],
    )
    assert (
        captured_dfs[0].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < len(skewed) / 5
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["offsets shuffled", "offsets broadcast"]
)
def test_number_rows_matches_reference_implementation(
    spark, skewed, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ordered, "_BROADCAST_BYTES", broadcast_bytes)
    actual_df = ordered.number_rows(
        make_df(spark, "g string, key int, value int, note string", *skewed),
        ["g"],
        ["key"],
    )
    groups = (group for _, group in groupby(skewed, key=lambda row: row[0]))
    assert_same_rows(
        actual_df,
        [
            (*row, row_number)
            for group in groups
            for row_number, row in enumerate(group, 1)
        ],
    )


def test_number_rows_handles_empty_input(spark):
    assert (
        ordered.number_rows(make_df(spark, "g int, key int"), ["g"], ["key"]).count()
        == 0
    )


@pytest.mark.parametrize("count", [2, 1500])
def test_top_n_per_group_with_small_and_large_limits(spark, count):
    df = spark.range(4000).withColumn("g", col("id") % 2)
    actual_df = ordered.top_n_per_group(df, ["g"], ["id"], count)
    assert_same_rows(
        actual_df, [(key, key % 2, key // 2 + 1) for key in range(2 * count)]
    )
