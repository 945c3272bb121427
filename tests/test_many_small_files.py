"""Tests that guard against per-file overhead in directory trees with millions of small files."""

import pytest
from erario.sources import trees
from erario.sources.landing import read_folder_tree
from tests import example


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([], []), ([0, 4, 6, 1], [[0, 4, 6], [1]]), ([30, 2, 30], [[30], [2], [30]])],
)
def test_batching_groups_small_files_and_isolates_large_files(
    monkeypatch, sizes, expected
):
    monkeypatch.setattr(trees, "_BATCH_BYTES", 10)
    assert [
        list(map(len, batch)) for batch in trees._batch_by_size(map(bytes, sizes))
    ] == expected


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toJSON()


def test_filters_do_not_repeat_path_parsing(spark, tmp_path):
    files_df = read_folder_tree(
        spark, example.write_tree(tmp_path, {"1/RAW/pagas/a.csv": b""}), side="RAW"
    )
    listing_df = files_df.select("file_id", "municipio_id", "side", "path")
    filtered_df = listing_df.filter(
        "path LIKE '%.csv' AND path LIKE 'pagas/%' AND municipio_id = 1"
    )
    assert (
        optimized_plan(filtered_df).count("StringSplit")
        == optimized_plan(listing_df).count("StringSplit")
        > 0
    )
    assert filtered_df.count() == 1
