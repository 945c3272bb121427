"""Tests for table storage, reports, merges and scratch space."""

import json
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from erario import Warehouse, session
from erario.sinks import keyed
from erario.sinks.folders import FileFormat
from erario.sinks.keyed import KeyedTable, compact
from erario.warehouse import MissingTableError
from tests.support import make_df, rows_of, count_rows_on_disk

SCHEMA = "name string, value int, exercicio int"


def delete_obsolete(warehouse: Warehouse) -> None:
    for folder in warehouse.versions("t").obsolete():
        shutil.rmtree(folder)


def test_replace_years_clears_years_without_rows_and_preserves_other_partitions(
    spark, warehouse
):
    warehouse.write(
        "t",
        make_df(spark, SCHEMA, ("a", 1, 2022), ("b", 2, 2023), ("c", 3, 2024)),
        year="exercicio",
    )
    warehouse.replace_years(
        "t",
        make_df(spark, SCHEMA, ("new", 4, 2024), ("not asked for", 5, 2022)),
        [2023, 2024],
    )
    assert rows_of(warehouse.read("t")) == [("a", 1, 2022), ("new", 4, 2024)]


def test_empty_table_preserves_schema(spark, warehouse):
    warehouse.replace_years("t", make_df(spark, SCHEMA), [2024])
    assert warehouse.read("t").dtypes == make_df(spark, SCHEMA).dtypes


def test_incompatible_layout_raises_and_leaves_table_unchanged(spark, warehouse):
    df = make_df(spark, SCHEMA, ("a", 1, 2022))
    warehouse.write("t", df)
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.replace_years("t", df, [2022])
    with pytest.raises(ValueError, match="numbered loads"):
        warehouse.write_load("t", 1, df.withColumnRenamed("exercicio", "ano"))
    with pytest.raises(MissingTableError):
        warehouse.read("absent")
    assert rows_of(warehouse.read("t")) == [("a", 1, 2022)]


def test_register_rejects_catalog_name_conflict(spark, warehouse):
    other_warehouse = Warehouse(spark, f"{warehouse.root}/other", warehouse.database)
    for target in (warehouse, other_warehouse):
        target.write("t", make_df(spark, SCHEMA))
    assert warehouse.register("t") == warehouse.register("t")
    with pytest.raises(ValueError, match="stored elsewhere"):
        other_warehouse.register("t")


def test_merge_upserts_and_deletes_without_rewriting_other_partitions(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["name", "exercicio"])
    table.merge(
        make_df(
            spark,
            SCHEMA,
            ("old", 1, 2022),
            ("gone", 1, 2023),
            ("kept", 1, 2024),
            (None, 1, 2024),
        )
    )
    unaffected_files = sorted(Path(warehouse.path("t"), "exercicio=2022").iterdir())
    updates_df = make_df(spark, SCHEMA, (None, 2, 2024), ("new", 2, 2025))
    expected = [(None, 2, 2024), ("kept", 1, 2024), ("new", 2, 2025), ("old", 1, 2022)]
    for _ in range(2):
        table.merge(
            updates_df,
            changed=updates_df.union(make_df(spark, SCHEMA, ("gone", None, 2023))),
        )
        assert rows_of(table.current()) == expected
    with pytest.raises(ValueError, match="must be compacted"):
        warehouse.replace_years("t", updates_df, [2024])
    compact(warehouse, "t")
    assert rows_of(table.current()) == expected
    delete_obsolete(warehouse)
    assert (
        rows_of(spark.read.parquet(warehouse.path("t")))
        == rows_of(table.current())
        == expected
    )
    assert count_rows_on_disk(warehouse.path("t"), "name") == len(expected)
    assert (
        sorted(Path(warehouse.path("t"), "exercicio=2022").iterdir())
        == unaffected_files
    )


def test_compaction_interrupted_during_partition_swap_loses_no_rows(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, "t", ["name", "exercicio"])
    table.merge(make_df(spark, SCHEMA, ("kept", 1, 2024), ("changed", 1, 2024)))
    table.merge(make_df(spark, SCHEMA, ("changed", 2, 2024)))

    def delete_partition_and_interrupt(*_):
        shutil.rmtree(Path(warehouse.path("t"), "exercicio=2024"))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileFormat, "replace_years", delete_partition_and_interrupt)
        compact(warehouse, "t")
    assert rows_of(table.current()) == [("changed", 2, 2024), ("kept", 1, 2024)]
    table.merge(make_df(spark, SCHEMA, ("changed", 3, 2024)))
    compact(warehouse, "t")
    assert rows_of(table.current()) == [("changed", 3, 2024), ("kept", 1, 2024)]


def test_merge_writes_only_changed_rows_and_keys_and_is_visible_in_catalog(
    spark, warehouse, monkeypatch
):
    def get_catalog_totals() -> list[tuple]:
        return rows_of(
            spark.table(warehouse.register("t")).selectExpr(
                "count(*)", "sum(value)", "count(note)"
            )
        )

    table = KeyedTable(warehouse, "t", ["municipio_id", "exercicio"])
    df = spark.range(3000).selectExpr(
        "id AS municipio_id", "0 AS value", "int(2023 + id % 2) AS exercicio"
    )
    table.create(df)
    warehouse.register("t")
    files_before = set(Path(warehouse.path("t")).rglob("part-*"))
    table.merge(
        df.filter("municipio_id = 1").selectExpr(
            "municipio_id", "7 AS value", "'new' AS note", "exercicio"
        )
    )
    table.compact_if_due()
    assert (
        files_before < set(Path(warehouse.path("t")).rglob("part-*"))
        and count_rows_on_disk(warehouse.path("t")) == 3000 + 2
    )
    assert get_catalog_totals() == [(3000, 7, 1)]
    table.merge(
        df.filter("municipio_id = 3").selectExpr(
            "municipio_id", "2L AS value", "exercicio"
        )
    )
    assert get_catalog_totals() == [(3000, 9, 1)]

    monkeypatch.setattr(keyed, "MAX_PENDING_VERSIONS", 2)
    table.compact_if_due()
    delete_obsolete(warehouse)
    assert (
        get_catalog_totals() == [(3000, 9, 1)]
        and count_rows_on_disk(warehouse.path("t")) == 3000
    )
    table.merge(df.filter("municipio_id = 7"))
    table.replace_years(df.filter("municipio_id = 5"), [2023, 2024])
    assert rows_of(table.current().select(*df.columns)) == [(5, 0, 2024)]


def test_interrupted_merge_is_not_visible_and_retry_adds_no_duplicates(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, "t", ["name", "exercicio"])
    new_rows = [("new", 1, 2024), ("new", 2, 2024)]
    table.create(make_df(spark, SCHEMA, ("kept", 0, 2024)))

    def interrupt_before_writing_keys(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileFormat, "write", interrupt_before_writing_keys)
        table.merge(make_df(spark, SCHEMA, *new_rows))
    assert rows_of(table.current()) == [("kept", 0, 2024)]
    table.merge(make_df(spark, SCHEMA, *new_rows))
    assert rows_of(table.current()) == [("kept", 0, 2024), *new_rows]


def test_scratch_warehouse_is_under_checkpoint_dir(spark):
    assert Warehouse.scratch(spark).root.startswith(session.get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
