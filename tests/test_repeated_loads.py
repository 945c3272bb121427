"""Tests for incremental loads: which files are opened, which existing rows are scanned, and interrupted runs."""

import os
import shutil
from pathlib import Path

import pytest
from erario.operators.cleaning import (
    ROW_HASH,
    filter_new_rows,
    find_duplicate_candidates,
)
from erario.plans.landing import land_downloads
from erario.sources.landing import read_folder_tree
from tests.support import rows_of

PAID_TABLE = "stg_despesas_pagas"


def make_export_csv(*entities: str, year: int | str = 2024) -> bytes:
    return "".join(
        ["Ano;Entidade\n", *(f"{year};{entity}\n" for entity in entities)]
    ).encode()


def test_small_load_prunes_year_partitions_and_limits_duplicate_candidates(
    spark, warehouse
):
    def make_load_df(start: int, end: int):
        year_expr = "element_at(array(2022, 2023, 2024, NULL), int(id % 4) + 1) AS ano"
        lineage_exprs = "id % 7 AS municipio_id", "'a.csv' AS path", "1L AS file_id"
        return spark.range(start, end).selectExpr(
            "id", *lineage_exprs, f"md5(string(id)) AS {ROW_HASH}", year_expr
        )

    warehouse.write_load("t", 1, make_load_df(0, 200_000))
    existing_df = warehouse.read("t")
    incoming_df = make_load_df(199_800, 200_100).filter("id % 4 > 1")
    for file in Path(warehouse.path("t")).glob("*/ano=202[23]/part-*"):
        file.write_bytes(b"reading this would fail")
    assert (
        100
        <= find_duplicate_candidates(
            existing_df, incoming_df, ["municipio_id", ROW_HASH]
        ).count()
        < 1500
    )
    assert rows_of(filter_new_rows(incoming_df, existing_df).select("id")) == [
        (n,) for n in range(200_000, 200_100) if n % 4 > 1
    ]
    assert filter_new_rows(incoming_df.limit(0), existing_df).isEmpty()
