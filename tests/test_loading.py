"""Tests for the jobs that land files and load them into staging."""

import os

import pytest
from erario.operators.facts import staging_totals
from erario.plans import landing
from erario.sources.landing import read_folder_tree
from tests import example
from tests.support import make_landed_files, rows_of

INITIAL_FILES = {
    "pagas/a_2023.csv": "Exercício;Entidade;Pago - Orçamento\n2023;A;1,00\n2023;A;1,00\n2023 total;;2,00\n"
}
INCREMENTAL_FILES = {
    "pagas/b_2024.csv": 'Obs.,Pago Orç.,Órgão,Ano\n,"5,00",B,2024\nnota,"7,00",C,\n'
}


def stop(*_):
    raise InterruptedError


def test_landing_converts_to_utf8_rejects_invalid_files_and_is_idempotent(
    spark, warehouse
):
    downloads = {
        "a.csv": "ç;b\n".encode("latin-1"),
        "b.pdf": b"%PDF\xff",
        "c.csv": example.ERROR_PAGE,
        "d": b"?",
    }
    for _ in range(2):
        landing.land_downloads(make_landed_files(spark, downloads), warehouse)
        landed_df, rejected_df = (
            warehouse.read(name).select("path", "content")
            for name in ("landed_files", "rejected_files")
        )
        assert rows_of(landed_df) == [
            ("a.csv", "ç;b\n".encode()),
            ("b.pdf", b"%PDF\xff"),
        ]
        assert rows_of(rejected_df) == [
            ("c.csv", example.ERROR_PAGE.encode()),
            ("d", b"?"),
        ]
