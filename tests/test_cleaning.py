"""Tests for cleaning operators on DataFrames with named columns."""

import hashlib
from decimal import Decimal

import pytest

from erario.functions import roles
from erario.operators import cleaning
from tests.support import NEW_YEAR, make_df, rows_of


def test_normalizes_headers_to_column_names(spark):
    df = make_df(spark, "a int, b int", (1, 2)).toDF(
        "\N{BYTE ORDER MARK}Exercício", "Pago – Orç./Mês "
    )
    assert cleaning.normalize_headers(df).columns == ["exercicio", "pago_orç._mês"]


def test_rejects_headers_that_collide_after_normalization(spark):
    with pytest.raises(ValueError, match="a_b"):
        cleaning.normalize_headers(make_df(spark, "`a b` int, `A-B` int"))


def test_binds_roles_to_canonical_column_names(spark):
    df = make_df(spark, "Ano string, `Órgão resp.` string", ("2024", "Gabinete"))
    bound_df = cleaning.bind_roles(
        df, {"exercicio": roles.YEAR, "entidade": roles.ENTITY, "liquido": roles.NET}
    )
    assert rows_of(bound_df.select("exercicio", "entidade")) == [("2024", "Gabinete")]
    with pytest.raises(cleaning.MissingColumnError, match="liquido"):
        cleaning.bind_roles(df, {"liquido": roles.NET}, required=["liquido"])


@pytest.mark.parametrize(
    ("mode", "kept"),
    [
        ("year_cell", [2, 3, 4, 5, 6]),
        ("word", [4, 5]),
        ("exact", [1, 2, 4, 5]),
        ("label", [1, 2, 4, 5, 6]),
    ],
)
def test_drops_total_rows_by_mode(spark, mode, kept):
    df = make_df(
        spark,
        "n int, `Exercício` string, entidade string, `Código` string",
        (1, "2024 total", None, "1"),
        (2, "2024", "TOTAL abc", "1"),
        (3, "2024", "A", " Total "),
        (4, "2024", "Subtotal", "1"),
        (5, None, None, None),
        (6, "2024", "total", "1"),
    )
    assert [row[0] for row in rows_of(cleaning.drop_total_rows(df, mode))] == kept


def test_parses_and_formats_money_columns(spark):
    parsed_df = cleaning.parse_money_columns(
        make_df(spark, "`a.b` string, c string", ("(1.500,00)", "x")), ["a.b", "c"]
    )
    assert rows_of(parsed_df) == [(Decimal(-1500), None)]
    assert rows_of(cleaning.format_money_columns(parsed_df, ["a.b", "c"], "mil")) == [
        ("-1,50 R$ mil", "0,00 R$ mil")
    ]
    assert rows_of(
        cleaning.format_money_columns(parsed_df, ["a.b", "c"], labelled=False)
    ) == [("-1.500,00", None)]


def test_fingerprint_preserves_null_positions_and_ignores_existing_hash(spark):
    df = make_df(spark, "a string, b string, ano int", ("é", None, 2024))
    rehashed_df = cleaning.fingerprint_rows(
        cleaning.fingerprint_rows(df), loaded_at=NEW_YEAR
    )
    assert rows_of(rehashed_df) == [
        ("é", None, 2024, hashlib.md5("é||||2024".encode()).hexdigest(), NEW_YEAR)
    ]


def test_filter_new_rows_keeps_duplicates_only_within_first_file(spark):
    schema = "municipio_id long, id_linha_hash string, file_id long, path string"
    first_file_row = (1, "x", 9, "a.csv")
    other_municipality_row = (2, "x", 3, "c.csv")
    incoming_df = make_df(
        spark,
        schema,
        first_file_row,
        first_file_row,
        (1, "x", 2, "b.csv"),
        other_municipality_row,
        (1, "known", 9, "a.csv"),
    )
    existing_df = make_df(spark, schema, (1, "known", 0, "old.csv"))
    assert rows_of(cleaning.filter_new_rows(incoming_df, existing_df)) == [
        first_file_row,
        first_file_row,
        other_municipality_row,
    ]
