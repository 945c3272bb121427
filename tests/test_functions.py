"""Example-based and property-based tests for column expressions."""

import unicodedata
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import get, transform

from erario.functions import money, paths, roles, text, years
from tests.brute_force import values
from tests.support import make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, inputs, *expressions, data_type="string"):
    rows = (
        make_df(spark, f"value {data_type}", *((value,) for value in inputs))
        .select(*expressions)
        .collect()
    )
    return [tuple(row) if len(row) > 1 else row[0] for row in rows]


def test_money_parsers_handle_mixed_formats(spark):
    cases = {
        "1.234,56": ("1234.56", "1234.56", "1234.56"),
        "1234.56": ("1234.56", "1234.56", "123456"),
        "-3.500,00": ("-3500", "-3500", "-3500"),
        "(2.000,00)": ("-2000", "-2000", "2000"),
        " (2,00) ": (None, "-2", "2"),
        "R$ 10,50": ("10.50", "10.50", "10.50"),
        "1,234.56": ("1.23", "1.23", "1.23"),
        "1,234,567.89": (None, "1234567.89", None),
        "1.234.567": (None, "0", "1234567"),
        "\N{MINUS SIGN}5,00": ("5", "5", "5"),
        "-0,005": ("-0.01", "-0.01", "-0.01"),
        "-": (None, "0", None),
        "abc": (None, "0", None),
        "": ("0", "0", None),
        None: ("0", "0", None),
    }
    actual = evaluate(
        spark, cases, *(parser("value") for parser in money.MONEY_PARSERS.values())
    )
    assert actual == [
        tuple(value and Decimal(value) for value in row) for row in cases.values()
    ]


@hypothesis_settings
@given(
    st.lists(st.text("0123456789,,..-() R$e+", max_size=9), min_size=150, max_size=150)
)
def test_money_parser_matches_reference_implementation(spark, texts):
    assert evaluate(spark, texts, money.money("value")) == list(
        map(values.money, texts)
    )


@hypothesis_settings
@given(st.lists(st.integers(1 - 10**18, 10**18 - 1), min_size=100, max_size=100))
def test_money_format_and_parse_round_trip(spark, cents):
    amounts = [Decimal(value).scaleb(-2) for value in cents]
    assert (
        evaluate(
            spark,
            amounts,
            money.money(money.money_text("value")),
            data_type="decimal(18,2)",
        )
        == amounts
    )


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        ("unidade", ["-1.234.565.000,00 R$", "-4,99 R$", "0,00 R$"]),
        ("mil", ["-1.234.565,00 R$ mil", "0,00 R$ mil", "0,00 R$ mil"]),
        ("milhões", ["-1.234,57 R$ mi", "0,00 R$ mi", "0,00 R$ mi"]),
        ("bilhões", ["-1,23 R$ bi", "0,00 R$ bi", "0,00 R$ bi"]),
    ],
)
def test_display_text_formats_each_scale(spark, scale, expected):
    amounts = [Decimal("-1234565000"), Decimal("-4.99"), None]
    assert (
        evaluate(
            spark,
            amounts,
            money.display_text("value", scale),
            data_type="decimal(28,2)",
        )
        == expected
    )


def test_display_text_rejects_unknown_scale(spark):
    with pytest.raises(ValueError, match="Unknown scale"):
        money.display_text("value", "trilhões")


def test_folding_covers_latin_greek_and_cyrillic_in_both_unicode_forms(spark):
    letters = [
        chr(code)
        for code in (*range(0x20, 0x300), *range(0x370, 0x480), *range(0x1E00, 0x2000))
    ]
    words = [
        form
        for letter in letters
        for form in (f"x{letter}x", unicodedata.normalize("NFD", f"x{letter}x"))
    ]
    assert evaluate(spark, words, text.folded("value")) == list(map(values.fold, words))
    assert list(map(text.fold_name, words)) == list(map(values.fold, words))


def test_folding_decomposes_hangul_and_ideographs(spark):
    code_points = (
        *range(0xAC00, 0xD7A4),
        *range(0xF900, 0xFA6E),
        *range(0x2F800, 0x2F810),
        0x09CB,
        0x2000,
        0x304C,
    )
    words = [
        "".join(f"É{chr(code)}😀" for code in code_points[start::50])
        for start in range(50)
    ]
    assert evaluate(spark, words, text.folded("value")) == list(map(values.fold, words))


def test_trimming_removes_all_unicode_whitespace(spark):
    assert evaluate(
        spark,
        [f"{values.WHITESPACE}a b{values.WHITESPACE}", None],
        text.trimmed("value"),
    ) == ["a b", None]


def test_header_normalization_matches_in_spark_and_python(spark):
    cases = {
        " Líquido - Orçamento": "líquido_orçamento",
        "EXERCÍCIO": "exercicio",
        "Exercício/Mês": "exercício_mês",
    }
    assert evaluate(spark, cases, text.normalize_header("value")) == list(
        cases.values()
    )
    assert list(map(text.normalize_name, cases)) == list(cases.values())


def test_year_extraction_from_file_paths(spark):
    expected = {
        "2019/lote0001_2024-12-31.csv": (1, 2024, 2024),
        "2019/a_2023-02-30.csv": (2023, 2023, 2019),
        "x/1850_1999.csv": (1850, 1999, None),
        "0000-01-01.csv": (0, None, None),
        "2020/sem_ano.csv": (None, None, 2020),
    }
    filename = paths.file_name("value")
    actual = evaluate(
        spark,
        expected,
        years.first_year(filename),
        years.report_year(filename),
        years.path_year("value"),
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    ("selector", "expected"),
    [
        ("2024", (2024,)),
        ("2021, 2019,2021", (2019, 2021)),
        ("2021-2019", (2019, 2020, 2021)),
    ],
)
def test_year_selectors(selector, expected):
    assert (
        years.parse_years(selector)
        == expected
        == years.parse_years(years.format_years(expected))
    )


@pytest.mark.parametrize(
    "selector",
    ["", "24", "2019-", "2019-2020-2021", "2018,", "2018;2019", "2018,2020-2021"],
)
def test_parse_years_rejects_malformed_selector(selector):
    with pytest.raises(ValueError, match="Malformed year selector"):
        years.parse_years(selector)


def test_matches_inputs_accepts_files_directories_and_globs(spark):
    expected = {
        "a/b/c.csv": True,
        "ab/c.csv": False,
        "x (1).csv": True,
        "p/q1.csv": True,
        "p/r/q1.csv": False,
    }
    assert evaluate(
        spark, expected, paths.matches_inputs("value", ["a/", "x (1).csv", "*/q?.csv"])
    ) == [*expected.values()]


@pytest.mark.parametrize(
    ("headers", "expected"),
    [
        (["Exercício base", "Ano"], "Ano"),
        (["Ano base", "Exercício base"], "Exercício base"),
        (["Plano", "Fim do exercício"], None),
        ([], None),
    ],
)
def test_column_role_resolves_same_header_for_tables_and_files(
    spark, headers, expected
):
    files_df = make_df(spark, "headers array<string>", (headers,)).withColumn(
        "folded", transform("headers", text.folded)
    )
    assert (
        roles.YEAR.find(headers)
        == expected
        == files_df.select(get("headers", roles.YEAR.position())).first()[0]
    )
