"""Tests for parameterised queries. The SQL injection payloads are synthetic."""

import re

import pytest
from pyspark.errors import ParseException

from erario import Warehouse
from erario.cli import main
from erario.operators.cleaning import MissingColumnError
from erario.queries.facts import AMOUNTS_BY_LABEL
from erario.sources.stored_tables import MissingParameterError, StoredTables
from erario.warehouse import MissingTableError
from tests.support import make_df, rows_of

LABELS = [
    "d'Água",
    '"Casa"',
    "%' OR 1=1 --",
    "back\\",
    "\\' OR true --",
    ":years",
    "${env:HOME}",
    "{0}?",
    "a\nb",
]
REQUEST = {
    "table": "gastos",
    "label": "a.b`c",
    "amount": "valor",
    "years": [2024],
    "text": None,
}


@pytest.fixture(scope="module")
def store(spark):
    rows = [
        (1, year, label, amount)
        for year in (2023, 2024)
        for amount, label in enumerate([*LABELS, None])
    ]
    df = make_df(
        spark, "municipio_id long, exercicio int, label string, valor int", *rows
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.write(
        "gastos", df.withColumnRenamed("label", REQUEST["label"]), "exercicio"
    )
    return warehouse


def test_bound_values_are_treated_as_literals(store):
    tables = StoredTables(store)
    for amount, label in enumerate(LABELS):
        assert rows_of(tables.query(AMOUNTS_BY_LABEL, REQUEST | {"text": label})) == [
            (1, 2024, label, 1, amount)
        ]
    assert tables.query(AMOUNTS_BY_LABEL, REQUEST).count() == len(LABELS) + 1
    assert tables.query(AMOUNTS_BY_LABEL, REQUEST | {"years": []}).isEmpty()


def test_bound_parameters_allow_partition_pruning_and_predicate_pushdown(store, capsys):
    StoredTables(store).query(AMOUNTS_BY_LABEL, REQUEST | {"text": "Casa"}).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*2024", plan) and re.search(
        r"PushedFilters: .*StringContains", plan
    )


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"table": "absent"}, MissingTableError),
        ({"table": "gastos WHERE false"}, MissingTableError),
        ({"table": "parquet.`/etc`"}, MissingTableError),
        ({"amount": "valor) + sum(1"}, MissingColumnError),
        ({"label": None}, MissingParameterError),
    ],
)
def test_rejects_invalid_table_and_column_identifiers(store, change, error):
    with pytest.raises(error):
        StoredTables(store).query(AMOUNTS_BY_LABEL, REQUEST | change)


def test_rejects_missing_parameters_and_write_statements(store):
    with pytest.raises(MissingParameterError, match="least"):
        StoredTables(store).query("SELECT * FROM gastos WHERE valor > :least")
    with pytest.raises(ParseException):
        StoredTables(store).query("INSERT INTO gastos SELECT * FROM gastos")


def test_cli_runs_ad_hoc_query_without_leaking_temp_views(spark, store, warehouse):
    query = "SELECT :note AS note, count(*) AS n FROM Gastos WHERE valor >= :least;"
    options = [
        "--set",
        "note=1=1",
        "least:=7.5",
        "--tables",
        store.root,
        "--output",
        warehouse.root,
    ]
    main(["sql", "--sql", query, *options])
    assert rows_of(warehouse.read("resultado")) == [
        ("1=1", 4)
    ] and not spark.catalog.tableExists("gastos")
