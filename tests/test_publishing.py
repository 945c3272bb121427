"""End-to-end CLI tests on the hand-calculated example, from raw files to KPIs, findings and reconciliation reports."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from erario import Warehouse
from erario.cli import main
from erario.operators import dashboard, kpis, quality
from tests import example
from tests.support import make_df, rows_of


def lines(folder: Path) -> list[list[str]]:
    """Return the rows of all CSV part files under a folder, excluding headers."""
    files = sorted(folder.rglob("part-*.csv"))
    assert files, f"nothing was written to {folder}"
    return [
        row
        for file in files
        for row in list(csv.reader(file.read_text("utf-8").splitlines()))[1:]
    ]


def read_json_document(folder: Path) -> dict:
    (file,) = folder.rglob("part-*.json")
    return json.loads(file.read_text("utf-8"))


def run_all(raw: str, output: Path) -> int:
    return main(
        [
            "run-all",
            "--raw-folder",
            raw,
            "--municipality",
            "1",
            "--years",
            "2023-2024",
            "--output",
            str(output),
        ]
    )


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    invalid_files = {
        "pagas/pagas_2023.csv": example.ERROR_PAGE.encode(),
        "liquidadas/2023.csv": b"Ano;Entidade\n2023;A\n",
    }
    return example.write_tree(
        tmp_path_factory.mktemp("raw"), example.FILES | invalid_files
    )


@pytest.fixture(scope="module")
def output(spark, raw, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    assert run_all(raw, output_dir) == 1, "two entities have their stages out of order"
    return output_dir


@pytest.fixture
def stored(spark, output):
    return Warehouse(spark, str(output))


def test_check_passes_without_blocking_findings(stored, warehouse, tmp_path):
    for name in stored.tables():
        df = stored.read(name)
        warehouse.write(
            name,
            df.filter("entidade = 'Fundação Alfa'") if "entidade" in df.columns else df,
        )
    check_args = ["check", "--tables", warehouse.root, "--output", str(tmp_path)]
    assert main([*check_args, "--years", "2024", "--difference-threshold", "0"]) == 1
    assert main(check_args) == 0
    assert lines(tmp_path) == []


def test_compare_reconciles_stored_files_with_new_downloads(spark, warehouse, tmp_path):
    example.write_tree(tmp_path / "files/1/RAW")
    downloads = {
        "empenhadas/2024.csv": example.COMMITTED_CSV.replace(
            '"500,00";"0,00"', '"500,99";"0,00"'
        ).encode(),
        "pagas/2024.csv": example.PAID_CSV.replace('"25,25";', '"26,25";').encode(),
        "2024-12-31.pdf": b"%PDF",
    }
    example.write_tree(tmp_path / "files/1/PORTAL", downloads)
    main(
        [
            "land",
            "--raw-folder",
            str(tmp_path / "files"),
            "--output",
            warehouse.root,
            "--database",
            warehouse.database,
        ]
    )
    pdf_file_id = (
        spark.table(warehouse.sql_name("landed_files"))
        .filter("kind = 'pdf'")
        .first()
        .file_id
    )
    warehouse.write(
        "report_pages",
        make_df(
            spark,
            "file_id long, page_no int, text string",
            (pdf_file_id, 1, example.REPORT_PAGE),
        ),
    )

    main(
        [
            "compare",
            "--tables",
            warehouse.root,
            "--years",
            "2024",
            "--include-revenue",
            "--output",
            str(tmp_path),
        ]
    )
    assert sorted(
        row[2:3] + row[5:] for row in lines(tmp_path / "D_despesas_reconcile")
    ) == [
        ["empenhadas", "1700.00", "1700.99", "0.99", "OK"],
        ["liquidadas", "1500.50", "", "", "PORTAL_NAO_ENCONTRADO"],
        ["pagas", "825.25", "826.25", "1.00", "OK"],
    ]
    assert [
        "1",
        "2024",
        "empenhadas",
        "PORTAL",
        "empenhadas/2024.csv",
        "Empenhado",
        "1",
    ] in lines(tmp_path / "D_columns_used")
    assert lines(tmp_path / "R_receita_reconcile")[0][4:] == [
        "1350.00",
        "1350.00",
        "0.00",
        "1360.00",
        "1360.00",
        "0.00",
        "OK",
    ]
    assert lines(tmp_path / "SUMMARY") == [["1", "2024", "1", "0", "0", "1.00"]]

    main(
        [
            "compare",
            "--tables",
            warehouse.root,
            "--years",
            "2024",
            "--output",
            str(tmp_path),
        ]
    )
    assert lines(tmp_path / "R_receita_reconcile") == []


def test_kpis_accept_fact_column_aliases(spark, stored):
    revenue_df = stored.read("fato_receita").withColumnsRenamed(
        {"previsao": "valor_previsto", "arrecadacao": "valor_arrecadado"}
    )
    spine = kpis.year_spine(make_df(spark, "municipio_id long", (1,)), [2024])
    assert rows_of(
        kpis.revenue_gap(kpis.join_to_spine(spine, kpis.revenue_totals(revenue_df)))
    ) == [(1, 2024, 1350, 1360, -10)]
    assert (
        kpis.execution_by_entity(
            stored.read("fato_despesa").withColumnRenamed("entidade", "nome_entidade")
        ).count()
        == 3
    )


def test_rankings_accept_measure_limit_and_pattern(stored):
    expenses_df = stored.read("fato_despesa")
    assert [
        row[3] for row in rows_of(dashboard.top_entities(expenses_df, "liquidado", 2))
    ] == ["Fundação Alfa", "Órgão Beta"]
    assert rows_of(dashboard.top_entities(expenses_df, pattern="^fundo")) == [
        (1, 2024, 1, "Fundo Gama", Decimal("25.25"))
    ]
    assert rows_of(
        dashboard.search_entities(expenses_df, "órgÃo|gama", "empenhado", 1)
    ) == [(2024, 1, 1, "Órgão Beta", 500)]
    with pytest.raises(ValueError, match="Unknown measure"):
        dashboard.top_entities(expenses_df, "gasto")
