"""Tests for the outputs of the inventory, cleaning, recovery and release jobs, including interruptions and reruns."""

from decimal import Decimal

import pytest

from erario import Warehouse
from erario.cli import main
from erario.model import STAGING_TABLES
from erario.plans import cleaning, inventory, recovery, releases
from erario.warehouse import MissingTableError
from tests import example
from tests.support import make_df, make_landed_files, rows_of


def stop(*_):
    raise InterruptedError


def test_directory_inventory_matches_landed_files_inventory(spark, warehouse, tmp_path):
    files = {"a.csv": b"12", "_old/.b.csv": b"", "pagas/2024/c.txt": b"345"}
    root = example.write_tree(tmp_path, files)
    main(
        [
            "inventory",
            "--raw-folder",
            root,
            "--municipality",
            "1",
            "--output",
            warehouse.root,
        ]
    )
    table_inventory_df = inventory.inventory_raw_tree(
        make_landed_files(spark, files), Warehouse.scratch(spark)
    )
    assert rows_of(warehouse.read(inventory.FOLDERS)) == rows_of(table_inventory_df)
    assert rows_of(table_inventory_df)[0] == (1, "RAW", "", 3, 2, 1, 1, 5)
    empty_files_df = spark.read.csv(
        f"{warehouse.root}/{inventory.EMPTY_FILES}", header=True
    )
    assert rows_of(empty_files_df.select("path")) == [("_old/.b.csv",)]


def test_clean_and_quarantine_row_counts_match_summary(spark, awkward_dir, warehouse):
    main(["clean", "--tables", awkward_dir, "--output", warehouse.root])
    accepted = [
        (table, "aceita", warehouse.read(cleaning.CLEAN_TABLES[table]).count())
        for table in STAGING_TABLES
    ]
    quarantined = rows_of(
        warehouse.read(cleaning.QUARANTINE).groupBy("tabela", "destino").count()
    )
    summary_df = (
        warehouse.read(cleaning.CLEANING_SUMMARY)
        .groupBy("tabela", "destino")
        .sum("linhas")
    )
    assert rows_of(summary_df) == sorted(accepted + quarantined)
    dtypes = dict(warehouse.read(cleaning.CLEAN_TABLES["stg_receitas"]).dtypes)
    assert (dtypes["exercicio"], dtypes["para_mais"]) == ("int", "decimal(18,2)")


def test_revenue_backfill_uses_only_reconciled_reports_and_is_idempotent(
    spark, warehouse
):
    page_rows = [
        (1, 1, example.REPORT_PAGE),
        (2, 1, example.REPORT_PAGE.replace("200,00", "201,00")),
    ]
    pages_df = make_df(spark, "file_id long, page_no int, text string", *page_rows)
    inputs = (
        pages_df,
        make_landed_files(spark, {"2024.pdf": b"", "2023.pdf": b""}),
        make_df(spark, "municipio_id long", (1,)),
    )
    expected_gaps = [("2022", "SEM_RELATORIO"), ("2023", "NAO_CONFERE")]
    for missing_year_count in (3, 2):
        assert (
            recovery.recover_revenue_years(
                *inputs, warehouse, [2022, 2023, 2024]
            ).count()
            == missing_year_count
        )
        fact_df = warehouse.read("fato_receita").select(
            "exercicio", "codigo", "arrecadacao"
        )
        assert rows_of(fact_df) == [
            (2024, "07", 200),
            (2024, "11", 60),
            (2024, "11", 1100),
        ]
        redownload_df = spark.read.csv(
            f"{warehouse.root}/{recovery.REPORTS_TO_REDOWNLOAD}", header=True
        )
        assert rows_of(redownload_df.select("exercicio", "status")) == expected_gaps


def test_publish_is_atomic_and_preserves_previous_release(
    spark, warehouse, monkeypatch
):
    def make_fact_tables(paid_amount: int) -> list:
        base_df = make_df(
            spark,
            "municipio_id long, exercicio int, v decimal(18,2)",
            (1, 2024, Decimal(1)),
        )
        stage_exprs = (
            "v valor_empenhado",
            "v valor_liquidado",
            f"v * {paid_amount} valor_pago",
        )
        return [
            base_df.selectExpr("*", "string(NULL) entidade", *stage_exprs),
            base_df.selectExpr(
                "*",
                "'11' codigo",
                "'Impostos' especificacao",
                "v previsao",
                "v arrecadacao",
            ),
        ]

    release_store = releases.Releases(spark, warehouse.root)
    release_store.publish(*make_fact_tables(1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "changed_figures", stop)
        release_store.publish(*make_fact_tables(9))
    with pytest.raises(MissingTableError):
        release_store.tables(2)
    assert release_store.publish(*make_fact_tables(3)) == 2
    main(["compare-releases", "--releases", "1", "2", "--output", warehouse.root])
    changes = [(releases.BY_ENTITY, 1, 2024, None, "pago", "changed", 1, 3, 2)]
    assert (
        rows_of(release_store.tables().read(releases.CHANGES))
        == rows_of(warehouse.read(releases.CHANGES))
        == changes
    )
