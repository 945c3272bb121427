"""Tests comparing jobs on chunked exports with the same jobs on whole files. All exports are synthetic."""

from decimal import Decimal

import pytest

from erario import Warehouse
from erario.model import STAGING_TABLES
from erario.operators import exports
from erario.operators.history import restatement_history
from erario.plans.pending_work import find_pending_work
from erario.session import checkpoint
from erario.sources.csv_files import parse_csv_files
from erario.sources.landing import detach_from_tree, read_folder_tree
from tests import example
from tests.support import TABLES, make_df, rows_of, run_cases_concurrently

CHUNK_BYTES = 150
YEARS = [2022, 2023, 2024]
PAID_TABLE = "stg_despesas_pagas"


def make_export_csv(
    rows: list[tuple], sep: str = ";", line_sep: str = "\n", stage: str = "Pago"
) -> str:
    csv_rows = [
        ("Exercício", "Entidade", f"{stage} - Orçamento", "Líquido"),
        *((*row, row[-1]) for row in rows),
    ]
    return "".join(
        sep.join(f'"{cell}"' for cell in csv_row) + line_sep for csv_row in csv_rows
    )


def lines(num_rows: int, year: int = 2024, amount: str = "1.000,50") -> list[tuple]:
    return [(year, f"Órgão\n{index}", amount) for index in range(num_rows)]


ROWS_WITH_SUBTOTALS = [
    *lines(20),
    *[("total", "", "9,00")] * 12,
    *lines(20),
    ("total", "", "40.020,00"),
    *lines(9, amount="0"),
]
FILES = {
    "1/RAW/pagas/a_2024.csv": make_export_csv(lines(30, amount="7,00")).encode(),
    "1/RAW/pagas/b_2024.csv": make_export_csv(ROWS_WITH_SUBTOTALS).encode("latin-1"),
    "1/PORTAL/pagas/b_2024.csv": make_export_csv(
        ROWS_WITH_SUBTOTALS, ",", "\r\n"
    ).encode("utf-8-sig"),
    "1/RAW/pagas/c_2022_2023.csv": make_export_csv(
        [*lines(15, 2022, "2.5"), *lines(15, 2023, "2,50")]
    ).encode(),
    "1/PORTAL/pagas/c_2022_2023.csv": make_export_csv(
        [*lines(15, 2022, "2.5"), *lines(16, 2023, "2,50")]
    ).encode(),
    "1/RAW/liquidadas/cut_2024.csv": make_export_csv(
        lines(30), stage="Liquidado"
    ).encode()[:-3],
    "1/RAW/liquidadas/other_columns_2023.csv": (
        "Ano;Entidade;Nota\n" + "2023;Alfa;sem valor\n" * 30
    ).encode(),
    "1/RAW/liquidadas/other_year_2022.csv": make_export_csv(
        lines(30), stage="Liquidado"
    ).encode(),
    f"1/RAW/{example.REVENUE_PATH}": (
        example.REVENUE_CSV + "2024,7,OUTRAS,,1.0,2.0,1.0,0.0\n" * 30
    ).encode(),
    "2/RAW/pagas/short_2024.csv": make_export_csv(lines(1)).encode(),
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    example.write_tree(raw_dir := tmp_path_factory.mktemp("raw"), FILES)
    return raw_dir


@pytest.fixture(scope="module")
def sources(spark, root):
    """Return the files as a directory source (large files are chunked) and as a table source (never chunked)."""
    tree_df = read_folder_tree(spark, str(root))
    return tree_df, checkpoint(detach_from_tree(tree_df))


@pytest.fixture(scope="module")
def results(spark, sources, request):
    def run_job(job):
        return [
            list(map(rows_of, job(files_df, Warehouse.scratch(spark))))
            for files_df in sources
        ]

    return run_cases_concurrently(request, "job", run_job)


def test_file_with_malformed_last_chunk_is_flagged_for_redownload(
    spark, data_root, sources
):
    tables = Warehouse(spark, str(data_root / "sf0.001")).read_all(*TABLES)
    pending_df = find_pending_work(
        sources[0],
        tables,
        make_df(spark, "municipio_id long", (1,)),
        [2024],
        Decimal(1),
        CHUNK_BYTES,
    )
    stored_df = pending_df.filter("file_id IS NOT NULL").selectExpr(
        "fonte", "acao = 'download'"
    )
    assert rows_of(stored_df) == [
        ("liquidadas", True),
        ("pagas", False),
        ("receitas", False),
    ]
