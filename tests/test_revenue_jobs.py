"""Tests for the revenue jobs that convert report pages to CSV, and CSV to the typed table and its views."""

import pytest
from erario.plans import revenue
from tests import example
from tests.support import make_df, make_landed_files, rows_of

LINES = [
    ("11", "", "Renúncia", 50, 60, 0, 10),
    ("11", "IMPOSTOS, TAXAS", "", 1000, 1100, 100, 0),
    ("7", "SERVIÇOS", "", 300, 200, 0, 100),
]


def test_revenue_model_from_reports_matches_model_from_csv(spark, warehouse):
    files_df = make_landed_files(
        spark,
        {
            "2024.pdf": b"%PDF",
            "2024_v2.pdf": b"%PDF",
            example.REVENUE_PATH: example.REVENUE_CSV,
        },
    )
    page_rows = [
        (1, 1, example.REPORT_PAGE.replace("300", "999")),
        (2, 1, example.REPORT_PAGE),
    ]
    pages_df = make_df(spark, "file_id long, page_no int, text string", *page_rows)
    report_rows = rows_of(
        revenue.build_model_from_reports(pages_df, files_df, warehouse, [2024])
    )
    assert report_rows == rows_of(
        revenue.build_revenue_model(files_df, warehouse, [2024])
    )


def test_missing_and_rejected_files_are_reported(spark, warehouse):
    # Synthetic revenue files, deliberately corrupted for this test.
    invalid_csvs = {
        "not comma-separated": example.REVENUE_CSV.replace(",", ";"),
        "missing headers: subitem": example.REVENUE_CSV.replace("subitem", "Subitem"),
        "row without a valid ano": example.REVENUE_CSV + "24,1\n",
        "row without a codigo": example.REVENUE_CSV + "2024, \n",
        "HTML page": example.ERROR_PAGE,
    }
    files = {
        example.REVENUE_PATH.replace("2024", str(year)): text
        for year, text in enumerate(invalid_csvs.values(), 2019)
    }
    assert (
        revenue.build_revenue_model(
            make_landed_files(spark, files), warehouse, range(2018, 2024)
        ).count()
        == 0
    )
    report_df = warehouse.read(revenue.REVENUE_FILE_REPORT).select(
        "exercicio", "status", "error"
    )
    assert rows_of(report_df) == [
        (2018, "missing", None),
        *((year, "rejected", reason) for year, reason in enumerate(invalid_csvs, 2019)),
    ]


def test_pdf_decoding_extracts_pages_and_isolates_failures(spark, warehouse):
    # Fake PDFs: text after the magic bytes, with form feeds between pages.
    files_df = make_landed_files(
        spark,
        {
            "a.pdf": b"%PDFone\ftwo",
            "cut.pdf": b"%PDF\xff",
            "error.pdf": example.ERROR_PAGE,
        },
    )
    revenue.decode_report_pdfs(
        files_df, warehouse, lambda content: content[4:].decode().split("\f")
    )
    assert rows_of(warehouse.read("report_pages")) == [(1, 1, "one"), (1, 2, "two")]
    ((file_id, error),) = rows_of(warehouse.read(revenue.UNDECODABLE_PDFS))
    assert file_id == 2 and "UnicodeDecodeError" in error


def test_pdf_decoding_reports_missing_dependency(spark, warehouse, monkeypatch):
    monkeypatch.setattr("erario.sources.pdf_files.find_spec", lambda name: None)
    with pytest.raises(ImportError, match="pypdf"):
        revenue.decode_report_pdfs(make_landed_files(spark, {}), warehouse)
