"""Extract PDF revenue reports to CSV, and load the revenue lines into a typed table with views."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from erario.functions.text import padded_code
from erario.functions.total_rows import EXACT_TOTAL_PATTERN
from erario.model import FISCAL_YEAR_KEY, REPORT_PAGES, REPORT_YEAR_KEY
from erario.operators import revenue
from erario.operators.cleaning import filter_years
from erario.operators.kpis import year_spine
from erario.operators.reconcile import last_by_path
from erario.operators.report_pages import (
    merge_report_pages,
    parse_page_records,
    report_documents,
)
from erario.session import cached, checkpoint, run_concurrently
from erario.sinks.reports import write_report_csv
from erario.sources.pdf_files import read_pdf_pages
from erario.warehouse import Warehouse

UNDECODABLE_PDFS = "pdfs_ilegiveis"
TYPED_REVENUE = "stg_receitas_tipadas"
REVENUE_FILE_REPORT = "log_receitas"
DETAIL_VIEW = "vw_receita_linhas"
VIEWS = {
    "vw_receita_por_tipo": revenue.BY_CATEGORY,
    "vw_receita_por_subitem": revenue.BY_SUBITEM,
    "vw_receita_resumo_anual": revenue.BY_YEAR,
}


def decode_report_pdfs(
    files: DataFrame,
    target: Warehouse,
    text_extractor: Callable[[bytes], list[str]] | None = None,
) -> None:
    """Rebuild the `report_pages` table from all PDFs, and record decoding failures in `pdfs_ilegiveis`."""
    with cached(read_pdf_pages(files, text_extractor)) as decoded:
        target.write(REPORT_PAGES, decoded.filter("page_no IS NOT NULL").drop("error"))
        target.write(
            UNDECODABLE_PDFS,
            decoded.filter("page_no IS NULL").select("file_id", "error"),
        )


def extract_revenue_reports(
    pages: DataFrame,
    files: DataFrame,
    output_dir: str,
    by_year: bool = True,
    brazilian: bool = False,
) -> DataFrame:
    """Write the category and sub-item lines of all reports to `<output_dir>/receitas`, and return them.

    Documents with no year in the file name, or with no detected table, are listed in `<output_dir>/ignorados`.
    """
    documents = report_documents(pages, files)
    lines = checkpoint(merge_report_pages(parse_page_records(pages), documents))
    skipped = documents.join(lines.select("file_id").distinct(), "file_id", "left_anti")
    skipped_with_reason = skipped.withColumn(
        "motivo", expr("if(ano IS NULL, 'SEM_ANO', 'SEM_TABELA')")
    )
    writes = [
        partial(write_report_csv, lines, f"{output_dir}/receitas", by_year, brazilian),
        partial(write_report_csv, skipped_with_reason, f"{output_dir}/ignorados"),
    ]
    run_concurrently(pages.sparkSession, writes)
    return lines


def build_revenue_model(
    files: DataFrame, target: Warehouse, years: Sequence[int], recreate: bool = True
) -> DataFrame:
    """Load the revenue files for `years` into typed staging, publish its views, and return the typed table.

    An invalid header or row rejects the entire file. The `log_receitas` table records the status (loaded, missing
    or rejected) and any rejection reason for each municipality and year.
    """
    with cached(revenue.vet_revenue_files(files, years)) as validated:
        expected = year_spine(
            files.select("municipio_id").distinct(), years, "exercicio"
        )
        status = "CASE WHEN path IS NULL THEN 'missing' WHEN error IS NULL THEN 'loaded' ELSE 'rejected' END AS status"
        load_log = expected.join(validated, FISCAL_YEAR_KEY, "left").selectExpr(
            *FISCAL_YEAR_KEY, "path", status, "error"
        )
        publish = partial(
            publish_revenue_model, revenue.read_revenue(validated), target, recreate
        )
        typed_revenue, _ = run_concurrently(
            target.spark,
            [publish, partial(target.write, REVENUE_FILE_REPORT, load_log)],
        )
    return typed_revenue


def build_model_from_reports(
    pages: DataFrame,
    files: DataFrame,
    target: Warehouse,
    years: Sequence[int],
    recreate: bool = True,
) -> DataFrame:
    """Like `build_revenue_model`, but load directly from the last report, in path order, per municipality and year."""
    documents = filter_years(report_documents(pages, files), years, "ano")
    latest_reports = documents.groupBy(*REPORT_YEAR_KEY).agg(
        last_by_path()["file_id"].alias("file_id")
    )
    lines = merge_report_pages(parse_page_records(pages), latest_reports).drop(
        "file_id"
    )
    return publish_revenue_model(
        lines.withColumn("codigo", padded_code("codigo")), target, recreate
    )


def publish_revenue_model(
    lines: DataFrame, target: Warehouse, recreate: bool = True
) -> DataFrame:
    """Write `lines` to the typed staging table (overwrite or append), and create or replace its views."""
    spark = target.spark
    target.write(
        TYPED_REVENUE, lines, year="ano", mode="overwrite" if recreate else "append"
    )
    table = target.register(TYPED_REVENUE)
    detail_view = target.sql_name(DETAIL_VIEW)
    is_detail = " AND ".join(
        f"NOT coalesce({name}, '') RLIKE r'{EXACT_TOTAL_PATTERN}'"
        for name in ("codigo", "especificacao")
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {detail_view} AS SELECT * FROM {table} WHERE {is_detail}"
    )
    for view, query in VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {target.sql_name(view)} AS {query.format(lines=detail_view)}"
        )
    return spark.table(table).select(*lines.columns)
