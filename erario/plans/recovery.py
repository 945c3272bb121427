"""Backfill missing years in the revenue fact table from downloaded reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when, zeroifnull

from erario.functions.money import sum_columns_or_zero
from erario.functions.paths import file_name
from erario.functions.text import padded_code
from erario.functions.years import report_year
from erario.model import FISCAL_YEAR_KEY, REVENUE_FACT, REVENUE_LABELS, REVENUE_MEASURES
from erario.operators.cleaning import filter_years
from erario.operators.combine import join_lookup, semi_join_keys
from erario.operators.kpis import year_spine
from erario.operators.report_pages import (
    check_report_footing,
    distinct_document_lines,
    parse_page_records,
)
from erario.plans.facts import fact_table
from erario.session import checkpoint
from erario.sinks.reports import write_report_csv
from erario.warehouse import Warehouse

REPORTS_TO_REDOWNLOAD = "relatorios_a_baixar"
RECOVERED = "RECUPERADO"


def recover_revenue_years(
    pages: DataFrame,
    files: DataFrame,
    municipalities: DataFrame,
    target: Warehouse,
    years: Sequence[int],
) -> DataFrame:
    """Backfill the revenue fact table for each of `years` that a municipality is missing.

    Each year is loaded from the most recently downloaded report whose lines sum to its printed total. Only reports for
    missing years are parsed, and existing fact rows are never modified. Years that cannot be recovered are listed in
    `relatorios_a_baixar`. Returns every missing year with its `status`, the number of reports that have lines for it,
    and the inserted row count and totals.
    """
    fact = fact_table(target, REVENUE_FACT)
    missing_years = year_spine(municipalities, years, "exercicio")
    if (existing_rows := fact.current()) is not None:
        existing_years = (
            filter_years(existing_rows, years).select(*FISCAL_YEAR_KEY).distinct()
        )
        missing_years = checkpoint(
            missing_years.join(existing_years, FISCAL_YEAR_KEY, "left_anti")
        )
    files_with_year = files.select(
        "file_id",
        "fetched_at",
        "municipio_id",
        report_year(file_name("path")).alias("exercicio"),
    )
    documents = checkpoint(
        join_lookup(files_with_year, missing_years, FISCAL_YEAR_KEY, "left_semi")
    )
    document_pages = semi_join_keys(pages, documents.select("file_id"))
    lines = checkpoint(distinct_document_lines(parse_page_records(document_pages)))

    latest_valid_file = expr(
        "max(struct(fetched_at, file_id)) FILTER (WHERE status = 'OK').file_id AS file_id"
    )
    candidates = documents.join(lines, "file_id", "left_semi").join(
        check_report_footing(document_pages), "file_id"
    )
    selected_reports = checkpoint(
        candidates.groupBy(*FISCAL_YEAR_KEY).agg(
            count("*").alias("candidatos"), latest_valid_file
        )
    )
    selected_lines = lines.join(selected_reports, "file_id").withColumn(
        "codigo", padded_code("codigo")
    )
    new_rows = checkpoint(
        selected_lines.groupBy(*FISCAL_YEAR_KEY, *REVENUE_LABELS).agg(
            *sum_columns_or_zero(*REVENUE_MEASURES)
        )
    )
    fact.merge(new_rows)

    totals = new_rows.groupBy(*FISCAL_YEAR_KEY).agg(
        count("*").alias("linhas"), *sum_columns_or_zero(*REVENUE_MEASURES)
    )
    status = when(isnull("candidatos"), "SEM_RELATORIO").when(
        isnull("file_id"), "NAO_CONFERE"
    )
    summary = (
        missing_years.join(selected_reports, FISCAL_YEAR_KEY, "left")
        .join(totals, FISCAL_YEAR_KEY, "left")
        .withColumns(
            {
                "status": status.otherwise(RECOVERED),
                "candidatos": zeroifnull("candidatos"),
            }
        )
        .select(
            *FISCAL_YEAR_KEY,
            "status",
            "candidatos",
            "file_id",
            "linhas",
            *REVENUE_MEASURES,
        )
    )
    unrecovered_years = summary.filter(col("status") != RECOVERED).select(
        *FISCAL_YEAR_KEY, "status", "candidatos"
    )
    write_report_csv(unrecovered_years, f"{target.root}/{REPORTS_TO_REDOWNLOAD}")
    return summary
