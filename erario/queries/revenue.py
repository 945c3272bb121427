"""Queries that aggregate revenue by category, deduction and year, and load or export revenue files."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import (
    LANDED_FILES,
    MUNICIPALITIES,
    REPORTING_YEARS,
    REVENUE_AMOUNTS,
    REVENUE_FACT,
    REVENUE_LABELS,
    REVENUE_STAGING,
)
from erario.operators import revenue
from erario.operators.staged import revenue_details
from erario.plans import recovery
from erario.plans import revenue as revenue_plans
from erario.plans.facts import import_fact
from erario.queries.inputs import read_landed_files, read_report_pages, table, tables
from erario.sinks import reports
from erario.sources.published import read_kpis
from erario.warehouse import Warehouse


def build_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yearly revenue files into a typed table, create its views, and return the table."""
    return revenue_plans.build_revenue_model(
        read_landed_files(spark, data_dir), Warehouse.scratch(spark), REPORTING_YEARS
    )


def recover_revenue_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the revenue fact table from reports that reconcile, and return each missing year's outcome."""
    fact, files, municipalities = tables(
        spark, data_dir, REVENUE_FACT, LANDED_FILES, MUNICIPALITIES
    )
    pages = read_report_pages(spark, data_dir)
    target = Warehouse.scratch(spark)
    import_fact(fact, target, REVENUE_FACT)
    return recovery.recover_revenue_years(
        pages, files, municipalities, target, REPORTING_YEARS
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast revenue, collected revenue and variances per category."""
    return revenue.revenue_by_category(table(spark, data_dir, REVENUE_STAGING))


def revenue_by_subitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast revenue, collected revenue and variances per deduction, with its parent category."""
    return revenue.revenue_by_subitem(table(spark, data_dir, REVENUE_STAGING))


def revenue_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast revenue, collected revenue and variances per year."""
    return revenue.revenue_annual(table(spark, data_dir, REVENUE_STAGING))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue per code net of deductions, alongside the published amount."""
    return revenue.net_revenue(table(spark, data_dir, REVENUE_FACT))


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged revenue lines as Brazilian-format CSV for spreadsheets and read the values back as strings."""
    string_columns = (*REVENUE_LABELS, *REVENUE_AMOUNTS)
    details = revenue_details(table(spark, data_dir, REVENUE_STAGING))
    lines = details.selectExpr("municipio_id", "exercicio AS ano", *string_columns)
    path = f"{Warehouse.scratch(spark).root}/receitas"
    reports.write_report_csv(lines, path, by_year=True, brazilian=True)
    schema = ", ".join(
        ["municipio_id long", "ano int", *(f"{name} string" for name in string_columns)]
    )
    return read_kpis(spark, path, schema, file_format=reports.BRAZILIAN_CSV).fillna("")
