"""Queries that compute individual yearly KPIs or publish the full set."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import (
    EXPENSE_FACT,
    FACTS,
    MUNICIPALITIES,
    REPORT_YEAR_KEY,
    REPORTING_YEARS,
    REVENUE_FACT,
)
from erario.operators import kpis
from erario.operators.cleaning import filter_years
from erario.plans import end_to_end
from erario.plans import kpis as kpi_plans
from erario.plans.facts import backfill_years, import_facts
from erario.plans.releases import CHANGES, Releases
from erario.plans.reports import save_years
from erario.queries.facts import RESTATED_YEARS
from erario.queries.inputs import read_expense_fact, read_landed_files, table, tables
from erario.sinks.reports import JSON
from erario.warehouse import Warehouse

_TOTALS_BY_FACT = {EXPENSE_FACT: kpis.expense_totals, REVENUE_FACT: kpis.revenue_totals}


def _reporting_year_totals(
    spark: SparkSession, data_dir: str, *fact_names: str
) -> DataFrame:
    municipalities, *fact_tables = tables(spark, data_dir, MUNICIPALITIES, *fact_names)
    totals = (
        _TOTALS_BY_FACT[name](filter_years(fact, REPORTING_YEARS))
        for name, fact in zip(fact_names, fact_tables)
    )
    return kpis.join_to_spine(kpis.year_spine(municipalities, REPORTING_YEARS), *totals)


def expense_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed, verified and paid totals for each year in the expense fact table."""
    return kpis.expense_totals(read_expense_fact(spark, data_dir))


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and collected totals for each year in the revenue fact table."""
    return kpis.revenue_totals(table(spark, data_dir, REVENUE_FACT))


def execution_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed, verified and paid totals for every reporting year."""
    return kpis.execution_global(_reporting_year_totals(spark, data_dir, EXPENSE_FACT))


def execution_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spending per entity, in descending order of amount paid."""
    return kpis.execution_by_entity(read_expense_fact(spark, data_dir))


def execution_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spending per government function, with its share of total payments."""
    return kpis.execution_by_function(read_expense_fact(spark, data_dir))


def execution_by_agency_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spending per agency and unit, in descending order of amount paid."""
    return kpis.execution_by_agency_unit(read_expense_fact(spark, data_dir))


def revenue_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue per code, in descending order of amount."""
    return kpis.revenue_by_code(table(spark, data_dir, REVENUE_FACT))


def revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and collected revenue for every reporting year."""
    return kpis.revenue_gap(_reporting_year_totals(spark, data_dir, REVENUE_FACT))


def surplus_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collected revenue with payments for every reporting year."""
    return kpis.surplus_deficit(_reporting_year_totals(spark, data_dir, *FACTS))


def fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five control totals across both fact tables for every reporting year."""
    return kpis.fact_totals(_reporting_year_totals(spark, data_dir, *FACTS))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nested coverage documents and return the saved contents, flattened to one row per value."""
    documents = kpis.coverage_report(_reporting_year_totals(spark, data_dir, *FACTS))
    saved = save_years(
        documents,
        f"{Warehouse.scratch(spark).root}/{kpi_plans.COVERAGE}.json",
        file_format=JSON,
    )
    checks = saved.selectExpr(*REPORT_YEAR_KEY, "inline(checks)")
    return checks.selectExpr(
        *REPORT_YEAR_KEY, "name", "explode(values) AS (medida, valor)"
    )


def kpi_sidecars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON sidecar previews of spending by entity and return the saved contents."""
    previews = kpis.build_sidecars(execution_by_entity(spark, data_dir))
    saved = save_years(
        previews,
        f"{Warehouse.scratch(spark).root}/{kpi_plans.BY_ENTITY}.json",
        file_format=JSON,
    )
    return saved.withColumnsRenamed({"rows": "row_count", "sample": "sample_rows"})


def export_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine KPIs and return the row count and control total of each output file."""
    inputs = tables(spark, data_dir, *FACTS, MUNICIPALITIES)
    return kpi_plans.control_totals(
        kpi_plans.export_kpis(*inputs, Warehouse.scratch(spark).root, REPORTING_YEARS)
    )


def publish_kpi_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish KPI releases before and after backfilling the restated years, and return the diff."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    releases = Releases(spark, f"{target.root}/releases")
    releases.publish(*source.read_all(*FACTS).values())
    import_facts(source, target)
    backfill_years(source, target, RESTATED_YEARS)
    return releases.tables(releases.publish(*target.read_all(*FACTS).values())).read(
        CHANGES
    )


def raw_files_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the stored files and return the published yearly results."""
    files = read_landed_files(spark, data_dir)
    municipalities = table(spark, data_dir, MUNICIPALITIES)
    return end_to_end.raw_files_to_kpis(
        files, municipalities, Warehouse.scratch(spark), REPORTING_YEARS
    ).results
