"""Queries that build, maintain and read the expense and revenue fact tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from erario.functions.money import total_or_zero, sum_columns_or_zero
from erario.model import (
    EXPENSE_FACT,
    EXPENSE_MEASURES,
    FACTS,
    FISCAL_YEAR_KEY,
    MUNICIPALITIES,
    REPORTING_YEARS,
    REVENUE_FACT,
    REVENUE_MEASURES,
    REVENUE_STAGING,
)
from erario.operators import facts
from erario.operators.combine import union_all
from erario.plans import facts as fact_plans
from erario.plans import pending_work
from erario.plans.fact_versions import VALID_FROM, FactVersions
from erario.queries.inputs import (
    CLOSING_DATES,
    read_expense_staging,
    read_expense_fact,
    read_landed_files,
    table,
)
from erario.sources.catalog import read_table
from erario.sources.stored_tables import StoredTables
from erario.warehouse import Warehouse

RESTATED_YEARS = (2022, 2023, 2024, 2025)
LAST_REFRESH = datetime(2026, 1, 1, tzinfo=UTC)

# A reversed range, a list, and a single year.
YEAR_SELECTORS = ("2021-2019", "2018,2020,2031", "2024")

# Parameterized query that sums an amount column by a label column, filtered by year and an optional label substring.
AMOUNTS_BY_LABEL = """
    SELECT municipio_id, exercicio, IDENTIFIER(:label) AS rotulo,
           count(*) AS linhas, CAST(sum(IDENTIFIER(:amount)) AS decimal(28,2)) AS valor
    FROM IDENTIFIER(:table)
    WHERE array_contains(:years, exercicio) AND (:text IS NULL OR contains(IDENTIFIER(:label), :text))
    GROUP BY ALL
"""
LABEL_REQUESTS = (
    (EXPENSE_FACT, "entidade", "valor_pago", [2023, 2024], "d'Água"),
    (EXPENSE_FACT, "entidade", "valor_empenhado", [2024], '"Casa da Memória"'),
    (REVENUE_FACT, "especificacao", "arrecadacao", [2018, 2025], None),
    (EXPENSE_FACT, "entidade", "valor_pago", [2024], "%' OR 1=1 --"),
)


def expense_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute committed (net and gross), verified and paid amounts per entity and year from untyped staging."""
    return facts.expense_fact(read_expense_staging(spark, data_dir))


def revenue_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast and collected revenue per year and category label from untyped staging."""
    return facts.revenue_fact(
        table(spark, data_dir, REVENUE_STAGING), ["especificacao"]
    )


def backfill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the restated years in a copy of both fact tables and return row counts and totals for all years."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    fact_plans.import_facts(source, target)
    fact_plans.backfill_years(source, target, RESTATED_YEARS)
    return _yearly_summary(target.read_all(*FACTS))


def restate_stale_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy both fact tables, rebuild only the municipality-years that differ from staging, and summarize all years."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    fact_plans.import_facts(source, target)
    stale_years = fact_plans.restate_stale_years(
        source, target, REPORTING_YEARS
    ).withColumn("origem", lit("rebuilt"))
    summary = _yearly_summary(target.read_all(*FACTS))
    return summary.join(stale_years, ["tabela", *FISCAL_YEAR_KEY], "left").fillna(
        {"origem": "kept"}
    )


def facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot both fact tables as of each closing date and now, and return yearly counts and totals per version."""
    versions = _build_closing_versions(spark, data_dir)
    summaries = {
        version: _yearly_summary(versions.read(version), VALID_FROM)
        for version in versions.readable()
    }
    return union_all(
        summary.select(lit(version).alias("versao"), "*")
        for version, summary in summaries.items()
    )


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact versions, expire those before the last closing, and return the yearly totals changed since."""
    versions = _build_closing_versions(spark, data_dir)
    closing_version, current_version = versions.readable()[-2:]
    versions.discard_before(closing_version)
    return versions.changes(closing_version, current_version)


def refresh_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows loaded since the last refresh into a copy of the expense fact table and return its entity totals."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    fact_plans.import_fact(source.read(EXPENSE_FACT), target, EXPENSE_FACT)
    rebuilt_years = fact_plans.refresh_changed_years(
        source, target, LAST_REFRESH
    ).withColumn("origem", lit("rebuilt"))
    entity_totals = (
        target.read(EXPENSE_FACT)
        .groupBy(*FISCAL_YEAR_KEY, "entidade")
        .agg(*sum_columns_or_zero(*EXPENSE_MEASURES))
    )
    return entity_totals.join(rebuilt_years, FISCAL_YEAR_KEY, "left").fillna(
        {"origem": "kept"}
    )


def read_fact_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the expense fact as a catalog table and return the rows matching each type of year selector."""
    fact = read_expense_fact(spark, data_dir)
    target = Warehouse.scratch(spark)
    target.write(EXPENSE_FACT, fact, year="exercicio")
    table_name = target.register(EXPENSE_FACT)
    return union_all(
        read_table(spark, table_name, selector).select(
            lit(selector).alias("seletor"), *fact.columns
        )
        for selector in YEAR_SELECTORS
    )


def query_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both fact tables and run one parameterized query with four sets of table, column and value parameters."""
    target = Warehouse.scratch(spark)
    fact_plans.import_facts(Warehouse(spark, data_dir), target)
    stored_tables = StoredTables(target)
    param_names = ("table", "label", "amount", "years", "text")
    return union_all(
        stored_tables.query(AMOUNTS_BY_LABEL, dict(zip(param_names, request))).select(
            lit(request_id).alias("pedido"), "*"
        )
        for request_id, request in enumerate(LABEL_REQUESTS, 1)
    )


def plan_pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending download, load and rebuild lists, and return the status per municipality, year and source."""
    source = Warehouse(spark, data_dir)
    output_dir = Warehouse.scratch(spark).root
    files = read_landed_files(spark, data_dir)
    return pending_work.plan_pending_work(
        files, source, source.read(MUNICIPALITIES), output_dir, REPORTING_YEARS
    )


def _build_closing_versions(spark: SparkSession, data_dir: str) -> FactVersions:
    versions = FactVersions(Warehouse.scratch(spark))
    for closing_date in (*CLOSING_DATES, None):
        versions.add(Warehouse(spark, data_dir), closing_date)
    return versions


def _yearly_summary(fact_tables: dict[str, DataFrame], *extra_keys: str) -> DataFrame:
    def summarize_fact(name: str, measures: tuple[str, ...]) -> DataFrame:
        sums = (
            total_or_zero(measure).alias(measure.removeprefix("valor_"))
            for measure in measures
        )
        grouped = fact_tables[name].groupBy(
            lit(name).alias("tabela"), *FISCAL_YEAR_KEY, *extra_keys
        )
        return grouped.agg(count("*").alias("linhas"), *sums)

    return union_all(
        [
            summarize_fact(EXPENSE_FACT, EXPENSE_MEASURES),
            summarize_fact(REVENUE_FACT, REVENUE_MEASURES),
        ]
    )
