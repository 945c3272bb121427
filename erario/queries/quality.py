"""Data quality checks, run individually or as a suite. An empty result means the check passed."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import FACTS, MUNICIPALITIES, REPORTING_YEARS, REVENUE_STAGING
from erario.operators import exports, quality
from erario.plans import facts, findings
from erario.plans import quality as quality_plans
from erario.queries.facts import RESTATED_YEARS
from erario.queries.inputs import (
    read_all_staging,
    read_expense_staging,
    read_expense_fact,
    read_landed_files,
    table,
    tables,
)
from erario.warehouse import Warehouse


def check_stage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows where paid exceeds verified, or verified exceeds committed."""
    return quality.check_stage_order(read_expense_fact(spark, data_dir))


def check_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative amounts in the fact tables, excluding deductions."""
    return quality.check_negatives(*tables(spark, data_dir, *FACTS))


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate rows in the staging tables."""
    return quality.check_duplicates(read_all_staging(spark, data_dir))


def check_fact_vs_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting years whose fact totals do not reconcile with staging."""
    fact_tables = tables(spark, data_dir, *FACTS)
    staging = read_all_staging(spark, data_dir)
    return quality.check_fact_vs_staging(*fact_tables, staging, REPORTING_YEARS)


def check_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting years missing from a fact table."""
    return quality.check_year_coverage(
        *tables(spark, data_dir, MUNICIPALITIES, *FACTS), REPORTING_YEARS
    )


def check_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals with a large year-over-year change."""
    return quality.check_yoy(*tables(spark, data_dir, *FACTS))


def check_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TOTAL rows remaining in revenue staging."""
    return quality.check_total_rows(table(spark, data_dir, REVENUE_STAGING))


def check_net_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged expense rows whose net amount does not reconcile with its components."""
    return quality.check_net_identity(read_expense_staging(spark, data_dir))


def check_revenue_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged revenue lines whose variances do not reconcile with their amounts."""
    return quality.check_revenue_variances(table(spark, data_dir, REVENUE_STAGING))


def check_file_footing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each expense export's rows with its total row, returning both matches and mismatches."""
    return exports.check_file_footing(read_landed_files(spark, data_dir))


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality rules, save their reports, and return the findings per municipality and rule."""
    source = Warehouse(spark, data_dir)
    output_dir = Warehouse.scratch(spark).root
    return quality_plans.run_quality_checks(
        source, source.read(MUNICIPALITIES), output_dir, REPORTING_YEARS
    )


def track_quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record findings before and after backfilling a copy of the facts, and return resolved, persisting and new ones."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    staging = read_all_staging(spark, data_dir)
    condensed = quality_plans.CondensedStaging(staging, REPORTING_YEARS)

    def record_findings(run_id: int, warehouse: Warehouse) -> DataFrame:
        tables_to_check = staging | warehouse.read_all(*FACTS)
        return findings.track_quality_findings(
            tables_to_check,
            source.read(MUNICIPALITIES),
            target,
            run_id,
            REPORTING_YEARS,
            condensed=condensed,
        )

    record_findings(1, source)
    facts.import_facts(source, target)
    facts.backfill_years(source, target, RESTATED_YEARS)
    return record_findings(2, target)
