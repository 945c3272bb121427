"""Queries that profile and clean the raw text in the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import EXPENSE_STAGING, PAID
from erario.operators import facts, profiling, quality
from erario.operators.staged import amount_columns
from erario.plans import cleaning
from erario.queries.inputs import read_all_staging, read_expense_staging, table
from erario.warehouse import Warehouse


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct payment amount string in strict, lenient and report modes."""
    return profiling.compare_money_parse_modes(
        table(spark, data_dir, EXPENSE_STAGING[PAID]), amount_columns(PAID)
    )


def fold_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized match keys for each staged entity name."""
    return profiling.entity_match_keys(read_expense_staging(spark, data_dir).values())


def fingerprint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint of each staged row."""
    return quality.staging_fingerprints(read_all_staging(spark, data_dir))


def staging_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging table's yearly total, or null where no data was loaded."""
    return facts.staging_totals(read_all_staging(spark, data_dir))


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank values, lengths and approximate distinct counts for each string column."""
    return profiling.approx_staging_profile(read_all_staging(spark, data_dir))


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed and quarantine tables, and summarize accepted and rejected rows and amounts by reason."""
    return cleaning.clean_staging(
        read_all_staging(spark, data_dir), Warehouse.scratch(spark)
    )
