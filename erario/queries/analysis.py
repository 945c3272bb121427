"""Analytical queries and models built on the staging and fact tables."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import (
    ENTITY_REGISTRY,
    EXPENSE_FACT,
    MUNICIPALITIES,
    REPORTING_YEARS,
    REVENUE_FACT,
)
from erario.operators import (
    classification,
    clustering,
    entities,
    forecast,
    peers,
    spending,
)
from erario.queries.inputs import read_expense_staging, read_expense_fact, table, tables

LATEST_YEAR = max(REPORTING_YEARS)


def expense_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending and execution rates at every level from agency to all municipalities."""
    return spending.expense_rollup(
        *tables(spark, data_dir, EXPENSE_FACT, MUNICIPALITIES)
    )


def yoy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three entities driving each large year-over-year change in payments."""
    return spending.yoy_drivers(read_expense_fact(spark, data_dir))


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each municipality's payments and project it one year ahead."""
    return spending.spending_trend(read_expense_fact(spark, data_dir))


def carry_over_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's balance of unpaid commitments carried over between years."""
    return spending.carry_over_balance(read_expense_staging(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample expense lines for manual audit, weighted by amount paid."""
    return spending.audit_sample(read_expense_fact(spark, data_dir))


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per capita spending on each government function with the regional benchmark."""
    return peers.peer_benchmark(*tables(spark, data_dir, EXPENSE_FACT, MUNICIPALITIES))


def peer_growth_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each year's outliers in the growth of spending on a government function."""
    return peers.peer_growth_outliers(read_expense_fact(spark, data_dir))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and upper percentiles of paid amounts per year and government function."""
    return peers.approx_payment_quantiles(read_expense_fact(spark, data_dir))


def match_entity_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged entity name to the entity registry."""
    return entities.match_entity_register(
        read_expense_staging(spark, data_dir), table(spark, data_dir, ENTITY_REGISTRY)
    )


def entity_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each entity name in the expense fact table to its canonical spelling."""
    return entities.entity_alias_clusters(read_expense_fact(spark, data_dir))


def forecast_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's collected revenue per category from prior years."""
    return forecast.forecast_revenue(table(spark, data_dir, REVENUE_FACT), LATEST_YEAR)


def classify_missing_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the government function of unlabeled lines, and of the latest year's lines for validation."""
    return classification.classify_missing_function(
        read_expense_fact(spark, data_dir), LATEST_YEAR
    )


def cluster_spending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipality-years into four clusters by their distribution of payments."""
    return clustering.cluster_spending_profiles(read_expense_fact(spark, data_dir))
