"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import (
    EXPENSE_FACT,
    FACTS,
    MUNICIPALITIES,
    REPORTING_YEARS,
    REVENUE_STAGING,
    STAGE_MEASURES,
)
from erario.operators import cleaning, dashboard
from erario.operators.kpis import expense_totals
from erario.plans.kpis import EXECUTION_GLOBAL
from erario.plans.reports import save_years
from erario.queries.inputs import read_expense_fact, table, tables
from erario.warehouse import Warehouse

HEALTH_OR_EDUCATION = "saúde|ensino"


def dashboard_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary totals for every reporting year, with display strings in millions."""
    inputs = tables(spark, data_dir, MUNICIPALITIES, EXPENSE_FACT, REVENUE_STAGING)
    return dashboard.with_display_texts(
        dashboard.year_summary(*inputs, REPORTING_YEARS)
    )


def format_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each entity's yearly spending as display strings in thousands."""
    return cleaning.format_money_columns(
        expense_totals(read_expense_fact(spark, data_dir), "entidade"),
        STAGE_MEASURES,
        "mil",
    )


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top entities by amount paid for each municipality and year."""
    return dashboard.top_entities(read_expense_fact(spark, data_dir))


def search_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top health and education entities by amount paid, across municipalities."""
    return dashboard.search_entities(
        read_expense_fact(spark, data_dir), HEALTH_OR_EDUCATION
    )


def top_revenue_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top revenue categories for each municipality and year."""
    return dashboard.top_revenue_categories(table(spark, data_dir, REVENUE_STAGING))


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yearly totals per expense stage and read them back as a chart series in millions."""
    path = f"{Warehouse.scratch(spark).root}/{EXECUTION_GLOBAL}.csv"
    return dashboard.annual_series(
        save_years(expense_totals(read_expense_fact(spark, data_dir)), path)
    )


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exportable years and the selectable years for each municipality."""
    return dashboard.available_years(
        *tables(spark, data_dir, MUNICIPALITIES, *FACTS, REVENUE_STAGING)
    )
