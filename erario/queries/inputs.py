"""Readers for the input tables used by the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from erario.model import (
    EXPENSE_FACT,
    EXPENSE_STAGING,
    LANDED_FILES,
    REPORT_PAGES,
    STAGING_TABLES,
)
from erario.operators.staged import Tables
from erario.session import spread
from erario.warehouse import Warehouse

# Cutoff dates for the queries that replay history.
CLOSING_DATES = (datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 6, 1, tzinfo=UTC))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse(spark, data_dir).read(name)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return list(Warehouse(spark, data_dir).read_all(*names).values())


def read_expense_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, EXPENSE_FACT)


def read_expense_staging(spark: SparkSession, data_dir: str) -> Tables:
    return Warehouse(spark, data_dir).read_all(*EXPENSE_STAGING.values())


def read_all_staging(spark: SparkSession, data_dir: str) -> Tables:
    return Warehouse(spark, data_dir).read_all(*STAGING_TABLES)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, LANDED_FILES), "file_id")


def read_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, REPORT_PAGES), "file_id")
