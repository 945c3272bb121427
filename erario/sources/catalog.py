"""Read tables by name from the Spark catalog or a JDBC database."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from erario.functions.years import parse_years
from erario.operators.cleaning import filter_years
from erario.warehouse import MissingTableError


def read_table(
    spark: SparkSession, name: str, selector: str | None = None, year: str = "exercicio"
) -> DataFrame:
    """Read a catalog table or view, optionally filtered by a year selector like `2024`, `2018,2020` or `2019-2021`."""
    years = None if selector is None else parse_years(selector)
    if not spark.catalog.tableExists(name):
        raise MissingTableError(f"Table {name} does not exist in the catalog")
    return filter_years(spark.table(name), years, year)


def read_jdbc_years(
    spark: SparkSession,
    url: str,
    table: str,
    years: Iterable[int],
    year: str = "exercicio",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given years from a JDBC table, with one partition per year."""
    predicates = [f"{year} = {int(value)}" for value in sorted(set(years))]
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
