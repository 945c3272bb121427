"""Data profiling for the string columns in staging, for use before building fact tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, inline_outer, lit, struct

from erario.functions.columns import quoted
from erario.functions.money import lenient_money, report_money, strict_money
from erario.functions.text import WHITESPACE
from erario.operators.cleaning import add_match_keys
from erario.operators.combine import union_all
from erario.operators.staged import Tables

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_staging_profile(tables: Tables) -> DataFrame:
    """Profile each string column: exact row, null and blank counts, maximum length and approximate distinct count."""

    def profile_column(column: str) -> Column:
        quoted_col = quoted(column)
        # Hash values first because the sketch would skip empty strings.
        sketch_sql = f"hll_sketch_agg(nvl2({quoted_col}, xxhash64({quoted_col}), NULL), {_SKETCH_BITS})"
        stats_sql = f"""struct(
            count(*) AS linhas,
            count(*) - count({quoted_col}) AS nulos,
            count_if(btrim({quoted_col}, '{WHITESPACE}') = '') AS brancos,
            max(length({quoted_col})) AS max_chars,
            hll_sketch_estimate({sketch_sql}) AS distintos
        )"""
        return struct(lit(column).alias("coluna"), expr(stats_sql).alias("figures"))

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        profile_cols = (
            profile_column(column)
            for column, data_type in table.dtypes
            if data_type == "string"
        )
        profiles = table.agg(array(*profile_cols).alias("columns")).select(
            inline_outer("columns")
        )
        return profiles.select(lit(name).alias("tabela"), "coluna", "figures.*")

    return union_all(profile_table(name, table) for name, table in tables.items())


def compare_money_parse_modes(table: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return each distinct string per column with its count and its value under strict, lenient and report parsing."""
    unpivoted = table.unpivot([], list(columns), "coluna", "texto")
    value_counts = unpivoted.groupBy("coluna", "texto").agg(count("*").alias("qtd"))
    parsers = {
        "valor_sql": strict_money,
        "valor_lenient": lenient_money,
        "valor_report": report_money,
    }
    return value_counts.withColumns(
        {name: parse("texto") for name, parse in parsers.items()}
    )


def entity_match_keys(tables: Iterable[DataFrame]) -> DataFrame:
    """Return each municipality's distinct entity names with their match keys and row counts."""
    names = union_all(
        table.select("municipio_id", "entidade") for table in tables
    ).filter("entidade IS NOT NULL")
    name_counts = names.groupBy("municipio_id", "entidade").agg(
        count("*").alias("linhas")
    )
    with_keys = add_match_keys(name_counts, "entidade")
    return with_keys.select(
        "municipio_id", "entidade", "dobrado", "chave", "chave_curta", "linhas"
    )
