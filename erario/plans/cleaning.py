"""Convert string-typed staging tables to typed tables, quarantining and counting rejected rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from erario.functions.columns import quoted
from erario.functions.money import amount, money, total
from erario.functions.roles import STAGING_LAYOUTS
from erario.functions.text import or_empty, trimmed
from erario.functions.total_rows import is_expense_total, is_revenue_total
from erario.functions.years import first_year
from erario.model import (
    EXPENSE_STAGING,
    FISCAL_YEAR_KEY,
    REVENUE_AMOUNTS,
    REVENUE_STAGING,
    STAGING_TABLES,
)
from erario.operators.cleaning import bind_roles, with_text_columns
from erario.operators.combine import join_lookup, union_all
from erario.operators.staged import STAGE_AMOUNTS, Tables, amount_columns
from erario.session import checkpoint, run_concurrently
from erario.sinks.staging import LINEAGE
from erario.warehouse import LOAD, Warehouse

CLEAN_TABLES = {table: f"{table}_limpas" for table in STAGING_TABLES}
QUARANTINE = "linhas_em_quarentena"
CLEANING_SUMMARY = "balanco_da_limpeza"
ACCEPTED = "aceita"

# Maps each table to (all amount columns, the columns summed to get a row's value).
_AMOUNT_COLUMNS_BY_TABLE = {
    **{
        table: (amount_columns(stage), STAGE_AMOUNTS[stage])
        for stage, table in EXPENSE_STAGING.items()
    },
    REVENUE_STAGING: (REVENUE_AMOUNTS, ("arrecadacao",)),
}
_CONTENT = "linha__conteudo"
_FIRST_LOAD = "primeira__carga"


def clean_staging(staging: Tables, target: Warehouse) -> DataFrame:
    """Overwrite the four typed tables and the quarantine table, and return a summary of row counts and amounts.

    Accepted rows get an integer year and decimal amounts, with blanks and dashes as null. All other rows are
    quarantined unchanged, tagged with `tabela` and `destino`. The summary is grouped by table, municipality, year and
    destination. It is also saved, and its totals reconcile with the staging tables.
    """

    def clean_table(table: str) -> DataFrame:
        classified = checkpoint(classify_rows(staging[table], table))
        typed_columns = {
            "exercicio": first_year("exercicio"),
            **{name: money(name) for name in _AMOUNT_COLUMNS_BY_TABLE[table][0]},
        }
        accepted = (
            classified.filter(col("destino") == ACCEPTED)
            .drop("destino")
            .withColumns(typed_columns)
        )
        target.write(CLEAN_TABLES[table], accepted, year="exercicio")
        return classified.withColumn("tabela", lit(table))

    classified_dfs = run_concurrently(
        target.spark, (partial(clean_table, table) for table in STAGING_TABLES)
    )
    amounts = union_all(
        _select_summary_amounts(df, table)
        for df, table in zip(classified_dfs, STAGING_TABLES)
    )
    grouped = amounts.groupBy("tabela", *FISCAL_YEAR_KEY, "destino")
    outputs = {
        QUARANTINE: union_all(classified_dfs).filter(col("destino") != ACCEPTED),
        CLEANING_SUMMARY: grouped.agg(
            count("*").alias("linhas"), total("valor").alias("valor")
        ),
    }
    run_concurrently(
        target.spark, (partial(target.write, *output) for output in outputs.items())
    )
    return target.read(CLEANING_SUMMARY)


def classify_rows(df: DataFrame, table: str) -> DataFrame:
    """Add `destino` with the first matching category: `total`, `sem_ano`, `recarga`, `ilegivel` or `aceita`.

    A reload (`recarga`) duplicates a row from an earlier load, treating nulls as empty strings. A row is unparseable
    (`ilegivel`) if any amount is not a monetary value, a blank or a dash.
    """
    layout = STAGING_LAYOUTS[table]
    df = with_text_columns(bind_roles(df, layout, required=["exercicio"]), layout)
    content_columns = (
        or_empty(quoted(name)) for name in df.drop(*LINEAGE, LOAD).columns
    )
    hashed = df.withColumn(_CONTENT, unhex(sha2(to_json(array(*content_columns)), 256)))
    dedup_keys = ["municipio_id", _CONTENT]
    load_times = hashed.groupBy(*dedup_keys).agg(
        F.min("dt_extracao").alias(_FIRST_LOAD), F.max("dt_extracao").alias("last")
    )
    reloaded = load_times.filter(col(_FIRST_LOAD) < col("last")).drop("last")

    is_revenue = table == REVENUE_STAGING
    is_total = (
        is_revenue_total("codigo", "especificacao")
        if is_revenue
        else is_expense_total("exercicio", "entidade")
    )
    parse_failures = (
        money(name).isNull() & ~or_empty(trimmed(name)).isin("", "-")
        for name in _AMOUNT_COLUMNS_BY_TABLE[table][0]
    )
    destination = (
        when(is_total, "total")
        .when(first_year("exercicio").isNull(), "sem_ano")
        .when(col("dt_extracao") > col(_FIRST_LOAD), "recarga")
        .when(greatest(*parse_failures), "ilegivel")
        .otherwise(ACCEPTED)
    )
    return (
        join_lookup(hashed, reloaded, dedup_keys)
        .withColumn("destino", destination)
        .drop(_CONTENT, _FIRST_LOAD)
    )


def _select_summary_amounts(df: DataFrame, table: str) -> DataFrame:
    first_amount, *other_amounts = map(amount, _AMOUNT_COLUMNS_BY_TABLE[table][1])
    year = first_year("exercicio").alias("exercicio")
    return df.select(
        "tabela",
        "municipio_id",
        year,
        "destino",
        sum(other_amounts, first_amount).alias("valor"),
    )
