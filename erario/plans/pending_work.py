"""Find pending work per municipality, year and source by comparing raw files, staging tables and fact tables."""

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from erario.functions.money import difference, or_zero, sum_columns
from erario.functions.paths import expense_stage
from erario.functions.roles import FACT_REVENUE_MEASURES
from erario.model import (
    DIFFERENCE_THRESHOLD,
    EXPENSE_FACT,
    EXPENSE_MEASURES,
    FACTS,
    FISCAL_YEAR_KEY,
    REVENUE_FACT,
    REVENUE_MEASURES,
    REVENUE_STAGING,
    STAGES,
    STAGING_TABLES,
)
from erario.operators.cleaning import bind_roles, filter_years
from erario.operators.combine import union_all
from erario.operators.kpis import year_spine
from erario.operators.reconcile import current_stored_files
from erario.operators.staged import (
    STAGE_AMOUNTS,
    Tables,
    expense_details,
    revenue_details,
)
from erario.session import checkpoint, run_concurrently
from erario.sinks.reports import write_report_csv
from erario.sources.csv_files import parse_csv_files
from erario.sources.csv_pieces import CHUNK_BYTES
from erario.warehouse import Warehouse

REVENUE_SOURCE = "receitas"
SOURCES = (*STAGES, REVENUE_SOURCE)

# Maps each action to the name of its report.
WORK_LISTS = {"download": "a_baixar", "load": "a_carregar", "rebuild": "a_reconstruir"}

_WORK_ITEM_KEYS = [*FISCAL_YEAR_KEY, "fonte"]
# Each expense stage has one measure to compare, while revenue has two.
_COMPARISON_COLUMN_PAIRS = (
    ("fact_first", "staged_first"),
    ("fact_second", "staged_second"),
)


def plan_pending_work(
    files: DataFrame,
    warehouse: Warehouse,
    municipalities: DataFrame,
    output_dir: str,
    years: Sequence[int],
    threshold: Decimal = DIFFERENCE_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Overwrite the three work lists in `output_dir`, even with empty results, and return `find_pending_work`."""
    tables = warehouse.read_all(*STAGING_TABLES, *FACTS)
    plan = checkpoint(
        find_pending_work(files, tables, municipalities, years, threshold, chunk_bytes)
    )

    def write_work_list(action: str) -> None:
        write_report_csv(
            plan.filter(col("acao") == action).drop("acao"),
            f"{output_dir}/{WORK_LISTS[action]}",
        )

    run_concurrently(
        warehouse.spark, (partial(write_work_list, action) for action in WORK_LISTS)
    )
    return plan


def find_pending_work(
    files: DataFrame,
    tables: Tables,
    municipalities: DataFrame,
    years: Sequence[int],
    threshold: Decimal,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the first stale pipeline step, as `acao`, for each requested municipality, year and source.

    The action is `download` if the current stored file is missing or invalid, `load` if staging has no detail row as
    recent as that file, `rebuild` if the fact table has no rows or differs from staging by at least `threshold`, and
    `none` otherwise. Only current files are parsed, and every table is read once and aggregated in the same shuffle.
    """
    expected_items = year_spine(municipalities, years, "exercicio").withColumn(
        "fonte", explode(lit(list(SOURCES)))
    )
    source = coalesce(expense_stage("path"), lit(REVENUE_SOURCE)).alias("fonte")
    current_files = parse_csv_files(
        current_stored_files(files, years, chunk_bytes)
    ).withColumnRenamed("ano", "exercicio")
    inputs = [
        expected_items.withColumn("listed", lit(True)),
        current_files.select(
            *FISCAL_YEAR_KEY, source, "file_id", "fetched_at", "sound"
        ),
        *_staged_amounts(tables, years),
        *_fact_amounts(tables, years),
    ]
    max_exprs = (
        F.max(name).alias(name)
        for name in ("listed", "file_id", "fetched_at", "sound", "ultima_carga")
    )
    items = (
        union_all(inputs)
        .groupBy(*_WORK_ITEM_KEYS)
        .agg(
            *max_exprs,
            *sum_columns(*(name for pair in _COMPARISON_COLUMN_PAIRS for name in pair)),
        )
    )
    max_difference = greatest(
        *(F.abs(difference(*pair)) for pair in _COMPARISON_COLUMN_PAIRS)
    )
    action = (
        when(~col("sound").eqNullSafe(True), "download")
        .when(expr("ultima_carga IS NULL OR ultima_carga < fetched_at"), "load")
        .when(isnull("diferenca") | (col("diferenca") >= lit(threshold)), "rebuild")
        .otherwise("none")
    )
    comparison = items.filter("listed").withColumn("diferenca", max_difference)
    return comparison.select(
        *_WORK_ITEM_KEYS, "file_id", "ultima_carga", "diferenca", action.alias("acao")
    )


def _staged_amounts(tables: Tables, years: Sequence[int]) -> list[DataFrame]:
    def select_amounts(details: DataFrame, source: str, *measures: str) -> DataFrame:
        amount_exprs = (
            f"zeroifnull({measure}) AS {name}"
            for measure, (_, name) in zip(measures, _COMPARISON_COLUMN_PAIRS)
        )
        return details.selectExpr(
            *FISCAL_YEAR_KEY,
            f"'{source}' AS fonte",
            "dt_extracao AS ultima_carga",
            *amount_exprs,
        )

    return [
        *(
            select_amounts(
                expense_details(tables, stage, years),
                stage,
                " + ".join(STAGE_AMOUNTS[stage]),
            )
            for stage in STAGES
        ),
        select_amounts(
            revenue_details(tables[REVENUE_STAGING], years),
            REVENUE_SOURCE,
            *REVENUE_MEASURES,
        ),
    ]


def _fact_amounts(tables: Tables, years: Sequence[int]) -> list[DataFrame]:
    stage_amounts = (
        or_zero(measure).alias(stage)
        for measure, stage in zip(EXPENSE_MEASURES, STAGES)
    )
    expenses = filter_years(tables[EXPENSE_FACT], years).select(
        *FISCAL_YEAR_KEY, *stage_amounts
    )
    revenue = bind_roles(
        filter_years(tables[REVENUE_FACT], years),
        FACT_REVENUE_MEASURES,
        required=REVENUE_MEASURES,
    )
    revenue_amounts = (
        or_zero(measure).alias(name)
        for measure, (name, _) in zip(REVENUE_MEASURES, _COMPARISON_COLUMN_PAIRS)
    )
    return [
        expenses.unpivot(
            FISCAL_YEAR_KEY, list(STAGES), "fonte", _COMPARISON_COLUMN_PAIRS[0][0]
        ),
        revenue.select(
            *FISCAL_YEAR_KEY, lit(REVENUE_SOURCE).alias("fonte"), *revenue_amounts
        ),
    ]
