"""Municipal spending analytics: rollups, year-over-year changes, trends, unpaid balances and audit samples."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, greatest, grouping_id, lag, lit

from erario.functions.money import (
    difference,
    moved_by,
    ratio,
    share,
    total_or_zero,
    sum_columns_or_zero,
)
from erario.functions.text import folded, or_empty
from erario.model import (
    CHANGE_THRESHOLD,
    COMMITTED,
    EXPENSE_LABELS,
    FISCAL_YEAR_KEY,
    PAID,
    REPORT_YEAR_KEY,
    STAGE_MEASURES,
)
from erario.operators.combine import union_all
from erario.operators.kpis import expense_totals
from erario.operators.ordered import (
    GroupSum,
    RunningSum,
    apply_window_functions,
    top_n_per_group,
)
from erario.operators.staged import Tables, expense_details


def expense_rollup(expenses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Roll up yearly stage totals and execution rates at five levels: overall, region, municipality, entity, agency."""
    hierarchy = ["regiao", "municipio_id", "entidade", "orgao"]
    # Pre-aggregate to the finest grain so the grouping sets do not expand every fact row five times.
    agency_totals = expense_totals(expenses, "entidade", "orgao")
    with_region = agency_totals.join(
        municipalities.select("municipio_id", "regiao"), "municipio_id", "left"
    )
    grouping_sets = [["ano", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)]
    level = (lit(len(hierarchy)) - bit_count(grouping_id())).alias("nivel")
    totals = with_region.groupingSets(grouping_sets, "ano", *hierarchy).agg(
        level, *sum_columns_or_zero(*STAGE_MEASURES)
    )
    rates = {
        "taxa_liquidacao": share("liquidado", "empenhado"),
        "taxa_pagamento": share("pago", "liquidado"),
    }
    return totals.select("ano", "nivel", *hierarchy, *STAGE_MEASURES).withColumns(rates)


def yoy_drivers(
    expenses: DataFrame, threshold: Decimal = CHANGE_THRESHOLD, top_n: int = 3
) -> DataFrame:
    """Return the top entities by absolute change for each year whose payments changed by at least `threshold`.

    Entities are grouped by normalized name.
    """
    year_window = Window.partitionBy("municipio_id").orderBy("exercicio")
    significant_changes = (
        expenses.groupBy(*FISCAL_YEAR_KEY)
        .agg(total_or_zero("valor_pago").alias("now"))
        .withColumns(
            {
                "before": lag("now").over(year_window),
                "ano_anterior": lag("exercicio").over(year_window),
            }
        )
        .filter(moved_by("now", "before", threshold))
        .selectExpr(
            "*",
            "now - before AS change",
            "explode(array(exercicio, ano_anterior)) AS ano",
        )
    )
    entity_changes = (
        expense_totals(expenses, "entidade")
        .join(significant_changes, REPORT_YEAR_KEY)
        .groupBy(
            *FISCAL_YEAR_KEY,
            "ano_anterior",
            "change",
            folded(or_empty("entidade")).alias("entidade"),
        )
        .agg(
            total_or_zero(expr("if(ano = exercicio, pago, NULL)")).alias("pago"),
            total_or_zero(expr("if(ano = ano_anterior, pago, NULL)")).alias(
                "pago_anterior"
            ),
        )
        .withColumn("variacao", difference("pago", "pago_anterior"))
    )
    top_drivers = top_n_per_group(
        entity_changes, FISCAL_YEAR_KEY, [F.abs("variacao").desc(), "entidade"], top_n
    )
    amounts = (
        "pago",
        "pago_anterior",
        "variacao",
        ratio("variacao", "change").alias("contribuicao"),
    )
    return top_drivers.select(
        *FISCAL_YEAR_KEY, "posicao", "ano_anterior", "entidade", *amounts
    )


def spending_trend(expenses: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each municipality's yearly payments and project the next year."""
    payments = expense_totals(expenses).filter("pago IS NOT NULL")
    regression_stats = payments.groupBy("municipio_id").agg(
        expr("CAST(count(*) AS int) AS anos"),
        expr("max(ano) + 1 AS ano_projetado"),
        expr("if(min(pago) = max(pago), 0, regr_slope(pago, ano)) AS inclinacao"),
        expr("if(min(pago) = max(pago), NULL, regr_r2(pago, ano)) AS r2"),
        expr("avg(CAST(pago AS double)) AS mean_payment"),
        expr("avg(ano) AS mean_year"),
    )
    projection = "mean_payment + inclinacao * (ano_projetado - mean_year) AS projecao"
    return regression_stats.filter(col("anos") >= min_years).selectExpr(
        "municipio_id", "anos", "ano_projetado", "inclinacao", projection, "r2"
    )


def carry_over_balance(staging: Tables) -> DataFrame:
    """Compute each entity's running balance of unpaid commitments and any carry-over payments that exceed it.

    A balance floored at zero each year equals the unfloored running sum minus its running minimum, so it can be
    computed with window functions instead of iterating over the years.
    """
    keys = [*FISCAL_YEAR_KEY, "entidade"]
    committed = expense_details(staging, COMMITTED).selectExpr(
        *keys, "liquido AS inscrito"
    )
    paid = expense_details(staging, PAID).selectExpr(
        *keys,
        "estornado_orcamento - pago_orcamento AS inscrito",
        "pago_restos_a_pagar - estornado_restos_a_pagar AS baixado",
    )
    sum_exprs = sum_columns_or_zero("inscrito", "baixado")
    # Pre-aggregate by raw entity name so each name is normalized once per year rather than once per row.
    totals_by_raw_name = union_all([committed, paid]).groupBy(*keys).agg(*sum_exprs)
    yearly_totals = (
        totals_by_raw_name.withColumn("entidade", folded(or_empty("entidade")))
        .groupBy(*keys)
        .agg(*sum_exprs)
    )
    entity_window = Window.partitionBy("municipio_id", "entidade").orderBy("exercicio")
    balances = (
        yearly_totals.withColumn("inscrito", expr("greatest(inscrito, 0)"))
        .withColumn(
            "unfloored", F.sum(difference("inscrito", "baixado")).over(entity_window)
        )
        .withColumn(
            "lowest", F.min(expr("least(unfloored - inscrito, 0)")).over(entity_window)
        )
        .withColumn("saldo_final", difference("unfloored", "lowest"))
        .withColumn("saldo_inicial", lag("saldo_final", 1, 0).over(entity_window))
        .withColumn(
            "sem_cobertura", greatest(difference("baixado", "saldo_inicial"), lit(0))
        )
    )
    amounts = ("saldo_inicial", "inscrito", "baixado", "saldo_final", "sem_cobertura")
    return balances.select("municipio_id", "entidade", "exercicio", *amounts)


def audit_sample(expenses: DataFrame, num_points: int = 10) -> DataFrame:
    """Draw a monetary-unit sample per municipality and year, weighting each line by its share of the payments.

    Lines are sorted by label and selected if their cumulative payment range contains one of `num_points` evenly
    spaced sampling points. Selection is exact and deterministic, and a line whose payments are at least one sampling
    interval is always included.
    """
    lines = (
        expense_totals(expenses, *EXPENSE_LABELS)
        .select(*REPORT_YEAR_KEY, *EXPENSE_LABELS, "pago")
        .filter("pago > 0")
    )
    cumulative = apply_window_functions(
        lines,
        REPORT_YEAR_KEY,
        EXPENSE_LABELS,
        reach=RunningSum("pago"),
        whole=GroupSum("pago"),
    )

    def count_points_up_to(amount_expr: str) -> str:
        return f"(({2 * num_points} * ({amount_expr}) + whole) div (2 * whole))"

    point_count_expr = f"CAST({count_points_up_to('reach')} - {count_points_up_to('reach - pago')} AS int) AS pontos"
    return cumulative.selectExpr(*lines.columns, point_count_expr).filter("pontos > 0")
