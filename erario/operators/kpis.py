"""Yearly KPIs, computed for all municipalities and years at once.

KPIs with one row per year take a `spine` of the municipalities and years to report, so that years without data are
zero-filled. Ranked KPIs cover only the data in the fact table and store their rank in `posicao`. The number of
entities and units in a large municipality is unbounded, so those are ranked in slices. Government functions and
revenue codes come from low-cardinality national lists, so a regular window function is sufficient.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from erario.functions.columns import nested_literal
from erario.functions.money import (
    difference,
    or_zero,
    ratio,
    total,
    total_or_zero,
    sum_columns,
)
from erario.functions.roles import FACT_LABELS, FACT_REVENUE_MEASURES
from erario.functions.text import trimmed
from erario.functions.years import year_array
from erario.model import (
    EXPENSE_FACT,
    EXPENSE_MEASURES,
    REPORT_YEAR_KEY,
    REVENUE_FACT,
    REVENUE_MEASURES,
    STAGE_MEASURES,
)
from erario.operators.cleaning import bind_roles
from erario.operators.combine import union_all
from erario.operators.ordered import number_rows
from erario.session import checkpoint

REVENUE_TOTALS = ("previsto", "arrecadado")
SIDECAR_ROWS = 5

_HAS_CODE_AND_LABEL = "codigo != '' AND especificacao != ''"


def year_spine(
    municipalities: DataFrame, years: Iterable[int], year_col: str = "ano"
) -> DataFrame:
    """Build a spine with one row per municipality and requested year."""
    return municipalities.select(
        "municipio_id", explode(year_array(years)).alias(year_col)
    )


def has_labels(expenses: DataFrame, *labels: str) -> bool:
    return all(FACT_LABELS[label].find(expenses.columns) for label in labels)


def expense_totals(expenses: DataFrame, *labels: str) -> DataFrame:
    """Sum the three stage measures by municipality, year and `labels`. A total is null if all its inputs are null."""
    fact_df = bind_roles(
        expenses, {label: FACT_LABELS[label] for label in labels}, required=labels
    )
    return fact_df.groupBy("municipio_id", expr("exercicio AS ano"), *labels).agg(
        *_stage_totals()
    )


def _stage_totals() -> list[Column]:
    return [
        total(source).alias(name)
        for source, name in zip(EXPENSE_MEASURES, STAGE_MEASURES)
    ]


def revenue_totals(revenue: DataFrame) -> DataFrame:
    """Sum forecast and collected revenue by municipality and year, treating null as zero."""
    fact_df = bind_roles(revenue, FACT_REVENUE_MEASURES, required=REVENUE_MEASURES)
    agg_exprs = (
        total_or_zero(source).alias(name)
        for source, name in zip(REVENUE_MEASURES, REVENUE_TOTALS)
    )
    return fact_df.groupBy("municipio_id", expr("exercicio AS ano")).agg(*agg_exprs)


def join_to_spine(spine: DataFrame, *yearly_totals: DataFrame) -> DataFrame:
    """Left join each table of yearly totals to the spine, leaving nulls for missing years."""
    for totals in yearly_totals:
        spine = spine.join(totals, REPORT_YEAR_KEY, "left")
    return spine


def _zero_filled(yearly_df: DataFrame, *measures: str) -> DataFrame:
    return yearly_df.select(
        *REPORT_YEAR_KEY, *(or_zero(name).alias(name) for name in measures)
    )


def execution_global(yearly_df: DataFrame) -> DataFrame:
    """Return yearly committed, verified and paid amounts from expense totals joined to a spine."""
    return _zero_filled(yearly_df, *STAGE_MEASURES)


def revenue_gap(yearly_df: DataFrame) -> DataFrame:
    """Compute forecast minus collected revenue from revenue totals joined to a spine. A positive gap is a shortfall."""
    return _zero_filled(yearly_df, *REVENUE_TOTALS).withColumn(
        "gap", difference("previsto", "arrecadado")
    )


def surplus_deficit(yearly_df: DataFrame) -> DataFrame:
    """Compute collected revenue minus payments from both totals joined to a spine. A positive result is a surplus."""
    return _zero_filled(yearly_df, "pago", "arrecadado", "previsto").withColumns(
        {
            "resultado": difference("arrecadado", "pago"),
            "diff_arrecadado_previsto": difference("arrecadado", "previsto"),
            "diff_previsto_arrecadado": difference("previsto", "arrecadado"),
        }
    )


def fact_totals(yearly_df: DataFrame) -> DataFrame:
    """Return the five control totals of the fact tables from expense and revenue totals joined to a spine."""
    names = [
        *(f"despesa_{name}" for name in STAGE_MEASURES),
        *(f"receita_{name}" for name in REVENUE_TOTALS),
    ]
    return _zero_filled(yearly_df, *STAGE_MEASURES, *REVENUE_TOTALS).toDF(
        *REPORT_YEAR_KEY, *names
    )


def coverage_report(yearly_df: DataFrame) -> DataFrame:
    """Build one nested document per year. Missing data stays null, whereas the other KPIs zero-fill it."""

    def build_check(name: str, measures: Sequence[str]) -> str:
        map_entries = ", ".join(f"'{measure}', {measure}" for measure in measures)
        return f"named_struct('name', '{name}', 'values', map({map_entries}))"

    expenses = build_check("fato_despesa_totais", STAGE_MEASURES)
    revenue = build_check("fato_receita_totais", REVENUE_TOTALS)
    return yearly_df.selectExpr(
        *REPORT_YEAR_KEY, f"array({expenses}, {revenue}) AS checks"
    )


def descending_order(measure: str, *labels: str) -> list[Column]:
    return [desc_nulls_last(measure), *map(asc_nulls_last, labels)]


def execution_by_entity(expenses: DataFrame) -> DataFrame:
    """Return stage totals per entity, ranked by amount paid in descending order."""
    return _rank_spending(expense_totals(expenses, "entidade"), "entidade")


def execution_by_agency_unit(expenses: DataFrame) -> DataFrame:
    """Return stage totals per agency and unit, ranked by amount paid in descending order."""
    return _rank_spending(
        expense_totals(expenses, "orgao", "unidade"), "orgao", "unidade"
    )


def execution_by_function(expenses: DataFrame) -> DataFrame:
    """Return stage totals per government function, with its share of the year's payments if their total is positive."""
    return _rank_functions(expense_totals(expenses, "funcao"))


def revenue_by_code(revenue: DataFrame) -> DataFrame:
    """Sum forecast and collected revenue by code, including sub-items. Each code takes the label that sorts last."""
    return _rank_revenue_codes(
        _normalize_revenue_codes(revenue)
        .groupBy(*REPORT_YEAR_KEY, "codigo")
        .agg(*_code_totals())
    )


def _rank_spending(totals: DataFrame, *labels: str) -> DataFrame:
    return number_rows(totals, REPORT_YEAR_KEY, descending_order("pago", *labels))


def _rank_functions(totals: DataFrame) -> DataFrame:
    year_window = Window.partitionBy(*REPORT_YEAR_KEY).orderBy(
        *descending_order("pago", "funcao")
    )
    total_paid = F.sum("pago").over(
        year_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = totals.withColumns(
        {"pago_ano": total_paid, "posicao": row_number().over(year_window)}
    )
    paid_share = when(col("pago_ano") > 0, ratio("pago", "pago_ano")).otherwise(0.0)
    return ranked.select(*totals.columns, paid_share.alias("pago_share"), "posicao")


def _rank_revenue_codes(totals: DataFrame) -> DataFrame:
    year_window = Window.partitionBy(*REPORT_YEAR_KEY).orderBy(
        *descending_order("arrecadacao", "codigo")
    )
    return totals.filter(_HAS_CODE_AND_LABEL).withColumn(
        "posicao", row_number().over(year_window)
    )


def _normalize_revenue_codes(revenue: DataFrame) -> DataFrame:
    fact_df = bind_roles(revenue, FACT_REVENUE_MEASURES, required=REVENUE_MEASURES)
    return fact_df.withColumns({"ano": col("exercicio"), "codigo": trimmed("codigo")})


def _code_totals() -> list[Column]:
    return [
        F.max(trimmed("especificacao")).alias("especificacao"),
        *sum_columns(*REVENUE_MEASURES),
    ]


class Breakdowns:
    """Yearly totals and rankings computed from one scan of each fact table. Grouping levels are ranked on demand.

    `groupings` lists the label combinations to aggregate expenses by.
    """

    def __init__(
        self,
        expenses: DataFrame,
        revenue: DataFrame,
        groupings: Sequence[Sequence[str]],
    ):
        labels = [label for grouping in groupings for label in grouping]
        expense_df = bind_roles(
            expenses, {label: FACT_LABELS[label] for label in labels}, required=labels
        )
        totals = [
            self._summed(
                EXPENSE_FACT,
                expense_df.withColumn("ano", col("exercicio")),
                groupings,
                _stage_totals(),
            ),
            self._summed(
                REVENUE_FACT,
                _normalize_revenue_codes(revenue),
                [["codigo"]],
                _code_totals(),
            ),
        ]
        self._sums = checkpoint(union_all(totals))

    def yearly(self, spine: DataFrame) -> DataFrame:
        revenue = (
            or_zero(source).alias(name)
            for source, name in zip(REVENUE_MEASURES, REVENUE_TOTALS)
        )
        return join_to_spine(
            spine,
            self._level([EXPENSE_FACT], *STAGE_MEASURES),
            self._level([REVENUE_FACT], *revenue),
        )

    def spending(self, *labels: str) -> DataFrame:
        totals = self._level([EXPENSE_FACT, *labels], *labels, *STAGE_MEASURES)
        return (
            _rank_functions(totals)
            if labels == ("funcao",)
            else _rank_spending(totals, *labels)
        )

    def revenue_by_code(self) -> DataFrame:
        return _rank_revenue_codes(
            self._level(
                [REVENUE_FACT, "codigo"], "codigo", "especificacao", *REVENUE_MEASURES
            )
        )

    def _level(self, level_parts: Sequence[str], *columns: Column | str) -> DataFrame:
        return self._sums.filter(col("level") == " ".join(level_parts)).select(
            *REPORT_YEAR_KEY, *columns
        )

    @staticmethod
    def _summed(
        name: str,
        fact_df: DataFrame,
        groupings: Sequence[Sequence[str]],
        aggs: Sequence[Column],
    ) -> DataFrame:
        labels = [label for grouping in groupings for label in grouping]
        level = concat_ws(
            " ", lit(name), *(when(F.grouping(label) == 0, label) for label in labels)
        )
        grouping_sets = [[*REPORT_YEAR_KEY, *grouping] for grouping in ((), *groupings)]
        return fact_df.groupingSets(grouping_sets, *REPORT_YEAR_KEY, *labels).agg(
            level.alias("level"), *aggs
        )


def build_sidecars(kpi: DataFrame, sample_size: int = SIDECAR_ROWS) -> DataFrame:
    """Preview a KPI per municipality and year: row count (`rows`), column names (`cols`) and first rows (`sample`)."""
    columns = [name for name in kpi.columns if name not in ("municipio_id", "posicao")]
    names = nested_literal(columns, "array<string>").alias("cols")
    row = struct(*columns).alias("row")
    if "posicao" not in kpi.columns:
        return kpi.select(
            *REPORT_YEAR_KEY,
            lit(1).cast("long").alias("rows"),
            names,
            array(row).alias("sample"),
        )
    first_rows = collect_list(
        when(col("posicao") <= sample_size, struct("posicao", row))
    )
    sample = sort_array(first_rows)["row"].alias("sample")
    return kpi.groupBy(*REPORT_YEAR_KEY).agg(count("*").alias("rows"), names, sample)
