"""Dashboard tables: summary totals, rankings, search, time series and available years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, desc, expr, lit, transform

from erario.functions.money import difference, display_text, or_zero, get_scale, scaled
from erario.model import FISCAL_YEAR_KEY, REPORT_YEAR_KEY, STAGE_MEASURES
from erario.operators.cleaning import filter_years
from erario.operators.combine import union_all
from erario.operators.kpis import (
    REVENUE_TOTALS,
    expense_totals,
    descending_order,
    join_to_spine,
    revenue_totals,
    year_spine,
)
from erario.operators.ordered import top_n_per_group
from erario.operators.revenue import revenue_by_category
from erario.operators.staged import revenue_details

TOP_ROWS = 15


def year_summary(
    municipalities: DataFrame,
    expenses: DataFrame,
    revenue_staging: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Compute the five yearly totals and `delta` (collected minus forecast). Revenue is read directly from staging."""
    totals = expense_totals(filter_years(expenses, years)), revenue_totals(
        revenue_details(revenue_staging, years)
    )
    yearly_df = join_to_spine(year_spine(municipalities, years), *totals)
    filled_df = yearly_df.withColumns(
        {name: or_zero(name) for name in (*STAGE_MEASURES, *REVENUE_TOTALS)}
    )
    return filled_df.withColumn("delta", difference("arrecadado", "previsto"))


def with_display_texts(summary: DataFrame, scale: str = "milhões") -> DataFrame:
    """Add `textos`, the six values of a year summary formatted for display, e.g. `-1.234,56 R$ mi`."""
    values = array(*STAGE_MEASURES, *REVENUE_TOTALS, "delta")
    return summary.withColumn(
        "textos", transform(values, lambda value: display_text(value, scale))
    )


def _entity_measure(expenses: DataFrame, measure: str) -> DataFrame:
    if measure not in STAGE_MEASURES:
        raise ValueError(
            f"Unknown measure {measure!r}; choose one of {', '.join(STAGE_MEASURES)}"
        )
    return expense_totals(expenses, "entidade").select(
        *REPORT_YEAR_KEY, "entidade", or_zero(measure).alias(measure)
    )


def top_entities(
    expenses: DataFrame,
    measure: str = "pago",
    limit: int = TOP_ROWS,
    pattern: str | None = None,
) -> DataFrame:
    """Return the highest-spending entities per municipality and year, optionally among those matching `pattern`."""
    entities = _entity_measure(expenses, measure)
    if pattern is not None:
        entities = _filter_by_pattern(entities, pattern)
    top_df = top_n_per_group(
        entities, REPORT_YEAR_KEY, descending_order(measure, "entidade"), limit
    )
    return top_df.select(*REPORT_YEAR_KEY, "posicao", "entidade", measure)


def search_entities(
    expenses: DataFrame, pattern: str, measure: str = "pago", limit: int = TOP_ROWS
) -> DataFrame:
    """Return each year's highest-spending entities whose name matches `pattern`, across all municipalities."""
    entities = _filter_by_pattern(_entity_measure(expenses, measure), pattern)
    top_df = top_n_per_group(
        entities, ["ano"], descending_order(measure, "municipio_id", "entidade"), limit
    )
    return top_df.select("ano", "posicao", "municipio_id", "entidade", measure)


def _filter_by_pattern(entities: DataFrame, pattern: str) -> DataFrame:
    """Keep entities whose name contains a regex match. Matching is case-insensitive, including accented letters."""
    return entities.filter(col("entidade").rlike(f"(?iU){pattern}"))


def top_revenue_categories(
    revenue_staging: DataFrame, limit: int = TOP_ROWS
) -> DataFrame:
    """Return the top revenue categories per municipality and year, ranked by collected and then forecast revenue."""
    categories = revenue_by_category(revenue_staging).withColumns(
        {
            "tipo": col("especificacao"),
            "previsto": or_zero("previsao"),
            "arrecadado": or_zero("arrecadacao"),
        }
    )
    order_by = [desc("arrecadado"), *descending_order("previsto", "codigo", "tipo")]
    top_df = top_n_per_group(categories, REPORT_YEAR_KEY, order_by, limit)
    return top_df.select(*REPORT_YEAR_KEY, "posicao", "codigo", "tipo", *REVENUE_TOTALS)


def annual_series(yearly_df: DataFrame, scale: str = "milhões") -> DataFrame:
    """Convert yearly stage totals to chart points in the given scale, with the scale's label in `rotulo`."""
    points = (
        scaled(or_zero(name), scale).cast("double").alias(name)
        for name in STAGE_MEASURES
    )
    return yearly_df.select(
        *REPORT_YEAR_KEY, *points, lit(get_scale(scale).label).alias("rotulo")
    )


def available_years(
    municipalities: DataFrame,
    expenses: DataFrame,
    revenue: DataFrame,
    revenue_staging: DataFrame,
) -> DataFrame:
    """Return each municipality's exportable years, dashboard years and default dashboard year.

    Dashboard years come from staged revenue, falling back to the expense fact table if there are none.
    """
    sources = {
        "despesa": expenses,
        "fato_receita": revenue,
        "receita": revenue_details(revenue_staging),
    }
    years = union_all(
        df.select(*FISCAL_YEAR_KEY, lit(name).alias("source"))
        for name, df in sources.items()
    )
    years_by_source = (
        years.distinct()
        .groupBy("municipio_id")
        .agg(
            expr(
                "sort_array(collect_set(exercicio) FILTER (WHERE source != 'receita')) AS facts"
            ),
            expr(
                "sort_array(collect_set(exercicio) FILTER (WHERE source = 'receita')) AS receita"
            ),
            expr(
                "sort_array(collect_set(exercicio) FILTER (WHERE source = 'despesa')) AS despesa"
            ),
        )
    )
    available_df = municipalities.join(
        years_by_source, "municipio_id", "left"
    ).selectExpr(
        "municipio_id",
        "coalesce(facts, array()) AS anos_fatos",
        "coalesce(if(size(receita) > 0, receita, despesa), array()) AS anos_painel",
        "CASE WHEN size(receita) > 0 THEN 'receita' WHEN size(despesa) > 0 THEN 'despesa' END AS fonte",
    )
    return available_df.withColumn("ano_padrao", array_max("anos_painel"))
