"""Expense and revenue fact tables, built from string-typed staging tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.money import or_zero, sum_columns, sum_columns_or_zero
from erario.model import (
    COMMITTED,
    EXPENSE_LABELS,
    EXPENSE_MEASURES,
    EXPENSE_STAGING,
    FISCAL_YEAR_KEY,
    REVENUE_LABELS,
    REVENUE_MEASURES,
    REVENUE_STAGING,
    STAGE_MEASURES,
    STAGES,
)
from erario.operators.combine import semi_join_keys, union_all
from erario.operators.staged import (
    STAGE_AMOUNTS,
    Tables,
    bind_labels,
    expense_details,
    revenue_details,
)

GROSS_COMMITTED = "valor_empenhado_bruto"
COMMITTED_BASES = {"net": "liquido", "gross": "empenhado"}


def staged_labels(staging: Tables) -> list[str]:
    """Return the entity label plus the optional label columns present in any expense staging table."""
    available_cols = {
        name
        for table in EXPENSE_STAGING.values()
        for name in bind_labels(staging[table]).columns
    }
    return [
        label
        for label in EXPENSE_LABELS
        if label == "entidade" or label in available_cols
    ]


def expense_lines(
    staging: Tables,
    labels: Sequence[str],
    years: Sequence[int] | None = None,
    committed_basis: str = "net",
) -> DataFrame:
    """Union the detail rows of all three stages, populating only the measures for each row's stage."""
    if committed_basis not in COMMITTED_BASES:
        raise ValueError(
            f"Unknown basis {committed_basis!r}; choose one of {', '.join(COMMITTED_BASES)}"
        )
    measures = {
        stage: [f"{' + '.join(STAGE_AMOUNTS[stage])} AS {measure}"]
        for stage, measure in zip(STAGES, EXPENSE_MEASURES)
    }
    measures[COMMITTED] = [
        f"{COMMITTED_BASES[committed_basis]} AS valor_empenhado",
        f"empenhado AS {GROSS_COMMITTED}",
    ]
    return union_all(
        expense_details(staging, stage, years).selectExpr(
            *FISCAL_YEAR_KEY, *labels, *measures[stage]
        )
        for stage in STAGES
    )


def expense_fact(
    staging: Tables,
    labels: Sequence[str] = ("entidade",),
    years: Sequence[int] | None = None,
    committed_basis: str = "net",
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Sum committed, verified and paid amounts by municipality, year and labels. A missing stage counts as zero.

    Unioning the stages and aggregating once is equivalent to a three-way full outer join, with one shuffle instead of
    four. If given, `filter_keys` restricts the result to those municipality-years.
    """
    measures = (EXPENSE_MEASURES[0], GROSS_COMMITTED, *EXPENSE_MEASURES[1:])
    details = expense_lines(staging, labels, years, committed_basis)
    if filter_keys is not None:
        details = semi_join_keys(details, filter_keys.select(*FISCAL_YEAR_KEY))
    return details.groupBy(*FISCAL_YEAR_KEY, *labels).agg(
        *sum_columns_or_zero(*measures)
    )


def revenue_fact(
    revenue: DataFrame,
    labels: Sequence[str] = REVENUE_LABELS,
    years: Sequence[int] | None = None,
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Sum forecast and collected revenue by municipality, year and labels.

    If given, `filter_keys` restricts the result to those municipality-years.
    """
    details = revenue_details(revenue, years).select(
        *FISCAL_YEAR_KEY, *labels, *REVENUE_MEASURES
    )
    if filter_keys is not None:
        details = semi_join_keys(details, filter_keys.select(*FISCAL_YEAR_KEY))
    return details.groupBy(*FISCAL_YEAR_KEY, *labels).agg(
        *sum_columns_or_zero(*REVENUE_MEASURES)
    )


def staged_amounts(staging: Tables, years: Sequence[int] | None = None) -> DataFrame:
    """Union the detail rows of all four tables into five measures, each null only on rows from other tables."""
    expenses = expense_lines(staging, (), years).drop(GROSS_COMMITTED)
    revenue = revenue_details(staging[REVENUE_STAGING], years)
    return union_all(
        [
            expenses.withColumnsRenamed(dict(zip(EXPENSE_MEASURES, STAGE_MEASURES))),
            revenue.select(
                *FISCAL_YEAR_KEY,
                *(or_zero(name).alias(name) for name in REVENUE_MEASURES),
            ),
        ]
    )


def staging_totals(staging: Tables, years: Sequence[int] | None = None) -> DataFrame:
    """Sum each staging table by municipality and year. A null total, unlike zero, means nothing was loaded."""
    return (
        staged_amounts(staging, years)
        .groupBy(*FISCAL_YEAR_KEY)
        .agg(*sum_columns(*STAGE_MEASURES, *REVENUE_MEASURES))
    )


def changed_fiscal_years(new_rows: Tables) -> DataFrame:
    """Return the municipality-years that have new expense detail rows, with the latest load time of each."""
    loads = union_all(
        expense_details(new_rows, stage).select(*FISCAL_YEAR_KEY, "dt_extracao")
        for stage in STAGES
    )
    return loads.groupBy(*FISCAL_YEAR_KEY).agg(
        F.max("dt_extracao").alias("dt_extracao")
    )
