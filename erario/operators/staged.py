"""Extract detail rows from the string-typed staging tables, parsing years and amounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract

from erario.functions.columns import quoted
from erario.functions.money import amount, money, or_zero
from erario.functions.roles import ENTITY, OPTIONAL_LABELS, STAGING_LAYOUTS
from erario.functions.total_rows import is_expense_total, is_revenue_total
from erario.functions.years import YEAR_DIGITS
from erario.model import (
    COMMITTED,
    EXPENSE_LABELS,
    EXPENSE_STAGING,
    MONEY,
    PAID,
    REVENUE_AMOUNTS,
    REVENUE_MEASURES,
    REVENUE_STAGING,
    VERIFIED,
)
from erario.operators.cleaning import (
    MissingColumnError,
    bind_roles,
    filter_years,
    with_text_columns,
)

Tables = Mapping[str, DataFrame]

# Columns summed for each stage's amount: net for commitments, otherwise budget plus carry-over before cancellations.
STAGE_AMOUNTS = {
    COMMITTED: ("liquido",),
    VERIFIED: ("liquidado_orcamento", "liquidado_restos_a_pagar"),
    PAID: ("pago_orcamento", "pago_restos_a_pagar"),
}


def amount_columns(stage: str) -> list[str]:
    """Return the names of all monetary columns in a stage's staging table."""
    return [
        name
        for name in STAGING_LAYOUTS[EXPENSE_STAGING[stage]]
        if name not in ("exercicio", "entidade")
    ]


def bind_labels(df: DataFrame) -> DataFrame:
    """Alias the expense function, agency and unit columns to standard names, never matching the entity column."""
    candidate_columns = [name for name in df.columns if name != ENTITY.find(df.columns)]
    matches = {
        label: role.find(candidate_columns)
        for label, role in OPTIONAL_LABELS.items()
        if label not in df.columns
    }
    aliases = {
        label: col(quoted(source))
        for label, source in matches.items()
        if source is not None
    }
    return df.withColumns(aliases) if aliases else df


def expense_details(
    staging: Tables, stage: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Return a stage's detail rows with standard column names.

    Total rows and rows without a year are dropped. Unparseable amounts become zero.
    """
    table_name = EXPENSE_STAGING[stage]
    layout = STAGING_LAYOUTS[table_name]
    df = bind_roles(
        bind_labels(staging[table_name]), layout, required=("exercicio", "entidade")
    )
    if set(STAGE_AMOUNTS[stage]).isdisjoint(df.columns):
        raise MissingColumnError(
            f"No column of {table_name} holds {' or '.join(STAGE_AMOUNTS[stage])}"
        )
    df = with_text_columns(df, [*layout, *EXPENSE_LABELS])
    dtypes = dict(df.dtypes)
    amounts = {
        column: (
            amount(column)
            if dtypes[column] == "string"
            else or_zero(col(column).try_cast(MONEY))
        )
        for column in amount_columns(stage)
    }
    return _filter_detail_rows(
        df, is_expense_total("exercicio", "entidade"), amounts, years
    )


def revenue_details(df: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Return revenue detail rows from a text or typed staging table.

    Total rows and rows without a year are dropped. Unparseable amounts become null.
    """
    layout = STAGING_LAYOUTS[REVENUE_STAGING]
    df = bind_roles(
        df, layout, required=("exercicio", "especificacao", *REVENUE_MEASURES)
    )
    df = with_text_columns(df, layout)
    dtypes = dict(df.dtypes)
    amounts = {
        column: (
            money(column) if dtypes[column] == "string" else col(column).try_cast(MONEY)
        )
        for column in REVENUE_AMOUNTS
    }
    return _filter_detail_rows(
        df, is_revenue_total("codigo", "especificacao"), amounts, years
    )


def _filter_detail_rows(
    df: DataFrame,
    is_total: Column,
    amounts: dict[str, Column],
    years: Sequence[int] | None,
) -> DataFrame:
    if {"file_id", "ano"} <= set(df.columns):
        # The loaders partition their tables by `ano`, so this filter enables partition pruning.
        df = filter_years(df, years, "ano")
    year_digits = regexp_extract("exercicio", YEAR_DIGITS, 0)
    year_filter = (
        year_digits != ""
        if years is None
        else year_digits.isin([f"{year:04}" for year in years])
    )
    return df.filter(year_filter & ~is_total).withColumns(
        {"exercicio": year_digits.try_cast("int"), **amounts}
    )
