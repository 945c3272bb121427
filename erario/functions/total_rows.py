"""Null-safe predicates that detect subtotal rows in exports, which would otherwise be double-counted in sums."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, exists

from erario.functions.columns import ColumnOrName, reusable
from erario.functions.text import WORD_CHARACTER, or_empty

TOTAL_ROW_MODES = ("year_cell", "word", "exact", "label")
EXACT_TOTAL_PATTERN = r"^(?iU)\s*+total\s*+\z"


def _contains_total(cell: ColumnOrName) -> Column:
    return or_empty(cell).rlike("(?i)total")


def _is_total(cell: ColumnOrName) -> Column:
    return or_empty(cell).rlike(EXACT_TOTAL_PATTERN)


@reusable
def is_expense_total(year: ColumnOrName, entity: ColumnOrName) -> Column:
    """Check whether an expense row is a total: its year looks like `2024 total`, or its entity is `Total`."""
    return _contains_total(year) | _is_total(entity)


@reusable
def is_revenue_total(code: ColumnOrName, label: ColumnOrName) -> Column:
    """Check whether a revenue row's code or label is `Total`. Values such as `Totalização` do not match."""
    return _is_total(code) | _is_total(label)


def is_total_row(
    mode: str, cells: Column, year: Column, code: Column, label: Column
) -> Column:
    """Check whether a row is a total, using one of four case-insensitive modes.

    - `year_cell`: the year contains "total".
    - `word`: any cell contains "total" as a whole word.
    - `exact`: any cell equals "total".
    - `label`: the code or the label equals "total".
    """
    match mode:
        case "year_cell":
            return _contains_total(year)
        case "word":
            return array_join(cells, " ").rlike(
                f"(?i)total(?<!{WORD_CHARACTER}total)(?!{WORD_CHARACTER})"
            )
        case "exact":
            return exists(cells, _is_total)
        case "label":
            return is_revenue_total(code, label)
    raise ValueError(
        f"Unknown mode {mode!r}; choose one of {', '.join(TOTAL_ROW_MODES)}"
    )
