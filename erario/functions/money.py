"""Parse, aggregate and format monetary amounts, using exact decimals throughout."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    format_number,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from erario.functions.columns import ColumnOrName, to_column, reusable
from erario.functions.text import or_empty, trimmed
from erario.model import MONEY, TOTAL

_PLAIN_NUMBER = r"^-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_BRAZILIAN_MONEY = r"^(?U)\s?-?[0-9]{1,3}(?:\.[0-9]{3})*+,[0-9]{2}\s?\z"


class Scale(NamedTuple):
    digits: int
    label: str


# Display units for amounts, each with its power of ten and label.
SCALES = {
    "unidade": Scale(0, "R$"),
    "mil": Scale(3, "R$ mil"),
    "milhões": Scale(6, "R$ mi"),
    "bilhões": Scale(9, "R$ bi"),
}


def get_scale(name: str) -> Scale:
    if name not in SCALES:
        raise ValueError(f"Unknown scale {name!r}; choose one of {', '.join(SCALES)}")
    return SCALES[name]


def _normalize_separators(text: ColumnOrName) -> Column:
    return replace(replace(text, lit(".")), lit(","), lit("."))


def _parse_number(text: Column, strip_pattern: str) -> Column:
    return regexp_replace(text, strip_pattern, "").try_cast(MONEY)


@reusable
def money(text: ColumnOrName) -> Column:
    """Parse `1.234,56`, `1234.56`, `R$ 10,50` or the negative `(2,00)` to two decimal places; null if unparseable.

    A comma, if present, is the decimal separator. Parentheses are valid only as the first and last characters.
    """
    text = to_column(text)
    normalized = when(text.contains(","), _normalize_separators(text)).otherwise(text)
    negated = -_parse_number(normalized, r"^\(|\)\z|[^0-9.()-]")
    # Failed casts throw internally, which is slow, so skip the cast for common missing-value placeholders.
    return when(text.like("(%)"), negated).when(
        ~text.isin("", "-"), _parse_number(normalized, "[^0-9.()-]")
    )


@reusable
def or_zero(value: ColumnOrName) -> Column:
    return zeroifnull(value)


@reusable
def amount(text: ColumnOrName) -> Column:
    """Parse with `money`, defaulting to zero for unparseable text."""
    return or_zero(money(text))


@reusable
def strict_money(text: ColumnOrName) -> Column:
    """Parse with `money`, treating empty values as zero. Invalid values stay null so they can be detected."""
    return when(or_empty(text) == "", 0).otherwise(money(text))


@reusable
def lenient_money(text: ColumnOrName) -> Column:
    """Parse an amount, treating multiple commas as thousands separators and invalid values as zero. Never null."""
    has_one_comma = regexp_count(text, lit(",")) == 1
    value = or_zero(
        _parse_number(
            when(has_one_comma, _normalize_separators(text)).otherwise(to_column(text)),
            "[^0-9.-]",
        )
    )
    return when(trimmed(text).like("(%)"), -value).otherwise(value)


@reusable
def report_money(text: ColumnOrName) -> Column:
    """Parse a report amount. Dots are always thousands separators; parentheses mark a deduction but do not negate."""
    return _parse_number(_normalize_separators(text), "[^0-9.-]")


MONEY_PARSERS = {
    "strict": strict_money,
    "lenient": lenient_money,
    "report": report_money,
}


@reusable
def plain_number(text: ColumnOrName) -> Column:
    """Parse a dot-decimal number with an optional minus sign to two decimal places; null for any other format."""
    return when(trimmed(text).rlike(_PLAIN_NUMBER), trimmed(text).try_cast(MONEY))


def is_brazilian_money(text: Column) -> Column:
    """Check whether text matches the `-1.234,56` format, allowing one whitespace character at either end."""
    return text.rlike(_BRAZILIAN_MONEY)


def to_dot_decimal(text: Column) -> Column:
    """Convert `1.234,56` to `1234.56` and a dash or blank to an empty string. Other text is unchanged."""
    value = trimmed(text)
    return (
        when(value.isin("", "-"), "")
        .when(is_brazilian_money(value), _normalize_separators(value))
        .otherwise(text)
    )


@reusable
def total(value: ColumnOrName) -> Column:
    """Sum an amount column; null if there are no non-null values."""
    return F.sum(value).cast(TOTAL)


@reusable
def total_or_zero(value: ColumnOrName) -> Column:
    return or_zero(total(value))


def sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def sum_columns_or_zero(*names: str) -> list[Column]:
    return [total_or_zero(name).alias(name) for name in names]


@reusable
def sum_of_texts(texts: ColumnOrName) -> Column:
    """Parse and sum an array of amount strings, treating unparseable values as zero."""
    return aggregate(
        texts, lit(0).cast(TOTAL), lambda acc, text: (acc + amount(text)).cast(TOTAL)
    )


@reusable
def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    return (to_column(left) - to_column(right)).cast(TOTAL)


@reusable
def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Divide as doubles, because dividing high-precision decimals loses scale. Null if `whole` is zero."""
    return try_divide(to_column(part).cast("double"), to_column(whole).cast("double"))


@reusable
def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `ratio` if `whole` is positive, otherwise null."""
    return when(to_column(whole) > 0, ratio(part, whole))


@reusable
def moved_by(value: ColumnOrName, earlier: ColumnOrName, threshold: Decimal) -> Column:
    """Check whether the absolute relative change from a non-zero `earlier` amount is at least `threshold`.

    Uses decimal arithmetic: with doubles, a change from 1.10 to 1.43 would fall just short of 30%.
    """
    min_change = F.abs(earlier) * lit(Decimal(str(threshold)))
    return (to_column(earlier) != 0) & (F.abs(difference(value, earlier)) >= min_change)


@reusable
def scaled(value: ColumnOrName, scale: str) -> Column:
    return to_column(value) * lit(Decimal(1).scaleb(-get_scale(scale).digits))


@reusable
def money_text(value: ColumnOrName, scale: str = "unidade") -> Column:
    """Format an amount as `-1.234,56` in the given scale, rounding half away from zero. Null stays null."""
    return translate(format_number(F.round(scaled(value, scale), 2), 2), ",.", ".,")


@reusable
def display_text(value: ColumnOrName, scale: str) -> Column:
    """Format an amount with its unit label, as in `-1.234,56 R$ mi`, treating null as zero."""
    return concat(money_text(or_zero(value), scale), lit(f" {get_scale(scale).label}"))
