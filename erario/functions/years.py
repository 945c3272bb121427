"""Parse fiscal years from cell values, file names and user input."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullifzero,
    regexp_substr,
    substring_index,
    when,
    year,
)

from erario.functions.columns import ColumnOrName, nested_literal, reusable

YEAR_DIGITS = "[0-9]{4}"


def _extract_year(text: ColumnOrName, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern)).cast("int")


@reusable
def first_year(text: ColumnOrName) -> Column:
    """Extract the first four consecutive digits as a year, so `12/2023` and `2023.0` both return 2023."""
    return _extract_year(text, YEAR_DIGITS)


@reusable
def report_year(name: ColumnOrName) -> Column:
    """Extract the year of a year-end date (`2023-12-31`) in a report name, falling back to the first plausible year."""
    return coalesce(
        _extract_year(name, "[0-9]{4}(?=[-_]12[-_]31)"),
        _extract_year(name, "(?:19|20)[0-9]{2}"),
    )


@reusable
def path_year(path: ColumnOrName) -> Column:
    """Extract the year of a valid ISO date in the file name.

    Falls back to the first four consecutive digits in the path if they are within 1900-2100.
    """
    date = regexp_substr(
        substring_index(path, "/", -1), lit("[0-9]{4}-[0-9]{2}-[0-9]{2}")
    )
    fallback = first_year(path)
    return coalesce(
        nullifzero(year(date.try_cast("date"))),
        when(fallback.between(1900, 2100), fallback),
    )


def year_array(years: Iterable[int]) -> Column:
    return nested_literal(sorted(set(years)), "array<int>")


def parse_years(selector: str) -> tuple[int, ...]:
    """Parse a selector such as `2024`, `2018,2020` or `2019-2021` into ascending years. Ranges may be reversed."""
    if range_match := re.fullmatch(r"\s*([0-9]{4})\s*-\s*([0-9]{4})\s*", selector):
        first, last = sorted(map(int, range_match.groups()))
        return tuple(range(first, last + 1))
    if re.fullmatch(r"\s*[0-9]{4}\s*(?:,\s*[0-9]{4}\s*)*", selector):
        return tuple(sorted(set(map(int, selector.split(",")))))
    raise ValueError(
        f"Malformed year selector {selector!r}; write 2024, 2018,2020 or 2019-2021"
    )


def format_years(years: Sequence[int]) -> str:
    """Format years as the shortest selector that round-trips through `parse_years`."""
    sorted_years = sorted(set(years))
    if (
        len(sorted_years) > 1
        and sorted_years[-1] - sorted_years[0] == len(sorted_years) - 1
    ):
        return f"{sorted_years[0]}-{sorted_years[-1]}"
    return ",".join(map(str, sorted_years))
