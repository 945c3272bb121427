"""Derive file metadata from paths. Paths are relative to a municipality's raw folder."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    split,
    substring_index,
    when,
)

from erario.functions.columns import ColumnOrName, to_column, nested_literal, reusable
from erario.functions.text import or_null
from erario.functions.years import year_array
from erario.model import OTHER_STAGING, REVENUE_STAGING, STAGES

_STAGE_FOLDER = rf"^(?i)(?:despesas_)?({'|'.join(STAGES)})/"
_REVENUE_FOLDER = "^(?i)receitas/"
_REVENUE_FILE = r"^receitas/anexo10_prev_arrec_([0-9]{4})\.csv\z"

# Maps file name substrings to export types. Checked in order; the first match is used.
_KINDS_BY_NAME = {
    "empenhad": "despesas_empenhadas",
    "liquidad": "despesas_liquidadas",
    "paga": "despesas_pagas",
}
_UNKNOWN_KIND = "desconhecido"


@reusable
def file_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


@reusable
def is_csv(path: ColumnOrName) -> Column:
    return to_column(path).endswith(".csv")


@reusable
def expense_stage(path: ColumnOrName) -> Column:
    """Extract the expense stage from the top-level folder (`despesas_` prefix optional); null for other folders."""
    return or_null(lower(regexp_extract(path, _STAGE_FOLDER, 1)))


@reusable
def staging_table(path: ColumnOrName) -> Column:
    """Return the target staging table for the path's top-level folder."""
    revenue = when(to_column(path).rlike(_REVENUE_FOLDER), REVENUE_STAGING)
    return coalesce(
        concat(lit("stg_despesas_"), expense_stage(path)), revenue, lit(OTHER_STAGING)
    )


@reusable
def export_kind(path: ColumnOrName) -> Column:
    """Infer the export type from the file name."""
    name = lower(file_name(path))
    candidates = (
        when(name.contains(substring), kind)
        for substring, kind in _KINDS_BY_NAME.items()
    )
    return coalesce(*candidates, lit(_UNKNOWN_KIND))


@reusable
def revenue_file_year(path: ColumnOrName) -> Column:
    """Extract the year from a revenue file path; null for any other path."""
    return or_null(regexp_extract(path, _REVENUE_FILE, 1)).cast("int")


def years_in_file_name(path: ColumnOrName, years: Iterable[int]) -> Column:
    """Return the subset of `years` that appear anywhere in the file name."""
    return F.filter(
        year_array(years), lambda year: file_name(path).contains(year.cast("string"))
    )


def contains_folder(path: ColumnOrName, folders: Iterable[str]) -> Column:
    """Check whether any path segment is in `folders`, ignoring case."""
    folder_names = nested_literal(
        [folder.lower() for folder in folders], "array<string>"
    )
    return arrays_overlap(split(lower(path), "/"), folder_names)


def matches_inputs(path: ColumnOrName, inputs: Iterable[str]) -> Column:
    """Check whether the path equals one of `inputs`, is nested under one, or matches one as a glob.

    In a glob, `*` matches any sequence of characters and `?` a single character, excluding slashes. `.` is the root.
    """
    return to_column(path).rlike(rf"^(?s)(?:{'|'.join(map(_input_regex, inputs))})\z")


def leads_to_inputs(folder: ColumnOrName, inputs: Iterable[str]) -> Column:
    """Check whether any path under the folder could satisfy `matches_inputs`."""
    patterns = []
    for input_path in inputs:
        segments = input_path.rstrip("/").split("/")
        patterns += [
            _glob_to_regex("/".join(segments[:depth]))
            for depth in range(1, len(segments))
        ]
        patterns += [] if _is_glob(input_path) else [_input_regex(input_path)]
    return to_column(folder).rlike(rf"^(?s)(?:{'|'.join(patterns)})\z")


def _input_regex(text: str) -> str:
    if text in ("", "."):
        return ".*"
    return (
        _glob_to_regex(text)
        if _is_glob(text)
        else re.escape(text.rstrip("/")) + "(?:/.*)?"
    )


def _is_glob(text: str) -> bool:
    return "*" in text or "?" in text


def _glob_to_regex(text: str) -> str:
    return re.escape(text).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
