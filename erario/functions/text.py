"""Text normalization: trimming, accent folding, match keys and row fingerprints."""

import re
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    floor,
    get,
    ifnull,
    length,
    lit,
    lower,
    lpad,
    md5,
    nullif,
    regexp_replace,
    split,
    transform,
    translate,
    try_element_at,
    when,
)

from erario.functions.columns import ColumnOrName, to_column, nested_literal, reusable

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_CHARACTER = r"[\p{L}0-9_]"

# Word separators in a header: space, hyphen, en dash, em dash, slash and underscore.
_HEADER_SEPARATORS = r"[ \-–—/_]+"

# A Hangul syllable's code point encodes its leading consonant, vowel and optional trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_INITIALS = [chr(code) for code in range(0x1100, 0x1113)]
_HANGUL_VOWELS = [chr(code) for code in range(0x1161, 0x1176)]
_HANGUL_FINALS = ["", *(chr(code) for code in range(0x11A8, 0x11C3))]


@reusable
def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Unlike `trim`, this covers tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE))


@reusable
def or_empty(text: ColumnOrName) -> Column:
    return ifnull(text, lit(""))


@reusable
def or_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


@reusable
def is_blank(text: ColumnOrName) -> Column:
    return or_empty(trimmed(text)) == ""


def fold_name(name: str) -> str:
    """Trim, lowercase and strip accents from a column name. Python equivalent of `folded`."""
    decomposed = unicodedata.normalize("NFD", name.strip(WHITESPACE).lower())
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@cache
def _decompositions() -> dict[str, str]:
    """Map each lowercase character that folding changes to its folded form, excluding Hangul syllables."""
    composed = filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1)))
    lowercase = (
        char
        for char in composed
        if char == char.lower() and ord(char) not in _HANGUL_SYLLABLES
    )
    return {
        char: base
        for char in lowercase
        if (base := fold_name(f".{char}.")[1:-1]) not in ("", char)
    }


def _decompose_character(char: Column, decompositions: dict[str, str]) -> Column:
    """Expand a character that has a multi-character decomposition. A Hangul syllable yields two or three jamo."""
    syllable_index = F.ascii(char) - _HANGUL_SYLLABLES[0]
    initial_index = floor(syllable_index / (len(_HANGUL_VOWELS) * len(_HANGUL_FINALS)))
    jamo_lookups = (
        (_HANGUL_INITIALS, initial_index),
        (
            _HANGUL_VOWELS,
            floor(syllable_index / len(_HANGUL_FINALS)) % len(_HANGUL_VOWELS),
        ),
        (_HANGUL_FINALS, syllable_index % len(_HANGUL_FINALS)),
    )
    syllable = concat(
        *(
            get(nested_literal(jamo, "array<string>"), index.cast("int"))
            for jamo, index in jamo_lookups
        )
    )
    return coalesce(
        syllable,
        try_element_at(nested_literal(decompositions, "map<string, string>"), char),
        char,
    )


@reusable
def folded(text: ColumnOrName) -> Column:
    """Trim, lowercase and canonically decompose text, removing both precomposed accents and combining marks."""
    single_char_map = {
        char: base for char, base in _decompositions().items() if len(base) == 1
    }
    multi_char_map = {
        char: parts for char, parts in _decompositions().items() if len(parts) > 1
    }
    # Per-character decomposition is rarely needed, so apply it only to the values that require it.
    decomposed = array_join(
        transform(
            split(text, ""), lambda char: _decompose_character(char, multi_char_map)
        ),
        "",
    )
    needs_decomposition = to_column(text).rlike(
        f"[{_HANGUL_SYLLABLES[0]:c}-{_HANGUL_SYLLABLES[-1]:c}]|(?=[^\\x00-\\xFF])[{''.join(multi_char_map)}]"
    )
    expanded = when(needs_decomposition, decomposed).otherwise(to_column(text))
    translated = translate(
        lower(trimmed(expanded)),
        "".join(single_char_map),
        "".join(single_char_map.values()),
    )
    return regexp_replace(translated, r"\p{Mn}", "")


def match_key(folded_text: ColumnOrName) -> Column:
    """Replace each non-alphanumeric character in folded text with an underscore."""
    return regexp_replace(folded_text, r"[^\p{L}0-9]", "_")


def short_key(folded_text: ColumnOrName) -> Column:
    """Join the ASCII words in folded text with single underscores."""
    return btrim(regexp_replace(folded_text, "[^a-z0-9]+", "_"), lit("_"))


def normalize_header(header: ColumnOrName) -> Column:
    """The column name for a header: `Pago - Orçamento` gives `pago_orçamento`. Only the year loses its accent."""
    name = regexp_replace(lower(trimmed(header)), _HEADER_SEPARATORS, "_")
    return regexp_replace(name, "^exercício$", "exercicio")


def normalize_name(header: str) -> str:
    """Convert a header string to a column name. Python equivalent of `normalize_header`."""
    name = re.sub(
        _HEADER_SEPARATORS, "_", header.removeprefix("\ufeff").strip(WHITESPACE).lower()
    )
    return "exercicio" if name == "exercício" else name


@reusable
def padded_code(code: ColumnOrName) -> Column:
    """Zero-pad single-character revenue codes. An unconditional `lpad` would truncate longer codes."""
    return when(length(code) == 1, lpad(code, 2, "0")).otherwise(to_column(code))


@reusable
def fingerprint(cells: ColumnOrName) -> Column:
    """Return the MD5 hash of an array of cells joined by `||`. Nulls become empty strings to preserve positions."""
    return md5(array_join(cells, "||", ""))
