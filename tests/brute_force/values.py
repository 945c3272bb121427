"""Scalar helpers for normalizing text and parsing money amounts and years."""

import hashlib
import re
import unicodedata
from decimal import ROUND_HALF_UP, Context, Decimal

WHITESPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)
YEARS = range(2018, 2026)
ZERO = Decimal(0)


def trim(text: str | None) -> str:
    return (text or "").strip(WHITESPACE)


def fold(text: str | None) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", trim(text).lower())
        if not unicodedata.combining(c)
    )


def only(text: str, allowed_symbols: str) -> str:
    return "".join(char for char in text if char in "0123456789" + allowed_symbols)


def number(text: str) -> Decimal | None:
    digits = text.removeprefix("-").replace(".", "", 1)
    if not (digits.isascii() and digits.isdigit()):
        return None
    value = Decimal(text).quantize(
        Decimal("0.01"), ROUND_HALF_UP, Context(prec=len(text) + 3)
    )
    return value if abs(value) < 10**16 else None


def money(text: str | None) -> Decimal | None:
    text = text or ""
    is_negative = text.startswith("(") and text.endswith(")")
    cleaned = only(text[1:-1] if is_negative else text, ",.-()")
    value = number(
        cleaned.replace(".", "").replace(",", ".") if "," in cleaned else cleaned
    )
    return -value if is_negative and value is not None else value


def sum_money(raw_amounts) -> Decimal:
    return sum((money(text) or ZERO for text in raw_amounts), ZERO)


def find_year(text: str | None, pattern: str = "[0-9]{4}") -> int | None:
    match = re.search(pattern, text or "")
    return int(match[0][:4]) if match else None


def report_year(file_name: str) -> int | None:
    closing_year = find_year(file_name, "[0-9]{4}[-_]12[-_]31")
    return (
        closing_year
        if closing_year is not None
        else find_year(file_name, "(19|20)[0-9][0-9]")
    )


def hash_row(cells) -> str:
    return hashlib.md5(
        "||".join("" if cell is None else str(cell) for cell in cells).encode()
    ).hexdigest()


def gap(left: Decimal | None, right: Decimal | None) -> Decimal | None:
    return None if left is None or right is None else abs(left - right)


def check_footing(declared_total: Decimal | None, computed_total: Decimal) -> tuple:
    if declared_total is None:
        return None, None, "SEM_TOTAL"
    return (
        declared_total,
        declared_total - computed_total,
        "OK" if declared_total == computed_total else "DIVERGENTE",
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]
