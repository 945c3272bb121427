"""Character-by-character reference parser for landed files."""

from functools import cache

from tests.brute_force.values import sum_money, find_year, fold, trim
from tests.support import records

STAGES = ("empenhadas", "liquidadas", "pagas")
AMOUNT_TERMS = {
    "empenhadas": (["liquido", "empenhad"], []),
    "liquidadas": (["liquid orcamento"], ["liquid restos", "liquid pagar"]),
    "pagas": (["pago orcamento", "pago orc"], ["pago restos", "pago pagar"]),
}


def split_rows(text: str, sep: str) -> list[list[str]] | None:
    """Parse RFC 4180 text into rows, or return None if the quoting is malformed."""
    rows = []
    row = [""]
    state = "plain"
    row_started = False
    for char, next_char in zip(text, [*text[1:], ""]):
        if state == "quoted":
            state = "closed" if char == '"' else state
            row[-1] += "" if char == '"' else char
        elif char == "\n":
            rows += [row] * row_started
            row, state, row_started = [""], "plain", False
        elif char + next_char != "\r\n":
            row_started = True
            if char == sep:
                row, state = [*row, ""], "plain"
            elif char == '"' and (state == "closed" or not row[-1]):
                row[-1] += char * (state == "closed")
                state = "quoted"
            elif char == '"' or state == "closed":
                return None
            else:
                row[-1] += char
    return None if state == "quoted" else rows + [row] * row_started


def is_utf8(content: bytes) -> bool:
    return content.decode("utf-8", "ignore").encode() == content


class Export:
    def __init__(self, record: dict):
        (
            self.id,
            self.place,
            self.side,
            self.path,
            self.type,
            self.fetched_at,
            content,
        ) = record.values()
        self.content = content or b""
        self.name = self.path.split("/")[-1]
        self.folders = self.path.lower().split("/")[:-1]
        self.top = self.folders[0] if self.folders else ""
        self.csv = self.path.endswith(".csv")
        self.stage = next(
            (s for s in STAGES if self.csv and self.top in (s, f"despesas_{s}")), None
        )
        self.html = (
            self.content[:2048].lstrip().lower().startswith((b"<!doctype", b"<html"))
        )
        self.sep = (
            ","
            if self.content[:4096].count(b",") > self.content[:4096].count(b";")
            else ";"
        )
        table = split_rows(
            self.content.decode("utf-8-sig" if is_utf8(self.content) else "latin-1"),
            self.sep,
        )
        self.headers, *rows = table or [[]]
        self.folded = [fold(header) for header in self.headers]
        has_extra_fields = any(len(row) > len(self.headers) for row in rows)
        self.broken = (
            self.html
            or table is None
            or has_extra_fields
            or len({*self.folded, ""}) <= len(self.folded)
        )
        self.rows = [
            row + [""] * (len(self.headers) - len(row))
            for row in rows
            if self.csv and not self.broken
        ]
        self.sound = bool(self.rows)
        self.year = self.called("exercicio", "ano")
        self.entity = self.called(
            "entidade",
            "orgao",
            "unidade_orcamentaria",
            "unidade orcamentaria",
            "unidade",
        )
        self.net = self.containing("liquido")

    def exactly(self, name: str) -> int | None:
        return self.folded.index(name) if name in self.folded else None

    def called(self, *names: str) -> int | None:
        rules = [
            (match, name) for match in (str.__eq__, str.startswith) for name in names
        ]
        return next(
            (
                i
                for match, name in rules
                for i, header in enumerate(self.folded)
                if match(header, name)
            ),
            None,
        )

    def containing(self, *alternatives: str) -> int | None:
        matching_indices = (
            i
            for terms in alternatives
            for i, name in enumerate(self.folded)
            if all(t in name for t in terms.split())
        )
        return next(matching_indices, None)

    def amount_columns(self) -> list[int | None]:
        return [
            self.containing(*alternatives) for alternatives in AMOUNT_TERMS[self.stage]
        ]

    def is_total(self, row: list[str]) -> bool:
        return (
            "total" in get_cell(row, self.year).lower()
            or trim(get_cell(row, self.entity)).lower() == "total"
        )

    def is_revenue_total(self, row: list[str]) -> bool:
        return any(
            trim(get_cell(row, self.exactly(name))).lower() == "total"
            for name in ("codigo", "especificacao")
        )

    def kept_rows(self) -> list[list[str]]:
        is_total = self.is_revenue_total if self.top == "receitas" else self.is_total
        return [row for row in self.rows if not is_total(row)]

    def rows_by_year(self) -> dict[int, list[list[str]]]:
        grouped_rows = {}
        for row in self.kept_rows():
            grouped_rows.setdefault(find_year(get_cell(row, self.year)), []).append(row)
        return {year: rows for year, rows in grouped_rows.items() if year is not None}

    def net_by_entity(self, rows: list[list[str]], spelling=fold) -> dict:
        amounts_by_entity = {}
        for row in rows:
            amounts_by_entity.setdefault(spelling(row[self.entity]), []).append(
                row[self.net]
            )
        return {
            entity: sum_money(amounts) for entity, amounts in amounts_by_entity.items()
        }


def get_cell(row: list[str], index: int | None) -> str:
    return "" if index is None else row[index]


@cache
def exports(folder: str) -> list[Export]:
    """Return all landed files in download order."""
    return sorted(
        map(Export, records(folder, "landed_files")),
        key=lambda file: (file.fetched_at, file.id),
    )


def exports_sorted_by_path(folder: str) -> list[Export]:
    return sorted(exports(folder), key=lambda file: (file.path, file.id))


def valid_expense_exports(folder: str) -> list[Export]:
    return [file for file in exports(folder) if file.stage and file.sound]
