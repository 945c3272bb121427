"""Reference implementations of the per-file queries and the loaders."""

import codecs
import hashlib
import re
from collections import Counter
from datetime import UTC, date, datetime

from tests.brute_force.export import (
    exports_sorted_by_path,
    get_cell,
    exports,
    is_utf8,
    valid_expense_exports,
)
from tests.brute_force.values import (
    WHITESPACE,
    sum_money,
    find_year,
    check_footing,
    hash_row,
    report_year,
    trim,
)


def _detect_file_type(file) -> str:
    content_type = (file.type or "").lower()
    head = file.content[:4096]
    if file.html:
        return "html"
    if file.content[:4] == b"%PDF" or "application/pdf" in content_type:
        return "pdf"
    if "octet-stream" in content_type:
        return "pdf" if file.path.lower().endswith(".pdf") else "csv"
    looks_tabular = (b";" in head or b"," in head) and (b"\r" in head or b"\n" in head)
    return (
        "csv"
        if "text/csv" in content_type
        or "application/csv" in content_type
        or looks_tabular
        else "other"
    )


def _staging_table_name(file) -> str:
    return (
        f"stg_despesas_{file.stage}"
        if file.stage
        else "stg_receitas" if file.top == "receitas" else "stg_outros"
    )


def _export_kind(file) -> str:
    stages = {"empenhad": "empenhadas", "liquidad": "liquidadas", "paga": "pagas"}
    return next(
        (
            f"despesas_{stage}"
            for term, stage in stages.items()
            if term in file.name.lower()
        ),
        "desconhecido",
    )


def _column_name(header: str) -> str:
    name = re.sub(
        "_+",
        "_",
        "".join("_" if char in " -–—/" else char for char in trim(header).lower()),
    )
    return {"exercício": "exercicio"}.get(name, name)


def _stored_csv_files(folder):
    return [
        file
        for file in exports_sorted_by_path(folder)
        if file.csv and file.side == "RAW"
    ]


def triage_payloads(folder):
    return [
        (file.id, file.path, file.type, _detect_file_type(file))
        for file in exports(folder)
    ]


def transcode_files(folder):
    for file in exports(folder):
        declares_latin1 = any(
            charset in (file.type or "").lower()
            for charset in ("iso-8859-1", "latin-1")
        )
        encoding = (
            "latin-1" if declares_latin1 or not is_utf8(file.content) else "utf-8"
        )
        if _detect_file_type(file) == "csv":
            yield file.id, encoding, file.content.decode(encoding)


def land_downloads(folder):
    transcoded = {
        file_id: (encoding, text.encode())
        for file_id, encoding, text in transcode_files(folder)
    }
    for file in exports(folder):
        encoding, content = transcoded.get(file.id, (None, file.content))
        size_and_md5 = (
            (len(content), hashlib.md5(content).hexdigest())
            if _detect_file_type(file) in ("csv", "pdf")
            else (None, None)
        )
        yield file.id, _detect_file_type(file), encoding, *size_and_md5


def route_by_path(folder):
    return [
        (file.id, file.path, _staging_table_name(file), _export_kind(file))
        for file in _stored_csv_files(folder)
    ]


def profile_dialects(folder):
    for file in exports(folder):
        head = file.content[:4096]
        without_bom = head.removeprefix(codecs.BOM_UTF8)
        try:
            encoding, text = "utf-8", codecs.getincrementaldecoder("utf-8")().decode(
                without_bom, final=len(head) < 4096
            )
        except UnicodeDecodeError:
            encoding, text = "latin-1", without_bom.decode("latin-1")
        if file.csv:
            yield file.id, encoding, without_bom != head, file.sep, re.split(
                "[\r\n]", text
            )[0]


def read_raw_csv(folder):
    for file in exports(folder):
        for row_no, row in enumerate(file.rows, 1):
            yield file.id, row_no, file.headers, [cell or None for cell in row]


def normalize_headers(folder):
    header_counts = Counter(
        (file.stage, header)
        for file in valid_expense_exports(folder)
        for header in file.headers
    )
    return [
        (stage, header, _column_name(header), count)
        for (stage, header), count in header_counts.items()
    ]


def bind_roles(folder):
    for file in valid_expense_exports(folder):
        year, entity, amount, carryover = (
            get_cell(file.headers, i) or None
            for i in (file.year, file.entity, *file.amount_columns())
        )
        yield file.id, file.stage, year, entity, amount, carryover, bool(
            year and entity and (amount or carryover)
        )


def conform_staging(folder):
    for file in valid_expense_exports(folder):
        for row_no, row in enumerate(file.rows, 1):
            if file.side != "RAW" or file.is_total(row):
                continue
            if file.net is None:
                yield file.id, row_no, file.stage, None, None, None, [
                    cell or None for cell in row
                ]
            else:
                yield file.id, row_no, file.stage, *(
                    get_cell(row, i) or None for i in (file.year, file.entity, file.net)
                ), None


def drop_total_rows(folder):
    rules = {
        "year_cell": lambda file, row: "total" in get_cell(row, file.year).lower(),
        "word": lambda file, row: any(
            "total" in re.split(r"\W", cell.lower()) for cell in row
        ),
        "exact": lambda file, row: any(trim(cell).lower() == "total" for cell in row),
        "label": lambda file, row: file.is_revenue_total(row),
    }
    for file in exports(folder):
        for mode, is_total in rules.items() if file.sound else ():
            dropped_row_numbers = [
                row_no for row_no, row in enumerate(file.rows, 1) if is_total(file, row)
            ]
            yield file.id, mode, dropped_row_numbers, len(file.rows) - len(
                dropped_row_numbers
            )


def _path_year(file) -> int | None:
    try:
        return date.fromisoformat(
            re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", file.name)[0]
        ).year
    except (IndexError, ValueError):
        return (
            find_year(file.path) if find_year(file.path) in range(1900, 2101) else None
        )


def derive_year(folder):
    for file in exports(folder):
        row_years = {find_year(get_cell(row, file.year)) for row in file.rows} - {None}
        yield file.id, find_year(file.name), report_year(file.name), _path_year(
            file
        ), sorted(row_years)


def detect_money_columns(folder):
    match_money = re.compile(
        rf"[{WHITESPACE}]?-?[0-9]{{1,3}}(\.[0-9]{{3}})*,[0-9][0-9][{WHITESPACE}]?"
    ).fullmatch

    def normalize_amount(cell: str) -> str:
        if match_money(trim(cell)):
            return trim(cell).replace(".", "").replace(",", ".")
        return "" if trim(cell) in ("", "-") else cell

    for file in exports(folder):
        for col_no, (header, cells) in enumerate(zip(file.headers, zip(*file.rows)), 1):
            match_count = sum(bool(match_money(cell)) for cell in cells)
            is_money = 5 * match_count >= 3 * len(cells)
            yield file.id, col_no, header, match_count, is_money, (
                list(map(normalize_amount, cells)) if is_money else None
            )


def check_file_footing(folder):
    for file in valid_expense_exports(folder):
        if file.net is not None:
            net_sum = sum_money(row[file.net] for row in file.kept_rows())
            totals = [row[file.net] for row in file.rows if file.is_total(row)]
            yield file.id, len(file.kept_rows()), net_sum, *check_footing(
                sum_money(totals[-1:]) if totals else None, net_sum
            )


def load_unified_staging(folder):
    first_file_ids = {}
    for file in _stored_csv_files(folder):
        year_index = next(
            (
                i
                for i, name in enumerate(file.folded)
                if "exercicio" in name or name == "ano"
            ),
            None,
        )
        for row_no, row in enumerate(file.rows, 1):
            if {"receitas", "backup"} & set(file.folders) or "total" in get_cell(
                row, year_index
            ).lower():
                continue
            year = find_year(f"{get_cell(row, year_index)} {file.name}")
            row_hash = hash_row([*row, year, _export_kind(file)])
            if first_file_ids.setdefault((file.place, row_hash), file.id) == file.id:
                yield file.id, row_no, file.place, year, _export_kind(file), row_hash


def load_routed_staging(folder):
    for file in _stored_csv_files(folder):
        loaded_count = len(file.kept_rows())
        status = "quarantined" if file.broken else "loaded" if loaded_count else "empty"
        yield file.id, file.place, _staging_table_name(file), status, loaded_count, len(
            file.rows
        ) - loaded_count


def load_new_files(folder):
    processed_ids, first_file_ids, seen_files, total_rows = (
        set(),
        {},
        Counter(),
        Counter(),
    )
    for run, cutoff in enumerate([(2026, 1, 1), (2026, 6, 1), (9999, 1, 1)], 1):
        new_files, malformed, inserted, skipped = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for file in _stored_csv_files(folder):
            if (
                file.fetched_at < datetime(*cutoff, tzinfo=UTC)
                and file.id not in processed_ids
            ):
                group_key = file.place, _staging_table_name(file)
                processed_ids.add(file.id)
                new_files[group_key] += 1
                malformed[group_key] += file.broken
                for row in file.kept_rows():
                    dedup_key = (
                        *group_key,
                        find_year(f"{get_cell(row, file.year)} {file.name}"),
                        *row,
                    )
                    (
                        inserted
                        if first_file_ids.setdefault(dedup_key, file.id) == file.id
                        else skipped
                    )[group_key] += 1
        total_rows += inserted
        for group_key in seen_files + new_files:
            yield run, *group_key, *(
                counts[group_key]
                for counts in (
                    seen_files,
                    new_files,
                    malformed,
                    inserted,
                    skipped,
                    total_rows,
                )
            )
        seen_files += new_files


def evolve_staging_schema(folder):
    row_counts = Counter()
    file_counts = Counter()
    non_nulls = Counter()
    for file in valid_expense_exports(folder):
        column_keys = [(file.stage, _column_name(header)) for header in file.headers]
        if file.side == "RAW" and len(set(column_keys)) == len(column_keys):
            row_counts[file.stage] += len(file.rows)
            file_counts.update(column_keys)
            non_nulls.update(
                key for row in file.rows for key, cell in zip(column_keys, row) if cell
            )
    return [
        (*key, count, non_nulls[key], row_counts[key[0]] - non_nulls[key])
        for key, count in file_counts.items()
    ]
