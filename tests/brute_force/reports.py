"""Reference implementations of the queries on report pages."""

import re
from itertools import dropwhile, takewhile

from tests.brute_force.export import exports
from tests.brute_force.values import (
    ZERO,
    fold,
    check_footing,
    number,
    only,
    report_year,
    trim,
)
from tests.support import records

_is_amount = re.compile(r"-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9][0-9]").fullmatch
_search_table_end = re.compile(
    r"consolidacao geral|anexo\s*10|pagina|conjunto de informacoes|entidades consolidadas"
).search


def _split_record(record: str) -> tuple[str, list] | None:
    description, *tokens = record.rsplit(None, 4)
    if len(tokens) == 4 and all(
        _is_amount(re.sub(r"\((.*)\)", r"\1", token)) for token in tokens
    ):
        return description, [
            number(only(token, ",-").replace(",", ".")) for token in tokens
        ]
    return None


def _extract_code(record: str) -> str | None:
    token = re.match(r"\w*", record)[0].upper()
    return token if token == "TOTAL" or (token.isdigit() and len(token) <= 2) else None


def report_body_lines(folder):
    for file_id, page_no, text in sorted(
        (*page.values(),) for page in records(folder, "report_pages")
    ):
        lines = [trim(line) for line in (text or "").split("\n") if trim(line)]
        table = list(
            dropwhile(
                lambda line: not (
                    "codigo" in fold(line) and "especifica" in line.lower()
                ),
                lines,
            )
        )
        yield file_id, page_no, bool(table), list(
            takewhile(lambda line: not _search_table_end(fold(line)), table[1:])
        )


def assemble_records(folder):
    for file_id, page_no, _, body in report_body_lines(folder):
        assembled, buffer = [], []
        for line in body:
            buffer.append(line)
            if _split_record(" ".join(buffer)):
                assembled = [*assembled, " ".join(buffer)]
                buffer = []
        yield file_id, page_no, assembled, " ".join(buffer) or None


def report_page_audit(folder):
    for (*page_key, has_header, body), (_, _, assembled, tail) in zip(
        report_body_lines(folder), assemble_records(folder)
    ):
        is_category = [bool(_extract_code(record)) for record in assembled]
        yield *page_key, has_header, len(body), len(assembled), sum(is_category), [
            *is_category,
            True,
        ].index(True), tail


def _records_with_hierarchy(folder):
    for file_id, page_no, assembled, _ in assemble_records(folder):
        code = None
        for record_no, record in enumerate(assembled, 1):
            if code := _extract_code(record) or code:
                yield file_id, page_no, record_no, code, bool(
                    _extract_code(record)
                ), *_split_record(record)


def fill_hierarchy(folder):
    for *record_key, code, is_category, description, amounts in _records_with_hierarchy(
        folder
    ):
        labels = (
            (trim(description[len(code) :]) or code, "")
            if is_category
            else ("", description)
        )
        yield *record_key, code, *labels, *amounts


def extract_revenue_reports(folder):
    file_metadata = {
        file.id: (file.place, year)
        for file in exports(folder)
        if (year := report_year(file.name)) is not None
    }
    return {
        (file_id, *file_metadata[file_id], code, label, *rest)
        for file_id, _, _, code, label, *rest in fill_hierarchy(folder)
        if file_id in file_metadata and "TOTAL" not in (code, label.upper())
    }


def check_report_footing(folder):
    lines_by_file = {page["file_id"]: set() for page in records(folder, "report_pages")}
    declared_totals = {}
    for (
        file_id,
        _,
        _,
        code,
        is_category,
        description,
        amounts,
    ) in _records_with_hierarchy(folder):
        amounts = [value or ZERO for value in amounts]
        if code != "TOTAL":
            lines_by_file[file_id].add(
                (is_category, amounts[1], code, description, *amounts)
            )
        elif is_category:
            declared_totals[file_id] = amounts[1]
    for file_id, distinct_lines in lines_by_file.items():
        categories, deductions = (
            sum(line[1] for line in distinct_lines if line[0] is flag)
            for flag in (True, False)
        )
        yield file_id, categories, deductions, *check_footing(
            declared_totals.get(file_id), categories - deductions
        )
