"""Reference implementations of the queries that select or compare file snapshots."""

import re
from collections import Counter, defaultdict
from itertools import groupby, product

from tests.brute_force import reports
from tests.brute_force.export import (
    STAGES,
    exports_sorted_by_path,
    get_cell,
    exports,
    valid_expense_exports,
)
from tests.brute_force.values import (
    YEARS,
    ZERO,
    sum_money,
    gap,
    number,
    report_year,
    trim,
)
from tests.support import records


def _municipality_ids(folder) -> list[int]:
    return [row["municipio_id"] for row in records(folder, "municipios")]


def _current_snapshots(folder) -> dict:
    """Return the last file in path order per (municipality, side, stage, year). Revenue files have stage None."""
    return {
        (file.place, file.side, file.stage, year): file
        for file, year in product(exports_sorted_by_path(folder), YEARS)
        if (file.stage and str(year) in file.name)
        or file.path == f"receitas/anexo10_prev_arrec_{year}.csv"
    }


def _control_total(file) -> tuple:
    def filter_columns(candidates, *terms):
        return [i for i in candidates if any(term in file.folded[i] for term in terms)]

    stage_terms = {
        "empenhadas": ("empenhad", "empenho"),
        "liquidadas": ("liquid",),
        "pagas": ("pago", "pagamento"),
    }
    columns = filter_columns(range(len(file.headers)), *stage_terms[file.stage])
    if file.stage != "empenhadas":
        budget_cols = filter_columns(columns, "orc")
        columns = (
            budget_cols
            + filter_columns(
                [i for i in columns if i not in budget_cols], "restos", "rap", "pagar"
            )
            or columns
        )
    if not (file.sound and columns):
        return "SEM_COLUNAS" if file.sound else "ILEGIVEL", None, None, None
    total = sum_money(row[i] for row in file.kept_rows() for i in columns)
    return (
        "OK",
        ";".join(file.headers[i] for i in columns),
        total,
        len(file.rows) - len(file.kept_rows()),
    )


def _reconciliation_status(raw_file, portal_file, difference) -> str:
    if not (raw_file and portal_file):
        return "PORTAL_NAO_ENCONTRADO" if raw_file else "RAW_NAO_ENCONTRADO"
    return "ILEGIVEL" if difference is None else "OK"


def stage_control_totals(folder):
    return [
        (f.id, f.place, f.side, f.stage, f.path, *_control_total(f))
        for f in exports(folder)
        if f.stage
    ]


def reconcile_expenses(folder):
    snapshots = _current_snapshots(folder)
    for municipality, year, stage in product(_municipality_ids(folder), YEARS, STAGES):
        raw_file = snapshots.get((municipality, "RAW", stage, year))
        files = raw_file, raw_file and snapshots.get(
            (municipality, "PORTAL", stage, year)
        )
        totals = [file and _control_total(file)[2] for file in files]
        yield municipality, year, stage, *(
            file and file.path for file in files
        ), *totals, gap(*totals), _reconciliation_status(*files, gap(*totals))


def reconcile_lineage(folder):
    snapshots = _current_snapshots(folder)
    for (municipality, side, stage, year), file in snapshots.items():
        if stage and (municipality, "RAW", stage, year) in snapshots:
            _, columns, _, dropped_count = _control_total(file)
            yield municipality, year, stage, side, file.path, columns, dropped_count


def reconcile_revenue(folder):
    snapshots = _current_snapshots(folder)
    report_ids = {page["file_id"] for page in records(folder, "report_pages")}
    portal_reports = {
        (f.place, report_year(f.name)): f
        for f in exports_sorted_by_path(folder)
        if f.side == "PORTAL" and f.id in report_ids
    }
    report_totals = Counter()
    for file_id, *_, forecast, collected, _, _ in reports.extract_revenue_reports(
        folder
    ):
        report_totals.update(
            {
                (file_id, "previsao"): forecast or ZERO,
                (file_id, "arrecadacao"): collected or ZERO,
            }
        )
    for municipality, year in product(_municipality_ids(folder), YEARS):
        raw_file = snapshots.get((municipality, "RAW", None, year))
        report = raw_file and portal_reports.get((municipality, year))
        is_readable = (
            raw_file
            and raw_file.sound
            and {"previsao", "arrecadacao"} <= set(raw_file.folded)
        )
        amounts = []
        for name in ("previsao", "arrecadacao"):
            raw_total = (
                sum_money(row[raw_file.exactly(name)] for row in raw_file.kept_rows())
                if is_readable
                else None
            )
            portal_total = report and report_totals[report.id, name]
            amounts += [raw_total, portal_total, gap(raw_total, portal_total)]
        yield municipality, year, raw_file and raw_file.path, report and report.path, *amounts, _reconciliation_status(
            raw_file, report, amounts[2]
        )


def reconcile_snapshots(folder):
    expense_mismatches = Counter(
        row[0] for row in reconcile_expenses(folder) if (row[7] or 0) >= 1
    )
    revenue_mismatches = Counter(
        (row[0], i)
        for row in reconcile_revenue(folder)
        for i in (6, 9)
        if (row[i] or 0) >= 1
    )
    return [
        (
            m,
            "2018-2025",
            expense_mismatches[m],
            revenue_mismatches[m, 6],
            revenue_mismatches[m, 9],
            1,
        )
        for m in _municipality_ids(folder)
    ]


def raw_files_to_kpis(folder):
    snapshots = _current_snapshots(folder)
    for municipality, year in product(_municipality_ids(folder), YEARS):
        metrics, source_count = [], 0
        for stage in (*STAGES, None):
            file, rows, columns = (
                snapshots.get((municipality, "RAW", stage, year)),
                [],
                [None, None],
            )
            if file:
                rows = file.rows_by_year().get(year, [])
                columns = (
                    file.amount_columns()
                    if stage
                    else [
                        file.containing("previsao"),
                        file.containing("arrecadacao"),
                    ]
                )
            sums = [
                sum_money(get_cell(row, column) for row in rows) for column in columns
            ]
            metrics += [sum(sums)] if stage else sums
            source_count += bool(rows) and columns != [None, None]
        yield municipality, year, *metrics, metrics[4] - metrics[2], source_count


def snapshot_entity_changes(folder):
    snapshots = _current_snapshots(folder)
    for (municipality, side, stage, year), raw_file in snapshots.items():
        files = raw_file, snapshots.get((municipality, "PORTAL", stage, year))
        if side != "RAW" or not all(
            stage and f and f.sound and None not in (f.entity, f.net) for f in files
        ):
            continue
        old, new = (file.net_by_entity(file.kept_rows()) for file in files)
        for entity in old | new:
            change_type = (
                "added"
                if entity not in old
                else "removed" if entity not in new else "changed"
            )
            difference = new.get(entity, 0) - old.get(entity, 0)
            if change_type != "changed" or abs(difference) >= 1:
                yield municipality, stage, year, entity, change_type, old.get(
                    entity
                ), new.get(entity), difference


def restatement_history(folder):
    observations = defaultdict(list)
    for file in valid_expense_exports(folder):
        for year, rows in (
            file.rows_by_year().items() if None not in (file.entity, file.net) else ()
        ):
            for entity, net in file.net_by_entity(rows).items():
                observations[file.place, file.stage, year, entity].append(
                    (net, file.fetched_at)
                )
    for series_key, history in observations.items():
        runs = [
            list(run)
            for _, run in groupby(history, key=lambda observation: observation[0])
        ]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, valid_to) in enumerate(zip(runs, end_times), 1):
            yield *series_key, version, run[0][0], len(run), run[0][1], valid_to


def header_drift(folder):
    latest_files = {}
    for file in valid_expense_exports(folder):
        previous_file = latest_files.get((file.place, file.side, file.stage), file)
        latest_files[file.place, file.side, file.stage] = file
        old, new = previous_file.folded, file.folded
        if old != new:
            is_reordered = [name for name in old if name in new] != [
                name for name in new if name in old
            ]
            yield file.id, previous_file.id, file.place, file.stage, sorted(
                {*new} - {*old}
            ), sorted({*old} - {*new}), is_reordered


def build_revenue_model(folder):
    headers = "ano codigo especificacao subitem previsao arrecadacao para_mais para_menos".split()
    paths = {f"receitas/anexo10_prev_arrec_{year}.csv" for year in YEARS}
    for file in exports(folder):
        if (
            file.side != "RAW"
            or file.path not in paths
            or file.sep != ","
            or not set(headers) <= set(file.headers)
        ):
            continue
        rows = [
            [row[file.headers.index(name)] for name in headers] for row in file.rows
        ]
        if all(
            re.fullmatch("[0-9]{4}", trim(year)) and trim(code)
            for year, code, *_ in rows
        ):
            for year, code, label, subitem, *amounts in rows:
                yield file.place, int(trim(year)), code.rjust(
                    2, "0"
                ), label, subitem, *map(number, map(trim, amounts))
