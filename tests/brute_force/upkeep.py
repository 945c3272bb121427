"""Expected rows of the inventory, cleaning and refresh jobs."""

from collections import defaultdict
from itertools import product

from tests.brute_force import reports
from tests.brute_force.export import exports_sorted_by_path, exports
from tests.brute_force.values import YEARS, ZERO, sum_money, find_year, money, trim
from tests.support import records

_AMOUNT_COLUMNS = {
    "stg_despesas_empenhadas": ["liquido"],
    "stg_despesas_liquidadas": ["liquidado_orcamento", "liquidado_restos_a_pagar"],
    "stg_despesas_pagas": ["pago_orcamento", "pago_restos_a_pagar"],
    "stg_receitas": ["arrecadacao"],
}


def inventory_raw_tree(data_dir):
    stats = defaultdict(list)
    for file in exports(data_dir):
        is_hidden = any(
            segment.startswith(("_", ".")) for segment in file.path.split("/")
        )
        for prefix in {
            "",
            *(file.path[:end] for end, char in enumerate(file.path) if char == "/"),
        }:
            stats[file.place, file.side, prefix].append(
                (1, file.csv, not file.content, is_hidden, len(file.content))
            )
    return [(*key, *map(sum, zip(*file_stats))) for key, file_stats in stats.items()]


def apply_fresh_downloads(data_dir):
    def get_staging_totals(file):
        rows = file.kept_rows() if file else []
        return len(rows), (
            sum_money(row[file.net] for row in rows)
            if rows and file.net is not None
            else None
        )

    latest = {
        (f.place, f.path, f.side): f
        for f in sorted(exports(data_dir), key=lambda file: file.id)
        if f.stage
    }
    for municipality_id, path in {key[:2] for key in latest}:
        existing = latest.get((municipality_id, path, "RAW"))
        incoming = latest.get((municipality_id, path, "PORTAL"))
        if not incoming or not incoming.sound:
            action = "rejected" if incoming else "kept"
        elif existing and (existing.headers, existing.rows) == (
            incoming.headers,
            incoming.rows,
        ):
            action = "unchanged"
        else:
            action = "replaced" if existing else "added"
        active = incoming if action in ("added", "replaced") else existing
        row_counts, net_totals = zip(
            get_staging_totals(existing), get_staging_totals(active)
        )
        yield municipality_id, path, action, active and active.id, *row_counts, *net_totals


def clean_staging(data_dir):
    for table, amount_cols in _AMOUNT_COLUMNS.items():
        first_loaded_at, groups = {}, defaultdict(list)
        for row in sorted(records(data_dir, table), key=lambda row: row["dt_extracao"]):
            municipality_id, *cells, loaded_at = (
                cell if cell is not None else "" for cell in row.values()
            )
            labels, amounts = (
                (cells[1:3], cells[4:]) if "codigo" in row else (cells[1:2], cells[5:])
            )
            reject_reasons = {
                "total": "total" in [trim(label).lower() for label in labels]
                or ("entidade" in row and "total" in cells[0].lower()),
                "sem_ano": find_year(cells[0]) is None,
                "recarga": first_loaded_at.setdefault(
                    (municipality_id, *cells), loaded_at
                )
                < loaded_at,
                "ilegivel": any(
                    money(text) is None and trim(text) not in ("", "-")
                    for text in amounts
                ),
            }
            status = next(filter(reject_reasons.get, reject_reasons), "aceita")
            groups[table, municipality_id, find_year(cells[0]), status].append(
                sum_money(row[c] for c in amount_cols)
            )
        yield from (
            (*key, len(amounts), sum(amounts)) for key, amounts in groups.items()
        )


def recover_revenue_years(data_dir):
    loaded_keys = {
        (row["municipio_id"], row["exercicio"])
        for row in records(data_dir, "fato_receita")
    }
    reconciled_ids = {
        row[0] for row in reports.check_report_footing(data_dir) if row[-1] == "OK"
    }
    report_lines = defaultdict(lambda: defaultdict(list))
    for (
        file_id,
        municipality_id,
        year,
        code,
        *labels,
        forecast,
        collected,
        _,
        _,
    ) in reports.extract_revenue_reports(data_dir):
        report_lines[municipality_id, year][file_id].append(
            ((code.rjust(2, "0"), *labels), forecast or ZERO, collected or ZERO)
        )
    for key in (
        set(
            product(
                (row["municipio_id"] for row in records(data_dir, "municipios")), YEARS
            )
        )
        - loaded_keys
    ):
        candidates = report_lines[key]
        if valid_ids := [
            file.id
            for file in exports(data_dir)
            if file.id in candidates and file.id in reconciled_ids
        ]:
            labels, forecast, collected = zip(*candidates[valid_ids[-1]])
            yield *key, "RECUPERADO", len(candidates), valid_ids[-1], len(
                set(labels)
            ), sum(forecast), sum(collected)
        else:
            yield *key, "NAO_CONFERE" if candidates else "SEM_RELATORIO", len(
                candidates
            ), None, None, None, None


def plan_pending_work(data_dir):
    staged = defaultdict(list)
    facts = defaultdict(list)
    load_times = defaultdict(list)
    current_files = {}
    for table, amount_cols in _AMOUNT_COLUMNS.items():
        source = table.rsplit("_")[-1]
        for row in records(data_dir, table):
            label_cols = (
                ("codigo", "especificacao") if source == "receitas" else ("entidade",)
            )
            raw_year = row["exercicio"] or ""
            is_total = source != "receitas" and "total" in raw_year.lower()
            if not is_total and all(
                trim(row[c] or "").lower() != "total" for c in label_cols
            ):
                key = row["municipio_id"], find_year(raw_year), source
                staged[key].append(
                    (
                        sum_money(row[c] for c in amount_cols),
                        sum_money([row.get("previsao")]),
                    )
                )
                load_times[key].append(row["dt_extracao"])
    for row in records(data_dir, "fato_despesa"):
        for source in ("empenhadas", "liquidadas", "pagas"):
            facts[row["municipio_id"], row["exercicio"], source].append(
                (row[f"valor_{source[:-2]}o"] or 0, 0)
            )
    for row in records(data_dir, "fato_receita"):
        facts[row["municipio_id"], row["exercicio"], "receitas"].append(
            (row["arrecadacao"] or 0, row["previsao"] or 0)
        )
    for file, year in product(exports_sorted_by_path(data_dir), YEARS):
        is_revenue = file.path == f"receitas/anexo10_prev_arrec_{year}.csv"
        if file.side == "RAW" and (
            is_revenue or (file.stage and str(year) in file.name)
        ):
            current_files[file.place, year, file.stage or "receitas"] = file

    municipality_ids = [row["municipio_id"] for row in records(data_dir, "municipios")]
    for key in product(
        municipality_ids, YEARS, ("empenhadas", "liquidadas", "pagas", "receitas")
    ):
        file = current_files.get(key)
        last_loaded_at = max(load_times[key], default=None)
        diffs = (
            abs(sum(fact) - sum(staging))
            for fact, staging in zip(zip(*facts[key]), zip(*staged[key]))
        )
        max_diff = max(diffs, default=None)
        if not (file and file.sound):
            action = "download"
        elif last_loaded_at is None or last_loaded_at < file.fetched_at:
            action = "load"
        else:
            action = "rebuild" if max_diff is None or max_diff >= 1 else "none"
        yield *key, file and file.id, last_loaded_at, max_diff, action
