"""Expected final tables of the streaming jobs."""

from collections import defaultdict

from tests.brute_force.export import STAGES, exports, valid_expense_exports
from tests.brute_force.values import ZERO, sum_money, find_year, hash_row, trim
from tests.support import records


def stream_file_ingest(data_dir):
    first_seen = {}
    for file in valid_expense_exports(data_dir):
        for year, rows in file.rows_by_year().items() if file.side == "RAW" else ():
            for row in rows:
                first_seen.setdefault(
                    (file.place, file.stage, year, hash_row(row)), file.fetched_at
                )
    return [(*key, fetched_at) for key, fetched_at in first_seen.items()]


def stream_snapshot_upsert(data_dir):
    valid_files = [
        file
        for file in valid_expense_exports(data_dir)
        if None not in (file.entity, file.net)
    ]
    latest = {
        (f.place, f.stage, year): (f, rows)
        for f in valid_files
        for year, rows in f.rows_by_year().items()
    }
    for key, (file, rows) in latest.items():
        for entity, net in file.net_by_entity(rows, spelling=str).items():
            yield *key, entity, net, file.id, file.fetched_at


def stream_reconcile_alerts(data_dir):
    latest = defaultdict(dict)
    for file in valid_expense_exports(data_dir):
        for year, rows in file.rows_by_year().items() if file.net is not None else ():
            latest[file.place, file.stage, year][file.side] = file.id, sum_money(
                row[file.net] for row in rows
            )
    for key, by_side in latest.items():
        if len(by_side) == 2:
            file_ids, (raw_total, portal_total) = zip(by_side["RAW"], by_side["PORTAL"])
            if abs(raw_total - portal_total) >= 1:
                yield *key, *file_ids, raw_total, portal_total, abs(
                    raw_total - portal_total
                )


def stream_download_health(data_dir):
    daily_files = defaultdict(list)
    for file in exports(data_dir):
        daily_files[file.side, file.fetched_at.date()].append(file)
    for key, files in daily_files.items():
        n_html = sum(file.html for file in files)
        n_empty = sum(not file.content for file in files)
        yield *key, len(files), n_html, n_empty, sum(len(f.content) for f in files), (
            n_html + n_empty
        ) / len(files)


def stream_execution_totals(data_dir):
    totals = defaultdict(lambda: [ZERO] * 3)
    for stage_index, stage in enumerate(STAGES):
        distinct_rows = {
            tuple(row.values())[:-1]
            for row in records(data_dir, f"stg_despesas_{stage}")
        }
        for municipality_id, raw_year, entity, _, _, _, *amounts in distinct_rows:
            if (
                find_year(raw_year) is not None
                and "total" not in raw_year.lower()
                and trim(entity).lower() != "total"
            ):
                stage_amounts = (
                    amounts[-1:] if stage == "empenhadas" else (amounts[0], amounts[2])
                )
                totals[municipality_id, find_year(raw_year), entity][
                    stage_index
                ] += sum_money(stage_amounts)
    return [
        (*key, *sums, sums != sorted(sums, reverse=True))
        for key, sums in totals.items()
    ]
