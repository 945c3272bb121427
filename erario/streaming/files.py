"""Streaming jobs over landed files.

Corrections can arrive years late, so these jobs use no watermark and never drop late files. Each maintains a minimum,
a maximum or a sum, so its result is independent of arrival order and micro-batch boundaries.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from erario.functions.money import difference, sum_of_texts, sum_columns
from erario.functions.payloads import byte_count, is_html
from erario.functions.text import fingerprint
from erario.model import DIFFERENCE_THRESHOLD, PORTAL, RAW
from erario.operators import exports
from erario.session import cached, run_concurrently
from erario.sinks.keyed import KeyedTable
from erario.sources.csv_files import explode_data_rows
from erario.streaming.runner import sync_aggregate_to_table, shared_by_size, start
from erario.warehouse import Warehouse

DISTINCT_ROWS = "stg_linhas_distintas"
QUARANTINE = "arquivos_em_quarentena"
CURRENT_AMOUNTS = "valores_atuais"
OPEN_ALERTS = "alertas_abertos"
DOWNLOAD_HEALTH = "saude_dos_downloads"

_ROW_KEY = ["municipio_id", "stage", "ano", "row_hash"]
_SNAPSHOT_KEY = ["municipio_id", "stage", "exercicio"]
_VERSION_COLUMNS = ["fetched_at", "file_id"]


def stream_file_ingest(
    files: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and stage the detail rows of `RAW` expense exports, keeping each row from its earliest download.

    The target table itself serves as the deduplication state. Malformed files go to a quarantine table.
    """
    table = KeyedTable(target, DISTINCT_ROWS, _ROW_KEY, year="ano")

    def stage_rows(parsed: DataFrame) -> None:
        with cached(_get_first_occurrences(parsed)) as rows:
            existing = table.municipality_years(rows)
            table.merge(
                rows if existing is None else _drop_previously_seen(rows, existing)
            )
        table.compact_if_due()

    def write_batch(batch: DataFrame) -> None:
        with shared_by_size(batch) as repartitioned, cached(
            exports.parse_exports(repartitioned)
        ) as parsed:
            malformed = parsed.filter("error IS NOT NULL").select(
                "file_id", "municipio_id", "path", "fetched_at", "error"
            )
            run_concurrently(
                target.spark,
                [
                    partial(stage_rows, parsed),
                    partial(target.append_new_files, QUARANTINE, malformed),
                ],
            )

    return start(
        exports.expense_files(files.filter(col("side") == RAW)),
        write_batch,
        target,
        DISTINCT_ROWS,
        every,
    )


def _get_first_occurrences(parsed: DataFrame) -> DataFrame:
    return (
        explode_data_rows(parsed)
        .filter(~exports.is_expense_total_row("cells"))
        .withColumns(
            {"ano": exports.row_year("cells"), "row_hash": fingerprint("cells")}
        )
        .filter("ano IS NOT NULL")
        .groupBy(*_ROW_KEY)
        .agg(
            expr(
                "min(struct(fetched_at AS first_seen, file_id, headers, cells)) AS first"
            )
        )
        .select(*_ROW_KEY, "first.*")
    )


def _drop_previously_seen(rows: DataFrame, existing: DataFrame) -> DataFrame:
    seen = existing.select(*_ROW_KEY, struct("first_seen", "file_id").alias("seen"))
    return (
        rows.join(seen, _ROW_KEY, "left")
        .filter("seen IS NULL OR struct(first_seen, file_id) < seen")
        .drop("seen")
    )


def stream_snapshot_upsert(
    files: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each entity's net amount per stage and year from the latest export that has rows for that year.

    A newer export replaces all rows for its year, deleting any entity it omits. An older export is ignored.
    """
    table = KeyedTable(target, CURRENT_AMOUNTS, _SNAPSHOT_KEY)

    def upsert(batch: DataFrame) -> None:
        details = exports.net_detail_rows(
            exports.valid_expense_exports(batch, "year_at", "entity_at", "net_at")
        )
        with cached(
            details.groupBy(*_SNAPSHOT_KEY, "entidade", *_VERSION_COLUMNS).agg(
                *sum_columns("liquido")
            )
        ) as amounts:
            versions = amounts.select(*_SNAPSHOT_KEY, *_VERSION_COLUMNS)
            if (existing := table.municipality_years(amounts)) is not None:
                versions = versions.union(existing.select(*versions.columns))
            latest = versions.groupBy(*_SNAPSHOT_KEY).agg(
                F.max(struct(*_VERSION_COLUMNS)).alias("newest")
            )
            table.merge(
                amounts.join(
                    latest.select(*_SNAPSHOT_KEY, "newest.*"),
                    [*_SNAPSHOT_KEY, *_VERSION_COLUMNS],
                    "left_semi",
                )
            )
        table.compact_if_due()

    def write_batch(batch: DataFrame) -> None:
        with shared_by_size(batch) as repartitioned:
            upsert(repartitioned)

    return start(
        exports.expense_files(files), write_batch, target, CURRENT_AMOUNTS, every
    )


def stream_reconcile_alerts(
    files: DataFrame,
    target: Warehouse,
    every: str | None = None,
    threshold: Decimal = DIFFERENCE_THRESHOLD,
) -> StreamingQuery:
    """Maintain alerts for years where the latest `RAW` and `PORTAL` totals differ by at least `threshold`.

    Streaming state holds the latest total for each side, so either may arrive first. Resolved alerts are deleted.
    """
    table = KeyedTable(target, OPEN_ALERTS, _SNAPSHOT_KEY)
    net_amounts = transform(
        exports.expense_rows(),
        lambda cells: struct(
            exports.row_year(cells).alias("year"),
            exports.cell(cells, "net_at").alias("net"),
        ),
    )
    file_totals = (
        exports.valid_expense_exports(files, "year_at", "net_at")
        .withColumn("nets", net_amounts)
        .withColumn("exercicio", explode(array_compact(array_distinct("nets.year"))))
        .withColumn("texts", expr("filter(nets, line -> line.year = exercicio).net"))
        .withColumn("total", sum_of_texts("texts"))
    )
    versioned_total = struct(*_VERSION_COLUMNS, "total")
    latest_per_side = (
        F.max(when(col("side") == side, versioned_total)).alias(side.lower())
        for side in (RAW, PORTAL)
    )
    latest_totals = file_totals.groupBy(*_SNAPSHOT_KEY).agg(*latest_per_side)
    comparison = latest_totals.selectExpr(
        *_SNAPSHOT_KEY,
        "raw.file_id AS raw_file_id",
        "portal.file_id AS portal_file_id",
        "raw.total AS raw_total",
        "portal.total AS portal_total",
    ).withColumn("diff_abs", F.abs(difference("raw_total", "portal_total")))
    return sync_aggregate_to_table(
        comparison, table, every, keep=col("diff_abs") >= lit(threshold)
    )


def stream_download_health(
    files: DataFrame, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track download volume and the rate of error pages and empty payloads per side and UTC day."""
    table = KeyedTable(target, DOWNLOAD_HEALTH, ["side", "dia", "ano"], year="ano")
    # Derive the date from whole days since the epoch, so it is UTC regardless of the session time zone.
    utc_date = expr(
        "date_from_unix_date(CAST(floor(unix_seconds(fetched_at) / 86400) AS int)) AS dia"
    )
    daily_stats = files.groupBy("side", utc_date).agg(
        count("*").alias("arquivos"),
        count_if(is_html("content")).alias("paginas_html"),
        count_if(byte_count("content") == 0).alias("vazios"),
        F.sum(byte_count("content")).alias("total_bytes"),
    )
    health_metrics = daily_stats.selectExpr(
        "*", "(paginas_html + vazios) / arquivos AS taxa_falha", "year(dia) AS ano"
    )
    return sync_aggregate_to_table(health_metrics, table, every)
