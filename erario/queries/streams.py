"""Queries that run a streaming job over all available input and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from erario.model import EXPENSE_STAGING, FISCAL_YEAR_KEY, STAGE_MEASURES
from erario.streaming import files, totals
from erario.streaming.runner import read_file_stream, read_stream
from erario.warehouse import Warehouse


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    table_name: str,
) -> DataFrame:
    target = Warehouse.scratch(spark)
    job(read_file_stream(Warehouse(spark, data_dir)), target).awaitTermination()
    return target.read(table_name)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated stored expense rows with the time each was first downloaded."""
    rows = _run_stream_and_read(
        spark, data_dir, files.stream_file_ingest, files.DISTINCT_ROWS
    )
    return rows.select("municipio_id", "stage", "ano", "row_hash", "first_seen")


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's net amount from the latest export for its stage and year."""
    amounts = _run_stream_and_read(
        spark, data_dir, files.stream_snapshot_upsert, files.CURRENT_AMOUNTS
    )
    return amounts.select(
        "municipio_id",
        "stage",
        "exercicio",
        "entidade",
        "liquido",
        "file_id",
        "fetched_at",
    )


def stream_reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts for years in which the latest stored export and the latest download differ."""
    alerts = _run_stream_and_read(
        spark, data_dir, files.stream_reconcile_alerts, files.OPEN_ALERTS
    )
    comparison_columns = ("raw_file_id", "portal_file_id", "raw_total", "portal_total")
    return alerts.select(
        "municipio_id", "stage", "exercicio", *comparison_columns, "diff_abs"
    )


def stream_download_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily download volume and failure rate."""
    return _run_stream_and_read(
        spark, data_dir, files.stream_download_health, files.DOWNLOAD_HEALTH
    ).drop("ano")


def stream_execution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity totals excluding reloaded duplicates, with a flag for stage totals that are out of order."""
    source = Warehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    streams = {name: read_stream(source, name) for name in EXPENSE_STAGING.values()}
    totals.stream_execution_totals(streams, target).awaitTermination()
    return target.read(totals.EXECUTION_TOTALS).select(
        *FISCAL_YEAR_KEY, "entidade", *STAGE_MEASURES, "alerta"
    )
