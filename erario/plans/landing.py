"""Ingest downloads into the raw store, rejecting non-data files and normalizing the text encoding."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, when

from erario.filesystem import Location
from erario.functions.payloads import byte_count, payload
from erario.model import LANDED_FILES
from erario.operators.combine import union_all
from erario.operators.downloads import ACCEPTED_KINDS, transcode_files, triage_payloads
from erario.session import run_concurrently
from erario.sinks.reports import write_report_csv
from erario.sources.file_index import TOUCHED, update_file_index, find_unprocessed_files
from erario.sources.landing import FILE_KEY, is_tree, walk_folder_tree, with_file_size
from erario.warehouse import Warehouse

REJECTED_FILES = "rejected_files"
UNMATCHED_FILES = "arquivos_sem_dono"

_TABLES = (LANDED_FILES, REJECTED_FILES)


def open_folder_tree(target: Warehouse, root: str, *args, **options) -> DataFrame:
    """Return the files matched by `walk_folder_tree` and write a report of unmatched files to `target`."""
    files, unmatched_files = walk_folder_tree(target.spark, root, *args, **options)
    write_report_csv(unmatched_files, f"{target.root}/{UNMATCHED_FILES}")
    return files


def land_downloads(downloads: DataFrame, store: Warehouse) -> DataFrame:
    """Store CSVs as UTF-8 and PDFs unchanged, and quarantine error pages and unknown payloads with their raw bytes.

    Files already in the store are skipped, so the job is idempotent and a rerun completes an interrupted run. Payloads
    are read and written once and never shuffled. Each partition is sorted by municipality, side and path to enable
    data skipping on those columns. Returns metadata for all landed and rejected files in the store.
    """
    existing_keys = [
        store.read(name).select("municipio_id", "path", FILE_KEY)
        for name in _TABLES
        if store.exists(name)
    ]
    new_files = with_file_size(
        find_unprocessed_files(
            downloads, store, union_all(existing_keys) if existing_keys else None
        )
    )
    payloads = new_files.withColumns(
        {"content": payload("content"), "downloaded_bytes": col("size_bytes")}
    )
    files = transcode_files(triage_payloads(payloads))
    missing_tables = (name for name in _TABLES if not store.exists(name))
    run_concurrently(
        store.spark,
        (
            partial(store.write, name, files.drop(TOUCHED).limit(0))
            for name in missing_tables
        ),
    )

    target_table = when(col(TOUCHED), TOUCHED).when(
        col("kind").isin(*ACCEPTED_KINDS), LANDED_FILES
    )
    routed = files.withColumn("tabela", target_table.otherwise(REJECTED_FILES)).drop(
        TOUCHED
    )
    with Location(store.spark, store.root).work_folder("_landing") as work_dir:
        sorted_files = routed.sortWithinPartitions(
            "tabela", "municipio_id", "side", "path"
        )
        sorted_files.write.partitionBy("tabela").parquet(str(work_dir / "files"))
        if is_tree(downloads):
            written_files = store.spark.read.schema(routed.schema).parquet(
                (work_dir / "files").pattern()
            )
            update_file_index(
                written_files.withColumnRenamed("downloaded_bytes", "size_bytes"), store
            )
        for name in _TABLES:
            (work_dir / f"files/tabela={name}").hand_over(store.location(name))

    landed, rejected = store.read_all(*_TABLES).values()
    metadata_columns = ["file_id", "kind", "encoding"]
    size = byte_count("content").alias("stored_bytes")
    checksum = md5("content").alias("stored_md5")
    return union_all(
        [
            landed.select(*metadata_columns, size, checksum),
            rejected.select(*metadata_columns),
        ]
    )
