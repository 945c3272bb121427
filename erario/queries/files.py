"""Queries that profile the downloaded files and run their ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline

from erario.model import LANDED_FILES, RAW
from erario.operators import downloads, exports
from erario.plans import fresh_downloads, inventory, loading, new_files
from erario.plans import landing as landing_plan
from erario.queries.inputs import CLOSING_DATES, read_landed_files, table
from erario.sinks.staging import header_names
from erario.sources import csv_files, landing
from erario.warehouse import Warehouse

# Two directories and two glob patterns, one of which overlaps a directory.
MANIFEST_INPUTS = ("empenhadas", "pagas", "*/*liquidadas*", "pagas/*")


def triage_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's detected file type alongside its declared content type."""
    files = downloads.triage_payloads(table(spark, data_dir, LANDED_FILES))
    return files.select("file_id", "path", "content_type", "kind")


def transcode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text and source encoding of each CSV download."""
    files = downloads.transcode_files(
        downloads.triage_payloads(table(spark, data_dir, LANDED_FILES))
    )
    return files.filter("kind = 'csv'").selectExpr(
        "file_id", "encoding", "CAST(content AS string) AS text"
    )


def land_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a raw store from the downloads and return each file's type, encoding, and stored size and checksum."""
    return landing_plan.land_downloads(
        table(spark, data_dir, LANDED_FILES), Warehouse.scratch(spark)
    )


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expense exports that a load would read, in load order."""
    return landing.build_file_manifest(
        table(spark, data_dir, LANDED_FILES), MANIFEST_INPUTS
    )


def inventory_raw_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the file inventory and return the file counts, types and sizes under each directory."""
    return inventory.inventory_raw_tree(
        table(spark, data_dir, LANDED_FILES), Warehouse.scratch(spark)
    )


def route_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target staging table and export type from each stored CSV file's path."""
    stored_files = landing.select_files(table(spark, data_dir, LANDED_FILES))
    return downloads.route_by_path(stored_files).select(
        "file_id", "path", "tabela", "tipo"
    )


def profile_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each CSV file's encoding, delimiter and header line."""
    return csv_files.profile_dialects(read_landed_files(spark, data_dir))


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all readable CSV files as strings."""
    return csv_files.read_raw_csv(read_landed_files(spark, data_dir))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header in the valid expense exports to its normalized column name, with file counts per stage."""
    files = exports.valid_expense_exports(read_landed_files(spark, data_dir))
    header_mapping = arrays_zip(
        col("headers").alias("header"), header_names("headers").alias("coluna")
    )
    headers = files.select("stage", inline(header_mapping))
    return headers.groupBy("stage", "header", "coluna").agg(
        count("*").alias("arquivos")
    )


def bind_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the year, entity and amount headers of each expense export."""
    return exports.role_bindings(read_landed_files(spark, data_dir))


def conform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored expense rows to year, entity and net amount."""
    return exports.conform_staging(read_landed_files(spark, data_dir))


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows removed from each file by each of the four total-row rules."""
    return exports.total_row_removals(read_landed_files(spark, data_dir))


def derive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years derived from each file's name, path and rows."""
    return exports.derive_year(read_landed_files(spark, data_dir))


def detect_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's Brazilian-format currency columns and convert them to dot-decimal strings."""
    return exports.money_column_report(read_landed_files(spark, data_dir))


def load_unified_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored exports into a single staging table and return each row's identifiers and hash."""
    staged = loading.load_unified_staging(
        read_landed_files(spark, data_dir), Warehouse.scratch(spark)
    )
    return staged.select(
        "file_id", "row_no", "municipio_id", "ano", "tipo", "id_linha_hash"
    )


def load_routed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored exports into one staging table per export type and return each file's load status."""
    load_log = loading.load_routed_staging(
        read_landed_files(spark, data_dir), Warehouse.scratch(spark)
    )
    return load_log.select(
        "file_id", "municipio_id", "tabela", "status", "rows_loaded", "totals_removed"
    )


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the stored exports as of each closing date and now, and return the ledger of those runs."""
    files = read_landed_files(spark, data_dir)
    target = Warehouse.scratch(spark)
    for closing_date in CLOSING_DATES:
        new_files.load_new_files(files.filter(col("fetched_at") < closing_date), target)
    return new_files.load_new_files(files, target)


def evolve_staging_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored expense exports with schema evolution and return the resulting columns and their completeness."""
    return loading.evolve_staging_schema(
        read_landed_files(spark, data_dir), Warehouse.scratch(spark)
    )


def apply_fresh_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stored expense exports, apply the new downloads, and return the outcome for each path."""
    files = read_landed_files(spark, data_dir)
    target = Warehouse.scratch(spark)
    fresh_downloads.apply_fresh_downloads(files.filter(col("side") == RAW), target)
    return fresh_downloads.apply_fresh_downloads(files, target)
