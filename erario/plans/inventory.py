"""Build an inventory of all downloaded files, including those that no job reads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, explode, expr

from erario.functions.paths import is_csv
from erario.session import run_concurrently
from erario.sinks.reports import write_report_csv
from erario.sources.landing import with_file_size
from erario.warehouse import Warehouse

LISTING = "inventario_de_arquivos"
FOLDERS = "inventario_de_pastas"
EMPTY_FILES = "arquivos_vazios"


def inventory_raw_tree(files: DataFrame, target: Warehouse) -> DataFrame:
    """Write a file listing with sizes, a report of empty files and per-folder totals. Return the totals."""
    target.write(
        LISTING,
        with_file_size(files).select(
            "file_id", "municipio_id", "side", "path", "size_bytes"
        ),
    )
    listing = target.read(LISTING)
    write_tasks = [
        partial(
            write_report_csv,
            listing.filter("size_bytes = 0").drop("size_bytes"),
            f"{target.root}/{EMPTY_FILES}",
        ),
        partial(target.write, FOLDERS, folder_totals(listing)),
    ]
    run_concurrently(target.spark, write_tasks)
    return target.read(FOLDERS)


def folder_totals(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts (total, CSV, empty and hidden) and total bytes per folder.

    The root folder is represented by an empty string.
    """
    ancestors_expr = "transform(sequence(0, regexp_count(path, '/')), depth -> substring_index(path, '/', depth))"
    files_by_folder = listing.withColumn(
        "pasta", explode(array_distinct(expr(ancestors_expr)))
    )
    return files_by_folder.groupBy("municipio_id", "side", "pasta").agg(
        count("*").alias("arquivos"),
        count_if(is_csv("path")).alias("csvs"),
        count_if(col("size_bytes") == 0).alias("vazios"),
        count_if(col("path").rlike("(?:^|/)[_.]")).alias("ocultos"),
        F.sum("size_bytes").alias("total_bytes"),
    )
