"""Detect which files a job has already processed, without reading them.

Files from a table are identified by id. For a folder tree, the warehouse maintains an index that maps each file's
path, size and modification time to its content key. Each job logs its own processed keys, so all jobs can share the
index, and a missing or prematurely written entry only costs one extra read of that file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    inline_outer,
    lit,
    struct,
)

from erario.operators.combine import broadcast_if_small, semi_join_keys
from erario.session import checkpoint
from erario.sources.csv_pieces import CHUNK_BYTES, read_in_chunks
from erario.sources.landing import (
    FILE_KEY,
    is_tree,
    select_listing_columns,
    with_file_key,
)
from erario.warehouse import Warehouse

FILE_INDEX = "indice_de_arquivos"
INDEX_COLUMNS = ["municipio_id", "side", "path", "size_bytes", "fetched_at"]

# Flags a folder tree file that had to be read, but whose content was already processed under the same path.
TOUCHED = "touched"


def find_unprocessed_files(
    files: DataFrame,
    target: Warehouse,
    processed_log: DataFrame | None,
    chunk_bytes: int | None = None,
    sep: str | None = None,
) -> DataFrame:
    """Return the files missing from a log of `municipio_id`, `path` and `file_key`, plus those only `touched`.

    Touched files have no content; pass them to `update_file_index` with the rest. Large CSV files in a folder tree are
    chunked if `chunk_bytes` is set. A file rewritten with the same size and modification time is not detected.
    """
    if not is_tree(files):
        new_files = (
            with_file_key(files)
            if processed_log is None
            else _filter_unprocessed_rows(with_file_key(files), processed_log)
        )
        return new_files.withColumn(TOUCHED, lit(False))
    listing = select_listing_columns(files)
    is_touched = lit(False)
    if processed_log is not None:
        if target.exists(FILE_INDEX):
            listing = listing.join(
                target.read(FILE_INDEX).join(processed_log, FILE_KEY, "left_semi"),
                INDEX_COLUMNS,
                "left_anti",
            )
        # A path has at most one key per run.
        versions = processed_log.groupBy("municipio_id", "path").agg(
            collect_set(FILE_KEY).alias("handled")
        )
        listing = listing.join(versions, ["municipio_id", "path"], "left")
        is_touched = array_contains("handled", col(FILE_KEY)).eqNullSafe(True)
    return (
        read_in_chunks(listing, chunk_bytes, sep, is_touched)
        .withColumn(TOUCHED, is_touched)
        .drop("handled")
    )


def read_selected_files(
    files: DataFrame, selection: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Join `files` to `selection` on `file_id`. `selection` should be materialized, and its other columns numeric.

    For a folder tree, only selected files are read, duplicate selections share a read, and large files are chunked.
    For a table, only the selected id range is scanned, and a small selection is broadcast to avoid shuffling content.
    """
    if is_tree(files):
        # A file is selected at most once for each year in its name.
        selections_by_file = selection.groupBy("file_id").agg(
            collect_list(struct(*selection.columns)).alias("choices")
        )
        loaded = read_in_chunks(
            select_listing_columns(files).join(selections_by_file, "file_id"),
            chunk_bytes,
        )
        return loaded.select(
            *loaded.drop("file_id", "choices").columns, inline_outer("choices")
        )
    count, min_id, max_id = selection.agg(
        F.count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    return files.filter(col("file_id").between(min_id, max_id)).join(
        broadcast_if_small(selection, count), "file_id"
    )


def update_file_index(loaded_files: DataFrame, target: Warehouse) -> None:
    """Index the keys of the folder tree files a job has read. Pass a materialized result to avoid rereading them."""
    if not loaded_files.isEmpty():
        target.write(
            FILE_INDEX,
            loaded_files.select(*INDEX_COLUMNS, FILE_KEY).distinct(),
            mode="append",
        )


def _filter_unprocessed_rows(files: DataFrame, processed_log: DataFrame) -> DataFrame:
    """Anti-join on keys only, then push the new id range down to the scan so it skips the content of older files."""
    new_keys = checkpoint(
        files.select("file_id", FILE_KEY).join(processed_log, FILE_KEY, "left_anti")
    )
    min_id, max_id = new_keys.agg(F.min("file_id"), F.max("file_id")).first()
    return semi_join_keys(
        files.filter(col("file_id").between(min_id, max_id)), new_keys.select(FILE_KEY)
    )
