"""Downloaded files as rows: `file_id, municipio_id, side, path, content_type, fetched_at, content`.

Every job that processes files expects this schema, whether the source is a table or a folder tree.
"""

import warnings
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, least, lit, split, when, xxhash64

from erario.functions.columns import with_pushdown_barrier
from erario.functions.paths import leads_to_inputs, matches_inputs, contains_folder
from erario.functions.payloads import DIALECT_PROBE_BYTES, byte_count
from erario.model import PORTAL, RAW
from erario.operators.ordered import number_rows
from erario.sources.trees import (
    URI,
    read_byte_ranges,
    list_tree,
    read_content_and_digest,
)

LANDED_SCHEMA = (
    "file_id long, municipio_id long, side string, path string, content_type string, fetched_at timestamp, "
    "content binary"
)

# Key for detecting processed files: the file id or, in a folder tree, a hash of municipality, side, path and content.
FILE_KEY = "file_key"

# Column holding the first bytes of a file in a folder tree.
HEAD = "head"

# Folders that hold backups and saved error pages.
IGNORED_FOLDERS = ("backup", "_html_debug")


class FolderTree(NamedTuple):
    """A tree listing, split into `files` inside a `<municipio_id>/<side>/` folder and unmatched files (`strays`)."""

    files: DataFrame
    strays: DataFrame


def walk_folder_tree(
    spark: SparkSession,
    root: str,
    municipality: int | None = None,
    side: str | None = None,
    inputs: Sequence[str] = (".",),
    exclude: Sequence[str] = (),
) -> FolderTree:
    """Recursively list the files under `root`, including empty files and names that start with `_` or `.`.

    If `municipality` is set, `root` is its folder for one `side`, `RAW` by default. Otherwise `root` contains
    `<municipio_id>/<side>/` folders, and `side` is an optional filter. `inputs` and `exclude` filter files as in
    `select_files`; folders that cannot contain a match are pruned from the traversal.

    `size_bytes` comes from the listing. Reads are lazy: a file is read in full only if a job uses its `content`, and
    only its first bytes are read if the job uses just `head`.
    """
    if municipality is None:
        parts = split("path", "/", 3)
        location_exprs = get(parts, 0).try_cast("long"), get(parts, 1), get(parts, 2)
    else:
        location_exprs = lit(municipality).cast("long"), lit(side or RAW), col("path")

    def is_valid_location(municipality_id: Column, file_side: Column) -> Column:
        return municipality_id.isNotNull() & file_side.isin(RAW, PORTAL).eqNullSafe(
            True
        )

    def is_selected(
        path_matcher: Callable[..., Column],
        municipality_id: Column,
        file_side: Column,
        path: Column,
    ) -> Column:
        path_matches = path.isNull() | (
            path_matcher(path, inputs) & ~contains_folder(path, exclude)
        )
        side_matches = file_side.isin([side] if side else [RAW, PORTAL])
        return when(
            is_valid_location(municipality_id, file_side), side_matches & path_matches
        ).otherwise(~contains_folder("path", exclude))

    listing = list_tree(
        spark, root, enter=is_selected(leads_to_inputs, *location_exprs)
    )
    location_columns = ("municipio_id", "side", "own_path")
    parsed_listing = with_pushdown_barrier(
        listing.withColumns(dict(zip(location_columns, location_exprs))),
        *location_columns,
    )
    municipality_id, file_side, path = map(col, location_columns)
    is_unmatched = ~is_valid_location(municipality_id, file_side) | path.isNull()
    selected_files = parsed_listing.filter(
        ~is_unmatched & is_selected(matches_inputs, municipality_id, file_side, path)
    )
    files = selected_files.withColumn("path", path).selectExpr(
        "xxhash64(municipio_id, side, path, size_bytes, modified) AS file_id",
        *("municipio_id", "side", "path"),
        "CAST(NULL AS string) AS content_type",
        "modified AS fetched_at",
        *("size_bytes", URI),
    )
    unmatched_files = parsed_listing.filter(is_unmatched).drop(URI, *location_columns)
    return FolderTree(
        with_content(files).withColumn(HEAD, first_bytes()), unmatched_files
    )


def read_folder_tree(spark: SparkSession, root: str, *args, **options) -> DataFrame:
    """Return the files from `walk_folder_tree`, warning about any outside the expected folder layout."""
    files, unmatched_files = walk_folder_tree(spark, root, *args, **options)
    count, example = unmatched_files.agg(F.count("*"), F.min("path")).first()
    if count:
        warnings.warn(
            f"{count} files of {root} lie outside every <municipio_id>/<side>/ folder, such as {example}"
        )
    return files


def is_tree(files: DataFrame) -> bool:
    return URI in files.columns


def select_listing_columns(files: DataFrame) -> DataFrame:
    """Keep only a folder tree's listing metadata, dropping the columns that require reading the files."""
    return files.drop("content", HEAD, FILE_KEY)


def detach_from_tree(files: DataFrame) -> DataFrame:
    """Drop the folder tree columns so only `content` is used, before files are modified or stored elsewhere."""
    return files.drop(URI, HEAD, "size_bytes")


def with_content(listing: DataFrame) -> DataFrame:
    content_columns = {
        "content": col("opened.content"),
        FILE_KEY: file_key("opened.digest"),
    }
    return (
        listing.withColumn("opened", read_content_and_digest())
        .withColumns(content_columns)
        .drop("opened")
    )


def file_key(digest_column: str) -> Column:
    return xxhash64("municipio_id", "side", "path", digest_column)


def first_bytes() -> Column:
    return read_byte_ranges((lit(0), least("size_bytes", lit(DIALECT_PROBE_BYTES))))


def head_column(files: DataFrame) -> str:
    """Return the name of the cheapest column with enough leading bytes to detect each file's type and dialect."""
    return HEAD if is_tree(files) and HEAD in files.columns else "content"


def with_file_key(files: DataFrame) -> DataFrame:
    return (
        files
        if FILE_KEY in files.columns
        else files.withColumn(FILE_KEY, col("file_id"))
    )


def with_file_size(files: DataFrame) -> DataFrame:
    """Add `size_bytes`, unless the listing already provides it."""
    return (
        files
        if "size_bytes" in files.columns
        else files.withColumn("size_bytes", byte_count("content"))
    )


def select_files(
    files: DataFrame,
    inputs: Iterable[str] = (".",),
    exclude: Iterable[str] = (),
    suffix: str = ".csv",
) -> DataFrame:
    """Return the `RAW` files that match any path, folder or pattern in `inputs` and are not in an excluded folder."""
    is_selected = (
        col("path").endswith(suffix)
        & matches_inputs("path", inputs)
        & ~contains_folder("path", exclude)
    )
    return files.filter((col("side") == RAW) & is_selected)


def build_file_manifest(
    files: DataFrame,
    inputs: Iterable[str] = (".",),
    exclude: Iterable[str] = IGNORED_FOLDERS,
    suffix: str = ".csv",
    first: int | None = None,
) -> DataFrame:
    """List the files a load would read, numbered by path per municipality and optionally limited to `first` each."""
    files_with_size = with_file_size(select_files(files, inputs, exclude, suffix))
    listing = files_with_size.select("file_id", "municipio_id", "path", "size_bytes")
    manifest = number_rows(listing, ["municipio_id"], ["path", "file_id"], "ordem")
    if first is not None:
        manifest = manifest.filter(col("ordem") <= first)
    return manifest.select("file_id", "municipio_id", "path", "ordem", "size_bytes")
