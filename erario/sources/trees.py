"""Distributed listing and reading of a folder tree.

Spark's built-in listing skips empty files and names that start with `_` or `.`, and holds the result on the driver.
Here each folder level is a DataFrame partitioned across tasks, which access the files through Arrow's file systems:
local or mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import batched
from operator import xor

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, concat, lit, timestamp_micros

from erario.filesystem import Location
from erario.functions.columns import ColumnOrName
from erario.operators.combine import union_all
from erario.session import checkpoint, shuffle_partitions
from erario.workers import Batches, map_batches

# Column holding the URI used to open a listed file.
URI = "uri"

# Content is hashed in blocks of this size, so several tasks can compute one file's digest in parallel.
DIGEST_BLOCK_BYTES = 1 << 20

# Returning a batch to Spark costs more than reading a small file, so results are buffered up to these limits.
_BATCH_BYTES = 1 << 22
_BATCH_ENTRIES = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "micros": pa.int64(),
    }
)
_LOCAL_FS = LocalFileSystem()


def list_tree(
    spark: SparkSession, root: str, enter: Column | str = "true"
) -> DataFrame:
    """List every file under `root` without opening it: its relative `path`, `uri`, `size_bytes` and `modified` time.

    A folder whose relative `path` fails the `enter` predicate is pruned along with its entire subtree.
    """
    root_location = Location(spark, root)
    if not root_location.exists() or root_location.is_file():
        raise NotADirectoryError(f"{root} is not a folder")
    uri = root_location.uri()

    def list_folders(batches: Batches) -> Batches:
        fs, root_path = locate(uri)
        for batch in batches:
            selectors = (
                FileSelector(f"{root_path}/{folder}".removesuffix("/"))
                for folder in batch["path"].to_pylist()
            )
            entries = (
                (
                    entry.path[len(root_path) + 1 :],
                    not entry.is_file,
                    entry.size,
                    (entry.mtime_ns or 0) // 1000,
                )
                for selector in selectors
                for entry in fs.get_file_info(selector)
                if entry.is_file or entry.type == FileType.Directory
            )
            for rows in batched(entries, _BATCH_ENTRIES):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_ENTRY_SCHEMA))
                )

    levels = []
    folders = spark.sql("SELECT '' AS path")
    while not folders.isEmpty():
        partitioned_folders = (
            folders.repartition(shuffle_partitions(folders), "path")
            if levels
            else folders
        )
        schema = "path string, is_folder boolean, size_bytes long, micros long"
        levels.append(
            checkpoint(map_batches(partitioned_folders, list_folders, schema))
        )
        folders = levels[-1].filter("is_folder").filter(enter).select("path")
    files = checkpoint(
        union_all(levels)
        .filter("NOT is_folder")
        .repartitionByRange(shuffle_partitions(folders), "path")
    )
    file_uri = concat(lit(f"{uri}/"), "path")
    modified = timestamp_micros("micros")
    return files.select(
        "path", file_uri.alias(URI), "size_bytes", modified.alias("modified")
    )


def read_content_and_digest() -> Column:
    """Return a struct with the `content` and `digest` of each listed file, from a single read."""

    @arrow_udf("content binary, digest long")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for uris in batches:
            for contents in _batch_by_size(map(_read_file, uris.to_pylist())):
                fields = pa.array(contents, pa.binary()), pa.array(
                    map(_compute_file_digest, contents), pa.int64()
                )
                yield pa.StructArray.from_arrays(fields, ["content", "digest"])

    return read(URI)


def read_byte_ranges(*ranges: tuple[ColumnOrName, ColumnOrName]) -> Column:
    """Read only the given `[start, end)` byte ranges of each listed file and concatenate them."""
    num_ranges = len(ranges)

    @arrow_udf("binary")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for uris, bounds in batches:
            ranges_per_file = (
                bounds.flatten()
                .flatten()
                .to_numpy()
                .reshape(len(uris), num_ranges, 2)
                .tolist()
            )
            for contents in _batch_by_size(
                map(_read_ranges, uris.to_pylist(), ranges_per_file)
            ):
                yield pa.array(contents, pa.binary())

    return read(URI, array(*(array(*bounds) for bounds in ranges)))


def compute_digest(blocks: Iterable[tuple[int, bytes]]) -> int:
    """Compute the digest of `(offset, block)` pairs. A file's digest is the XOR of its partial digests."""
    hashes = (
        hashlib.blake2b(block, digest_size=8, salt=offset.to_bytes(8)).digest()
        for offset, block in blocks
    )
    return reduce(
        xor, (int.from_bytes(block_hash, signed=True) for block_hash in hashes), 0
    )


def open_file(uri: str) -> pa.NativeFile:
    fs, path = locate(uri)
    return fs.open_input_file(path)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to a file system and a path within it. Unlike a true URI, it is not percent-encoded."""
    if uri.startswith("file:"):
        return _LOCAL_FS, uri.removeprefix("file:")
    store, path = re.fullmatch("(?s)([^:]+:(?://[^/]*)?)(.*)", uri).groups()
    fs, root_path = _get_filesystem(re.sub("^s3[an]:", "s3:", store))
    return fs, root_path.rstrip("/") + path


def _read_file(uri: str) -> bytes:
    with open_file(uri) as file:
        return file.read()


def _compute_file_digest(content: bytes) -> int:
    offsets = range(0, len(content), DIGEST_BLOCK_BYTES)
    return compute_digest(
        (offset, memoryview(content)[offset : offset + DIGEST_BLOCK_BYTES])
        for offset in offsets
    )


def _read_ranges(uri: str, bounds: list[list[int]]) -> bytes:
    if not (non_empty_ranges := [(start, end) for start, end in bounds if start < end]):
        return b""
    with open_file(uri) as file:
        return b"".join(
            file.read_at(end - start, start) for start, end in non_empty_ranges
        )


def _batch_by_size(contents: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group contents into batches of at most `_BATCH_BYTES`, preserving order. An oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for content in contents:
        if batch and batch_bytes + len(content) > _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(content)
        batch_bytes += len(content)
    if batch:
        yield batch


@cache
def _get_filesystem(store: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{store}/")
