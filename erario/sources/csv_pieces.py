"""Split CSV files that are too large for one task into row-aligned chunks.

A newline only terminates a row outside quotes, and a task that starts mid-file does not know the quote state. Each
byte range is therefore first summarized for both states: its quote, row and separator counts, and the end offsets of
its first and last rows. A cumulative quote count over a file's summaries resolves the actual state. Cumulative row and
separator counts give each chunk its starting row number and detect rows with too many fields, even across ranges.

Each chunk is then read with the file's header prepended and parsed like any small file. Only summaries are shuffled.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count_if,
    every,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from erario.functions import payloads
from erario.functions.columns import with_pushdown_barrier
from erario.session import SMALL_INPUT_BYTES, checkpoint, shuffle_partitions
from erario.sources.landing import (
    FILE_KEY,
    file_key,
    first_bytes,
    is_tree,
    select_listing_columns,
    with_content,
)
from erario.sources.trees import (
    DIGEST_BLOCK_BYTES,
    URI,
    read_byte_ranges,
    compute_digest,
    open_file,
)

CHUNK_BYTES = 8 * DIGEST_BLOCK_BYTES

# Chunk metadata column: the file-level `sep`, `encoding` and `error`, and the preceding data row count, `rows_before`.
CHUNK = "piece"

HTML_PAGE = "HTML page"
BAD_QUOTING = "bad quoting"
LONG_ROW = "row longer than the header"

_QUOTE, _CR, _LF = b'"\r\n'
_BOM_BYTES = payloads.BYTE_ORDER_MARK.encode()
# Extra bytes read on each side of a range, because the meaning of a byte depends on the adjacent bytes.
_OVERLAP_BYTES = 5
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xBF]{0,3}")

_SUMMARY_SCHEMA = """digest long, utf8 boolean, quotes long, cases array<struct<
    well_quoted: boolean, rows: long, seps: long, widest: long,
    first_end: long, first_seps: long, last_end: long, last_seps: long
>>"""


def read_in_chunks(
    files: DataFrame,
    chunk_bytes: int | None = CHUNK_BYTES,
    sep: str | None = None,
    skip: Column | None = None,
) -> DataFrame:
    """Read a folder tree's CSV files, splitting those larger than `chunk_bytes`, if set, into one row per chunk.

    The partition count scales with the total size. A chunk is roughly `chunk_bytes` long, but never splits a CSV row.
    A malformed file yields a single chunk. So does a file matching `skip`, whose content is left empty; that predicate
    may reference the file key. Unsplit files are read once. Larger files are read twice, or once if they are skipped
    or malformed.
    """
    if chunk_bytes is not None and chunk_bytes < 1:
        raise ValueError("A piece has at least one byte")
    listing = checkpoint(select_listing_columns(files))
    skip = lit(False) if skip is None else skip
    is_large = lit(False) if chunk_bytes is None else col("size_bytes") > chunk_bytes
    total_bytes, large_file_count = listing.agg(
        zeroifnull(F.sum("size_bytes")), count_if(is_large)
    ).first()
    num_partitions = max(shuffle_partitions(listing), total_bytes // SMALL_INPUT_BYTES)

    loaded = with_pushdown_barrier(
        with_content(listing.where(~is_large).repartition(num_partitions, URI)),
        "content",
        FILE_KEY,
    )
    small_files = loaded.withColumn("content", when(~skip, col("content")))
    if not large_file_count:
        return small_files
    chunk_bounds = _compute_chunk_bounds(
        _summarize_ranges(listing.where(is_large), chunk_bytes, sep, num_partitions)
    ).withColumn(FILE_KEY, file_key("digest"))
    chunks = _read_chunks(chunk_bounds, skip, num_partitions).select(
        *small_files.columns, CHUNK
    )
    return small_files.unionByName(chunks, allowMissingColumns=True)


def chunk_if_tree(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES, sep: str | None = None
) -> DataFrame:
    """Prepare CSV files for parsing: apply `read_in_chunks` to a folder tree, and return a table source unchanged."""
    return read_in_chunks(files, chunk_bytes, sep) if is_tree(files) else files


def aggregate_per_file(
    parsed: DataFrame, keys: Sequence[str], **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Return one row per file, with its `keys` and each named column aggregated across the file's chunks."""
    if CHUNK not in parsed.columns:
        return parsed.select(*keys, *aggregations)
    return parsed.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )


def _summarize_ranges(
    files: DataFrame, chunk_bytes: int, sep: str | None, num_partitions: int
) -> DataFrame:
    """Return one row per byte range of each file, with its `start` offset and `summary`."""
    summary_type = to_arrow_type(StructType.fromDDL(_SUMMARY_SCHEMA))

    @arrow_udf(_SUMMARY_SCHEMA)
    def summarize(
        uris: pa.Array, sizes: pa.Array, starts: pa.Array, seps: pa.Array
    ) -> pa.Array:
        ranges = zip(*(column.to_pylist() for column in (uris, sizes, starts, seps)))
        return pa.array(
            [_summarize_range(*range_args, chunk_bytes) for range_args in ranges],
            summary_type,
        )

    dialect = {
        "sep": lit(sep) if sep else payloads.separator("head"),
        "html": payloads.is_html("head"),
    }
    probed = checkpoint(
        files.withColumn("head", first_bytes()).withColumns(dialect).drop("head")
    )
    starts = explode(sequence(lit(0), col("size_bytes") - 1, lit(chunk_bytes)))
    ranges = probed.withColumn("start", starts).repartition(
        num_partitions, URI, "start"
    )
    return checkpoint(
        ranges.withColumn("summary", summarize(URI, "size_bytes", "start", "sep"))
    )


def _compute_chunk_bounds(ranges: DataFrame) -> DataFrame:
    """Prefix-scan the summaries. Each range containing a row end yields a chunk from `begin` to its last row end."""
    file_window = Window.partitionBy(URI)
    ordered_window = file_window.orderBy("start")

    def exclusive_prefix_sum(column: str) -> Column:
        return F.sum(column).over(ordered_window) - col(column)

    file_state_columns = {
        "digest": bit_xor("summary.digest").over(file_window),
        "utf8": every("summary.utf8").over(file_window),
        "closed": F.sum("summary.quotes").over(file_window) % 2 == 0,
        "inside": exclusive_prefix_sum("summary.quotes") % 2,
    }
    scan_columns = {
        "rows_before": exclusive_prefix_sum("own.rows"),
        "seps_before": exclusive_prefix_sum("own.seps"),
        "well_quoted": col("closed") & every("own.well_quoted").over(file_window),
    }
    first_seps, last_seps = (
        col("seps_before") + col(f"own.{prefix}_seps") for prefix in ("first", "last")
    )
    bounds = {
        "header_end": first("own.first_end").over(ordered_window),
        "header_seps": first(first_seps).over(ordered_window),
        "begin": coalesce(lag("own.last_end").over(ordered_window), "own.first_end"),
        "widest": greatest(
            "own.widest", first_seps - lag(last_seps).over(ordered_window)
        ),
    }
    error = (
        when(col("html"), HTML_PAGE)
        .when(~col("well_quoted"), BAD_QUOTING)
        .when(F.max("widest").over(file_window) > col("header_seps"), LONG_ROW)
    )
    resolved = ranges.withColumns(file_state_columns).withColumn(
        "own", expr("summary.cases[if(utf8, 0, 2) + inside]")
    )
    return (
        resolved.withColumns(scan_columns)
        .where("own.rows > 0")
        .withColumns(bounds)
        .withColumn("error", error)
    )


def _read_chunks(
    chunk_bounds: DataFrame, skip: Column, num_partitions: int
) -> DataFrame:
    """Read each chunk with the header prepended. For a malformed file, read only a prefix to expose its headers."""
    should_read = ~skip & isnull("error")
    probe_bytes = least("size_bytes", lit(payloads.DIALECT_PROBE_BYTES))
    header_range = lit(0), when(should_read, col("header_end")).when(skip, 0).otherwise(
        probe_bytes
    )
    data_range = "begin", when(should_read, col("own.last_end")).otherwise(0)
    encoding = (
        when(col("utf8"), payloads.UTF8).otherwise(payloads.LATIN1).alias("encoding")
    )
    metadata = struct(
        "sep",
        encoding,
        "error",
        expr("int(greatest(rows_before - 1, 0)) AS rows_before"),
    )
    chunks = chunk_bounds.where(should_read | (col("rows_before") == 0)).repartition(
        num_partitions, URI, "start"
    )
    return with_pushdown_barrier(
        chunks.withColumns(
            {"content": read_byte_ranges(header_range, data_range), CHUNK: metadata}
        ),
        "content",
    )


def _summarize_range(
    uri: str, file_size: int, start: int, sep: str, chunk_bytes: int
) -> dict:
    """Summarize one byte range. Its `cases` cover starting outside and inside quotes, for UTF-8 and then Latin-1."""
    end = min(start + chunk_bytes, file_size)
    read_start = max(start - _OVERLAP_BYTES, 0)
    block_offsets = range(start + -start % DIGEST_BLOCK_BYTES, end, DIGEST_BLOCK_BYTES)
    read_end = max(
        end + _OVERLAP_BYTES,
        block_offsets[-1] + DIGEST_BLOCK_BYTES if block_offsets else 0,
    )
    with open_file(uri) as file:
        data = file.read_at(min(read_end, file_size) - read_start, read_start)

    def scan_cases(content: bytes) -> list[dict]:
        padded = (
            b"\n" * (_OVERLAP_BYTES - start + read_start)
            + content
            + sep.encode() * _OVERLAP_BYTES
        )
        return list(
            _scan_quote_cases(
                np.frombuffer(padded, np.uint8, end - start + 2 * _OVERLAP_BYTES),
                ord(sep),
                start,
                end == file_size,
            )
        )

    # A byte order mark is treated as blank lines in UTF-8, but as three ordinary characters in Latin-1.
    latin1_cases = scan_cases(data)
    utf8_cases = (
        scan_cases(data.replace(_BOM_BYTES, b"\n" * len(_BOM_BYTES), 1))
        if read_start == 0 and data.startswith(_BOM_BYTES)
        else latin1_cases
    )
    aligned_start, aligned_end = (
        (
            _UTF8_CONTINUATION_PATTERN.match(data, offset - read_start).end()
            if offset
            else 0
        )
        for offset in (start, end)
    )
    return {
        "digest": compute_digest(
            (
                offset,
                data[offset - read_start : offset - read_start + DIGEST_BLOCK_BYTES],
            )
            for offset in block_offsets
        ),
        "utf8": len(data[aligned_start:aligned_end].decode(errors="ignore").encode())
        == aligned_end - aligned_start,
        "quotes": data.count(_QUOTE, start - read_start, end - read_start),
        "cases": utf8_cases + latin1_cases,
    }


def _scan_quote_cases(
    data: np.ndarray, sep: int, start: int, is_last: bool
) -> Iterator[dict]:
    """Yield statistics for a range padded with overlap bytes, assuming an even and then an odd prior quote count."""
    quotes, newlines, separators = (
        np.flatnonzero(data[_OVERLAP_BYTES:-_OVERLAP_BYTES] == byte) + _OVERLAP_BYTES
        for byte in (_QUOTE, _LF, sep)
    )
    newlines = newlines[
        (data[newlines - 1] != _LF)
        & ((data[newlines - 1] != _CR) | (data[newlines - 2] != _LF))
    ]
    is_boundary = (data == sep) | (data == _LF) | (data == _QUOTE)
    is_valid_opening = is_boundary[quotes - 1]
    is_valid_closing = is_boundary[quotes + 1] | (
        (data[quotes + 1] == _CR) & (data[quotes + 2] == _LF)
    )
    for quote_parity in (0, 1):
        row_ends, unquoted_seps = (
            offsets[quotes.searchsorted(offsets) % 2 == quote_parity]
            for offsets in (newlines, separators)
        )
        row_ends = (
            np.append(row_ends + 1, len(data) - _OVERLAP_BYTES)
            if is_last
            else row_ends + 1
        )
        seps_before = unquoted_seps.searchsorted(row_ends)
        stats = {
            "well_quoted": is_valid_opening[quote_parity::2].all()
            and is_valid_closing[1 - quote_parity :: 2].all(),
            "rows": len(row_ends),
            "seps": len(unquoted_seps),
            "widest": np.diff(seps_before).max(initial=0),
        }
        for prefix, index in (("first", 0), ("last", -1)) if len(row_ends) else ():
            stats |= {
                f"{prefix}_end": start + row_ends[index] - _OVERLAP_BYTES,
                f"{prefix}_seps": seps_before[index],
            }
        yield stats
