"""Read CSV exports whose separator, encoding and headers vary by file.

Spark's CSV reader applies one dialect to all files and matches columns by position. This module treats each file
as a row and parses it in the scan task with built-in string functions, so any mix of files needs only one scan.
Large files from a directory tree are first split into chunks, one row per chunk (see `csv_pieces`).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    coalesce,
    col,
    concat,
    encode,
    expr,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    try_element_at,
    when,
)

from erario.functions import payloads
from erario.functions.columns import with_pushdown_barrier, reusable
from erario.functions.paths import is_csv
from erario.functions.text import folded
from erario.sources.csv_pieces import (
    BAD_QUOTING,
    HTML_PAGE,
    LONG_ROW,
    CHUNK,
    CHUNK_BYTES,
    chunk_if_tree,
)
from erario.sources.landing import head_column

# RFC 4180 grammar, where `%1$s` is the separator and `%2$s` is the maximum number of separators per row. The patterns
# do not backtrack or recurse, so matching time is linear in the file size.
_HEADER_ROW_PATTERN = r'(?:[^"\r\n]+|"[^"]*"|\r(?!\n))++'
_CELL_PATTERN = r'"?+((?<=")[^"]*(?:""[^"]*)*+|[^%1$s]*)"?+[%1$s]'
_FIELD_PATTERN = r'(?>"[^"]*"(?:"[^"]*")*+|[^"%1$s\n]*(?<!\r(?=\n)))'

# Matches consecutive rows and stops at the first malformed one. An empty match only occurs at the end of the input,
# so a file is well-formed if and only if its last match is empty.
_NEXT_ROW_PATTERN = (
    rf"\G(?:\r?\n)*+({_FIELD_PATTERN}(?:[%1$s]{_FIELD_PATTERN}){{0,%2$s}}+)(?=\r?\n|\z)"
)

SEPARATORS = (";", ",", "|", "\t")

# Matches a truncated multibyte UTF-8 sequence at the end of text decoded as Latin-1.
_TRUNCATED_UTF8_PATTERN = (
    r"(?:[\xC2-\xF4]|\xE0[\xA0-\xBF]|\xED[\x80-\x9F]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]?)\z"
)

_PARSED_COLUMNS = ("sep", "headers", "folded", "error", "lines")


def parse_csv_files(files: DataFrame, sep: str | None = None) -> DataFrame:
    """Replace each file's `content` with parsed CSV data. If `sep` is omitted, infer it from the file's first bytes.

    Adds `sep`, the raw `headers`, the normalized headers in `folded`, and `rows`, which holds one string per header
    for each data row (empty for empty or missing cells). Malformed files have a reason in `error` and no rows.
    `sound` marks valid files with at least one data row. Chunks inherit their source file's dialect and error.
    """
    if sep not in (None, *SEPARATORS):
        raise ValueError(f"Unknown separator {sep!r}; choose one of {SEPARATORS}")

    def get_file_attribute(name: str, fallback: Column) -> Column:
        return (
            coalesce(f"{CHUNK}.{name}", fallback)
            if CHUNK in files.columns
            else fallback
        )

    separator = (
        get_file_attribute("sep", payloads.separator("content"))
        if sep is None
        else lit(sep)
    )
    with_lines = (
        files.withColumn(
            "encoding", get_file_attribute("encoding", payloads.encoding_of("content"))
        )
        .withColumns(
            {"sep": separator, "html": payloads.is_html("content"), "text": _text()}
        )
        .withColumn("header_line", regexp_extract("text", _HEADER_ROW_PATTERN, 0))
        .withColumn("headers", _parse_headers(sep))
        .withColumns(
            {
                "folded": _normalized_headers(),
                "lines": _extract_lines("greatest(size(headers) - 1, 0)"),
            }
        )
        .withColumn("error", get_file_attribute("error", _parse_error()))
        .withColumn(
            "lines",
            expr(
                "slice(array_remove(lines, ''), 2, if(error IS NULL, size(lines), 0))"
            ),
        )
        .select(*files.drop("content").columns, *_PARSED_COLUMNS)
    )
    parsed = with_pushdown_barrier(with_lines, *_PARSED_COLUMNS)
    return parsed.withColumns(
        {"sound": expr("size(lines) > 0"), "rows": _rows(sep)}
    ).drop("lines")


def explode_data_rows(parsed: DataFrame) -> DataFrame:
    """Explode valid files into one row per CSV record, with the file's columns, a 1-based `row_no` and `cells`."""
    # With a non-outer explode, Spark would infer an empty-array filter and parse every row again to evaluate it.
    rows = parsed.filter("sound").selectExpr(
        "*", "posexplode_outer(rows) AS (row_no, cells)"
    )
    row_offset = (
        f"zeroifnull({CHUNK}.rows_before) + 1" if CHUNK in parsed.columns else "1"
    )
    return rows.drop("rows").withColumn("row_no", expr(f"row_no + {row_offset}"))


def read_raw_csv(
    files: DataFrame, sep: str | None = None, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the raw data rows of all valid CSV files with their headers, converting empty cells to null.

    Files in a directory tree that exceed `piece_bytes` are split across tasks, which does not affect the result.
    """
    rows = explode_data_rows(
        parse_csv_files(
            chunk_if_tree(files.filter(is_csv("path")), piece_bytes, sep), sep
        )
    )
    return rows.selectExpr(
        "file_id",
        "row_no",
        "headers",
        "transform(cells, cell -> nullif(cell, '')) AS cells",
    )


def read_large_csv(
    spark: SparkSession, paths: Sequence[str], sep: str = ";", encoding: str = "UTF-8"
) -> DataFrame:
    """Read exports too large to fit in a single row as string columns, splitting each file across tasks.

    The files must share their dialect and headers and have no line breaks inside cells; otherwise the read fails.
    """
    options = {
        "sep": sep,
        "encoding": encoding,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(list(paths), header=True, **options)


def profile_dialects(files: DataFrame) -> DataFrame:
    """Detect each CSV file's encoding, byte order mark, separator and header line using only its first bytes."""
    head_text = payloads.latin1_text("head")
    at_probe_limit = octet_length("head") == payloads.DIALECT_PROBE_BYTES
    trimmed_head = encode(
        when(
            at_probe_limit, regexp_replace(head_text, _TRUNCATED_UTF8_PATTERN, "")
        ).otherwise(head_text),
        "ISO-8859-1",
    )
    decodable_bytes = expr(
        f"substring(if(encoding = '{payloads.UTF8}', whole, head), if(bom, 4, 1))"
    )
    return (
        files.filter(is_csv("path"))
        .select("file_id", payloads.head(head_column(files)).alias("head"))
        .withColumns(
            {"whole": trimmed_head, "bom": payloads.has_byte_order_mark("head")}
        )
        .withColumns(
            {
                "encoding": payloads.encoding_of("whole"),
                "sep": payloads.separator("head"),
            }
        )
        .withColumn(
            "header",
            regexp_extract(
                payloads.decoded(decodable_bytes, "encoding"), r"^[^\r\n]*", 0
            ),
        )
        .select("file_id", "encoding", "bom", "sep", "header")
    )


@reusable
def _text() -> Column:
    has_bom = payloads.has_byte_order_mark("content") & (
        col("encoding") == payloads.UTF8
    )
    return payloads.decoded(
        when(has_bom, substr("content", lit(4))).otherwise(col("content")), "encoding"
    )


@reusable
def _extract_lines(most_separators: str) -> Column:
    return regexp_extract_all(
        "text", format_string(_NEXT_ROW_PATTERN, "sep", expr(most_separators)), 1
    )


def _split_cells(line: Column, sep: str | None) -> Column:
    def split_on(separator: str) -> Column:
        return regexp_extract_all(
            concat(line, lit(separator)),
            lit(_CELL_PATTERN.replace("%1$s", separator)),
            1,
        )

    cells = (
        split_on(sep)
        if sep
        else when(col("sep") == ";", split_on(";")).otherwise(split_on(","))
    )
    unescaped = transform(cells, lambda cell: replace(cell, lit('""'), lit('"')))
    return when(line.contains('""'), unescaped).otherwise(cells)


@reusable
def _parse_headers(sep: str | None) -> Column:
    return when(expr("html OR header_line = ''"), array()).otherwise(
        _split_cells(col("header_line"), sep)
    )


@reusable
def _normalized_headers() -> Column:
    return transform("headers", folded)


@reusable
def _rows(sep: str | None) -> Column:
    num_columns = size("headers")

    def pad_cells(cells: Column) -> Column:
        num_missing = num_columns - size(cells)
        return when(num_missing == 0, cells).otherwise(
            concat(cells, array_repeat(lit(""), num_missing))
        )

    return transform(
        transform("lines", lambda line: _split_cells(line, sep)), pad_cells
    )


@reusable
def _parse_error() -> Column:
    def is_fully_parsed(lines: Column) -> Column:
        return try_element_at(lines, lit(-1)).eqNullSafe("")

    malformed_reason = when(is_fully_parsed(_extract_lines("''")), LONG_ROW).otherwise(
        BAD_QUOTING
    )
    return (
        when(col("html"), HTML_PAGE)
        .when(~is_fully_parsed(col("lines")), malformed_reason)
        .when(array_contains("folded", ""), "empty header")
        .when(expr("size(array_distinct(folded)) < size(folded)"), "repeated header")
    )
