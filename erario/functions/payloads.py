"""Detect the type (HTML error page, PDF or CSV) and encoding of downloads. Null content is treated as empty."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    ifnull,
    is_valid_utf8,
    lit,
    lower,
    octet_length,
    replace,
    substring,
    when,
)

from erario.functions.columns import ColumnOrName, to_column, reusable

UTF8, LATIN1 = "utf-8", "latin-1"
BYTE_ORDER_MARK = "\ufeff"

# Number of leading bytes sampled to detect an HTML error page and the CSV delimiter.
HTML_PROBE_BYTES = 2048
DIALECT_PROBE_BYTES = 4096


@reusable
def payload(content: ColumnOrName) -> Column:
    return ifnull(content, lit(b""))


@reusable
def byte_count(content: ColumnOrName) -> Column:
    return octet_length(payload(content)).cast("long")


@reusable
def head(content: ColumnOrName, size: int = DIALECT_PROBE_BYTES) -> Column:
    return substring(payload(content), 1, size)


@reusable
def is_html(content: ColumnOrName) -> Column:
    """Check whether the content is an HTML page, which the portal returns for errors and expired sessions."""
    return (
        head(content, HTML_PROBE_BYTES)
        .cast("string")
        .rlike(r"^(?i)\s*+<(?:!doctype|html)")
    )


@reusable
def is_pdf(content: ColumnOrName) -> Column:
    return head(content, 4) == lit(b"%PDF")


@reusable
def has_byte_order_mark(content: ColumnOrName) -> Column:
    return head(content, 3) == lit(BYTE_ORDER_MARK.encode())


@reusable
def separator(content: ColumnOrName) -> Column:
    """Detect the delimiter: a comma if commas outnumber semicolons in the leading bytes, otherwise a semicolon."""
    sample = head(content).cast("string")
    size_without_commas, size_without_semicolons = (
        octet_length(replace(sample, lit(sep))) for sep in ",;"
    )
    return when(size_without_commas < size_without_semicolons, ",").otherwise(";")


@reusable
def encoding_of(content: ColumnOrName) -> Column:
    """Detect the encoding: UTF-8 if valid, falling back to Latin-1, which accepts any byte sequence."""
    return when(is_valid_utf8(payload(content).cast("string")), UTF8).otherwise(LATIN1)


@reusable
def latin1_text(content: ColumnOrName) -> Column:
    """Decode as Latin-1 (one character per byte) so string functions can process binary content losslessly."""
    return decode(payload(content), "ISO-8859-1")


@reusable
def decoded(content: ColumnOrName, encoding: ColumnOrName) -> Column:
    return when(to_column(encoding) == UTF8, payload(content).cast("string")).otherwise(
        latin1_text(content)
    )


@reusable
def payload_kind(
    content: ColumnOrName, content_type: ColumnOrName, path: ColumnOrName
) -> Column:
    """Classify a payload as `html`, `pdf`, `csv` or `other`. Error pages are detected regardless of content type."""
    mime_type = lower(content_type)
    is_generic = mime_type.contains("octet-stream")
    sample = head(content).cast("string")
    pdf_match = (
        is_pdf(content)
        | mime_type.contains("application/pdf")
        | (is_generic & to_column(path).ilike("%.pdf"))
    )
    csv_match = (
        is_generic
        | mime_type.rlike("(?:text|application)/csv")
        | (sample.rlike("[;,]") & sample.rlike(r"[\r\n]"))
    )
    return (
        when(is_html(content), "html")
        .when(pdf_match, "pdf")
        .when(csv_match, "csv")
        .otherwise("other")
    )
