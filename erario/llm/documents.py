"""Column expressions shared by the document operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

from erario.functions.columns import ColumnOrName, quoted


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(document_id(), text_or_empty())


def identity(docs: DataFrame) -> Column:
    """Build a row key that sorts by ID with nulls last, then by a hash of all columns."""
    row_hash = xxhash64(*(col(quoted(name)).cast("string") for name in docs.columns))
    return struct(
        isnull("doc_id").alias("no_id"), document_id(), row_hash.alias("content")
    ).alias("identity")


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's columns. Unpack with `row.*`."""
    return struct(*map(quoted, docs.columns)).alias("row")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def terms(text: ColumnOrName) -> Column:
    """Tokenize ASCII-lowercased text into runs of ASCII letters, digits and non-ASCII characters, in order."""
    return regexp_extract_all(
        ascii_lower(text), lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )
