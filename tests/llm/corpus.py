"""Helpers for building small document tables. All text in these tests is synthetic."""

import os
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, records

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "identity",
        "rank",
        "digest",
        "winner",
        "place",
        "copy",
        "key",
        "set",
        "size",
        "count",
        "ids",
        "lines",
    ),
    *(
        "term",
        "text_key",
        "signatures",
        "found",
        "score",
        "spans",
        "start",
        "offset",
        "_salt",
        "_key",
        "a.b c",
    ),
    *(
        "all",
        "words",
        "hash",
        "template",
        "label",
        "matches",
        "piece",
        "phrase",
        "id",
        "query",
        "block",
        "terms",
    ),
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(number: int) -> str:
    return "".join(
        ("ba", "de", "fi", "go", "ku", "la", "mé", "no", "pi", "ru")[int(digit)]
        for digit in str(number)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = word(rng.randrange(10**6))
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents covering null and duplicate ids, duplicate rows, and null, blank, unusual and very long text."""
    duplicate_text = "\n".join(generate_text(line, 20) for line in range(5))
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (903, duplicate_text),
        (903, duplicate_text),
        (903, generate_text(903, 40)),
        (None, duplicate_text),
        (None, None),
        (-7, "\x00 😀 中文 ▁   é <s> <|endoftext|> \U0010ffff"),
        (904, "\n".join(generate_text(1000 + line, 100) for line in range(400))),
        (905, "x" * 3000 + " " * 3000 + "7" * 3000),
    ]


@cache
def huge_text() -> str:
    """Return about 3 MB of text with no duplicate lines."""
    return "\n".join(generate_text(10**6 + line, 100) for line in range(3400))


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with null `lang`, `source` and `n_chars`, plus all `CLASHING_COLUMNS`."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    df = make_df(spark, schema, *((*row, None, None, None) for row in rows))
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def sample_documents(data_dir: str) -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in records(data_dir, "documents")]


def run_sql(
    query: str, rows: Iterable[tuple], benchmark_items: Iterable[Document] = ((0, ""),)
) -> pa.Table:
    """Run a DuckDB query over documents and benchmark items. Document rows may include `lang` as a third field."""
    columns = list(map(list, zip(*rows)))
    with duckdb.connect() as connection:
        connection.register(
            "documents",
            pa.table(columns, names=["doc_id", "text", "lang"][: len(columns)]),
        )
        connection.register(
            "benchmark",
            pa.table(list(map(list, zip(*benchmark_items))), names=["item_id", "text"]),
        )
        return pa.table(connection.sql(query))


def read_tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()
