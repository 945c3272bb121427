"""Detect and redact personally identifiable information (PII).

Regular expressions find the base spans: email addresses, IPv4 addresses, card numbers and international phone numbers.
A semi-Markov CRF then labels each full text and adds what the regexes miss: spelled-out email addresses, national phone
numbers, account numbers, birth dates, street addresses, keys and passwords, and names after a title, a greeting or an
introduction. Base spans are always kept. Detection runs within each partition, so there is no shuffle, and only the
fixed-size model weights are broadcast.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from erario.llm.arrays import map_slices
from erario.llm.documents import document_id, text_or_empty
from erario.llm.pii_examples import generate_synthetic_examples
from erario.llm.semi_crf import Example, SemiCrf, Span
from erario.llm.span_features import luhn_sum
from erario.workers import distribute_library

BASE_KINDS = ("email", "ip", "card", "phone")
TRAINING_EXAMPLES = 8000

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Anchor emails on the at sign and numbers on their first digit to keep matching linear-time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LOCAL_CHARACTER = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# None of these patterns can match a text without a digit or an at sign.
_PREFILTER_PATTERN = "[0-9@]"

# For training, labelled text is split into passages of about this many characters.
_PASSAGE = re.compile(r"(?s).{1,200}\S{0,200}")
_CONTEXT_CHARACTERS = 16


def train_pii_model(
    labelled_docs: DataFrame, max_examples: int = TRAINING_EXAMPLES
) -> SemiCrf:
    """Train on up to `max_examples` passages from a hash-based sample of `text` and `spans` (kind, start, end) rows."""
    rows = labelled_docs.select(
        text_or_empty(), coalesce("spans", array()).cast(_SPANS_TYPE)
    )
    sample = rows.orderBy(xxhash64("text")).limit(max_examples).toLocalIterator()
    return SemiCrf.fit(
        list(
            islice(
                (passage for row in sample for passage in _split_passages(*row)),
                max_examples,
            )
        )
    )


@cache
def default_pii_model() -> SemiCrf:
    """Return a model trained on synthetic examples. Training is deterministic and takes about ten seconds."""
    return SemiCrf.fit(generate_synthetic_examples(TRAINING_EXAMPLES))


def find_pii(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Return `doc_id`, the `base` spans and all `spans` for each row, sorted by kind and then start.

    Offsets are in code points, with exclusive ends. Spans can overlap, but model spans fully covered by base spans are
    dropped. See `SemiCrf.decode` for tie-breaking.
    """
    detections = _build_detection_column(
        docs,
        model,
        f"base {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        lambda _, base, spans: (base, spans),
    )
    return docs.select(document_id(), detections.alias("found")).select(
        "doc_id", "found.*"
    )


def redact_pii(docs: DataFrame, model: SemiCrf | None = None) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`. Nulls are preserved."""
    redacted = _build_detection_column(
        docs, model, "string", lambda text, _, spans: _redact_text(text, spans)
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    spans, prev_end = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and _LOCAL_CHARACTER.match(text, start - 1):
            start -= 1
        if start < domain.start():
            spans.append(Span("email", start, prev_end := domain.end()))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _is_ip(found: str) -> bool:
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in found.split("."))
    )


def _is_card(found: str) -> bool:
    digits = re.sub("[ -]", "", found)
    return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= sum(map(str.isdigit, found)) <= 15


def _build_detection_column(
    docs: DataFrame, model: SemiCrf | None, result_type: str, result_fn: Callable
) -> Column:
    """Build a column that evaluates `result_fn(text, base_spans, all_spans)` for each row."""
    distribute_library(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model or default_pii_model())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def detect_in_slice(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result_fn(*detection)
                for detection in _detect_spans(texts, model_bc.value)
            ],
            arrow_type,
        )

    @arrow_udf(result_type)
    def detect_pii(texts: pa.Array) -> pa.Array:
        return map_slices(detect_in_slice, texts)

    return detect_pii(text_or_empty())


def _detect_spans(
    column: pa.Array, model: SemiCrf
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    texts = column.to_pylist()
    passes_prefilter = pc.match_substring_regex(column, _PREFILTER_PATTERN).to_pylist()
    model_spans = defaultdict(list)
    for row, span in model.decode(column):
        model_spans[row].append(span)
    for row, text in enumerate(texts):
        base_spans = find_base_spans(text) if passes_prefilter[row] else []
        yield text, base_spans, (
            _merge_spans(text, base_spans, model_spans[row])
            if row in model_spans
            else base_spans
        )


def _split_passages(text: str, spans: list[Span]) -> Iterator[Example]:
    """Split labelled text into passages, never inside a span or just before one, which would lose its context cue."""
    start = 0
    for end in (match.end() for match in _PASSAGE.finditer(text)):
        if end == len(text) or not any(
            low - _CONTEXT_CHARACTERS <= end <= high for _, low, high in spans
        ):
            rebased = [
                Span(kind, low - start, high - start)
                for kind, low, high in spans
                if start <= low < high <= end
            ]
            yield text[start:end], rebased
            start = end


def _merge_spans(
    text: str, base_spans: list[Span], model_spans: list[Span]
) -> list[Span]:
    covered = np.zeros(len(text), bool)
    for span in base_spans:
        covered[span.start : span.end] = True
    spans = base_spans + [
        span for span in model_spans if not covered[span.start : span.end].all()
    ]
    return sorted(
        spans, key=lambda span: ((*BASE_KINDS, span.kind).index(span.kind), span)
    )


def _redact_text(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
