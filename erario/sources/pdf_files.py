"""Extract per-page text from downloaded PDFs. Decoding is delegated to the optional `pypdf` dependency."""

import io
from collections.abc import Callable, Iterator
from importlib.util import find_spec

import pyarrow as pa
from pyspark.sql import DataFrame

from erario.functions.payloads import is_pdf

_DECODED_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("texts", pa.list_(pa.string())), ("error", pa.string())]
)


def read_pdf_pages(
    files: DataFrame, decoder: Callable[[bytes], list[str]] | None = None
) -> DataFrame:
    """Return one row per PDF page, with `file_id`, a 1-based `page_no` and `text`, as in the `report_pages` table.

    A document that cannot be decoded yields one row with its `error` instead of failing the job. `decoder` overrides
    the default text extraction, for example to run OCR on scanned documents.
    """
    if decoder is None and find_spec("pypdf") is None:
        raise ImportError(
            "Decoding PDFs needs the package pypdf on every executor: install erario[pdf]"
        )
    decode = decoder or _extract_page_texts
    schema = _DECODED_SCHEMA

    def try_decode(file_id: int, content: bytes) -> dict:
        try:
            return {"file_id": file_id, "texts": decode(content)}
        except ImportError:
            raise
        except Exception as error:
            return {"file_id": file_id, "error": repr(error)}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [try_decode(**row) for row in batch.to_pylist()], schema
            )

    documents = files.filter(is_pdf("content")).select("file_id", "content")
    decoded = documents.mapInArrow(
        decode_batches, "file_id long, texts array<string>, error string"
    )
    pages = decoded.selectExpr(
        "file_id", "posexplode_outer(texts) AS (place, text)", "error"
    )
    return pages.selectExpr("file_id", "place + 1 AS page_no", "text", "error")


def _extract_page_texts(content: bytes) -> list[str]:
    from pypdf import PdfReader

    return [
        page.extract_text(extraction_mode="layout")
        for page in PdfReader(io.BytesIO(content)).pages
    ]
