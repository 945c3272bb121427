"""Parse the table of a printed revenue report from the text of its pages.

Pages are independent, so they are parsed in parallel without a shuffle. Rows are only shuffled when a
document's pages are merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    ifnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    transform,
    upper,
    when,
)

from erario.functions.columns import ColumnOrName, with_pushdown_barrier, reusable
from erario.functions.money import difference, or_zero, report_money, total_or_zero
from erario.functions.paths import file_name
from erario.functions.text import WORD_CHARACTER, or_empty, or_null, trimmed
from erario.functions.total_rows import is_revenue_total
from erario.functions.years import report_year
from erario.model import REVENUE_AMOUNTS, REVENUE_LABELS, TOTAL
from erario.operators.combine import join_lookup
from erario.operators.exports import footing_status

PAGE_SCHEMA = "file_id long, page_no int, text string"

# Page header and footer phrases, with or without accents. A line containing one of them ends the table.
_BOILERPLATE_PATTERNS = (
    "consolida[cç][aã]o geral",
    r"anexo[^\S\n]*+10",
    "p[aá]gina",
    "conjunto de informa[cç][oõ]es",
    "entidades consolidadas",
)

# A lookahead on the first letter before trying each phrase halves the cost of the search.
_BOILERPLATE_INITIALS = "".join(
    phrase[0] + phrase[0].upper() for phrase in _BOILERPLATE_PATTERNS
)
_FOOTER_PATTERN = (
    f"(?=[{_BOILERPLATE_INITIALS}])(?isU)(?:{'|'.join(_BOILERPLATE_PATTERNS)}).*"
)
_BODY_PATTERN = "(?dimu)^(?=.*c[oó]digo)(?=.*especifica).*((?s).*)"

_NUMBER_PATTERN = r"(?:[0-9]{1,3}+(?:\.[0-9]{3})++|[0-9]++),[0-9]{2}"
_AMOUNT_PATTERN = (
    rf"(?:-?{_NUMBER_PATTERN}|-?\({_NUMBER_PATTERN}\)|\(-{_NUMBER_PATTERN}\))"
)

# From the end of the previous record, match the fewest whole lines that form a description followed by four amounts.
_RECORD_PATTERN = rf"(?sU)\G.+?(?<=\S)(?:\s++{_AMOUNT_PATTERN}){{4}}+\n"
_FIELD_PATTERN = r"(?sU)\A.*\S(?=(?:\s++\S++){4}\z)|\S+"
_CODE_PATTERN = rf"^(?i)(?:total|[0-9]{{1,2}})(?!{WORD_CHARACTER})"


def report_body_lines(pages: DataFrame) -> DataFrame:
    """Replace each page's `text` with `has_header` and `body`: the trimmed lines between header and footer."""
    after_header = pages.withColumn(
        "text", regexp_extract(concat(or_empty("text"), lit("\n")), _BODY_PATTERN, 1)
    )
    # Drop the last element: it is either the start of the footer line or the empty string after the final newline.
    lines = split(regexp_replace("text", _FOOTER_PATTERN, ""), "\n")
    body = array_remove(
        transform(expr("slice(lines, 1, size(lines) - 1)"), trimmed), ""
    )
    output_cols = {"has_header": col("text") != "", "body": body}
    return (
        after_header.withColumn("lines", lines)
        .withColumns(output_cols)
        .drop("text", "lines")
    )


def assemble_records(page_bodies: DataFrame) -> DataFrame:
    """Join wrapped lines into `records` that end in four amounts. `tail` holds any unparsed trailing text."""
    return (
        page_bodies.withColumn("joined", concat(array_join("body", "\n"), lit("\n")))
        .withColumn("found", regexp_extract_all("joined", lit(_RECORD_PATTERN), 0))
        .withColumns(
            {
                "records": transform("found", _unwrap_lines),
                "tail": or_null(
                    _unwrap_lines(
                        expr("substring(joined, length(array_join(found, '')) + 1)")
                    )
                ),
            }
        )
        .drop("joined", "found")
    )


def _unwrap_lines(text: Column) -> Column:
    return rtrim(replace(text, lit("\n"), lit(" ")))


@reusable
def _extract_code(record: ColumnOrName) -> Column:
    return upper(regexp_extract(record, _CODE_PATTERN, 0))


@reusable
def _category_positions() -> Column:
    """Return the 1-based positions of the records that start a category."""
    return array_compact(
        transform(
            "records",
            lambda record, index: when(record.rlike(_CODE_PATTERN), index + 1),
        )
    )


def fill_hierarchy(assembled_pages: DataFrame) -> DataFrame:
    """Explode each page into one row per record from its first category on, forward-filling the category's `codigo`.

    A category's label goes in `especificacao`. The records that follow are its sub-items, and their labels go in
    `subitem`. `record_no` is the record's 1-based position on the page.
    """
    category_blocks = assembled_pages.withColumn(
        "starts", _category_positions()
    ).selectExpr(
        "file_id",
        "page_no",
        """inline(transform(starts, (start, n) -> struct(
            start AS start,
            slice(records, start, coalesce(get(starts, n + 1), size(records) + 1) - start) AS block
        )))""",
    )
    records = (
        category_blocks.withColumn("codigo", _extract_code(expr("block[0]")))
        .selectExpr("*", "posexplode(block) AS (depth, record)")
        .withColumn("parts", regexp_extract_all("record", lit(_FIELD_PATTERN), 0))
        .selectExpr(
            "file_id",
            "page_no",
            "start + depth AS record_no",
            "depth = 0 AS is_category",
            "codigo",
            *(
                f"parts[{index}] AS {name}"
                for index, name in enumerate(["descricao", *REVENUE_AMOUNTS])
            ),
        )
    )
    label = ifnull(
        or_null(trimmed(expr("substring(descricao, length(codigo) + 1)"))), "codigo"
    )
    return records.withColumns(
        {
            "especificacao": when(col("is_category"), label).otherwise(""),
            "subitem": expr("if(is_category, '', descricao)"),
            **{name: report_money(name) for name in REVENUE_AMOUNTS},
        }
    )


def parse_page_records(pages: DataFrame) -> DataFrame:
    return fill_hierarchy(assemble_records(report_body_lines(pages)))


def report_documents(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the files that have pages, with `ano` parsed from the file name when present."""
    documents = files.select(
        "file_id",
        "municipio_id",
        "side",
        "path",
        report_year(file_name("path")).alias("ano"),
    )
    return documents.join(pages.select("file_id").distinct(), "file_id")


def distinct_document_lines(records: DataFrame) -> DataFrame:
    """Drop total rows and deduplicate each document's lines, including those repeated across pages."""
    lines = with_pushdown_barrier(records, *REVENUE_LABELS, *REVENUE_AMOUNTS)
    details = lines.filter(~is_revenue_total("codigo", "especificacao"))
    return details.select("file_id", *REVENUE_LABELS, *REVENUE_AMOUNTS).distinct()


def merge_report_pages(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each document's revenue lines with its municipality and year, skipping documents without a year."""
    dated_documents = documents.select("file_id", "municipio_id", "ano").filter(
        "ano IS NOT NULL"
    )
    lines = join_lookup(
        distinct_document_lines(records), dated_documents, ["file_id"], "inner"
    )
    return lines.select(*dated_documents.columns, *REVENUE_LABELS, *REVENUE_AMOUNTS)


def report_page_audit(pages: DataFrame) -> DataFrame:
    """Return per-page parsing metrics: how much of the table was detected, assembled into records or dropped."""
    return (
        assemble_records(report_body_lines(pages))
        .withColumn("starts", _category_positions())
        .selectExpr(
            "file_id",
            "page_no",
            "has_header",
            "size(body) AS body_lines",
            "size(records) AS records",
            "size(starts) AS categories",
            "coalesce(get(starts, 0) - 1, size(records)) AS orphans",
            "tail",
        )
    )


def check_report_footing(pages: DataFrame) -> DataFrame:
    """Reconcile each report's collected revenue, net of deductions, with its printed total to detect missing lines."""
    lines = (
        parse_page_records(pages)
        .withColumns({name: or_zero(name) for name in REVENUE_AMOUNTS})
        .groupBy("file_id", "codigo", "is_category", "descricao", *REVENUE_AMOUNTS)
        .agg(
            expr("max(shiftleft(CAST(page_no AS long), 32) + record_no) AS last_place")
        )
    )
    totals = lines.groupBy("file_id").agg(
        total_or_zero(
            expr("if(codigo != 'TOTAL' AND is_category, arrecadacao, NULL)")
        ).alias("categorias"),
        total_or_zero(
            expr("if(codigo != 'TOTAL' AND NOT is_category, arrecadacao, NULL)")
        ).alias("deducoes"),
        expr(
            "max_by(arrecadacao, last_place) FILTER (WHERE codigo = 'TOTAL' AND is_category) AS declarado"
        ),
    )
    documents = pages.select("file_id").distinct().join(totals, "file_id", "left")
    zero_filled_cols = {
        "categorias": or_zero("categorias"),
        "deducoes": or_zero("deducoes"),
    }
    return (
        documents.withColumns(
            {**zero_filled_cols, "declarado": col("declarado").cast(TOTAL)}
        )
        .withColumn(
            "diferenca", difference("declarado", difference("categorias", "deducoes"))
        )
        .withColumn("status", footing_status("diferenca"))
    )
