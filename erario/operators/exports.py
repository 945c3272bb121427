"""Per-file transformations of raw exports, which need no shuffle unless a file is split into chunks.

Columns named `*_at` hold the zero-based index of a header in its file, or null if the header is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    get,
    inline_outer,
    isnotnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from erario.functions import roles
from erario.functions.columns import ColumnOrName, reusable
from erario.functions.money import (
    amount,
    difference,
    to_dot_decimal,
    is_brazilian_money,
    sum_of_texts,
    total,
)
from erario.functions.paths import expense_stage, file_name, is_csv
from erario.functions.text import or_empty, or_null
from erario.functions.total_rows import (
    TOTAL_ROW_MODES,
    is_expense_total,
    is_revenue_total,
    is_total_row,
)
from erario.functions.years import first_year, path_year, report_year
from erario.model import EXPENSE_STAGING, RAW, REVENUE_STAGING, TOTAL
from erario.operators.combine import broadcast_if_small
from erario.operators.staged import STAGE_AMOUNTS
from erario.session import checkpoint
from erario.sources.csv_files import explode_data_rows, parse_csv_files
from erario.sources.csv_pieces import (
    CHUNK,
    CHUNK_BYTES,
    chunk_if_tree,
    aggregate_per_file,
)

_ROLE_BY_INDEX_COLUMN = {
    "year_at": roles.YEAR,
    "entity_at": roles.ENTITY,
    "net_at": roles.NET,
    "code_at": roles.CODE,
    "label_at": roles.LABEL,
}


def parse_exports(files: DataFrame, sep: str | None = None) -> DataFrame:
    """Parse CSV files and locate their year, entity, net, code and label columns."""
    return parse_csv_files(files, sep).withColumns(
        {name: role.position() for name, role in _ROLE_BY_INDEX_COLUMN.items()}
    )


def with_label_indices(exports: DataFrame) -> DataFrame:
    """Add `labels_at`, the indices of the function, agency and unit columns. The entity column is never matched."""
    masked_df = exports.withColumn(
        "others", expr("transform(folded, (name, at) -> if(at = entity_at, '', name))")
    )
    indices = array(
        *(role.position("others") for role in roles.OPTIONAL_LABELS.values())
    )
    return masked_df.withColumn("labels_at", indices).drop("others")


def expense_files(files: DataFrame) -> DataFrame:
    """Keep the CSV files in an expense stage directory and add their `stage`."""
    return (
        files.filter(is_csv("path"))
        .withColumn("stage", expense_stage("path"))
        .filter("stage IS NOT NULL")
    )


def valid_expense_exports(files: DataFrame, *required_cols: str) -> DataFrame:
    """Parse expense files and keep the well-formed ones with a non-null index in each of `required_cols`."""
    conditions = ["sound", *(f"{index_col} IS NOT NULL" for index_col in required_cols)]
    return parse_exports(expense_files(files)).filter(" AND ".join(conditions))


@reusable
def cell(cells: ColumnOrName, place: ColumnOrName) -> Column:
    return get(cells, place)


@reusable
def row_year(cells: ColumnOrName) -> Column:
    return first_year(cell(cells, "year_at"))


@reusable
def is_expense_total_row(cells: ColumnOrName) -> Column:
    return is_expense_total(cell(cells, "year_at"), cell(cells, "entity_at"))


@reusable
def is_revenue_total_row(cells: ColumnOrName) -> Column:
    return is_revenue_total(cell(cells, "code_at"), cell(cells, "label_at"))


@reusable
def expense_rows(rows: str = "rows") -> Column:
    """Return an expense file's rows, excluding total rows."""
    return F.filter(rows, lambda cells: ~is_expense_total_row(cells))


@reusable
def revenue_rows(rows: str = "rows") -> Column:
    """Return a revenue file's rows, excluding total rows."""
    return F.filter(rows, lambda cells: ~is_revenue_total_row(cells))


@reusable
def routed_rows() -> Column:
    """Return a file's rows, excluding total rows according to the rule for its target staging table."""
    return when(col("tabela") == REVENUE_STAGING, revenue_rows()).otherwise(
        expense_rows()
    )


def net_detail_rows(exports: DataFrame) -> DataFrame:
    """Explode expense exports into detail rows with the file's columns plus `exercicio`, `entidade` and `liquido`."""
    columns = {
        "exercicio": row_year("cells"),
        "entidade": or_empty(cell("cells", "entity_at")),
        "liquido": amount(cell("cells", "net_at")),
    }
    return (
        explode_data_rows(exports)
        .filter(~is_expense_total_row("cells"))
        .withColumns(columns)
        .filter("exercicio IS NOT NULL")
    )


def role_bindings(files: DataFrame) -> DataFrame:
    """Identify the year, entity, amount and carry-over headers of each well-formed expense export."""

    def get_amount_header(amount_index: int) -> Column:
        indices = (
            when(
                col("stage") == stage,
                roles.STAGING_LAYOUTS[EXPENSE_STAGING[stage]][
                    names[amount_index]
                ].position(),
            )
            for stage, names in STAGE_AMOUNTS.items()
            if amount_index < len(names)
        )
        return cell("headers", coalesce(*indices))

    bindings = valid_expense_exports(files).select(
        "file_id",
        "stage",
        cell("headers", "year_at").alias("year_col"),
        cell("headers", "entity_at").alias("entity_col"),
        get_amount_header(0).alias("value_col"),
        get_amount_header(1).alias("carry_col"),
    )
    is_usable = "year_col IS NOT NULL AND entity_col IS NOT NULL AND coalesce(value_col, carry_col) IS NOT NULL"
    return bindings.withColumn("usable", expr(is_usable))


def conform_staging(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Project raw expense rows to year, entity and net amount strings. Files without a net column keep all cells."""
    raw_files = chunk_if_tree(
        expense_files(files.filter(col("side") == RAW)), piece_bytes
    )
    details = explode_data_rows(valid_expense_exports(raw_files)).filter(
        ~is_expense_total_row("cells")
    )
    has_net = col("net_at").isNotNull()
    index_cols = {"exercicio": "year_at", "entidade": "entity_at", "liquido": "net_at"}
    return details.select(
        "file_id",
        "row_no",
        "stage",
        *(
            when(has_net, or_null(cell("cells", index_col))).alias(name)
            for name, index_col in index_cols.items()
        ),
        when(~has_net, transform("cells", or_null)).alias("passed_cells"),
    )


def total_row_removals(files: DataFrame) -> DataFrame:
    """Report the removed row numbers and remaining row count for each well-formed CSV file and total-row rule."""

    def find_removed_rows(mode: str) -> Column:
        def row_number_if_total(cells: Column, place: Column) -> Column:
            year, code, label = (
                cell(cells, name) for name in ("year_at", "code_at", "label_at")
            )
            return when(is_total_row(mode, cells, year, code, label), place + 1)

        row_numbers = array_compact(transform("rows", row_number_if_total))
        return struct(lit(mode).alias("mode"), row_numbers.alias("removed_rows"))

    exports = parse_exports(files.filter(is_csv("path"))).filter("sound")
    rules = exports.withColumns(
        {
            "count": size("rows"),
            "rules": array(*map(find_removed_rows, TOTAL_ROW_MODES)),
        }
    )
    removals = rules.select("file_id", "count", inline_outer("rules"))
    return removals.selectExpr(
        "file_id",
        "mode",
        "removed_rows",
        "CAST(count - size(removed_rows) AS long) AS kept",
    )


def derive_year(files: DataFrame) -> DataFrame:
    """Derive each file's year with three path rules and list the years in its rows, to reveal misleading file names."""
    exports = parse_exports(
        files.withColumn("content", when(is_csv("path"), col("content")))
    )
    return exports.select(
        "file_id",
        first_year(file_name("path")).alias("ano_nome"),
        report_year(file_name("path")).alias("ano_relatorio"),
        path_year("path").alias("ano_caminho"),
        sort_array(array_compact(array_distinct(transform("rows", row_year)))).alias(
            "anos_linhas"
        ),
    )


def detect_money_columns(parsed_df: DataFrame, percent: int = 60) -> DataFrame:
    """Convert a file's column to dot-decimal strings if at least `percent`% of its cells have the format `1.234,56`.

    Adds two arrays aligned with the headers: `matching` counts such cells, and `is_money` flags the detected columns.
    Counts for a chunked file are aggregated across its chunks, which requires an extra scan of the file.
    """

    def count_matches(_: Column, place: Column) -> Column:
        return size(
            F.filter("rows", lambda cells: is_brazilian_money(cells[place]))
        ).cast("long")

    def normalize_cell(text: Column, is_money: Column) -> Column:
        return when(is_money, to_dot_decimal(text)).otherwise(text)

    counts = parsed_df.withColumns(
        {
            "matching": transform("headers", count_matches),
            "voters": size("rows").cast("long"),
        }
    )
    return (
        (_with_file_match_counts(counts) if CHUNK in parsed_df.columns else counts)
        .withColumn(
            "is_money",
            transform("matching", lambda count: count * 100 >= col("voters") * percent),
        )
        .withColumn(
            "rows",
            transform(
                "rows", lambda cells: zip_with(cells, "is_money", normalize_cell)
            ),
        )
        .drop("voters")
    )


def _with_file_match_counts(chunk_counts: DataFrame) -> DataFrame:
    """Replace each chunk's match counts (`matching`) and row count (`voters`) with the totals for its file."""
    exploded = chunk_counts.filter(isnotnull(CHUNK)).selectExpr(
        "*", "posexplode_outer(matching) AS (at, ayes)"
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("voters", "ayes"))
    column_counts = checkpoint(
        exploded.groupBy("file_id", "at").agg(*agg_exprs).filter("at IS NOT NULL")
    )
    file_agg = expr(
        "struct(sort_array(collect_list(struct(at, ayes))).ayes AS matching, max(voters) AS voters) AS pool"
    )
    file_counts = broadcast_if_small(
        column_counts.groupBy("file_id").agg(file_agg), column_counts.count()
    )
    count_cols = {
        name: coalesce(f"pool.{name}", name) for name in ("matching", "voters")
    }
    return (
        chunk_counts.join(file_counts, "file_id", "left")
        .withColumns(count_cols)
        .drop("pool")
    )


def money_column_report(files: DataFrame, percent: int = 60) -> DataFrame:
    """Report whether each column of every well-formed CSV file is monetary and, if so, its normalized values."""
    detected = detect_money_columns(
        parse_csv_files(files.filter(is_csv("path"))).filter("sound"), percent
    )
    return detected.selectExpr(
        "file_id",
        """inline(transform(headers, (header, place) -> struct(
            place + 1 AS col_no,
            header AS header,
            matching[place] AS matching,
            is_money[place] AS is_money,
            if(is_money[place], transform(rows, cells -> cells[place]), NULL) AS valores
        )))""",
    )


def footing_status(diff_col: str) -> Column:
    """Return the reconciliation status for the difference between a declared total and the sum of its detail rows."""
    return (
        when(col(diff_col).isNull(), "SEM_TOTAL")
        .when(col(diff_col) == 0, "OK")
        .otherwise("DIVERGENTE")
    )


def check_file_footing(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Reconcile each expense export's net amounts against its last total row, before loading drops that row."""
    exports = valid_expense_exports(
        chunk_if_tree(expense_files(files), piece_bytes), "net_at"
    ).withColumns(
        {
            "details": expense_rows(),
            "last_total": try_element_at(
                F.filter("rows", is_expense_total_row), lit(-1)
            ),
        }
    )
    raw_amounts = exports.selectExpr(
        "*",
        "transform(details, cells -> cells[net_at]) AS nets",
        "last_total[net_at] AS declared",
    )
    chunk_totals = raw_amounts.select(
        "*",
        size("nets").cast("long").alias("linhas"),
        sum_of_texts("nets").alias("soma"),
        when(col("declared").isNotNull(), amount("declared"))
        .cast(TOTAL)
        .alias("declarado"),
    )

    def last_non_null(name: str) -> Column:
        return max_by(name, when(isnotnull(name), zeroifnull(f"{CHUNK}.rows_before")))

    file_totals = aggregate_per_file(
        chunk_totals, ["file_id"], linhas=F.sum, soma=total, declarado=last_non_null
    )
    diff_df = file_totals.withColumn("diferenca", difference("declarado", "soma"))
    return diff_df.withColumn("status", footing_status("diferenca"))
