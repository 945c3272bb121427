"""Table-level cleaning steps for DataFrames with named columns."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    current_timestamp,
    expr,
    isnull,
    lit,
    min_by,
    some,
    struct,
)

from erario.functions import roles
from erario.functions.columns import quoted
from erario.functions.money import MONEY_PARSERS, display_text, money_text
from erario.functions.text import (
    fingerprint,
    folded,
    match_key,
    normalize_name,
    short_key,
)
from erario.functions.total_rows import is_total_row
from erario.operators.bloom import possible_matches
from erario.session import checkpoint

ROW_HASH = "id_linha_hash"

# Digest of a row's year and cells. Unlike `ROW_HASH`, it cannot confuse cell contents with the cell delimiter.
ROW_DIGEST = "linha__sha256"


class MissingColumnError(LookupError):
    """Raised when a table has no column for a required role."""


def filter_years(
    df: DataFrame, years: Iterable[int] | None, year_col: str = "exercicio"
) -> DataFrame:
    """Return the rows for the given years, or all rows if `years` is None."""
    return df if years is None else df.filter(col(year_col).isin(list(years)))


def distinct_years(df: DataFrame, year_col: str = "exercicio") -> list[int]:
    """Return the distinct years in ascending order."""
    return sorted(value for (value,) in df.select(year_col).distinct().collect())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns from headers like `Pago - Orçamento` to names like `pago_orçamento`."""
    names = [normalize_name(header) for header in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several headers would become the column {duplicates[0]!r}")
    return df.toDF(*names)


def bind_roles(
    df: DataFrame,
    column_roles: Mapping[str, roles.Role],
    required: Collection[str] = (),
) -> DataFrame:
    """Add each missing column in `column_roles` as an alias of the column matching its role. Keep existing columns."""
    sources = {
        name: role.find(df.columns)
        for name, role in column_roles.items()
        if name not in df.columns
    }
    if missing := [
        name for name in required if name in sources and sources[name] is None
    ]:
        raise MissingColumnError(
            f"No column holds {', '.join(missing)} among {', '.join(df.columns)}"
        )
    aliases = {
        name: col(quoted(source))
        for name, source in sources.items()
        if source is not None
    }
    return df.withColumns(aliases) if aliases else df


def with_text_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each of `names` that is missing."""
    missing = {
        name: lit(None).cast("string") for name in names if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def drop_total_rows(df: DataFrame, mode: str = "year_cell") -> DataFrame:
    """Remove subtotal rows using the `is_total_row` rule selected by `mode`."""

    def get_col(role: roles.Role) -> Column:
        name = role.find(df.columns)
        return (lit(None) if name is None else col(quoted(name))).cast("string")

    cells = array(
        lit(""),
        *(quoted(name) for name, data_type in df.dtypes if data_type == "string"),
    )
    return df.filter(
        ~is_total_row(
            mode, cells, get_col(roles.YEAR), get_col(roles.CODE), get_col(roles.LABEL)
        )
    )


def parse_money_columns(
    df: DataFrame, columns: Iterable[str], mode: str = "strict"
) -> DataFrame:
    """Parse currency strings into decimals in `strict`, `lenient` or `report` mode."""
    if mode not in MONEY_PARSERS:
        raise ValueError(
            f"Unknown reading {mode!r}; choose one of {', '.join(MONEY_PARSERS)}"
        )
    return df.withColumns({name: MONEY_PARSERS[mode](quoted(name)) for name in columns})


def format_money_columns(
    df: DataFrame, columns: Iterable[str], scale: str = "unidade", labelled: bool = True
) -> DataFrame:
    """Format amounts as strings in Brazilian notation. Labelled output is for display and shows null as zero."""
    formatter = display_text if labelled else money_text
    return df.withColumns({name: formatter(quoted(name), scale) for name in columns})


def add_match_keys(df: DataFrame, source_col: str) -> DataFrame:
    """Add three match keys for a text column, from strictest to loosest: `dobrado`, `chave`, `chave_curta`."""
    keys = {"chave": match_key("dobrado"), "chave_curta": short_key("dobrado")}
    return df.withColumn("dobrado", folded(quoted(source_col))).withColumns(keys)


def fingerprint_rows(
    df: DataFrame, ignore: Collection[str] = (), loaded_at: datetime | None = None
) -> DataFrame:
    """Set `id_linha_hash` to a hash of the data columns in order, excluding `ignore`, and set the load timestamp."""
    df = df.drop(ROW_HASH, "dt_extracao")
    cells_sql = ", ".join(
        f"CAST({quoted(name)} AS string)" for name in df.columns if name not in ignore
    )
    load_timestamp = current_timestamp() if loaded_at is None else lit(loaded_at)
    return df.withColumns(
        {
            ROW_HASH: fingerprint(expr(f"array({cells_sql})")),
            "dt_extracao": load_timestamp,
        }
    )


def filter_new_rows(
    df: DataFrame,
    existing: DataFrame | None,
    file_order: Sequence[str] = ("path", "file_id"),
    hash_col: str = ROW_HASH,
) -> DataFrame:
    """Deduplicate by municipality and `hash_col` against existing rows and earlier files.

    The hash must cover `ano` if that column is present. Duplicates within one file are kept, since an export can
    legitimately contain identical lines. The first file for each hash is found by aggregation, which avoids skew when
    the same row has been downloaded many times.
    """
    keys = ["municipio_id", hash_col]
    year_cols = ["ano"] if "ano" in df.columns else []
    first_seen = df.groupBy(*keys, *year_cols).agg(
        min_by("file_id", struct(*file_order)).alias("file_id")
    )
    if existing is not None:
        first_seen = checkpoint(first_seen)
        first_seen = first_seen.join(
            find_duplicate_candidates(existing, first_seen, keys).distinct(),
            keys,
            "left_anti",
        )
    return df.join(first_seen, [*keys, "file_id"], "left_semi")


def find_duplicate_candidates(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of existing rows that may match an incoming row, without shuffling the existing table.

    The scan is pruned to the partitions for the incoming years and the row groups in the incoming municipality range.
    A Bloom filter of the incoming keys then drops nearly all other rows, so the result scales with the incoming data.
    """
    has_year = "ano" in existing.columns and "ano" in incoming.columns
    year_aggs = (
        [collect_set("ano").alias("years"), some(isnull("ano")).alias("undated")]
        if has_year
        else []
    )
    stats = incoming.agg(
        F.count("*"), F.min("municipio_id"), F.max("municipio_id"), *year_aggs
    ).first()
    row_count, min_id, max_id = stats[:3]
    candidates = existing.filter(col("municipio_id").between(min_id, max_id))
    if has_year:
        candidates = candidates.filter(
            col("ano").isin(stats.years) | (isnull("ano") & lit(bool(stats.undated)))
        )
    return possible_matches(candidates.select(*keys), incoming.select(*keys), row_count)
