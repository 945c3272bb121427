"""Change tracking across export snapshots: restatements and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from erario.functions.money import sum_columns
from erario.functions.text import folded
from erario.operators.exports import (
    expense_files,
    net_detail_rows,
    valid_expense_exports,
)
from erario.operators.ordered import (
    Lead,
    Lag,
    group_size,
    position,
    apply_window_functions,
)
from erario.sources.csv_pieces import CHUNK_BYTES, chunk_if_tree

DOWNLOAD_ORDER = ["fetched_at", "file_id"]


def restatement_history(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build an SCD Type 2 history of the net amount per entity and year across all snapshots.

    Consecutive snapshots with the same amount form one version. A snapshot that omits an entity does not affect its
    history.
    """
    keys = ["municipio_id", "stage", "exercicio", "entidade"]
    chunks = chunk_if_tree(expense_files(files), chunk_bytes)
    details = net_detail_rows(
        valid_expense_exports(chunks, "year_at", "entity_at", "net_at")
    )
    observations = (
        details.withColumn("entidade", folded("entidade"))
        .groupBy(*keys, *DOWNLOAD_ORDER)
        .agg(*sum_columns("liquido"))
    )
    lagged_df = apply_window_functions(
        observations,
        keys,
        DOWNLOAD_ORDER,
        place=position(),
        size=group_size(),
        before=Lag("liquido"),
    )
    changes = lagged_df.filter("NOT liquido <=> before")
    versions = apply_window_functions(
        changes,
        keys,
        DOWNLOAD_ORDER,
        run=position(),
        after=Lead(struct("place", "fetched_at")),
    )
    return versions.selectExpr(
        *keys,
        "CAST(run AS int) AS versao",
        "liquido",
        "coalesce(after.place, size + 1) - place AS observacoes",
        "fetched_at AS valid_from",
        "after.fetched_at AS valid_to",
    )


def header_drift(files: DataFrame) -> DataFrame:
    """Return the exports whose headers differ from the previous download, ignoring case, accents and whitespace."""
    keys = ["municipio_id", "side", "stage"]
    headers = valid_expense_exports(files).select(*keys, *DOWNLOAD_ORDER, "folded")
    lagged_df = apply_window_functions(
        headers, keys, DOWNLOAD_ORDER, before=Lag(struct("file_id", "folded"))
    )
    return lagged_df.filter("folded != before.folded").selectExpr(
        "file_id",
        "before.file_id AS previous_file_id",
        "municipio_id",
        "stage",
        "sort_array(array_except(folded, before.folded)) AS added",
        "sort_array(array_except(before.folded, folded)) AS removed",
        "array_intersect(folded, before.folded) != array_intersect(before.folded, folded) AS reordered",
    )
