"""Incremental reads of Parquet tables, based on file metadata rather than the rows' load timestamps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit

from erario.operators.combine import BROADCAST_KEYS, union_all
from erario.session import checkpoint

_FILE_VERSION_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_MODIFIED_AT_EXPR = "unix_micros(_metadata.file_modification_time)"
_FILE_VERSION_COLUMN = "versao__do_arquivo"


class NewFileTracker:
    """Track the `files` in `tables` that are not in `processed`. Add them to that set once the job succeeds.

    The file list stays a DataFrame. Only the oldest modification time becomes a literal, so Spark can skip older files.
    """

    def __init__(self, tables: Mapping[str, DataFrame], processed: DataFrame | None):
        first_rows = (
            rows.filter("_metadata.row_index = 0") for rows in tables.values()
        )
        metadata_exprs = (
            f"{_FILE_VERSION_EXPR} AS {_FILE_VERSION_COLUMN}",
            f"{_MODIFIED_AT_EXPR} AS micros",
        )
        files = union_all(rows.selectExpr(*metadata_exprs) for rows in first_rows)
        new_files = checkpoint(
            files
            if processed is None
            else files.join(
                processed.select(_FILE_VERSION_COLUMN),
                _FILE_VERSION_COLUMN,
                "left_anti",
            )
        )
        self._count, self._oldest = new_files.agg(count("*"), F.min("micros")).first()
        self.files = new_files.select(_FILE_VERSION_COLUMN)

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Return the rows of a tracked table that come from new files."""
        new_files = (
            broadcast(self.files) if self._count <= BROADCAST_KEYS else self.files
        )
        recent_rows = table.filter(
            expr(_MODIFIED_AT_EXPR) >= lit(self._oldest)
        ).withColumn(_FILE_VERSION_COLUMN, expr(_FILE_VERSION_EXPR))
        return recent_rows.join(new_files, _FILE_VERSION_COLUMN, "left_semi").drop(
            _FILE_VERSION_COLUMN
        )
