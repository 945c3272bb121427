"""A directory of Parquet tables that jobs read from and write to."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erario.filesystem import Location
from erario.functions.columns import quoted
from erario.operators.combine import anti_join_stored
from erario.session import run_concurrently, get_checkpoint_dir
from erario.sinks.folders import PARQUET, municipality_sort_columns
from erario.sinks.versions import (
    KEYS,
    ROWS,
    VERSION,
    VersionStore,
    supersedes_condition,
)

LOAD = "carga"

_WIDENED_MARKER = "_WIDENED"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Warehouse:
    """Table `name` is `<root>/<name>.parquet`: one file, a folder of files, of years, or of numbered loads.

    `database` is where `register` makes tables known to the session's catalog.
    """

    spark: SparkSession
    root: str
    database: str = "default"

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory for the lifetime of the application."""
        root = str(Location(spark, get_checkpoint_dir(spark)).session_folder("erario"))
        return cls(spark, root, database=root.rsplit("/", 1)[-1])

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def tables(self) -> list[str]:
        entries = Location(self.spark, self.root).entries()
        return sorted(
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        )

    def exists(self, name: str) -> bool:
        entry = self.location(name).first_entry()
        return (
            bool(self.loads(name))
            if _parse_partition_column(entry) == LOAD
            else entry is not None
        )

    def year_column(self, name: str) -> str | None:
        return _parse_partition_column(self.location(name).first_entry())

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, self.path(name))

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table, applying merges up to `version` (all by default) and skipping incomplete loads."""
        location = self.location(name)
        entry = location.first_entry()
        if entry is None or _parse_partition_column(entry) == LOAD:
            return self.read_loads(name, self.loads(name))
        if _parse_partition_column(entry) is None:
            return self.spark.read.parquet(self.path(name))
        base_df = self.spark.read.parquet(
            self.path(name), mergeSchema=(location / _WIDENED_MARKER).exists()
        )
        return self.versions(name).applied_to(base_df, version)

    def read_loads(self, name: str, load_ids: Sequence[int]) -> DataFrame:
        """Read the given loads using the last one's schema, since each load includes all earlier columns."""
        if not load_ids:
            raise MissingTableError(f"Table {name} does not exist in {self.root}")
        paths = [self._load_path(name, load_id) for load_id in load_ids]
        last_df = self.spark.read.parquet(paths[-1])
        schema = (
            last_df.drop("ano").schema.add("ano", "integer")
            if "ano" in last_df.columns
            else last_df.schema
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(name))
            .parquet(*paths)
        )

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        """Open several tables concurrently and return their DataFrames keyed by name."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, (partial(self.read, name) for name in names)
                ),
            )
        )

    def write(
        self, name: str, df: DataFrame, year: str | None = None, mode: str = "overwrite"
    ) -> None:
        """Overwrite or append to a table, partitioning by the column named by `year` if given."""
        if year is None:
            PARQUET.write(df, self.path(name), mode=mode)
        else:
            PARQUET.write_by_year(
                df, self.path(name), year, municipality_sort_columns(df), mode
            )

    def replace_years(
        self, name: str, df: DataFrame, years: Iterable[int], year: str = "exercicio"
    ) -> None:
        """Overwrite exactly the given year partitions, creating the table if it does not exist."""
        entry = self.location(name).first_entry()
        if entry is not None and _parse_partition_column(entry) != year:
            raise ValueError(
                f"Table {name} is not partitioned by {year}, so its years cannot be replaced"
            )
        if self.versions(name).pending():
            raise ValueError(
                f"Table {name} has merges that must be compacted before its years are replaced"
            )
        PARQUET.replace_years(
            df, self.path(name), year, years, municipality_sort_columns(df)
        )

    def allow_new_columns(self, name: str) -> None:
        """Enable schema merging for all future reads of a year-partitioned table."""
        (self.location(name) / _WIDENED_MARKER).touch()

    def append_new_files(self, name: str, df: DataFrame, key: str = "file_id") -> None:
        """Idempotently append to a table with one row per file, skipping files it already contains."""
        if self.exists(name):
            df = anti_join_stored(df, self.read(name), key)
        PARQUET.write(df, self.path(name), mode="append")

    def loads(self, name: str) -> list[int]:
        """Return the IDs of a table's completed loads in ascending order."""
        location = self.location(name)
        load_dirs = (
            entry
            for entry in location.entries()
            if _parse_partition_column(entry) == LOAD
        )
        return sorted(
            int(entry.partition("=")[2])
            for entry in load_dirs
            if (location / entry).is_complete()
        )

    def next_load(self, name: str) -> int:
        """Return the ID after the last completed load, so retrying an interrupted load reuses its ID."""
        return max(self.loads(name), default=0) + 1

    def write_load(self, name: str, load_id: int, df: DataFrame) -> None:
        """Write one load, partitioned by `ano` if present, overwriting any output from an interrupted attempt."""
        path = self._load_path(name, load_id)
        if (entry := self.location(name).first_entry()) and _parse_partition_column(
            entry
        ) != LOAD:
            raise ValueError(
                f"Table {name} was not made by numbered loads, so none can be added to it"
            )
        if "ano" in df.columns:
            PARQUET.write_by_year(df, path, "ano", municipality_sort_columns(df))
        else:
            PARQUET.write(df, path)

    def register(self, name: str) -> str:
        """Create or refresh a table's catalog entry and return its qualified SQL name.

        A table with merges is registered as a view over the catalog tables `<name>__anos`, `__linhas` and `__chaves`.
        """
        sql = self.spark.sql
        table = self.sql_name(name)
        schema = self.read(name).schema
        sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :root",
            {"root": self.root},
        )
        partition_col = self.year_column(name)
        versions = self.versions(name)
        base_table = self.sql_name(f"{name}__anos")
        partition_by = [
            c
            for c in ([LOAD, "ano"] if partition_col == LOAD else [partition_col])
            if c in schema.names
        ]
        if not (pending := versions.pending()) and not self.spark.catalog.tableExists(
            base_table
        ):
            return self._register_folder(
                table, self.location(name), schema, partition_by
            )

        if not self.spark.catalog.tableExists(base_table) and self._is_registered(
            table, self.location(name)
        ):
            sql(f"ALTER TABLE {table} RENAME TO {base_table}")
        columns = ", ".join(map(quoted, schema.names))
        source = self._register_folder(
            base_table, self.location(name), schema, partition_by
        )
        if pending:
            keys_df = versions.read(KEYS, pending)
            version_filter = f"{VERSION} IN ({', '.join(map(str, pending))})"
            layouts = {
                ROWS: (versions.read(ROWS, pending).schema, [VERSION, partition_col]),
                KEYS: (keys_df.schema, [VERSION]),
            }
            rows_table, keys_table = (
                self._register_folder(
                    self.sql_name(f"{name}__{part}"),
                    versions.folder / part,
                    *layouts[part],
                )
                for part in (ROWS, KEYS)
            )
            source = f"""(
                SELECT {columns}, 0 AS {VERSION} FROM {base_table}
                UNION ALL SELECT {columns}, {VERSION} FROM {rows_table} WHERE {version_filter}
            ) AS own LEFT ANTI JOIN {keys_table} AS later ON later.{version_filter} AND {supersedes_condition(keys_df)}"""
        sql(f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM {source}")
        return table

    def sql_name(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def _register_folder(
        self,
        table: str,
        folder: Location,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> str:
        sql = self.spark.sql
        if not self._is_registered(table, folder):
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :uri",
                {"uri": folder.uri()},
            )
        elif new_cols := set(schema.names) - set(self.spark.table(table).columns):
            sql(
                f"ALTER TABLE {table} ADD COLUMNS ({StructType([schema[name] for name in sorted(new_cols)]).toDDL()})"
            )
        if partition_by:
            sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(table)
        return table

    def _is_registered(self, table: str, folder: Location) -> bool:
        if not self.spark.catalog.tableExists(table):
            return False
        location_row = (
            self.spark.sql(f"DESCRIBE EXTENDED {table}")
            .filter("col_name = 'Location'")
            .first()
        )
        if not location_row or location_row.data_type != folder.uri():
            raise ValueError(
                f"The catalog already has a table {table} that is stored elsewhere"
            )
        return True

    def _load_path(self, name: str, load_id: int) -> str:
        return f"{self.path(name)}/{LOAD}={load_id}"


def _parse_partition_column(entry: str | None) -> str | None:
    """Return the column name from a partition directory such as `ano=2024`."""
    return entry.partition("=")[0] if entry and "=" in entry else None
