"""Key-based upserts and deletes for plain Parquet tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from erario.filesystem import Location
from erario.functions.columns import quoted
from erario.operators.cleaning import distinct_years, filter_years
from erario.operators.combine import semi_join_keys, union_all
from erario.sinks.folders import PARQUET, municipality_sort_columns
from erario.sinks.versions import KEYS
from erario.warehouse import Warehouse

# Streams compact their table at this many pending versions, since each version adds read overhead.
MAX_PENDING_VERSIONS = 64

_COMPACTION_PREFIX = "compactacao"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table partitioned by `year`, which must be one of its `keys`. Supports one writer at a time.

    A merge does not read or rewrite existing rows. It adds a version containing the changed keys and their new rows,
    which is applied at read time. `compact` later merges these versions into the year partitions.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    year: str = "exercicio"

    def current(self, version: int | None = None) -> DataFrame | None:
        """Recover any interrupted compaction and return the table as of `version` (default: latest); None if absent."""
        _recover_interrupted_compaction(self.warehouse, self.name)
        return (
            self.warehouse.read(self.name, version)
            if self.warehouse.exists(self.name)
            else None
        )

    def municipality_years(self, rows: DataFrame) -> DataFrame | None:
        """Return the result of `current`, filtered to the (municipality, year) pairs in `rows`."""
        if (existing := self.current()) is None:
            return None
        years, min_id, max_id = rows.agg(
            collect_set(self.year), F.min("municipio_id"), F.max("municipio_id")
        ).first()
        candidates = filter_years(existing, years, self.year).filter(
            col("municipio_id").between(min_id, max_id)
        )
        return semi_join_keys(
            candidates, rows.select("municipio_id", self.year).distinct()
        )

    def create(self, rows: DataFrame) -> None:
        """Create or overwrite the table with `rows`."""
        self.warehouse.write(self.name, rows, self.year)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`, whose keys must never have existed in the table."""
        _recover_interrupted_compaction(self.warehouse, self.name)
        self.warehouse.write(self.name, rows, self.year, mode="append")

    def replace_years(self, rows: DataFrame, years: Iterable[int]) -> None:
        compact(self.warehouse, self.name)
        self.warehouse.replace_years(self.name, rows, years, self.year)

    def merge(
        self,
        rows: DataFrame,
        changed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `rows`, replacing all existing rows with matching keys. The merge is atomic and idempotent.

        Keys in `changed` with no match in `rows` are deleted. New columns are added to the table schema, and columns
        missing from `rows` are filled with nulls. Callers that track versions themselves can pass `version`, which
        must be either the next or the latest version number.
        """
        if (existing := self.current()) is None:
            self.create(rows)
            return
        target_types = dict(existing.dtypes)
        columns_to_cast = (
            name
            for name, data_type in rows.dtypes
            if target_types.get(name, data_type) != data_type
        )
        updates = rows.withColumns(
            {
                name: col(quoted(name)).cast(target_types[name])
                for name in columns_to_cast
            }
        )
        versions = self.warehouse.versions(self.name)
        target_version = versions.next_number() if version is None else version
        versions.write(
            target_version,
            union_all([existing.limit(0), updates]),
            self.year,
            self.keys,
            changed,
        )

    def compact_if_due(self) -> None:
        if len(self.warehouse.versions(self.name).pending()) >= MAX_PENDING_VERSIONS:
            compact(self.warehouse, self.name)


def compact(warehouse: Warehouse, name: str, through: int | None = None) -> None:
    """Merge pending versions up to `through` (default: all) into the year partitions, dropping superseded rows.

    Reads as of `through` or later are unaffected; earlier versions can no longer be read. Only affected partitions
    are rewritten. Their new contents are staged first, so the next job can finish an interrupted compaction.
    The table's owner is responsible for deleting the version directories listed by `VersionStore.obsolete`.
    """
    _recover_interrupted_compaction(warehouse, name)
    versions = warehouse.versions(name)
    if pending := versions.pending(through):
        year = warehouse.year_column(name)
        rows = filter_years(
            warehouse.read(name, through),
            distinct_years(versions.read(KEYS, pending), year),
            year,
        )
        with versions.folder.work_folder(
            f"{_COMPACTION_PREFIX}-{pending[-1]}-{year}-"
        ) as staging_dir:
            rows.write.parquet(str(staging_dir / "rows"))
            _swap_year_partitions(warehouse, name, staging_dir)


def _recover_interrupted_compaction(warehouse: Warehouse, name: str) -> None:
    versions_dir = warehouse.versions(name).folder
    for entry in list(versions_dir.entries()):
        if (
            entry.startswith(_COMPACTION_PREFIX)
            and (versions_dir / entry / "rows").is_complete()
        ):
            _swap_year_partitions(warehouse, name, versions_dir / entry)


def _swap_year_partitions(
    warehouse: Warehouse, name: str, staging_dir: Location
) -> None:
    """Commit staged partitions unless already committed. The directory name encodes the version and year column."""
    versions, (_, through, year, _) = warehouse.versions(name), str(staging_dir).rsplit(
        "-", 3
    )
    if pending := versions.pending(int(through)):
        rows = warehouse.spark.read.parquet((staging_dir / "rows").pattern())
        if warehouse.exists(name) and set(rows.columns) != set(
            warehouse.read(name, version=0).columns
        ):
            warehouse.allow_new_columns(name)
        years = distinct_years(versions.read(KEYS, pending), year)
        PARQUET.replace_years(
            rows, warehouse.path(name), year, years, municipality_sort_columns(rows)
        )
        versions.mark_compacted(pending[-1])
