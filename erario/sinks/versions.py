"""Versioned table changes that have not yet been compacted into the year partitions.

Each version is two small Parquet datasets stored next to the partitions: the changed keys and their new rows.

    <table>/exercicio=2024/
    <table>/_versoes/linhas/numero__da_versao=7/exercicio=2024/
    <table>/_versoes/chaves/numero__da_versao=7/

A row is visible unless a later version lists its key. The keys are written last, which commits the version.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from erario.filesystem import Location
from erario.functions.columns import quoted
from erario.operators.combine import union_all
from erario.session import run_concurrently
from erario.sinks.folders import PARQUET

# No source header can map to this name, so it cannot collide with a data column.
VERSION = "numero__da_versao"
ROWS, KEYS = "linhas", "chaves"

_COMPACTED_THROUGH = "compactadas_ate"


@dataclass(frozen=True)
class VersionStore:
    spark: SparkSession
    table: str

    @property
    def folder(self) -> Location:
        return Location(self.spark, f"{self.table}/_versoes")

    def pending(self, through: int | None = None) -> list[int]:
        """Return the committed versions that have not been compacted, in ascending order."""
        versions = _list_partition_values(self.folder / KEYS, VERSION)
        compacted = self.compacted()
        candidates = (
            v for v in versions if compacted < v and (through is None or v <= through)
        )
        return [v for v in candidates if self._part(KEYS, v).is_complete()]

    def compacted(self) -> int:
        return max(_list_partition_values(self.folder, _COMPACTED_THROUGH), default=0)

    def next_number(self) -> int:
        """Return the number after the latest committed version. An interrupted write's number is reused."""
        return max(self.pending(), default=self.compacted()) + 1

    def write(
        self,
        version: int,
        rows: DataFrame,
        year: str,
        keys: Sequence[str],
        changed: DataFrame | None,
    ) -> None:
        """Write a version that supersedes the keys in `rows` and `changed`, overwriting any previous attempt."""
        rows_dir = self._part(ROWS, version)
        PARQUET.write_by_year(
            rows, str(rows_dir), year, [key for key in keys if key != year]
        )
        replaced_keys = (
            self.spark.read.schema(rows.schema)
            .parquet(rows_dir.pattern())
            .select(*keys)
        )
        if changed is not None:
            replaced_keys = replaced_keys.union(changed.select(*keys))
        PARQUET.write(replaced_keys.distinct(), str(self._part(KEYS, version)))

    def read(self, dataset: str, versions: Sequence[int]) -> DataFrame:
        """Read `ROWS` or `KEYS` for `versions` using the last version's schema, which includes all earlier columns."""
        paths = [self._part(dataset, version).pattern() for version in versions]
        schema = self.spark.read.parquet(paths[-1]).schema.add(VERSION, "integer")
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.folder / dataset))
            .parquet(*paths)
        )

    def applied_to(self, base_rows: DataFrame, through: int | None = None) -> DataFrame:
        """Return the table as of `through` (default: latest). Size statistics let Spark broadcast small key sets."""
        if not (versions := self.pending(through)):
            return base_rows
        rows, keys = run_concurrently(
            self.spark,
            (partial(self.read, dataset, versions) for dataset in (ROWS, KEYS)),
        )
        all_rows = union_all([base_rows.withColumn(VERSION, lit(0)), rows])
        return (
            all_rows.alias("own")
            .join(keys.alias("later"), expr(supersedes_condition(keys)), "left_anti")
            .drop(VERSION)
        )

    def mark_compacted(self, through: int) -> None:
        (self.folder / f"{_COMPACTED_THROUGH}={through}").touch()

    def obsolete(self) -> list[str]:
        """Return the directories of compacted versions, which are no longer read."""
        compacted = self.compacted()
        entries = (
            (dataset, v)
            for dataset in (ROWS, KEYS)
            for v in _list_partition_values(self.folder / dataset, VERSION)
        )
        return [str(self._part(dataset, v)) for dataset, v in entries if v <= compacted]

    def _part(self, dataset: str, version: int) -> Location:
        return self.folder / f"{dataset}/{VERSION}={version}"


def supersedes_condition(keys: DataFrame) -> str:
    """Build a null-safe SQL join condition matching an `own` row to a `later` key from a newer version."""
    key_conditions = (
        f"own.{quoted(key)} <=> later.{quoted(key)}"
        for key in keys.columns
        if key != VERSION
    )
    return " AND ".join([*key_conditions, f"own.{VERSION} < later.{VERSION}"])


def _list_partition_values(folder: Location, column: str) -> list[int]:
    return sorted(
        int(entry.partition("=")[2])
        for entry in folder.entries()
        if entry.startswith(f"{column}=")
    )
