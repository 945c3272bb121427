"""Point-in-time versions of the expense and revenue fact tables as of each closing date.

A version stores only the municipality-years it restates. It is committed by its log entry, which is written after both
fact tables, so an interrupted version is never read and can be retried.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, zeroifnull

from erario.functions.money import difference, or_zero, sum_columns
from erario.model import (
    EXPENSE_FACT,
    EXPENSE_MEASURES,
    FACTS,
    FISCAL_YEAR_KEY,
    REVENUE_FACT,
    REVENUE_MEASURES,
    REVENUE_STAGING,
    STAGING_TABLES,
)
from erario.operators.cleaning import distinct_years
from erario.operators.combine import semi_join_keys, union_all
from erario.operators.facts import changed_fiscal_years
from erario.operators.staged import Tables, revenue_details
from erario.plans.facts import fact_table, rebuilt_expenses, rebuilt_revenue
from erario.session import checkpoint, run_concurrently
from erario.sinks.keyed import compact
from erario.sources.arrivals import NewFileTracker
from erario.warehouse import MissingTableError, Warehouse

VERSIONED_FACTS = {fact: f"{fact}_por_versao" for fact in FACTS}
VERSION_LOG = "log_versoes"
VERSION_FILES = "arquivos_das_versoes"
DISCARD_LOG = "log_descartes"

# The version that last built or restated a row's municipality-year.
VALID_FROM = "desde"

_EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True)
class FactVersions:
    """Manage the numbered versions of both fact tables in a warehouse."""

    target: Warehouse

    def readable(self) -> list[int]:
        """Return the committed versions that have not been discarded, in ascending order."""
        min_version = max(self.target.loads(DISCARD_LOG), default=1)
        return [
            version
            for version in self.target.loads(VERSION_LOG)
            if version >= min_version
        ]

    def closing(self, version: int) -> datetime:
        """Return the version's closing time, the exclusive cutoff for the staged rows it includes."""
        (micros,) = (
            self.target.read_loads(VERSION_LOG, [version])
            .select(unix_micros("fechamento"))
            .first()
        )
        return _EPOCH + timedelta(microseconds=micros)

    def add(
        self,
        staging: Warehouse,
        closing: datetime | None = None,
        committed_basis: str = "net",
    ) -> int:
        """Create a version from the rows loaded before `closing` (all rows by default) and return its number.

        In each fact table, municipality-years with new detail rows are rebuilt from all their rows before the cutoff.
        A row is new if it was loaded since the previous closing, or arrived in staging after the previous version was
        created. `closing` must not be earlier than the previous closing.
        """
        tables = staging.read_all(*STAGING_TABLES)
        versions = self.target.loads(VERSION_LOG)
        version = len(versions) + 1
        prev_closing = self.closing(versions[-1]) if versions else None
        closing = (
            max(_after_last_load(tables), prev_closing or _EPOCH)
            if closing is None
            else closing.astimezone(UTC)
        )
        if prev_closing is not None and closing < prev_closing:
            raise ValueError(
                f"Version {versions[-1]} closed at {prev_closing}, which is after {closing}"
            )
        file_tracker = NewFileTracker(
            tables,
            self.target.read_loads(VERSION_FILES, versions) if versions else None,
        )
        loaded_at = col("dt_extracao")

        def select_new_rows(df: DataFrame) -> DataFrame:
            candidates = (
                [df]
                if prev_closing is None
                else [df.filter(loaded_at >= prev_closing), file_tracker.rows_of(df)]
            )
            return union_all(candidates).filter(loaded_at < closing)

        snapshot = {name: df.filter(loaded_at < closing) for name, df in tables.items()}
        new_rows = {name: select_new_rows(df) for name, df in tables.items()}
        restatements = (
            partial(self._restate, fact, version, snapshot, new_rows, committed_basis)
            for fact in FACTS
        )
        write_manifest = partial(
            self.target.write_load, VERSION_FILES, version, file_tracker.files
        )
        run_concurrently(self.target.spark, [*restatements, write_manifest])
        self._log(VERSION_LOG, version, fechamento=closing)
        return version

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """Read both fact tables, including `desde`, as of a version (the latest by default). Staging is not needed."""
        version = self._checked(version)
        return {
            fact: fact_table(self.target, name).current(version)
            for fact, name in VERSIONED_FACTS.items()
        }

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Return the yearly totals that differ between a version and a later one, aggregating only restated years."""
        if old_version >= new_version:
            raise ValueError(
                f"Version {new_version} is not later than version {old_version}"
            )
        old_facts = self.read(old_version)
        new_facts = self.read(new_version)

        def unpivot_versions(fact: str, measures: Sequence[str]) -> Iterator[DataFrame]:
            restated = new_facts[fact].filter(col(VALID_FROM) > old_version)
            replaced = semi_join_keys(
                old_facts[fact], restated.select(*FISCAL_YEAR_KEY).distinct()
            )
            for value_column, df in (("antes", replaced), ("depois", restated)):
                yield df.unpivot(
                    FISCAL_YEAR_KEY, list(measures), "campo", value_column
                ).withColumn("tabela", lit(fact))

        amounts = union_all(
            [
                *unpivot_versions(EXPENSE_FACT, EXPENSE_MEASURES),
                *unpivot_versions(REVENUE_FACT, REVENUE_MEASURES),
            ]
        )
        totals = amounts.groupBy("tabela", *FISCAL_YEAR_KEY, "campo").agg(
            *sum_columns("antes", "depois")
        )
        return totals.filter("NOT antes <=> depois").withColumn(
            "diferenca", difference("depois", or_zero("antes"))
        )

    def discard_before(self, version: int) -> list[str]:
        """Discard versions older than `version` and compact the year partitions, dropping rows only they used.

        Returns the directories of restated rows that are now obsolete. The caller is responsible for deleting them.
        """
        self._log(DISCARD_LOG, self._checked(version), dt_descarte=datetime.now(UTC))
        compactions = (
            partial(compact, self.target, name, version)
            for name in VERSIONED_FACTS.values()
        )
        run_concurrently(self.target.spark, compactions)
        return [
            folder
            for name in VERSIONED_FACTS.values()
            for folder in self.target.versions(name).obsolete()
        ]

    def _restate(
        self,
        fact: str,
        version: int,
        snapshot: Tables,
        new_rows: Tables,
        committed_basis: str,
    ) -> None:
        table = fact_table(self.target, VERSIONED_FACTS[fact])
        affected = (
            changed_fiscal_years(new_rows)
            if fact == EXPENSE_FACT
            else revenue_details(new_rows[REVENUE_STAGING])
        )
        changed_keys = checkpoint(affected.select(*FISCAL_YEAR_KEY).distinct())
        rebuild = (
            partial(rebuilt_expenses, basis=committed_basis)
            if fact == EXPENSE_FACT
            else rebuilt_revenue
        )
        if version == 1:
            table.create(
                rebuild(snapshot, None, distinct_years(changed_keys)).withColumn(
                    VALID_FROM, lit(version)
                )
            )
        else:
            restated = rebuild(
                snapshot,
                table.current(version - 1).drop(VALID_FROM),
                distinct_years(changed_keys),
                only=changed_keys,
            )
            table.merge(restated.withColumn(VALID_FROM, lit(version)), version=version)

    def _checked(self, version: int | None) -> int:
        readable_versions = self.readable()
        if not readable_versions or version not in (None, *readable_versions):
            raise MissingTableError(
                f"{self.target.root} has no readable version {version or ''} of the facts"
            )
        return version or readable_versions[-1]

    def _log(self, log_table: str, version: int, **timestamps: datetime) -> None:
        if version not in self.target.loads(log_table):
            entry = self.target.spark.range(1).select(
                *(lit(ts).alias(name) for name, ts in timestamps.items())
            )
            self.target.write_load(log_table, version, entry)


def _after_last_load(staging: Tables) -> datetime:
    load_times = union_all(df.select("dt_extracao") for df in staging.values())
    (micros,) = load_times.agg(
        zeroifnull(unix_micros(F.max("dt_extracao")) + 1)
    ).first()
    return _EPOCH + timedelta(microseconds=micros)
