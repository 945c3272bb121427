"""Numbered releases of the detailed KPIs, and the diff between two releases."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from erario.filesystem import Location
from erario.functions.money import difference, or_zero
from erario.model import REPORT_YEAR_KEY, REVENUE_MEASURES, STAGE_MEASURES
from erario.operators.combine import union_all
from erario.operators.kpis import execution_by_entity, revenue_by_code
from erario.plans.kpis import BY_ENTITY, REVENUE_BY_CODE
from erario.session import run_concurrently
from erario.warehouse import MissingTableError, Warehouse

CHANGES = "mudancas"

_COMPLETE_MARKER = "_PUBLISHED"

# Maps each KPI to the column that identifies a row within its year, and the measures to compare.
_KPI_COMPARISON_COLUMNS = {
    BY_ENTITY: ("entidade", STAGE_MEASURES),
    REVENUE_BY_CODE: ("codigo", REVENUE_MEASURES),
}


@dataclass(frozen=True)
class Releases:
    """Versioned KPI store. Release `n` is written to `<root>/<n>` and becomes visible and immutable once complete."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the published release numbers in ascending order. The last is the current release."""
        root_dir = Location(self.spark, self.root)
        release_dirs = filter(str.isdecimal, root_dir.entries())
        return sorted(
            int(name)
            for name in release_dirs
            if (root_dir / f"{name}/{_COMPLETE_MARKER}").exists()
        )

    def tables(self, number: int | None = None) -> Warehouse:
        """Return the tables of a release, defaulting to the current one."""
        published = [n for n in self.numbers() if number in (None, n)]
        if not published:
            raise MissingTableError(f"{self.root} has no release {number or 'yet'}")
        return Warehouse(self.spark, f"{self.root}/{published[-1]}")

    def publish(self, expenses: DataFrame, revenue: DataFrame) -> int:
        """Write the next release, with a diff against the previous one if any, and return its number.

        An interrupted release is not visible to readers and is overwritten by the next publish.
        """
        published = self.numbers()
        number = max(published, default=0) + 1
        release = Warehouse(self.spark, f"{self.root}/{number}")

        def write_kpi(
            name: str, compute_kpi: Callable[[DataFrame], DataFrame], fact: DataFrame
        ) -> None:
            release.write(name, compute_kpi(fact), year="ano")

        kpi_specs = (BY_ENTITY, execution_by_entity, expenses), (
            REVENUE_BY_CODE,
            revenue_by_code,
            revenue,
        )
        run_concurrently(self.spark, (partial(write_kpi, *spec) for spec in kpi_specs))
        if published:
            release.write(CHANGES, changed_figures(self.tables(), release))
        (Location(self.spark, release.root) / _COMPLETE_MARKER).touch()
        return number

    def compare(self, old: int, new: int) -> DataFrame:
        return changed_figures(self.tables(old), self.tables(new))


def changed_figures(old: Warehouse, new: Warehouse) -> DataFrame:
    """Return the KPI values added, removed or changed between two releases, using an exact, null-safe comparison."""

    def unpivot_kpi(release: Warehouse, kpi: str) -> DataFrame:
        key_column, measures = _KPI_COMPARISON_COLUMNS[kpi]
        rows = release.read(kpi).unpivot(
            [*REPORT_YEAR_KEY, col(key_column).alias("chave")],
            list(measures),
            "medida",
            "valor",
        )
        return rows.withColumns({"kpi": lit(kpi), "is_new": lit(release is new)})

    group_keys = ["kpi", *REPORT_YEAR_KEY, "chave", "medida"]
    grouped = union_all(
        unpivot_kpi(release, kpi)
        for release in (old, new)
        for kpi in _KPI_COMPARISON_COLUMNS
    ).groupBy(*group_keys)
    comparison = grouped.agg(
        expr(
            "CASE WHEN every(is_new) THEN 'added' WHEN some(is_new) THEN 'changed' ELSE 'removed' END AS mudanca"
        ),
        expr("max(valor) FILTER (WHERE NOT is_new) AS anterior"),
        expr("max(valor) FILTER (WHERE is_new) AS atual"),
    )
    changes = comparison.filter("mudanca != 'changed' OR NOT anterior <=> atual")
    return changes.withColumn(
        "diferenca", difference(or_zero("atual"), or_zero("anterior"))
    )
