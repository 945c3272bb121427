"""Reconcile the raw store against fresh downloads and write the reconciliation reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from erario.model import DIFFERENCE_THRESHOLD, STAGES
from erario.operators import reconcile
from erario.operators.history import restatement_history
from erario.operators.report_pages import PAGE_SCHEMA
from erario.plans.reports import save_report
from erario.session import cached, run_concurrently
from erario.sources.csv_pieces import CHUNK_BYTES
from erario.warehouse import Warehouse

RESTATEMENTS = "historico_de_valores"

# The names of the four reports.
EXPENSE_REPORT = "D_despesas_reconcile"
LINEAGE_REPORT = "D_columns_used"
REVENUE_REPORT = "R_receita_reconcile"
SUMMARY = "SUMMARY"


def reconcile_snapshots(
    files: DataFrame,
    municipalities: DataFrame,
    output_dir: str,
    years: Sequence[int],
    stages: Sequence[str] = STAGES,
    pages: DataFrame | None = None,
    threshold: Decimal = DIFFERENCE_THRESHOLD,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write the reports to `output_dir` and return the count of differences of at least `threshold` per municipality.

    Revenue is reconciled only if report `pages` are provided. Otherwise an empty revenue report is written, so the
    summary always matches the saved reports. Missing or unreadable files are flagged in `status` and do not fail the
    job.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"Unknown stage {unknown_stages.pop()!r}; choose among {', '.join(STAGES)}"
        )

    def write_expense_report() -> DataFrame:
        comparison = reconcile.reconcile_expenses(
            municipalities, control_totals, years, stages
        )
        return save_report(comparison, f"{output_dir}/{EXPENSE_REPORT}")

    def write_revenue_report() -> DataFrame:
        if pages is None:
            empty_pages = files.sparkSession.createDataFrame([], PAGE_SCHEMA).limit(0)
            comparison = reconcile.reconcile_revenue(
                municipalities.limit(0), files.limit(0), empty_pages, years
            )
        else:
            comparison = reconcile.reconcile_revenue(
                municipalities, files, pages, years, chunk_bytes
            )
        return save_report(comparison, f"{output_dir}/{REVENUE_REPORT}")

    def write_lineage_report() -> DataFrame:
        matched_totals = control_totals.join(
            municipalities, "municipio_id", "left_semi"
        )
        return save_report(
            reconcile.reconcile_lineage(matched_totals),
            f"{output_dir}/{LINEAGE_REPORT}",
        )

    with cached(
        reconcile.current_control_totals(files, years, stages, chunk_bytes)
    ) as control_totals:
        expenses, revenue, _ = run_concurrently(
            files.sparkSession,
            [write_expense_report, write_revenue_report, write_lineage_report],
        )
    summary = reconcile.reconcile_summary(
        municipalities, expenses, revenue, years, threshold
    )
    return save_report(summary, f"{output_dir}/{SUMMARY}")


def save_restatement_history(
    files: DataFrame, target: Warehouse, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Rebuild and return the history table of all amounts reported by each entity."""
    history = restatement_history(files, chunk_bytes)
    target.write(RESTATEMENTS, history, year="exercicio")
    return target.read(RESTATEMENTS).select(*history.columns)
