"""Queries that reconcile snapshots of the same export."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import LANDED_FILES, MUNICIPALITIES, REPORTING_YEARS
from erario.operators import history, reconcile
from erario.plans import reconcile as reconcile_plans
from erario.queries.inputs import read_landed_files, read_report_pages, table
from erario.warehouse import Warehouse


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot for each source, stage and reporting year."""
    return reconcile.latest_snapshot(
        table(spark, data_dir, LANDED_FILES), REPORTING_YEARS
    )


def stage_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control total of each expense export and the inputs used to compute it."""
    return reconcile.stage_control_totals(read_landed_files(spark, data_dir))


def reconcile_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and downloaded control totals by stage and reporting year."""
    control_totals = reconcile.current_control_totals(
        read_landed_files(spark, data_dir), REPORTING_YEARS
    )
    return reconcile.reconcile_expenses(
        table(spark, data_dir, MUNICIPALITIES), control_totals, REPORTING_YEARS
    )


def reconcile_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source files and columns used in each expense reconciliation."""
    control_totals = reconcile.current_control_totals(
        read_landed_files(spark, data_dir), REPORTING_YEARS
    )
    return reconcile.reconcile_lineage(control_totals)


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored revenue files with downloaded reports by reporting year."""
    files = read_landed_files(spark, data_dir)
    pages = read_report_pages(spark, data_dir)
    return reconcile.reconcile_revenue(
        table(spark, data_dir, MUNICIPALITIES), files, pages, REPORTING_YEARS
    )


def reconcile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile expenses and revenue, write the reports, and return the material differences per municipality."""
    return reconcile_plans.reconcile_snapshots(
        read_landed_files(spark, data_dir),
        table(spark, data_dir, MUNICIPALITIES),
        Warehouse.scratch(spark).root,
        REPORTING_YEARS,
        pages=read_report_pages(spark, data_dir),
    )


def snapshot_entity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities added, removed or restated in a new download."""
    return reconcile.snapshot_entity_changes(
        read_landed_files(spark, data_dir), REPORTING_YEARS
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of reported amounts per entity and year, with their validity periods."""
    return reconcile_plans.save_restatement_history(
        read_landed_files(spark, data_dir), Warehouse.scratch(spark)
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downloads in which a portal's export layout changed."""
    return history.header_drift(read_landed_files(spark, data_dir))
