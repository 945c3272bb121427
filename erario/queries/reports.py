"""Queries that parse and audit the PDF revenue reports."""

from pyspark.sql import DataFrame, SparkSession

from erario.model import LANDED_FILES, REVENUE_AMOUNTS, REVENUE_LABELS
from erario.operators import report_pages
from erario.plans import revenue
from erario.queries.inputs import read_report_pages, table
from erario.warehouse import Warehouse


def report_body_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the table lines from each page, excluding the header and footer."""
    return report_pages.report_body_lines(read_report_pages(spark, data_dir))


def assemble_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's wrapped lines into complete records and return them with any unparsed remainder."""
    return report_pages.assemble_records(report_body_lines(spark, data_dir)).drop(
        "has_header", "body"
    )


def fill_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parsed record, including totals and duplicates, with its page, position and category."""
    records = report_pages.parse_page_records(read_report_pages(spark, data_dir))
    return records.select(
        "file_id", "page_no", "record_no", *REVENUE_LABELS, *REVENUE_AMOUNTS
    )


def extract_revenue_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category and sub-item lines of every report and save them as CSV."""
    pages = read_report_pages(spark, data_dir)
    files = table(spark, data_dir, LANDED_FILES)
    return revenue.extract_revenue_reports(pages, files, Warehouse.scratch(spark).root)


def report_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parsing coverage: how much of each page's table was detected, assembled or dropped."""
    return report_pages.report_page_audit(read_report_pages(spark, data_dir))


def check_report_footing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's extracted lines with its printed total."""
    return report_pages.check_report_footing(read_report_pages(spark, data_dir))
