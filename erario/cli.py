"""Run one job from the command line: `python -m erario <job> --help` lists its options."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from erario import model
from erario.functions.columns import nested_literal
from erario.functions.years import parse_years
from erario.operators.combine import union_all
from erario.operators.facts import COMMITTED_BASES
from erario.operators.kpis import year_spine
from erario.plans import (
    end_to_end,
    facts,
    kpis,
    landing,
    loading,
    quality,
    reconcile,
    revenue,
)
from erario.plans.cleaning import clean_staging
from erario.plans.fact_versions import VERSIONED_FACTS, FactVersions
from erario.plans.findings import track_quality_findings
from erario.plans.fresh_downloads import apply_fresh_downloads
from erario.plans.inventory import inventory_raw_tree
from erario.plans.new_files import load_new_files
from erario.plans.pending_work import plan_pending_work
from erario.plans.recovery import recover_revenue_years
from erario.plans.releases import CHANGES, Releases
from erario.queries import all_queries
from erario.session import build_session
from erario.sinks import keyed
from erario.sinks.trees import write_folder_tree
from erario.sources.csv_files import SEPARATORS
from erario.sources.csv_pieces import CHUNK_BYTES
from erario.sources.landing import build_file_manifest
from erario.sources.stored_tables import StoredTables
from erario.streaming import files as file_streams
from erario.streaming.runner import read_file_stream, read_stream
from erario.streaming.totals import stream_execution_totals
from erario.warehouse import Warehouse

FILE_STREAMS = {
    "file-ingest": file_streams.stream_file_ingest,
    "snapshot-upsert": file_streams.stream_snapshot_upsert,
    "reconcile-alerts": file_streams.stream_reconcile_alerts,
    "download-health": file_streams.stream_download_health,
}


def moment(text: str) -> datetime:
    """An ISO date or time, in UTC unless it names a zone."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def parameter(text: str) -> tuple[str, object]:
    """`name=text` for a text taken as it stands, or `name:=json` for a number, null or list."""
    name, value = text.split("=", 1)
    return (
        (name.removesuffix(":"), json.loads(value, parse_float=Decimal))
        if name.endswith(":")
        else (name, value)
    )


OPTIONS = {
    "--output": {
        "required": True,
        "help": "folder for the tables and reports that the job writes",
    },
    "--tables": {"help": "folder of input tables (default: the output folder)"},
    "--database": {"help": "catalog database in which to register the output tables"},
    "--raw-folder": {"help": "read this folder tree instead of the table landed_files"},
    "--municipality": {
        "type": int,
        "help": "owner of the raw folder, unless it has <municipio_id>/<side>/ folders",
    },
    "--inputs": {
        "nargs": "+",
        "default": ["."],
        "help": "files, folders or patterns within each raw folder",
    },
    "--exclude": {
        "nargs": "*",
        "default": loading.UNIFIED_EXCLUDED_FOLDERS,
        "help": "folder names to leave out",
    },
    "--table": {
        "default": loading.UNIFIED_STAGING,
        "help": "name of the staging table",
    },
    "--sep": {
        "choices": SEPARATORS,
        "help": "separator of all files (default: found per file)",
    },
    "--piece-bytes": {
        "type": int,
        "default": CHUNK_BYTES,
        "help": "share larger files of a raw folder among tasks",
    },
    "--dot-decimal": {"action": "store_true", "help": "rewrite 1.234,56 as 1234.56"},
    "--layout": {"choices": ["by-year", "concatenated"], "default": "by-year"},
    "--brazilian": {
        "action": "store_true",
        "help": "write semicolons, decimal commas and a byte order mark",
    },
    "--years": {"type": parse_years, "help": "2024, 2018,2020 or 2018-2025"},
    "--append": {
        "action": "store_true",
        "help": "add to the typed table instead of recreating it",
    },
    "--from-reports": {
        "action": "store_true",
        "help": "take the lines from report_pages instead of CSV files",
    },
    "--committed-basis": {"choices": list(COMMITTED_BASES), "default": "net"},
    "--only": {
        "nargs": "+",
        "type": int,
        "metavar": "MUNICIPIO_ID",
        "help": "leave other municipalities alone",
    },
    "--since": {
        "type": moment,
        "help": "also take all rows loaded at or after this time",
    },
    "--difference-threshold": {"type": Decimal, "default": model.DIFFERENCE_THRESHOLD},
    "--change-threshold": {"type": Decimal, "default": model.CHANGE_THRESHOLD},
    "--stages": {"nargs": "+", "choices": model.STAGES, "default": model.STAGES},
    "--include-revenue": {
        "action": "store_true",
        "help": "also compare revenue, using the table report_pages",
    },
    "--deductions": {"choices": ["add", "subtract"], "default": "add"},
    "--releases": {
        "nargs": 2,
        "type": int,
        "metavar": ("OLD", "NEW"),
        "help": "numbers of two releases",
    },
    "--closing": {
        "type": moment,
        "help": "know only the rows loaded before this time (default: all)",
    },
    "--version": {"type": int, "help": "number of a version of the facts"},
    "--versions": {
        "nargs": 2,
        "type": int,
        "metavar": ("OLD", "NEW"),
        "help": "numbers of two versions",
    },
    "--tree": {"help": "new folder to write the files to"},
    "--run": {"type": int, "help": "number of this run, from 1"},
    "--sql": {
        "help": "a query, with :name for a value and IDENTIFIER(:name) for a table or column"
    },
    "--set": {
        "type": parameter,
        "nargs": "*",
        "default": [],
        "help": "parameters, as name=text or name:=json",
    },
    "--result": {
        "default": "resultado",
        "help": "name of the table to save the result as",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "stream": {"choices": [*FILE_STREAMS, "execution-totals"]},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}
COMMON_OPTIONS = ("--output", "--tables", "--database")
FILE_OPTIONS = ("--raw-folder", "--municipality")


@dataclass
class Run:
    """The inputs and the output that the command line names."""

    spark: SparkSession
    args: Namespace
    passed: bool = True

    @cached_property
    def source(self) -> Warehouse:
        return Warehouse(self.spark, self.args.tables or self.args.output)

    @cached_property
    def target(self) -> Warehouse:
        return Warehouse(self.spark, self.args.output, self.args.database or "default")

    @cached_property
    def files(self) -> DataFrame:
        return self._files()

    def stored_files(self, **selection: Sequence[str]) -> DataFrame:
        """For jobs that read only stored files: the other folders of a tree are not even listed."""
        return self._files(side=model.RAW, **selection)

    def _files(self, **selection) -> DataFrame:
        if self.args.raw_folder is None:
            return self.source.read(model.LANDED_FILES)
        return landing.open_folder_tree(
            self.target, self.args.raw_folder, self.args.municipality, **selection
        )

    @cached_property
    def facts(self) -> list[DataFrame]:
        return list(self.source.read_all(*model.FACTS).values())

    def municipalities(self, *data: DataFrame) -> DataFrame:
        """The register if there is one, else whoever occurs in the data."""
        if self.source.exists(model.MUNICIPALITIES):
            return self.source.read(model.MUNICIPALITIES)
        return union_all(table.select("municipio_id") for table in data).distinct()


PARSER = ArgumentParser(prog="erario", description=__doc__)
_SUBPARSERS = PARSER.add_subparsers(required=True, metavar="job")


def job(
    *options: str, required: Sequence[str] = ()
) -> Callable[[Callable[[Run], None]], Callable[[Run], None]]:
    """Make a function a subcommand, named after it, that takes these options."""

    def add(function: Callable[[Run], None]) -> Callable[[Run], None]:
        name = function.__name__.replace("_", "-")
        parser = _SUBPARSERS.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for option in (*COMMON_OPTIONS, *options):
            parser.add_argument(option, **OPTIONS[option])
        for option in required:
            parser.add_argument(option, required=True, **OPTIONS[option])
        parser.set_defaults(job=function)
        return function

    return add


@job(*FILE_OPTIONS)
def land(run: Run) -> None:
    """Store downloads as UTF-8 and set error pages aside."""
    landing.land_downloads(run.files, run.target)


@job(required=["--tree"])
def export_tree(run: Run) -> None:
    """Write the landed files as a folder tree, and what became of each to the table `arquivos_exportados`."""
    run.target.write(
        "arquivos_exportados",
        write_folder_tree(run.source.read(model.LANDED_FILES), run.args.tree),
    )


@job(*FILE_OPTIONS)
def inventory(run: Run) -> None:
    """List every file, report the empty ones, and total files and bytes by folder."""
    inventory_raw_tree(run.files, run.target)


@job(*FILE_OPTIONS, "--inputs", "--exclude")
def manifest(run: Run) -> None:
    """List the files that load-unified would read, in the table `manifest`."""
    selection = {"inputs": run.args.inputs, "exclude": run.args.exclude}
    run.target.write(
        "manifest", build_file_manifest(run.stored_files(**selection), **selection)
    )


@job(*FILE_OPTIONS, "--inputs", "--exclude", "--table", "--sep", "--piece-bytes")
def load_unified(run: Run) -> None:
    """Load exports into one staging table, skipping rows that it already has."""
    args = run.args
    files = run.stored_files(inputs=args.inputs, exclude=args.exclude)
    loading.load_unified_staging(
        files,
        run.target,
        args.table,
        args.inputs,
        args.exclude,
        args.sep,
        args.piece_bytes,
    )


@job(*FILE_OPTIONS, "--dot-decimal", "--piece-bytes")
def load_routed(run: Run) -> None:
    """Load exports into one staging table per kind, quarantining broken files."""
    loading.load_routed_staging(
        run.stored_files(), run.target, run.args.dot_decimal, run.args.piece_bytes
    )


@job(*FILE_OPTIONS, "--piece-bytes")
def load_new(run: Run) -> None:
    """Like load-routed, but skip the rows that staging already has, and add the run to a ledger."""
    load_new_files(run.stored_files(), run.target, run.args.piece_bytes)


@job(*FILE_OPTIONS, "--piece-bytes")
def load_verbatim(run: Run) -> None:
    """Load expense exports with all their rows and one column per header."""
    loading.evolve_staging_schema(run.stored_files(), run.target, run.args.piece_bytes)


@job(*FILE_OPTIONS, "--piece-bytes")
def apply_downloads(run: Run) -> None:
    """Stage the stored expense exports, with a sound download in place of each one that it changes."""
    apply_fresh_downloads(run.files, run.target, run.args.piece_bytes)


@job()
def clean(run: Run) -> None:
    """Turn text staging into typed tables, and set totals, reloads and unreadable rows aside."""
    clean_staging(run.source.read_all(*model.STAGING_TABLES), run.target)


@job(*FILE_OPTIONS)
def decode_reports(run: Run) -> None:
    """Write the page texts of all PDFs to the table report_pages. Needs the package pypdf."""
    revenue.decode_report_pdfs(run.files, run.target)


@job(*FILE_OPTIONS, "--layout", "--brazilian")
def extract_reports(run: Run) -> None:
    """Turn the pages of revenue reports into CSV lines."""
    pages = run.source.read(model.REPORT_PAGES)
    by_year = run.args.layout == "by-year"
    revenue.extract_revenue_reports(
        pages, run.files, run.args.output, by_year, run.args.brazilian
    )


@job(*FILE_OPTIONS, "--append", "--from-reports", required=["--years"])
def revenue_model(run: Run) -> None:
    """Load revenue files into a typed table and publish its views."""
    years = run.args.years
    recreate = not run.args.append
    if run.args.from_reports:
        revenue.build_model_from_reports(
            run.source.read(model.REPORT_PAGES), run.files, run.target, years, recreate
        )
    else:
        revenue.build_revenue_model(run.files, run.target, years, recreate)


@job("--committed-basis", "--only", required=["--years"])
def backfill(run: Run) -> None:
    """Rebuild some years of both facts from staging, for all municipalities or only some."""
    args = run.args
    if args.only is None:
        facts.backfill_years(run.source, run.target, args.years, args.committed_basis)
    else:
        listed = run.spark.range(1).select(
            explode(nested_literal(args.only, "array<long>")).alias("municipio_id")
        )
        chosen = dict.fromkeys(model.FACTS, year_spine(listed, args.years, "exercicio"))
        facts.restate_years(run.source, run.target, chosen, args.committed_basis)


@job("--years", "--difference-threshold")
def restate_stale(run: Run) -> None:
    """Rebuild the municipality-years of each fact that disagree with staging."""
    facts.restate_stale_years(
        run.source, run.target, run.args.years, run.args.difference_threshold
    )


@job("--since", "--committed-basis")
def refresh(run: Run) -> None:
    """Rebuild the municipality-years of the expense fact that got new rows."""
    facts.refresh_changed_years(
        run.source, run.target, run.args.since, run.args.committed_basis
    )


@job()
def compact(run: Run) -> None:
    """Write the merges of all tables but the dated facts into their years; print the folders that are now obsolete."""
    for table in sorted(set(run.target.tables()) - set(VERSIONED_FACTS.values())):
        keyed.compact(run.target, table)
        for folder in run.target.versions(table).obsolete():
            print(folder)


@job("--closing", "--committed-basis")
def add_version(run: Run) -> None:
    """Add a version of both facts, restating only the municipality-years that got new or late rows."""
    FactVersions(run.target).add(run.source, run.args.closing, run.args.committed_basis)


@job("--version")
def read_version(run: Run) -> None:
    """Save one of the versions in --tables, by default the last, as the tables `<fact>_v<number>`."""
    versions = FactVersions(run.source)
    for name, rows in versions.read(run.args.version).items():
        run.target.write(
            f"{name}_v{run.args.version or versions.readable()[-1]}", rows, "exercicio"
        )


@job(required=["--versions"])
def compare_versions(run: Run) -> None:
    """Save the yearly totals that differ between two of the versions in --tables as the table `retificacoes`."""
    run.target.write(
        "retificacoes", FactVersions(run.source).changes(*run.args.versions)
    )


@job(required=["--version"])
def discard_versions(run: Run) -> None:
    """Give up the versions of the facts before the given one; print the folders that are now obsolete."""
    for folder in FactVersions(run.target).discard_before(run.args.version):
        print(folder)


@job(*FILE_OPTIONS, "--piece-bytes", "--difference-threshold", required=["--years"])
def plan_work(run: Run) -> None:
    """List what must be downloaded, loaded or rebuilt."""
    args, files = run.args, run.stored_files()
    municipalities = run.municipalities(files, *run.facts)
    threshold = args.difference_threshold
    plan_pending_work(
        files,
        run.source,
        municipalities,
        args.output,
        args.years,
        threshold,
        args.piece_bytes,
    )


@job(*FILE_OPTIONS, required=["--years"])
def recover_revenue(run: Run) -> None:
    """Fill the years that the revenue fact in the output folder lacks from reports that add up."""
    pages = run.source.read(model.REPORT_PAGES)
    recover_revenue_years(
        pages, run.files, run.municipalities(run.files), run.target, run.args.years
    )


@job("--years", "--difference-threshold", "--change-threshold")
def check(run: Run) -> None:
    """Save the findings of the quality rules; exit with 1 if a blocking rule has any."""
    args = run.args
    municipalities = run.municipalities(*run.facts)
    thresholds = args.difference_threshold, args.change_threshold
    summary = quality.run_quality_checks(
        run.source, municipalities, args.output, args.years, *thresholds
    )
    run.passed = quality.passes(summary)


@job("--years", "--difference-threshold", "--change-threshold", required=["--run"])
def track_findings(run: Run) -> None:
    """Record a run of the quality rules in the register; exit with 1 if a blocking rule has a new finding."""
    args = run.args
    tables = run.source.read_all(*model.FACTS, *model.STAGING_TABLES)
    limits = args.years, args.difference_threshold, args.change_threshold
    compared = track_quality_findings(
        tables, run.municipalities(*run.facts), run.target, args.run, *limits
    )
    run.passed = compared.filter("regressao").isEmpty()


@job(
    *FILE_OPTIONS,
    "--piece-bytes",
    "--stages",
    "--include-revenue",
    "--difference-threshold",
    required=["--years"],
)
def compare(run: Run) -> None:
    """Reconcile stored exports with fresh downloads."""
    args = run.args
    pages = run.source.read(model.REPORT_PAGES) if args.include_revenue else None
    options = args.stages, pages, args.difference_threshold, args.piece_bytes
    reconcile.reconcile_snapshots(
        run.files, run.municipalities(run.files), args.output, args.years, *options
    )


@job(*FILE_OPTIONS, "--piece-bytes")
def history(run: Run) -> None:
    """Save every amount that each entity has reported over time."""
    reconcile.save_restatement_history(run.files, run.target, run.args.piece_bytes)


@job("--years", "--deductions")
def export_kpis(run: Run) -> None:
    """Publish the yearly indicators, for all years in the facts unless some are given."""
    kpis.export_kpis(
        *run.facts,
        run.municipalities(*run.facts),
        run.args.output,
        run.args.years,
        run.args.deductions,
    )


@job()
def release(run: Run) -> None:
    """Publish spending by entity and revenue by code as the next numbered release, with what changed."""
    Releases(run.spark, run.args.output).publish(*run.facts)


@job(required=["--releases"])
def compare_releases(run: Run) -> None:
    """Save the figures that differ between two of the releases in --tables as the table `mudancas`."""
    run.target.write(
        CHANGES, Releases(run.spark, run.source.root).compare(*run.args.releases)
    )


@job(*FILE_OPTIONS, "--piece-bytes", required=["--years"])
def run_all(run: Run) -> None:
    """Go from raw files to published indicators; exit with 1 if a blocking rule has findings."""
    municipalities = run.municipalities(run.files)
    flow = end_to_end.raw_files_to_kpis(
        run.files, municipalities, run.target, run.args.years, run.args.piece_bytes
    )
    run.passed = quality.passes(flow.quality)


@job("stream", "--every")
def stream(run: Run) -> None:
    """Run a streaming job from where it last stopped."""
    if start := FILE_STREAMS.get(run.args.stream):
        start(
            read_file_stream(run.source), run.target, run.args.every
        ).awaitTermination()
    else:
        staging = {
            name: read_stream(run.source, name)
            for name in model.EXPENSE_STAGING.values()
        }
        stream_execution_totals(staging, run.target, run.args.every).awaitTermination()


@job("query")
def query(run: Run) -> None:
    """Save the result of a ready-made query as a table of the same name."""
    run.target.write(
        run.args.query, all_queries()[run.args.query](run.spark, run.source.root)
    )


@job("--set", "--result", required=["--sql"])
def sql(run: Run) -> None:
    """Save the result of a parameterised query over the tables."""
    run.target.write(
        run.args.result,
        StoredTables(run.source).query(run.args.sql, dict(run.args.set)),
    )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the job that the arguments name and return the exit status."""
    args = PARSER.parse_args(arguments)
    run = Run(build_session(), args)
    args.job(run)
    for table in run.target.tables() if args.database else ():
        run.target.register(table)
    return 0 if run.passed else 1
