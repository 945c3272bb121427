"""Tests for tracking data quality findings across runs, and for the pending work lists."""

from datetime import timedelta
from decimal import Decimal

import pytest

from erario import Warehouse
from erario.cli import main
from erario.model import FACTS, MUNICIPALITIES, STAGING_TABLES
from erario.operators.quality import CondensedFact, check_stage_order
from erario.plans import findings
from erario.plans.pending_work import WORK_LISTS
from erario.queries import quality as queries
from tests import example
from tests.support import NEW_YEAR, make_df, rows_of


def record(target: Warehouse, run_id: int, *entities: str | None) -> list[tuple]:
    schema = "municipio_id long, entidade string, valor decimal(9,2)"
    findings_df = make_df(
        target.spark, schema, *((1, entity, Decimal(run_id)) for entity in entities)
    )
    return rows_of(findings.record_findings({"R1": findings_df}, target, run_id))


def register(target: Warehouse) -> list[tuple]:
    return rows_of(
        target.read(findings.REGISTER).select(
            "achado", "primeira_execucao", "ultima_execucao", "aberto"
        )
    )


def test_tracks_resolved_persisting_and_reopened_findings(
    spark, warehouse, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    assert record(warehouse, 1, "back", "gone", "stays", "stays", None) == [
        (1, "R1", 0, 0, 4, True)
    ]
    assert record(warehouse, 2, "gone", "stays") == [(1, "R1", 2, 2, 0, False)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "write", interrupt)
        record(warehouse, 3, "never recorded")
    for _ in range(2):
        assert record(warehouse, 3, "back", "stays", "") == [(1, "R1", 1, 1, 2, True)]
        assert record(warehouse, 2) == [(1, "R1", 2, 2, 0, False)]
        assert register(warehouse) == [
            ('{"entidade":""}', 3, 3, True),
            ('{"entidade":"back"}', 1, 3, True),
            ('{"entidade":"gone"}', 1, 2, False),
            ('{"entidade":"stays"}', 1, 3, True),
            ("{}", 1, 1, False),
        ]
    report_df = spark.read.csv(
        f"{warehouse.root}/{findings.REPORT_FOLDER}/execucao=2", header=True, escape='"'
    )
    assert rows_of(report_df.select("achado", "mudanca")) == [
        ('{"entidade":"back"}', "resolvida"),
        ("{}", "resolvida"),
    ]
    with pytest.raises(ValueError, match="cannot follow"):
        record(warehouse, 5)


def test_change_summary_shuffles_once_and_prunes_finding_column(warehouse):
    record(warehouse, 1, "gone", None)
    assert record(warehouse, 2) == [(1, "R1", 2, 0, 0, False)]
    assert record(warehouse, 3) == []
    plan = (
        findings.summarize_finding_changes(warehouse, 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "achado#" not in plan


def test_runs_before_and_after_backfill_do_not_rescan_staging(
    spark, data_root, monkeypatch
):
    files_by_run = {}

    def capture_input_files(findings_by_rule, _, run):
        files_by_run[run] = " ".join(
            file for df in findings_by_rule.values() for file in df.inputFiles()
        )

    monkeypatch.setattr(findings, "record_findings", capture_input_files)
    queries.track_quality_findings(spark, str(data_root / "sf0.001"))
    assert list(files_by_run) == [1, 2] and all(
        MUNICIPALITIES in files for files in files_by_run.values()
    )
    assert not any(
        table in files for files in files_by_run.values() for table in STAGING_TABLES
    )


def test_findings_are_deduplicated_at_microsecond_precision(spark, warehouse):
    rows = (
        (1, NEW_YEAR + timedelta(microseconds=offset), offset) for offset in (0, 1, 1)
    )
    findings_df = make_df(
        spark, "municipio_id long, dt_extracao timestamp, qtd long", *rows
    )
    assert rows_of(findings.record_findings({"R7": findings_df}, warehouse, 1)) == [
        (1, "R7", 0, 0, 2, False)
    ]


def test_condensed_fact_restores_all_duplicates_of_invalid_rows(spark):
    amount_exprs = (
        "1.0 AS valor_empenhado",
        "1.0 AS valor_liquidado",
        "if(id < 9000, 2.0, 1.0) AS valor_pago",
    )
    fact_df = spark.range(10_000, numPartitions=2).selectExpr(
        "1 AS municipio_id", "2024 AS exercicio", *amount_exprs
    )
    condensed = CondensedFact.of_expenses(fact_df)
    assert rows_of(condensed.rows.select("copies")) == [(1000,), (4000,), (5000,)]
    assert check_stage_order(condensed.suspects()).count() == 9000
    assert condensed.amounts().groupBy().sum("valor_pago").first()[0] == 19_000


def test_work_lists_are_overwritten_even_by_empty_results(spark, warehouse, tmp_path):
    def run_job(job: str) -> None:
        main(
            [
                job,
                "--raw-folder",
                str(tmp_path),
                "--municipality",
                "1",
                "--years",
                "2024",
                "--output",
                warehouse.root,
            ]
        )

    def generate_work_lists() -> list[list[tuple]]:
        run_job("plan-work")
        reports = (
            spark.read.csv(f"{warehouse.root}/{name}", header=True)
            for name in WORK_LISTS.values()
        )
        return [rows_of(report_df.select("fonte")) for report_df in reports]

    example.write_tree(
        tmp_path, example.FILES | {example.REVENUE_PATH: example.ERROR_PAGE.encode()}
    )
    run_job("run-all")
    assert generate_work_lists() == [[("receitas",)], [], []]
    example.write_tree(tmp_path, {example.REVENUE_PATH: example.REVENUE_CSV.encode()})
    assert generate_work_lists() == [[], [("receitas",)], []]
