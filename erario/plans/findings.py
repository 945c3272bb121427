"""Maintain a register of data quality findings across runs.

Each run writes only its new and resolved findings to a change log, as one numbered load. The register and reports are
derived from that log, so recording a run is idempotent, even after an interruption.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    every,
    lit,
    max_by,
    some,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType, DoubleType

from erario.functions.columns import quoted
from erario.model import CHANGE_THRESHOLD, DIFFERENCE_THRESHOLD
from erario.operators.combine import union_all
from erario.operators.quality import BLOCKING_RULES
from erario.operators.staged import Tables
from erario.plans.quality import CondensedStaging, rule_findings
from erario.session import run_concurrently
from erario.sinks.reports import write_report_csv
from erario.warehouse import LOAD, Warehouse

CHANGES = "mudancas_de_achados"
REGISTER = "registro_de_achados"
REPORT_FOLDER = "achados_por_execucao"
NEW, RESOLVED = "nova", "resolvida"

# `achado` is a JSON object of a finding's key columns. Nulls are omitted, which distinguishes them from empty strings.
_FINDING_KEYS = ["municipio_id", "regra", "achado"]
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def track_quality_findings(
    tables: Tables,
    municipalities: DataFrame,
    target: Warehouse,
    run: int,
    years: Sequence[int] | None = None,
    difference_threshold: Decimal = DIFFERENCE_THRESHOLD,
    change_threshold: Decimal = CHANGE_THRESHOLD,
    condensed: CondensedStaging | None = None,
) -> DataFrame:
    """Evaluate the seven quality rules on the fact and staging `tables`, and record the findings under `run`.

    Runs over the same staging tables and years can share `condensed` to avoid rereading them. See `record_findings`.
    """
    with rule_findings(
        tables, municipalities, years, difference_threshold, change_threshold, condensed
    ) as rules:
        return record_findings(
            {rule: evaluate() for rule, evaluate in rules.items()}, target, run
        )


def record_findings(
    findings: Mapping[str, DataFrame], target: Warehouse, run: int
) -> DataFrame:
    """Compare each rule's findings with the register and update it. Runs are numbered consecutively from 1.

    A finding is keyed by its rule and all columns except amounts, ratios and counts. The register stores the first and
    last run that reported it and whether it is still open. A resolved finding that recurs counts as new. The latest run
    can be overwritten, while earlier runs are left unchanged. Returns `summarize_finding_changes` for the run.
    """
    recorded_runs = target.loads(CHANGES)
    if not 1 <= run <= len(recorded_runs) + 1:
        raise ValueError(
            f"Run {run} cannot follow the {len(recorded_runs)} runs recorded in {target.root}"
        )
    if run >= len(recorded_runs):
        key_dfs = [
            _select_finding_keys(rule, df).withColumn("now", lit(True))
            for rule, df in findings.items()
        ]
        if run > 1:
            key_dfs.append(
                _read_register_as_of(target, run - 1)
                .filter("aberto")
                .select(*_FINDING_KEYS, lit(False).alias("now"))
            )
        presence = (
            union_all(key_dfs)
            .groupBy(*_FINDING_KEYS)
            .agg(every("now").alias("only_now"), some("now").alias("now"))
        )
        change_type = when(col("now"), NEW).otherwise(RESOLVED).alias("mudanca")
        target.write_load(
            CHANGES,
            run,
            presence.filter("now = only_now").select(*_FINDING_KEYS, change_type),
        )

        changes = target.read_loads(CHANGES, [run]).drop(LOAD)
        report_path = f"{target.root}/{REPORT_FOLDER}/execucao={run}"
        save_register = partial(
            target.write, REGISTER, _read_register_as_of(target, run).drop("changed_in")
        )
        run_concurrently(
            target.spark,
            [partial(write_report_csv, changes, report_path), save_register],
        )
    return summarize_finding_changes(target, run)


def summarize_finding_changes(target: Warehouse, run: int) -> DataFrame:
    """Count a recorded run's resolved, persistent and new findings per municipality and rule.

    `regressao` flags new findings for a rule that blocks publishing.
    """
    in_run = col(LOAD) == run
    is_new = col("mudanca") == NEW
    # A finding alternates between new and resolved, so persistent = opened in earlier runs - all resolutions.
    counts = (
        count_if(in_run & ~is_new).alias("resolvidas"),
        (count_if(~in_run & is_new) - count_if(~is_new)).alias("persistentes"),
        count_if(in_run & is_new).alias("novas"),
    )
    changes = target.read_loads(CHANGES, range(1, run + 1))
    summary = (
        changes.groupBy("municipio_id", "regra")
        .agg(*counts)
        .filter("resolvidas + persistentes + novas > 0")
    )
    return summary.withColumn(
        "regressao", col("regra").isin(*BLOCKING_RULES) & (col("novas") > 0)
    )


def _select_finding_keys(rule: str, findings: DataFrame) -> DataFrame:
    measure_types = (DecimalType, DoubleType)
    column_names = (
        field.name
        for field in findings.schema
        if not isinstance(field.dataType, measure_types)
    )
    key_struct = struct(
        *map(quoted, sorted(set(column_names) - {"municipio_id", "qtd"}))
    )
    return findings.select(
        "municipio_id", lit(rule), to_json(key_struct, _JSON_TIMESTAMP_OPTIONS)
    ).toDF(*_FINDING_KEYS)


def _read_register_as_of(target: Warehouse, run: int) -> DataFrame:
    """Reconstruct the register as of `run`. `changed_in` is the last run that changed each finding's status."""
    changes = target.read_loads(CHANGES, range(1, run + 1)).groupBy(*_FINDING_KEYS)
    is_open = max_by(col("mudanca") == NEW, LOAD).alias("aberto")
    states = changes.agg(
        F.min(LOAD).alias("primeira_execucao"), F.max(LOAD).alias("changed_in"), is_open
    )
    return states.withColumn(
        "ultima_execucao", when(col("aberto"), run).otherwise(col("changed_in") - 1)
    )
