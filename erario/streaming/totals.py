"""Running entity totals over the three expense staging tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from erario.functions.money import total_or_zero
from erario.model import EXPENSE_MEASURES, FISCAL_YEAR_KEY, STAGE_MEASURES
from erario.operators.facts import GROSS_COMMITTED, expense_lines
from erario.operators.quality import stages_out_of_order
from erario.operators.staged import Tables
from erario.session import cached
from erario.sinks.keyed import KeyedTable
from erario.streaming.runner import start
from erario.warehouse import Warehouse

EXECUTION_TOTALS = "execucao_atual"
LEDGER = "execucao_linhas"


def stream_execution_totals(
    staging: Tables, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each entity's stage totals per year, with `alerta` set while the stages are out of order.

    Reloaded rows are deduplicated however late they arrive. Tracking every row would make the streaming state too
    large, so distinct rows are appended to a ledger table, from which each micro-batch recomputes the affected years.
    """
    ledger = KeyedTable(target, LEDGER, [*FISCAL_YEAR_KEY, "digest"])
    totals = KeyedTable(target, EXECUTION_TOTALS, FISCAL_YEAR_KEY)

    def write_batch(batch: DataFrame) -> None:
        with cached(batch.distinct()) as lines:
            existing = ledger.municipality_years(lines)
            new_lines = (
                lines
                if existing is None
                else lines.join(existing, "digest", "left_anti").select(*lines.columns)
            )
            ledger.append(new_lines)
            affected_lines = (
                lines if existing is None else ledger.municipality_years(lines)
            )
            totals.merge(_entity_totals(affected_lines), changed=lines)
        totals.compact_if_due()

    stream = expense_lines(
        {name: _with_row_hash(df) for name, df in staging.items()},
        ["entidade", "digest"],
    )
    return start(
        stream.drop(GROSS_COMMITTED), write_batch, target, EXECUTION_TOTALS, every
    )


def _entity_totals(lines: DataFrame) -> DataFrame:
    sums = (
        total_or_zero(source).alias(name)
        for source, name in zip(EXPENSE_MEASURES, STAGE_MEASURES)
    )
    return (
        lines.groupBy(*FISCAL_YEAR_KEY, "entidade")
        .agg(*sums)
        .withColumn("alerta", stages_out_of_order(*STAGE_MEASURES))
    )


def _with_row_hash(df: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` of each row serialized as JSON, excluding `dt_extracao`.

    JSON includes column names and omits nulls, so rows from different stages hash differently, as do null and "".
    """
    row_json = to_json(struct(*(name for name in df.columns if name != "dt_extracao")))
    return df.withColumn("digest", unhex(sha2(row_json, 256)))
