"""Helpers for reading tables as streams and writing streams to warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from erario.functions.payloads import byte_count
from erario.functions.roles import STAGING_LAYOUTS
from erario.model import EXPENSE_LABELS, EXPENSE_STAGING, LANDED_FILES
from erario.session import cached, is_small, shuffle_partitions
from erario.sinks.keyed import KeyedTable
from erario.sources.landing import LANDED_SCHEMA
from erario.warehouse import Warehouse

# A backlog is processed in micro-batches of roughly this size, with progress checkpointed after each.
BATCH_BYTES = 16 * 1024**3

# Target content size per parsing task. The parsed rows take several times as much space.
TASK_BYTES = 16 * 1024**2


def _staging_schema(table: str) -> str:
    string_columns = dict.fromkeys(
        ["exercicio", *EXPENSE_LABELS, *STAGING_LAYOUTS[table]]
    )
    return ", ".join(
        [
            "municipio_id long",
            *(f"{name} string" for name in string_columns),
            "dt_extracao timestamp",
        ]
    )


SCHEMAS = {LANDED_FILES: LANDED_SCHEMA} | {
    table: _staging_schema(table) for table in EXPENSE_STAGING.values()
}


def read_stream(
    source: Warehouse, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly added Parquet files using its declared schema."""
    rate_limit = (
        {"maxBytesPerTrigger": BATCH_BYTES}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    path = source.path(table)
    if source.location(table).is_file():
        # A file stream requires a folder or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        source.spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def read_file_stream(
    source: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the landed files. A table too small for Spark to split is repartitioned across all cores for parsing."""
    files = read_stream(source, LANDED_FILES, files_per_batch)
    is_small_table = source.exists(LANDED_FILES) and is_small(source.read(LANDED_FILES))
    return (
        files.repartition(source.spark.sparkContext.defaultParallelism, "file_id")
        if is_small_table
        else files
    )


@contextmanager
def shared_by_size(batch: DataFrame) -> Iterator[DataFrame]:
    """Repartition a batch of files by content size. Shuffles within the context get at least as many partitions.

    By default, Spark sizes scan tasks by compressed bytes and whole row groups, and uses a fixed shuffle partition
    count. Adaptive query execution, which may be off for streams, is enabled within the context because it splits a
    large year across write tasks. Each stream has its own session, so these settings do not affect other jobs.
    """
    spark = batch.sparkSession
    (total_bytes,) = batch.agg(zeroifnull(F.sum(byte_count("content")))).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES + 1
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": max(shuffle_partitions(batch), num_partitions),
        "spark.sql.adaptive.enabled": True,
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    try:
        for name, value in conf_overrides.items():
            spark.conf.set(name, value)
        yield batch.repartition(num_partitions, "file_id")
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    target: Warehouse,
    name: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` on each micro-batch.

    `every` is the trigger interval, such as `5 minutes`. By default, the query processes the backlog and then stops.
    Checkpoints are stored alongside the target's tables. Spark replays the uncommitted batch after a restart, so
    `write_batch` must be idempotent.
    """
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{target.root}/_progress/{name}")
        .trigger(
            **({"availableNow": True} if every is None else {"processingTime": every})
        )
        .foreachBatch(lambda batch, _: write_batch(batch))
        .start()
    )


def sync_aggregate_to_table(
    aggregate: DataFrame,
    table: KeyedTable,
    every: str | None,
    keep: Column | None = None,
) -> StreamingQuery:
    """Keep a warehouse table in sync with a streaming aggregate, optionally filtered by the `keep` predicate."""

    def write_batch(batch: DataFrame) -> None:
        # Cache the batch so the state store is not updated on every action. Spark cannot cache a batch that still
        # reports its aggregation's output ordering; `coalesce` clears that ordering without a shuffle.
        with cached(batch.coalesce(shuffle_partitions(batch))) as updated:
            table.merge(
                updated if keep is None else updated.filter(keep), changed=updated
            )
        table.compact_if_due()

    return start(aggregate, write_batch, table.warehouse, table.name, every, "update")
