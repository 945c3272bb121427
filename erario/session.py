"""Spark session configuration and helpers for checkpointing, caching, partitioning and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from erario.filesystem import Location

T = TypeVar("T")

# The small-input threshold matches Spark's default maximum partition size for file scans.
SMALL_INPUT_SETTING = "spark.erario.smallInputBytes"
SMALL_INPUT_BYTES = 128 * 1024 * 1024

CONCURRENT_ACTIONS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a hot municipality key, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job exceeds the default codegen cache size of 100 classes, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "erario", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which survives the loss of any executor.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="erario-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, options: dict[str, int] | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, a compressed, column-prunable alternative to `checkpoint` for large data.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection. `options` are passed
    to the Parquet writer.
    """
    spark = rows.sparkSession
    output_dir = (
        Location(spark, _STEP_FOLDER.get() or get_checkpoint_dir(spark)).session_folder(
            "step"
        )
        / "rows"
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        rows.write.options(**(options or {})).parquet(str(output_dir))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(output_dir.pattern())


def self_contained(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete the intermediate data it wrote with `stored`."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with Location(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
        ).work_folder("steps") as temp_dir:
            context = copy_context()
            context.run(_STEP_FOLDER.set, str(temp_dir))
            return stored(context.run(operator, rows, *args, **kwargs))

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_small(rows: DataFrame) -> bool:
    """Return whether the plan's total input size is below the small-input threshold. Unknown sizes count as large."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
        < threshold_bytes
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores to parallelize costly parsing. Spark already splits large inputs."""
    if not is_small(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Use all shuffle partitions before a fan-out, since Spark would size partitions by the unexpanded data."""
    return rows.repartition(shuffle_partitions(rows), xxhash64(*keys))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
