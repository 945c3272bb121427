"""Helpers for running this library's Python code on Spark executors."""

import io
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from erario.filesystem import Location
from erario.session import get_checkpoint_dir

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "erario.zip"
_DISTRIBUTION_LOCK = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to executors, once per application, so they can import it without installing it."""
    package_dir = Path(__file__).parent
    with _DISTRIBUTION_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(f"/{_ARCHIVE}") for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        target = (
            Location(spark, get_checkpoint_dir(spark)).session_folder("library")
            / _ARCHIVE
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri())


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a library function with `mapInArrow`, then release unused Arrow memory because workers are reused."""

    def process_batches(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    distribute_library(rows.sparkSession)
    return rows.mapInArrow(process_batches, schema)
