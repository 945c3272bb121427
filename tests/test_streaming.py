"""Streaming jobs must produce the same tables regardless of arrival order, micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from erario import Warehouse
from erario.model import EXPENSE_STAGING, LANDED_FILES
from erario.sinks.keyed import KeyedTable
from erario.streaming import files, runner, totals
from erario.streaming.runner import read_file_stream, read_stream
from tests.brute_force import streams as expected
from tests.brute_force.export import exports
from tests.support import assert_same_rows, make_landed_files, run_cases_concurrently

SNAPSHOT_KEY = "municipio_id stage exercicio"
STREAMS = {
    files.stream_file_ingest: (
        files.DISTINCT_ROWS,
        "municipio_id stage ano row_hash first_seen",
    ),
    files.stream_snapshot_upsert: (
        files.CURRENT_AMOUNTS,
        f"{SNAPSHOT_KEY} entidade liquido file_id fetched_at",
    ),
    files.stream_reconcile_alerts: (
        files.OPEN_ALERTS,
        f"{SNAPSHOT_KEY} raw_file_id portal_file_id raw_total portal_total diff_abs",
    ),
    files.stream_download_health: (
        files.DOWNLOAD_HEALTH,
        "side dia arquivos paginas_html vazios total_bytes taxa_falha",
    ),
    totals.stream_execution_totals: (
        totals.EXECUTION_TOTALS,
        "municipio_id exercicio entidade empenhado liquidado pago alerta",
    ),
}


def write_input_batch(
    source_dir: str, input_dir: Path, table_names: list[str], batch_index: int
) -> None:
    """Write one of three shuffled splits of each table to the stream's input directory."""
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(table)), len(table))
        (input_dir / f"{name}.parquet").mkdir(exist_ok=True)
        # Write to a temporary path and rename atomically so a running stream never reads a partial file.
        pq.write_table(
            table.take(shuffled_indices[batch_index::3]), input_dir / "arriving"
        )
        (input_dir / "arriving").rename(
            input_dir / f"{name}.parquet" / f"part-{batch_index}.parquet"
        )


def run_with_restart(
    spark, source_dir: str, input_dir: Path, failing_roots: set[str], job
) -> Warehouse:
    """Run a job on three batches, injecting a failure after the second is merged but before Spark commits it."""
    target = Warehouse.scratch(spark)
    table_names = (
        list(EXPENSE_STAGING.values())
        if job is totals.stream_execution_totals
        else [LANDED_FILES]
    )

    def process_batch(batch_index: int) -> None:
        write_input_batch(source_dir, input_dir, table_names, batch_index)
        streams = {
            name: read_stream(Warehouse(spark, str(input_dir)), name, files_per_batch=1)
            for name in table_names
        }
        job(streams.get(LANDED_FILES, streams), target).awaitTermination()

    process_batch(0)
    failing_roots.add(target.root)
    with pytest.raises(StreamingQueryException, match="stopped after the merge"):
        process_batch(1)
    failing_roots.remove(target.root)
    process_batch(2)
    return target


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory, request):
    failing_roots = set()
    input_dirs = {job: tmp_path_factory.mktemp("inbox") for job in STREAMS}

    def merge_with_injected_failure(
        table, *args, original_merge=KeyedTable.merge, **kwargs
    ):
        original_merge(table, *args, **kwargs)
        if table.warehouse.root in failing_roots:
            raise InterruptedError("stopped after the merge")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "merge", merge_with_injected_failure)
        return run_cases_concurrently(
            request,
            "job",
            lambda job: run_with_restart(
                spark, awkward_dir, input_dirs[job], failing_roots, job
            ),
        )


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_batches_match_reference_after_failure_and_restart(
    restarted, awkward_dir, job
):
    warehouse = restarted[job].result()
    table, columns = STREAMS[job]
    assert_same_rows(
        warehouse.read(table).select(*columns.split()),
        getattr(expected, job.__name__)(awkward_dir),
    )
    if job is files.stream_file_ingest:
        corrupt_ids = [
            (file.id,)
            for file in exports(awkward_dir)
            if file.stage and file.side == "RAW" and file.broken
        ]
        assert_same_rows(
            warehouse.read(files.QUARANTINE).select("file_id"), corrupt_ids
        )
        assert (
            warehouse.read(table)
            .filter(
                "md5(array_join(cells, '||')) != row_hash OR size(cells) != size(headers)"
            )
            .isEmpty()
        )


def test_running_stream_picks_up_new_files(spark, awkward_dir, warehouse, tmp_path):
    write_input_batch(awkward_dir, tmp_path, [LANDED_FILES], 0)
    query = files.stream_download_health(
        read_file_stream(Warehouse(spark, str(tmp_path))), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        for batch_index in (1, 2):
            write_input_batch(awkward_dir, tmp_path, [LANDED_FILES], batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        warehouse.read(files.DOWNLOAD_HEALTH).drop("ano"),
        expected.stream_download_health(awkward_dir),
    )


def measure_partitioning(
    spark, input_dir: Path, target: Warehouse, monkeypatch, job
) -> tuple[int, int]:
    """Run a job on 400 synthetic files in one row group and return (max files per task, shuffle partition count)."""
    texts = {
        f"pagas/{n}.csv": f"Exercício;Entidade;Líquido\n2024;Fundo {n};1,00\n"
        for n in range(400)
    }
    pq.write_table(
        make_landed_files(spark, texts).toArrow(), input_dir / f"{LANDED_FILES}.parquet"
    )
    measurements = []

    def measure_and_parse(batch_df, original_parse=files.exports.parse_exports):
        (max_files,) = (
            batch_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
        )
        measurements.append((max_files, runner.shuffle_partitions(batch_df)))
        return original_parse(batch_df)

    monkeypatch.setattr(runner, "TASK_BYTES", 1000)
    monkeypatch.setattr(files.exports, "parse_exports", measure_and_parse)
    job(
        read_stream(Warehouse(spark, str(input_dir)), LANDED_FILES), target
    ).awaitTermination()
    (partition_stats,) = measurements
    return partition_stats


def test_ingest_repartitions_single_row_group_by_size(
    spark, tmp_path, warehouse, monkeypatch
):
    max_files, partitions = measure_partitioning(
        spark, tmp_path, warehouse, monkeypatch, files.stream_file_ingest
    )
    assert max_files < 40 and partitions >= 19
    assert warehouse.read(files.DISTINCT_ROWS).count() == 400


def test_upsert_repartitions_single_row_group_by_size(
    spark, tmp_path, warehouse, monkeypatch
):
    max_files, partitions = measure_partitioning(
        spark, tmp_path, warehouse, monkeypatch, files.stream_snapshot_upsert
    )
    assert max_files < 40 and partitions >= 19
    assert_same_rows(
        warehouse.read(files.CURRENT_AMOUNTS).select("entidade", "file_id"),
        [("Fundo 399", 400)],
    )
