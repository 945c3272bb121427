"""Tests for on-disk directory trees: traversal pruning, file access and chunked reads."""

import os
from random import Random

import pytest

from erario.cli import main
from erario.plans.landing import UNMATCHED_FILES
from erario.sources import csv_files, landing
from erario.sources.csv_pieces import read_in_chunks
from erario.sources.trees import DIGEST_BLOCK_BYTES
from tests import example
from tests.brute_force import files as expected
from tests.brute_force.export import Export, exports
from tests.file_access import counting_opens
from tests.support import assert_same_rows, make_landed_files, rows_of

FOLDERS = [
    "pagas/2024",
    "pagas/Backup/old",
    "pagas2",
    "a/liquidadas",
    "a/b/c",
    "receitas",
]


def parse_with_reference(files: dict[str, bytes]) -> list[Export]:
    return [
        Export(dict(enumerate((path, 1, "RAW", path, None, None, content))))
        for path, content in files.items()
    ]


def assert_chunked_read_matches_reference(
    spark, root, files: dict[str, bytes], chunk_size: int
) -> None:
    tree_df = landing.read_folder_tree(spark, example.write_tree(root, files), 1)
    df = csv_files.read_raw_csv(tree_df, piece_bytes=chunk_size).join(
        tree_df.select("file_id", "path"), "file_id"
    )
    rows = (
        (file, *numbered_row)
        for file in parse_with_reference(files)
        for numbered_row in enumerate(file.rows, 1)
    )
    expected_rows = [
        (row_no, file.headers, [cell or None for cell in row], file.path)
        for file, row_no, row in rows
    ]
    assert_same_rows(df.drop("file_id"), expected_rows)


@pytest.mark.parametrize(
    ("inputs", "entered"),
    [
        (["pagas", "a/b/x.csv"], ["a", "a/b", "pagas", "pagas/2024"]),
        (["?/*dadas/*"], ["a", "a/liquidadas"]),
    ],
)
def test_traversal_prunes_directories_that_cannot_match_filters(
    spark, tmp_path, inputs, entered
):
    paths = [
        f"1/{side}/{folder}/x.csv"
        for side in ("RAW", "PORTAL")
        for folder in (*FOLDERS, "a/b")
    ]
    root = example.write_tree(tmp_path, dict.fromkeys(paths, b"abc"))
    with counting_opens(tmp_path, folders=True) as open_counts:
        pruned_df = landing.read_folder_tree(
            spark, root, side="RAW", inputs=inputs, exclude=["backup"]
        )
        manifest_rows = rows_of(landing.build_file_manifest(pruned_df, exclude=()))
    assert open_counts == dict.fromkeys(
        ["1", "1/RAW", *(f"1/RAW/{folder}" for folder in entered)], 1
    )
    assert (
        manifest_rows
        == rows_of(
            landing.build_file_manifest(landing.read_folder_tree(spark, root), inputs)
        )
        != []
    )


def test_reports_files_outside_municipality_directory_layout(
    spark, warehouse, tmp_path
):
    unmatched_paths = [
        "1/pagas/no_side.csv",
        "1/stray.csv",
        "2/RAW",
        "capital/RAW/pagas/x_2023.csv",
        "top.csv",
    ]
    root = example.write_tree(
        tmp_path,
        dict.fromkeys([*unmatched_paths, "1/RAW/a.csv", "1/PORTAL/a.csv"], b"a\n1"),
    )
    with pytest.warns(UserWarning, match="5 files .* such as 1/pagas/no_side.csv"):
        assert landing.read_folder_tree(spark, root).count() == 2
    main(["load-new", "--raw-folder", root, "--output", warehouse.root])
    unmatched_df = spark.read.csv(f"{warehouse.root}/{UNMATCHED_FILES}", header=True)
    assert rows_of(unmatched_df.select("path")) == [(path,) for path in unmatched_paths]
    assert warehouse.read("stg_outros").count() == 1


def test_export_tree_writes_latest_download_per_path_and_skips_unsafe_paths(
    spark, warehouse, tmp_path
):
    # The unsafe paths are synthetic test inputs.
    files = {
        "a/é.csv": b"old",
        "../../../out.csv": b"",
        "/abs.csv": b"",
        "a": b"also a folder",
        "x" * 300: b"",
    }
    newer_df = make_landed_files(spark, {"a/é.csv": b"new", ".b": None}, first_id=6)
    warehouse.write("landed_files", make_landed_files(spark, files).union(newer_df))
    command = [
        "export-tree",
        "--tree",
        str(tmp_path / "raw"),
        "--output",
        warehouse.root,
    ]
    main(command)
    statuses = ["superseded", *["unsafe_path"] * 4, "written", "written"]
    assert rows_of(
        warehouse.read("arquivos_exportados").select("file_id", "status")
    ) == list(enumerate(statuses, 1))
    written = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written == {"raw/1/RAW/a/é.csv": b"new", "raw/1/RAW/.b": b""}
    with pytest.raises(FileExistsError):
        main(command)


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_chunked_read_of_random_bytes_matches_reference(spark, tmp_path, piece_bytes):
    # Synthetic files, many of them deliberately corrupted.
    rng = Random(piece_bytes)
    bom = "\N{BYTE ORDER MARK}".encode()
    prefixes = [b"", b"\r\n\n", bom, bom + b"\n", b" <html>"]
    headers = [
        b"x;y;z\n",
        b"x;y;z\n",
        b'"x\n";y;"z"\r\n',
        b"x,y\n",
        b"x\n",
        b"x;X\n",
        b"",
    ]
    tokens = [
        b"a",
        b";",
        b"\n",
        b"\r\n",
        b"\r",
        "é😀".encode(),
        b';"b\n;""\r\n\n"\n',
        b'\n"";',
    ] * 6
    tokens += [b'"', b"\xe9", b","]
    bodies = (b"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(300))
    files = {
        f"{n}.csv": rng.choice(prefixes) + rng.choice(headers) + body
        for n, body in enumerate(bodies)
    }
    assert 50 < sum(file.sound for file in parse_with_reference(files)) < 250
    assert_chunked_read_matches_reference(spark, tmp_path, files, piece_bytes)

    chunks_df = read_in_chunks(
        landing.read_folder_tree(spark, str(tmp_path), 1), piece_bytes
    )
    actual_df, expected_df = (
        csv_files.parse_csv_files(df).select("path", "error")
        for df in (chunks_df, make_landed_files(spark, files))
    )
    assert rows_of(actual_df.distinct()) == rows_of(expected_df)


def test_chunked_read_of_sample_files_matches_reference(spark, awkward_dir, tmp_path):
    files = {
        f"{file.id}.csv": file.content for file in exports(awkward_dir) if file.csv
    }
    assert sum(len(file.rows) for file in parse_with_reference(files)) == len(
        list(expected.read_raw_csv(awkward_dir))
    )
    assert_chunked_read_matches_reference(spark, tmp_path, files, 500)


def test_chunks_are_bounded_and_file_key_is_independent_of_chunk_size(spark, tmp_path):
    rows = "".join(f'{i};"line\nbreak"\n' for i in range(150_000)).encode()
    root = example.write_tree(
        tmp_path,
        {"long.csv": b"a;b\n" + rows, "stray_quote.csv": b'a;b\n1;2"\n' + rows},
    )
    tree_df = landing.read_folder_tree(spark, root, 1)
    chunk_sizes = (DIGEST_BLOCK_BYTES, 300_001)
    assert len(rows) > 2 * DIGEST_BLOCK_BYTES
    for chunk_size in chunk_sizes:
        chunks_df = read_in_chunks(tree_df, chunk_size)
        assert chunks_df.selectExpr("max(length(content))").first()[0] < chunk_size + 50
        assert rows_of(chunks_df.select("path", "file_key").distinct()) == rows_of(
            tree_df.select("path", "file_key")
        )
    parsed_df = csv_files.read_raw_csv(tree_df, piece_bytes=chunk_sizes[1])
    assert rows_of(
        parsed_df.selectExpr("count(*)", "every(row_no = cells[0] + 1)")
    ) == [(150_000, True)]
