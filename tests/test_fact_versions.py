"""Tests for fact table versioning: version contents, interrupted writes and cleanup of old versions."""

import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from erario import Warehouse
from erario.cli import main
from erario.functions.roles import STAGING_LAYOUTS
from erario.plans import fact_versions
from erario.plans.fact_versions import VERSIONED_FACTS, FactVersions
from erario.sinks.versions import VersionStore
from erario.warehouse import MissingTableError
from tests.support import NEW_YEAR, make_df, rows_of, count_rows_on_disk

DAYS = [NEW_YEAR + timedelta(days) for days in range(10)]


def stop(*_, **__):
    raise InterruptedError


def stage(staging: Warehouse, table: str, *rows: tuple[int, int, int, int]) -> None:
    """Append (municipality, year, amount, load day) rows to a staging table, using one value for all amount columns."""
    columns = list(STAGING_LAYOUTS[table])
    schema = ", ".join(
        [
            "municipio_id long",
            *(f"{column} string" for column in columns),
            "dt_extracao timestamp",
        ]
    )
    records = (
        (municipality, str(year), *[str(amount)] * (len(columns) - 1), DAYS[day])
        for municipality, year, amount, day in rows
    )
    staging.write(table, make_df(staging.spark, schema, *records), mode="append")


def get_totals_at_version(
    versions: FactVersions, version: int | None = None
) -> list[list[tuple]]:
    expenses, revenue = (
        df.groupBy("municipio_id", "exercicio", "desde")
        for df in versions.read(version).values()
    )
    return [rows_of(expenses.sum("valor_empenhado")), rows_of(revenue.sum("previsao"))]


@pytest.fixture
def staging(spark):
    source = Warehouse.scratch(spark)
    stage(
        source,
        "stg_despesas_empenhadas",
        (1, 2023, 5, 0),
        (1, 2024, 7, 0),
        (2, 2024, 9, 0),
        (1, 2024, 1, 2),
    )
    stage(source, "stg_despesas_liquidadas")
    stage(source, "stg_despesas_pagas", (2, 2024, 3, 5))
    stage(source, "stg_receitas", (1, 2024, 4, 3))
    return source


FIRST_VERSION_TOTALS = [[(1, 2023, 1, 5), (1, 2024, 1, 7), (2, 2024, 1, 9)], []]
SECOND_VERSION_TOTALS = [
    [(1, 2023, 1, 5), (1, 2024, 2, 8), (2, 2024, 1, 9)],
    [(1, 2024, 2, 4)],
]
THIRD_VERSION_TOTALS = [
    [(1, 2023, 1, 5), (1, 2024, 2, 8), (2, 2024, 3, 9)],
    [(1, 2024, 2, 4)],
]


def test_interrupted_version_is_unreadable_and_late_data_preserves_earlier_versions(
    staging, warehouse, monkeypatch
):
    versions = FactVersions(warehouse)
    versions.add(staging, DAYS[2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fact_versions, "rebuilt_revenue", stop)
        versions.add(staging)
    assert (
        versions.readable() == [1]
        and get_totals_at_version(versions) == FIRST_VERSION_TOTALS
    )
    with pytest.raises(MissingTableError):
        versions.read(2)
    assert versions.add(staging, DAYS[4]) == 2
    with pytest.raises(ValueError, match="closed at"):
        versions.add(staging, DAYS[3])

    stage(staging, "stg_despesas_empenhadas", (1, 2023, 10, 1))
    versions.add(staging, DAYS[4])
    restated_totals = [
        [(1, 2023, 3, 15), *SECOND_VERSION_TOTALS[0][1:]],
        SECOND_VERSION_TOTALS[1],
    ]
    assert [get_totals_at_version(versions, version) for version in (1, 2, 3)] == [
        FIRST_VERSION_TOTALS,
        SECOND_VERSION_TOTALS,
        restated_totals,
    ]


def test_discard_removes_superseded_rows_and_preserves_later_versions(
    staging, warehouse, monkeypatch, capsys
):
    versions = FactVersions(warehouse)
    expenses_path = warehouse.path(VERSIONED_FACTS["fato_despesa"])
    for closing_args in (["--closing", "2026-01-03"], ["--closing", "2026-01-05"], []):
        main(
            [
                "add-version",
                *closing_args,
                "--tables",
                staging.root,
                "--output",
                warehouse.root,
            ]
        )
    assert count_rows_on_disk(expenses_path, "valor_pago") == 3 + 2 + 2

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionStore, "mark_compacted", stop)
        versions.discard_before(2)
    assert versions.readable() == [2, 3]
    main(["discard-versions", "--version", "2", "--output", warehouse.root])
    main(["compact", "--output", warehouse.root])
    assert get_totals_at_version(versions, 2) == SECOND_VERSION_TOTALS
    for obsolete_dir in capsys.readouterr().out.splitlines():
        assert obsolete_dir.startswith(warehouse.root)
        shutil.rmtree(obsolete_dir)
    assert [get_totals_at_version(versions, version) for version in (2, 3)] == [
        SECOND_VERSION_TOTALS,
        THIRD_VERSION_TOTALS,
    ]
    (interrupted_compaction_dir,) = Path(expenses_path).glob("_versoes/compactacao*")
    assert (
        count_rows_on_disk(expenses_path, "valor_pago")
        - count_rows_on_disk(interrupted_compaction_dir)
        == 4 + 2
    )
    with pytest.raises(MissingTableError):
        versions.read(1)
    main(["read-version", "--version", "2", "--output", warehouse.root])
    assert rows_of(warehouse.read("fato_despesa_v2")) == rows_of(
        versions.read(2)["fato_despesa"]
    )
    main(["compare-versions", "--versions", "2", "3", "--output", warehouse.root])
    assert rows_of(warehouse.read("retificacoes")) == [
        ("fato_despesa", 2, 2024, "valor_pago", 0, 6, 6)
    ]
