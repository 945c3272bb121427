"""Write datasets to directories, either unpartitioned or partitioned by year."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from erario.filesystem import Location
from erario.session import run_concurrently


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write options.

    Rows are rebalanced before each write to split skewed years across tasks and avoid many small files for
    small years. Writes only overwrite previous job output and fail if the target directory contains
    anything else.
    """

    name: str
    options: dict[str, str | bool] = field(default_factory=dict)

    def write(self, rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        _require_output_folder(rows, path)
        self._writer(rows.hint("rebalance"), mode).save(path)

    def write_by_year(
        self,
        rows: DataFrame,
        path: str,
        year: str,
        sort_by: Sequence[str] = (),
        mode: str = "overwrite",
    ) -> None:
        """Overwrite or append to the whole dataset, partitioned by the `year` column (`<path>/<year>=2024/`)."""
        _require_output_folder(rows, path)
        self._year_writer(rows, year, sort_by, mode).save(path)
        self._keep_readable(rows, path, year)

    def replace_years(
        self,
        rows: DataFrame,
        path: str,
        year: str,
        years: Iterable[int],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite only the partitions for `years`, emptying any of them that receive no rows."""
        _require_output_folder(rows, path)
        years, table_dir = list(years), Location(rows.sparkSession, path)
        partitions = (
            table_dir / name
            for name in set(table_dir.entries())
            & {f"{year}={value}" for value in years}
        )
        old_files = [
            (folder, name) for folder in partitions if (name := folder.first_entry())
        ]
        rows = rows.filter(col(year).isin(years))
        self._year_writer(rows, year, sort_by, "overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(path)
        # Dynamic overwrite skips partitions with no new rows, so a remaining old file identifies a stale partition.
        stale = (folder for folder, name in old_files if (folder / name).exists())
        run_concurrently(
            rows.sparkSession,
            (partial(self._write_no_rows, rows.drop(year), folder) for folder in stale),
        )
        self._keep_readable(rows, path, year)

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        base_options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        }
        return (
            rows.write.format(self.name)
            .mode(mode)
            .options(**base_options, **self.options)
        )

    def _year_writer(
        self, rows: DataFrame, year: str, sort_by: Sequence[str], mode: str
    ) -> DataFrameWriter:
        sorted_rows = rows.hint("rebalance", year).sortWithinPartitions(year, *sort_by)
        return self._writer(sorted_rows, mode).partitionBy(year)

    def _write_no_rows(self, template: DataFrame, folder: Location) -> None:
        self._writer(template.limit(0), "overwrite").save(str(folder))

    def _keep_readable(self, rows: DataFrame, path: str, year: str) -> None:
        """Add an empty year-0 partition to an empty Parquet table, since Parquet stores its schema in data files."""
        table_dir = Location(rows.sparkSession, path)
        if self.name == "parquet" and table_dir.first_entry() is None:
            self._write_no_rows(rows.drop(year), table_dir / f"{year}=0")


def municipality_sort_columns(rows: DataFrame) -> list[str]:
    """Return the within-partition sort columns that enable data skipping by municipality via Parquet statistics."""
    return ["municipio_id"] if "municipio_id" in rows.columns else []


def _require_output_folder(rows: DataFrame, path: str) -> None:
    if not Location(rows.sparkSession, path).holds_only_output():
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output folder"
        )


PARQUET = FileFormat("parquet")
