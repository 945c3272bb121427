"""Skew-resistant window functions: row numbers, running sums, lag and lead over groups of any size.

A Spark window sorts each group in a single task, and one municipality can hold a third of all rows. Rows are
therefore range-partitioned evenly by sort key, regardless of group boundaries. Each partition is processed
independently, and one summary row per partition and group propagates counts, sums and boundary values to the others.
The result is identical to a native window. Naturally small groups, such as one entity's years, do not need this.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from erario.functions.columns import ColumnOrName
from erario.session import checkpoint, shuffle_partitions

_GROUP = "_group"
_SLICE = "_slice"
_SEQUENCE = "_sequence"
_OFFSET_BYTES, _BROADCAST_BYTES = 64, 64 << 20
# The group count only determines the join strategy, so a rough estimate is enough.
_COUNT_ERROR = 0.2


class WindowFunction(ABC):
    """A window function over an ordered group that may span several partitions."""

    @abstractmethod
    def summary(self) -> Column:
        """Return the partial aggregate that a partition contributes to the rest of its group."""

    @abstractmethod
    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        """Return a partition's carry-over value, computed from the partial aggregates of its group."""

    @abstractmethod
    def resume(self, rows: WindowSpec, carry_over: Column) -> Column:
        """Return the final value from the partition-local window and the carry-over value."""


@dataclass(eq=False)
class RunningSum(WindowFunction):
    """Cumulative sum of a non-null value, up to and including the current row."""

    value: ColumnOrName

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def resume(self, rows: WindowSpec, carry_over: Column) -> Column:
        running_window = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(self.value).over(running_window) + zeroifnull(carry_over)


@dataclass(eq=False)
class GroupSum(WindowFunction):
    """Sum of a value over the row's whole group."""

    value: ColumnOrName

    def summary(self) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            summary_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def resume(self, rows: WindowSpec, carry_over: Column) -> Column:
        return carry_over


@dataclass(eq=False)
class Lag(WindowFunction):
    """Value from the previous row, or null for the first row of a group."""

    value: ColumnOrName

    def summary(self) -> Column:
        return max_by(self.value, _SEQUENCE)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lag(summary_col).over(summary_window)

    def resume(self, rows: WindowSpec, carry_over: Column) -> Column:
        return when(lag(_SEQUENCE).over(rows).isNull(), carry_over).otherwise(
            lag(self.value).over(rows)
        )


@dataclass(eq=False)
class Lead(WindowFunction):
    """Value from the next row, or null for the last row of a group."""

    value: ColumnOrName

    def summary(self) -> Column:
        return min_by(self.value, _SEQUENCE)

    def carry(self, summary_col: str, summary_window: WindowSpec) -> Column:
        return lead(summary_col).over(summary_window)

    def resume(self, rows: WindowSpec, carry_over: Column) -> Column:
        return when(lead(_SEQUENCE).over(rows).isNull(), carry_over).otherwise(
            lead(self.value).over(rows)
        )


def position() -> WindowFunction:
    """Return a window function for the 1-based row number within a group."""
    return RunningSum(lit(1))


def group_size() -> WindowFunction:
    return GroupSum(lit(1))


def apply_window_functions(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **funcs: WindowFunction,
) -> DataFrame:
    """Add one column per function. `order_by` should have no ties within a group, as equal keys share a partition."""
    sorted_df = checkpoint(_range_partition_and_sort(rows, group_by, order_by))
    summary_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    summaries = sorted_df.groupBy(_GROUP, _SLICE).agg(
        *(func.summary().alias(name) for name, func in funcs.items())
    )
    carry_cols = (
        func.carry(name, summary_window).alias(f"_{name}_carried")
        for name, func in funcs.items()
    )
    local_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_SEQUENCE)
    result_cols = (
        func.resume(local_window, col(f"_{name}_carried")).alias(name)
        for name, func in funcs.items()
    )
    return sorted_df.join(
        summaries.select(_GROUP, _SLICE, *carry_cols), [_GROUP, _SLICE]
    ).select(*rows.columns, *result_cols)


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "posicao",
) -> DataFrame:
    """Add a 1-based row number within each group.

    A single sort numbers the rows within each partition, so only an offset per partition and group is added. The
    same pass estimates the size of the offsets. Unless there are very many groups, they are broadcast to avoid
    reshuffling the rows. Offsets small enough to broadcast also fit in one task, so they are coalesced to avoid a
    second shuffle.
    """
    observation = Observation()
    offset_count_sql = f"approx_count_distinct(xxhash64({_GROUP}), {_COUNT_ERROR}) + {shuffle_partitions(rows)}"
    estimated_bytes = expr(
        f"zeroifnull(({offset_count_sql}) * (max(octet_length(string({_GROUP}))) + {_OFFSET_BYTES})) AS bytes"
    )
    sorted_df = checkpoint(
        _range_partition_and_sort(rows, group_by, order_by).observe(
            observation, estimated_bytes
        )
    )
    can_broadcast = observation.get["bytes"] <= _BROADCAST_BYTES

    summaries = sorted_df.groupBy(_GROUP, _SLICE).agg(
        expr("count(*) AS _rows"), expr(f"max({_SEQUENCE}) AS _last")
    )
    offset_sql = f"sum(_rows) OVER (PARTITION BY {_GROUP} ORDER BY {_SLICE} ROWS UNBOUNDED PRECEDING) - _last AS _offset"
    offsets = (summaries.coalesce(1) if can_broadcast else summaries).selectExpr(
        _GROUP, _SLICE, offset_sql
    )
    joined = sorted_df.join(
        broadcast(offsets) if can_broadcast else offsets, [_GROUP, _SLICE]
    )
    return joined.select(
        *rows.columns, (col(_SEQUENCE) + col("_offset")).cast("int").alias(output_col)
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the first `count` rows of each group, numbered in `posicao`.

    For a small `count`, Spark applies the group limit in each task before the shuffle, so a native window is enough.
    """
    if count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = rows.withColumn(
            "posicao",
            row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        numbered = number_rows(rows, group_by, order_by)
    return numbered.filter(col("posicao") <= count)


def exact_medians(
    ranked: DataFrame, group_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median, given row numbers by `value_col` in `place` and group sizes in `size`."""
    middle_rows = ranked.filter("abs(2 * place - size - 1) <= 1")
    return middle_rows.groupBy(*group_by).agg(
        avg(value_col).cast("double").alias(output_col)
    )


def _range_partition_and_sort(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, adding group key, partition ID and sequence columns.

    Spark resamples the range boundaries on every evaluation, so checkpoint the result before reusing it.
    """
    sorted_df = rows.repartitionByRange(
        shuffle_partitions(rows), *group_by, *order_by
    ).sortWithinPartitions(*group_by, *order_by)
    helper_cols = {
        _GROUP: struct(*group_by),
        _SLICE: spark_partition_id(),
        _SEQUENCE: monotonically_increasing_id(),
    }
    return sorted_df.withColumns(helper_cols)
