"""Helpers for building column expressions."""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote an identifier so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a nested literal, passing it to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(value)), data_type)


def with_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Block predicate pushdown so Spark does not inline the expensive expressions for `cols` into downstream filters.

    The columns pass through a single-row generator, which filters on them cannot be pushed below, and are placed last.
    """
    other_cols = (quoted(name) for name in df.columns if name not in cols)
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(map(quoted, cols))})))"
    )


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder called with column names, since each expression node costs a JVM call."""

    @lru_cache(maxsize=256)
    def build_cached(_context: SparkContext | None, *args, **kwargs) -> Column:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        if any(isinstance(value, Column) for value in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return build_cached(SparkContext._active_spark_context, *args, **kwargs)

    return wrapper
