"""Parameterized SQL queries over warehouse tables."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from erario.functions.columns import quoted
from erario.operators.cleaning import MissingColumnError
from erario.warehouse import MissingTableError, Warehouse

_IDENTIFIER_PARAM_PATTERN = re.compile(r"(?i)\bIDENTIFIER\s*\(\s*:(\w+)\s*\)")

# Bind parameter values in the parsed plan, and disable `${variable}` substitution.
_LITERAL_PARAMS_CONF = {
    "spark.sql.legacy.parameterSubstitution.constantsOnly": True,
    "spark.sql.variable.substitute": False,
}


class MissingParameterError(LookupError):
    """Raised when a query references an unbound parameter."""


_EXCEPTIONS_BY_ERROR_CLASS = {
    "TABLE_OR_VIEW_NOT_FOUND": MissingTableError,
    "UNRESOLVED_COLUMN": MissingColumnError,
    "UNBOUND_SQL_PARAMETER": MissingParameterError,
}


class StoredTables:
    """Exposes warehouse tables by name as temp views in an isolated session, without catalog registration."""

    def __init__(self, warehouse: Warehouse):
        self._session = warehouse.spark.newSession()
        for key, value in (warehouse.spark.conf.getAll | _LITERAL_PARAMS_CONF).items():
            if self._session.conf.isModifiable(key):
                self._session.conf.set(key, value)
        self._warehouse = Warehouse(self._session, warehouse.root)

    def query(
        self, sql: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a read-only query against the current state of the tables. Statements with side effects are rejected.

        `:name` binds a number, string, time, null or list. `IDENTIFIER(:name)` binds a single table or column by its
        exact name. Values are never interpreted as SQL, and filters on them are still pushed down to the scan.
        """
        params = dict(parameters or {})
        identifiers = {
            name: params.get(name) for name in _IDENTIFIER_PARAM_PATTERN.findall(sql)
        }
        if missing := [name for name, value in identifiers.items() if value is None]:
            raise MissingParameterError(
                f"No table or column was named for :{missing[0]}"
            )
        search_text = " ".join([sql, *map(str, identifiers.values())]).lower()
        for table in self._warehouse.tables():
            if table.lower() in search_text and self._warehouse.exists(table):
                self._warehouse.read(table).createOrReplaceTempView(quoted(table))

        array_params = {
            name: lit(list(value))
            for name, value in params.items()
            if isinstance(value, list | tuple)
        }
        bindings = (
            params
            | array_params
            | {
                f"{name}__quoted": quoted(str(value))
                for name, value in identifiers.items()
            }
        )
        rewritten_sql = (
            _IDENTIFIER_PARAM_PATTERN.sub(r"IDENTIFIER(:\1__quoted)", sql)
            .strip()
            .removesuffix(";")
        )
        try:
            # Only queries parse inside parentheses, so this rejects DDL and DML.
            return self._session.sql(f"({rewritten_sql}\n)", bindings)
        except AnalysisException as error:
            if exception_type := _EXCEPTIONS_BY_ERROR_CLASS.get(
                (error.getCondition() or "").partition(".")[0]
            ):
                raise exception_type(str(error).partition("\n")[0]) from error
            raise
