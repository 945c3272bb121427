"""Reference implementations of the queries in DuckDB SQL, which independently specify the expected results.

`sql/<query>.sql` references the input tables by name, and may use the relations in `sql/shared/`. A relation with
the `_after_backfill` suffix reads the restated fact tables instead of the original ones.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDER = files(__package__) / "sql"
_AFTER_BACKFILL_SUFFIX = "_after_backfill"
_RESTATED_RELATIONS = {
    "fato_despesa": "restated_expenses",
    "fato_receita": "restated_revenue",
}


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build the SQL for a query, prepending the shared relations and other queries it depends on as CTEs."""
    if name.endswith(_AFTER_BACKFILL_SUFFIX):
        sql, dependencies = (
            build_statement(name.removesuffix(_AFTER_BACKFILL_SUFFIX)),
            _RESTATED_RELATIONS.values(),
        )
        sql = re.sub(
            rf"(?<=FROM )({'|'.join(_RESTATED_RELATIONS)})\b",
            lambda match: _RESTATED_RELATIONS[match[0]],
            sql,
        )
    else:
        sql = _resolve_sql_file(name).read_text(encoding="utf-8")
        references = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
        dependencies = [
            source
            for source in references
            if _resolve_sql_file(source.removesuffix(_AFTER_BACKFILL_SUFFIX)).is_file()
        ]
    ctes = ",\n".join(
        f"{source} AS (\n{build_statement(source)})" for source in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n" if dependencies else sql


def _resolve_sql_file(name: str) -> Traversable:
    shared_file = _SQL_FOLDER / "shared" / f"{name}.sql"
    return shared_file if shared_file.is_file() else _SQL_FOLDER / f"{name}.sql"
