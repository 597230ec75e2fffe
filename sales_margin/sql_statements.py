"""Reference implementations of the named queries in plain DuckDB SQL, not tuned for scale.

The statements live in the ``sql`` directory next to each query's module and refer to input tables
and other statements by name. The tests compare each query's output against its reference SQL.
"""

import re
from functools import cache
from pathlib import Path


def sql_statement_names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(_load_sql_files())


def sql_statement(name: str) -> str:
    """Build the SQL for the named statement, including its transitive dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_files()[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    return [
        dep
        for ref in table_refs
        if ref in _load_sql_files()
        for dep in _resolve_dependencies(ref)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
