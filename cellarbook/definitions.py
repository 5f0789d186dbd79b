"""Reference SQL definitions of the results, for validating them against a second engine.

Each definition is a ``.sql`` file in DuckDB's dialect, stored next to the code it describes. It
references the input tables by name, and may select from other definitions by file name.
"""

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of all definitions that ``sql`` depends on, in topological order."""
    direct_deps = [
        name for name in _RELATION.findall(sql) if name in _load_definitions()
    ]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_definitions()[name]), name)
    ]
    return list(dict.fromkeys(all_deps))


def build_standalone_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]}\n)"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_sql_definition(name: str) -> str:
    """Return the standalone SQL statement for the result called ``name``."""
    return build_standalone_sql(_load_definitions()[name])
