"""Load the reference SQL definitions stored alongside the jobs.

Each ``.sql`` file holds one DuckDB query that specifies a result, written for clarity rather than
performance. It may select from the input tables and from other definitions, by file name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order, followed by ``name``."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_definitions()[name])
    direct_deps = [table for table in tables if is_defined(table)]
    all_deps = [
        upstream for dep in direct_deps for upstream in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*all_deps, name]))


def is_defined(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_definitions()


def build_definition_sql(name: str) -> str:
    """Build a standalone query over the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_definitions()[dep]})"
        for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
