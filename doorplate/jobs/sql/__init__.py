"""Reference queries in DuckDB SQL. The tests compare each job's output against these.

Each file contains one query, is named after its result, and may reference other files by name as tables.
A name in braces is inlined as a subquery, so it reads the tables defined by the enclosing query. The
queries favour obvious correctness over performance, and share no code with the jobs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_queries() -> dict[str, str]:
    paths = (path for path in files(__name__).iterdir() if path.name.endswith(".sql"))
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def names() -> list[str]:
    return sorted(_load_queries())


def build_statement(name: str) -> str:
    """Build the SQL for the named query, prepending its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_queries()[cte_name]})"
        for cte_name in dict.fromkeys(_needed(name))
    )
    expanded_ctes = re.sub(
        r"(?<=FROM \()\{(\w+)\}", lambda match: build_statement(match[1]), ctes
    )
    return f"WITH {expanded_ctes}\nSELECT * FROM {name}"


def _needed(name: str) -> list[str]:
    refs = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_queries()[name])
        if table in _load_queries()
    ]
    return [
        dependency for table in dict.fromkeys(refs) for dependency in _needed(table)
    ] + [name]
