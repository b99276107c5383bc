"""Reference SQL definitions of query results.

Most queries have a companion `.sql` file that computes the same result in DuckDB SQL, over views named after the
input tables. These files document the business logic without scaling optimizations, and the tests validate the Spark
jobs against them. A file declares its dependencies in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_definitions() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep.strip()
        for line in _USES_PATTERN.findall(_load_sql_definitions()[name])
        for dep in line.split(",")
    ]
    return list(
        dict.fromkeys(cte for dep in deps for cte in (*_resolve_dependencies(dep), dep))
    )


def has_definition(name: str) -> bool:
    return name in _load_sql_definitions()


def definition(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_definitions()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
