"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in ``sql/NAME.sql``. They favour clarity over scalability and share no code with the Spark
jobs, which are tested against them. A first line ``-- uses: a, b`` declares a statement's dependencies.
``${a}`` expands to a self-contained copy of statement ``a``, so it can be evaluated over different input tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    return list(_find_sql_files())


def _add_with_dependencies(name: str, statements: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    if sql.startswith(USES_DIRECTIVE):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(USES_DIRECTIVE).split(","):
            _add_with_dependencies(dependency.strip(), statements)
    statements.setdefault(
        name, re.sub(r"\$\{(\w+)\}", lambda match: sql_for(match[1]), sql)
    )


def sql_for(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    statements: dict[str, str] = {}
    _add_with_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql}\n)"
        for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
