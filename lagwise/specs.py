"""DuckDB reference queries for validating job output on small datasets.

Each query is named after its job and stored in an ``sql`` folder next to it. A directive such as
``-- uses: cells`` lists shared definitions from ``sql/shared``, which are prepended as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE / "plans" / "sql" / "shared"


def sql_specs() -> dict[str, str]:
    """Return a self-contained query per job name. Queries expect views named after the input tables."""
    return {
        path.stem: _with_ctes(path.read_text("utf-8"))
        for path in sorted(_PACKAGE.glob("*/sql/*.sql"))
    }


def _with_ctes(query: str) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in _resolve_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_ctes(query: str) -> dict[str, str]:
    """Recursively load the CTEs a query uses and return them in dependency order."""
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
        for name in line.split(", "):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text("utf-8")
            ctes |= {**_resolve_ctes(cte_sql), name: cte_sql}
    return ctes
