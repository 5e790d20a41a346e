"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` computes the named query over views that carry the
stored tables' names; tests compare the Spark result with it. Shared CTEs live
in their own files and are pulled in by ``/*include file key=value ...*/``
markers, with ``{key}`` placeholders filled from the marker.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"/\*include (\w+)((?: \w+=[^ */]+)*)\*/")


def _expand(text: str) -> str:
    def repl(m: re.Match) -> str:
        params = dict(p.split("=", 1) for p in m.group(2).split())
        body = (SQL_DIR / f"{m.group(1)}.sql").read_text()
        body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        for k, v in params.items():
            body = body.replace("{" + k + "}", v)
        return _expand(body)

    return _INCLUDE.sub(repl, text)


def reference_sql(name: str) -> str:
    """The complete reference SQL of query ``name``."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def available() -> list[str]:
    """Names of the queries that have reference SQL (shared CTE files excluded)."""
    return sorted(
        p.stem for p in SQL_DIR.glob("*.sql") if not p.read_text().lstrip().startswith("-- Shared CTE")
    )
